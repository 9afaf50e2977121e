"""The watch for silent places: late rows, restarts and timers."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cumulus import schemas
from cumulus.plans.streams import STREAM_SILENT_PLACES_SQL, stream_silent_places
from cumulus.streaming.silences import _spans_of_batch, run_silence_watch, silence_updates, silences
from tests.conftest import assert_same_rows, data_root, duck
from tests.test_refresh import row


def test_matches_reference_sql(spark, sf001):
    assert_same_rows(stream_silent_places(spark, sf001), duck(sf001, STREAM_SILENT_PLACES_SQL))


def test_late_rows_correct_silences_across_restarts(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    raw = spark.read.schema(schemas.WEATHER_RAW).parquet(f"{folder}/weather_raw.parquet")
    source, warehouse = str(tmp_path / "in"), str(tmp_path / "warehouse")
    # The newest third arrives first, so all that follows is late.
    thirds = F.ntile(3).over(Window.orderBy(F.col("entry_date").desc()))
    raw = raw.withColumn("part", thirds).cache()
    for part in (1, 2, 3):
        raw.where(F.col("part") == part).drop("part").coalesce(2).write.mode("append").parquet(source)
        run_silence_watch(spark, source, warehouse, str(tmp_path / "checkpoint"), max_files_per_trigger=1)
        (tmp_path / str(part)).mkdir()
        raw.where(F.col("part") <= part).drop("part").toPandas().to_parquet(tmp_path / str(part) / "weather_raw.parquet")
        assert_same_rows(silences(spark, warehouse), duck(str(tmp_path / str(part)), STREAM_SILENT_PLACES_SQL))


def test_silence_is_reported_while_it_lasts(spark, tmp_path):
    source, warehouse = str(tmp_path / "in"), str(tmp_path / "warehouse")

    def arrive(*readings):
        # Made-up readings of two places.
        rows = [row("GB", city, lat, "0.1", "Clear", "clear sky", "10", 80, "4.1", None, 1, dt.datetime(2025, 1, day, 6), 1)
                for city, lat, day in readings]
        spark.createDataFrame(rows, schemas.WEATHER_RAW).coalesce(1).write.mode("append").parquet(source)
        run_silence_watch(spark, source, warehouse, str(tmp_path / "checkpoint"))
        found = silences(spark, warehouse).orderBy("silent_since").collect()
        return [(r["silent_since"].day, r["resumed_at"] and r["resumed_at"].day) for r in found]

    assert arrive(("Alpha", "51.1", 1), ("Beta", "51.2", 1), ("Beta", "51.2", 2)) == []
    assert silence_updates(spark, warehouse).where("silent").isEmpty()
    # Only Beta reports, yet the timer of Alpha's state tells that Alpha is silent.
    assert arrive(("Beta", "51.2", 3)) == [(1, None)]
    assert silence_updates(spark, warehouse).where("silent").select("location_key").distinct().count() == 1
    assert arrive(("Alpha", "51.1", 4), ("Beta", "51.2", 4)) == [(1, 4)]
    # A late reading splits the silence into two gaps, one of them short enough.
    assert arrive(("Alpha", "51.1", 2)) == [(2, 4)]


def test_spans_of_many_places_leave_in_one_piece():
    batch = pd.DataFrame({"location_key": ["b", "a", "b", "c", "a", "b"], "at": [50, 7, 10, 1, 5, 12]})
    (spans,) = _spans_of_batch(3)([batch, batch.head(0)])
    assert sorted(spans.itertuples(index=False, name=None)) == [("a", 5, 7), ("b", 10, 12), ("b", 50, 50), ("c", 1, 1)]
