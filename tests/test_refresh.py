"""The two-batch scenario through the refresh job, in both time-key modes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cumulus import schemas
from cumulus.plans import models
from cumulus.plans.refresh import read_warehouse_table, refresh_batch


def T(h, m):
    return dt.datetime(2024, 1, 1, h, m)


def row(country, city, lat, lon, main, desc, temp, humidity, wind, gust, visibility, entry, run_id):
    return (
        country, city, Decimal(lat), Decimal(lon), main, desc, Decimal(temp), Decimal("8.5"), Decimal(8),
        Decimal(12), 1013, humidity, Decimal(wind), 200, None if gust is None else Decimal(gust), 20, visibility,
        T(8, 0), T(16, 0), entry, run_id,
    )


# Made-up readings: batch A runs at 11:10, batch B at 11:40; row 5 replays row 2.
BATCH_A = [
    row("GB", "Alpha", "47.25", "8.61", "Clouds", "few clouds", "10", 80, "4.1", None, 10000, T(10, 5), 1),
    row("GB", "Alpha", "47.25", "8.61", "Rain", "light rain", "11.5", 85, "5", "7.2", None, T(10, 45), 1),
    row("KG", "Beta", "-33.45", "18", "Clear", "clear sky", "-50", 0, "0", None, 10000, T(10, 10), 1),
    row("KG", "Beta", "-33.45", "18", "Clear", "clear sky", "60.01", 101, "150", None, 0, T(11, 0), 1),
]
BATCH_B = [
    row("GB", "Alpha", "47.25", "8.61", "Rain", "light rain", "11.5", 85, "5", "7.2", None, T(10, 45), 2),
    row("KG", "Beta", "-33.45", "18", "Clouds", "few clouds", "0", 50, "1", None, 9000, T(11, 30), 2),
    row(None, "Gamma", "60.42", "5.3", "Rain", "light rain", "21.3", 100, "150.01", "3", 8000, T(11, 35), 2),
]

TABLES = ("stg_weather_raw", "dim_location", "dim_condition", "dim_time", "fact_weather", "fact_weather_history")

# Table sizes after each step: staging, three dimensions, snapshot, history.
EXPECTED = {
    "observation": [(3, 2, 2, 2, 3, 3), (3, 3, 3, 2, 3, 5), (3, 3, 3, 2, 3, 5), (0, 3, 3, 2, 0, 5)],
    "run": [(3, 2, 2, 2, 6, 3), (3, 3, 3, 2, 6, 5), (3, 3, 3, 2, 6, 5), (0, 3, 3, 2, 0, 5)],
}


@pytest.mark.parametrize("mode", ["observation", "run"])
def test_two_batches(spark, mode):
    warehouse = tempfile.mkdtemp(prefix="cumulus-two-batches-")
    steps = [(BATCH_A, "2024-01-01 11:10:00"), (BATCH_B, "2024-01-01 11:40:00"),
             (BATCH_B, "2024-01-01 11:40:00"), ([], "2024-01-01 12:10:00")]
    for (rows, run_ts), expected in zip(steps, EXPECTED[mode]):
        landed = spark.createDataFrame(rows, schemas.WEATHER_RAW)
        refresh_batch(spark, warehouse, landed, run_ts=run_ts, time_key_mode=mode)
        sizes = tuple(read_warehouse_table(spark, warehouse, t).count() for t in TABLES)
        assert sizes == expected


def test_key_vectors_and_conversions(spark):
    staged = models.stage(spark.createDataFrame(BATCH_A + BATCH_B, schemas.WEATHER_RAW))
    keys = {r["location_key"] for r in staged.collect()}
    assert keys == {"6c5ee17c0b0cc38b942b448b603713e8", "10f2b66bcaba6a6d338da785a3f98846",
                    "406203d252f7b6d6b2ef368890fa7be7"}
    conditions = {r["condition_key"] for r in staged.collect()}
    assert {"20270b937027452334a03a45e1dabcbb", "043c355eb96db1059073c0b54b9035f3",
            "0f20bf6d9bc443220b61ca98701331ec"} >= conditions
    hours = {r["time_key"] for r in staged.collect()}
    assert hours == {"f6f58dc0eb767617cb8d99dffd0309ff", "f1e8eb27ef79d21d07a7ea951f8b90c5"}
    a = {(r["temp"], r["temp_fahrenheit"], r["wind_speed_kmh"]) for r in
         models.stage(spark.createDataFrame(BATCH_A, schemas.WEATHER_RAW)).collect()}
    assert a == {(11.5, 52.7, 18.0), (-50.0, -58.0, 0.0), (60.01, 140.018, 540.0)}


def test_all_null_key_parts_hash_empty_text(spark):
    landed = spark.createDataFrame([row(None, None, "1", "1", None, None, "1", 1, "1", None, 1, T(1, 0), 1)],
                                   schemas.WEATHER_RAW).withColumn("latitude", F.lit(None).cast("decimal(12,6)")) \
        .withColumn("longitude", F.lit(None).cast("decimal(12,6)"))
    r = models.stage(landed).first()
    assert r["location_key"] == "d41d8cd98f00b204e9800998ecf8427e"
    assert r["condition_key"] == "d41d8cd98f00b204e9800998ecf8427e"


def _place(city, lat, entry, run_id):
    return row("GB", city, lat, "0.12", "Clouds", "few clouds", "10", 80, "4.1", None, 10000, entry, run_id)


@pytest.mark.parametrize("hinted", [False, True])
def test_history_append_with_undated_readings(spark, hinted):
    """An undated reading is blocked by any stored reading of its place, on any day; a stored
    undated reading blocks every later reading of its place."""
    from cumulus.plans.refresh import append_history

    def day(d):
        return dt.datetime(2024, 1, d, 10, 5)

    # Made-up readings over three days, some without an entry date.
    batches = [
        [_place("Alpha", "51.1", day(1), 1), _place("Beta", "51.2", day(1), 1)],
        [_place("Alpha", "51.1", None, 2), _place("Beta", "51.2", day(2), 2),
         _place("Gamma", "51.3", None, 2), _place("Delta", "51.4", day(3), 2)],
        [_place("Gamma", "51.3", day(5), 3), _place("Delta", "51.4", day(3), 3),
         _place("Epsilon", "51.5", None, 3)],
    ]
    warehouse = tempfile.mkdtemp(prefix="cumulus-undated-")
    appended, history_nulls = [], False
    for rows in batches:
        staged = models.stage(spark.createDataFrame(rows, schemas.WEATHER_RAW))
        nulls = any(r[19] is None for r in rows)
        hints = {"has_null_dates": nulls, "history_has_null_dates": history_nulls} if hinted else {}
        appended.append(append_history(spark, warehouse, staged, **hints))
        history_nulls = history_nulls or nulls
    assert appended == [2, 3, 1]
    history = read_warehouse_table(spark, warehouse, "fact_weather_history")
    got = sorted(((r["city_name"], r["entry_date"]) for r in history.collect()), key=repr)
    assert got == sorted([("Alpha", day(1)), ("Beta", day(1)), ("Beta", day(2)), ("Gamma", None),
                          ("Delta", day(3)), ("Epsilon", None)], key=repr)


def test_dimension_append_cut_short_is_repaired(spark):
    """A place seen in two countries has two rows; a commit that is cut short never leaves one of them alone."""
    warehouse = tempfile.mkdtemp(prefix="cumulus-cut-short-")
    rows = [_place(f"Town {i}", f"{i}.5", T(h, 5), 1) for i in range(30) for h in (10, 11)]
    rows = [("KG", *r[1:]) if r[19] == T(11, 5) else r for r in rows]
    batch = spark.createDataFrame(rows, schemas.WEATHER_RAW).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        refresh_batch(spark, warehouse, batch)
        files = [f for f in os.listdir(f"{warehouse}/dim_location") if f.endswith(".parquet")]
        assert len(files) > 1
        for name in files[::2]:
            os.remove(f"{warehouse}/dim_location/{name}")
        refresh_batch(spark, warehouse, batch)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    members = read_warehouse_table(spark, warehouse, "dim_location")
    assert {(r["city_name"], r["country"]) for r in members.collect()} == {(r[1], r[0]) for r in rows}
    assert members.count() == 60


def test_history_append_cut_short_is_completed(spark, monkeypatch):
    """An undated reading that was stored alone must not keep out the other readings of its batch."""
    from cumulus.plans import refresh

    warehouse = tempfile.mkdtemp(prefix="cumulus-cut-history-")
    rows = [_place("Alpha", "51.1", None, 1), _place("Alpha", "51.1", T(10, 5), 1), _place("Beta", "51.2", T(10, 5), 1)]
    staged = models.stage(spark.createDataFrame(rows, schemas.WEATHER_RAW))
    refresh.append_history(spark, warehouse, staged.where("city_name = 'Beta'"))

    def stop_halfway(table, path, *args, **options):
        store(table.where("entry_date is null"), path, *args, **options)
        raise OSError("the commit stopped")

    store = refresh.append_batch
    monkeypatch.setattr(refresh, "append_batch", stop_halfway)
    with pytest.raises(OSError):
        refresh.append_history(spark, warehouse, staged)
    monkeypatch.setattr(refresh, "append_batch", store)

    def places():
        history = read_warehouse_table(spark, warehouse, "fact_weather_history")
        return sorted((r["city_name"], str(r["entry_date"])) for r in history.collect())

    assert places() == [("Alpha", "None"), ("Beta", "2024-01-01 10:05:00")]
    for _ in range(2):
        assert refresh.append_history(spark, warehouse, staged) == 0
        assert places() == [("Alpha", "2024-01-01 10:05:00"), ("Alpha", "None"), ("Beta", "2024-01-01 10:05:00")]
