"""A live run asks for each place once, stores the answers and can be replayed from them."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from cumulus import schemas
from cumulus.plans.intake import live_refresh, refresh_from_lookups
from cumulus.plans.refresh import read_warehouse_table
from tests.test_payloads import BASE, doc, lookup

NOW = dt.datetime(2024, 5, 1, 12)
# A made-up API key in a made-up error text.
SECRET = "0123456789abcdef0123456789abcdef"


def test_live_refresh_and_replay(spark):
    places = spark.createDataFrame([(1.5, 2.0, "One"), (3.0, 4.0, "Two"), (5.0, 6.0, None)], "lat double, lon double, city_name string")
    calls = []

    def look_up(asked):
        calls.append(asked.count())
        failed = F.col("lat") == 5.0
        body = F.replace(F.lit(json.dumps(BASE)), F.lit('"lat": 47.25'), F.concat(F.lit('"lat": '), F.col("lat").cast("string")))
        return asked.select(
            "*", F.when(failed, 503).otherwise(200).alias("status"), F.when(~failed, body).alias("body"),
            F.when(failed, f"503 for url: http://wx.invalid/?appid={SECRET}&q=1").alias("error"),
            F.lit(NOW).cast("timestamp_ntz").alias("fetched_at"))

    warehouse = tempfile.mkdtemp(prefix="cumulus-live-")
    first = live_refresh(spark, places, warehouse, 7, NOW, look_up)
    history = read_warehouse_table(spark, warehouse, "fact_weather_history")
    assert {float(row["latitude"]) for row in history.collect()} == {1.5, 3.0}
    rejects = read_warehouse_table(spark, warehouse, "payload_rejects").collect()
    assert [(row["reason"], SECRET in row["error"]) for row in rejects] == [("http", False)]

    again = live_refresh(spark, places, warehouse, 7, NOW, look_up)
    assert calls == [3]
    assert first["fact_weather_history"] == 2 and again["fact_weather_history"] == 0
    assert again["dim_location"] == 0


def test_a_retried_run_drops_its_old_rejects(spark):
    warehouse = tempfile.mkdtemp(prefix="cumulus-retry-")
    left = []
    for answer in (lookup(1, None, 503, "timeout"), lookup(1, doc())):
        refresh_from_lookups(spark, spark.createDataFrame([answer], schemas.PAYLOADS), warehouse, 1, NOW)
        left.append([read_warehouse_table(spark, warehouse, t).count() for t in ("payload_rejects", "fact_weather_history")])
    assert left == [[1, 0], [0, 1]]
