"""JDBC round trips, HTTP lookups with a stand-in transport, SQL views and clustering."""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import functions as F
from cumulus import schemas
from cumulus.plans.clusters import climate_clusters
from cumulus.plans.refresh import refresh_batch, register_views
from cumulus.sources import inputs
from cumulus.sources.http import fetch_payloads
from cumulus.sources.payloads import land_payloads
from tests.test_refresh import BATCH_A

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
# A made-up API key for the stand-in service.
KEY = "abcdefabcdefabcdefabcdefabcdef12"


def _url():
    # An in-memory database inside this test's JVM; no server is involved.
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def stand_in(url, params, timeout):
    """Answers like a weather service; the place at latitude 0 gets a made-up 401."""
    if float(params["lat"]) == 0.0:
        return 401, '{"cod":401}', f"401 Client Error for url: {url}?appid={params['appid']}&lat=0"
    doc = {
        "name": "Made Up", "coord": {"lat": params["lat"], "lon": params["lon"]},
        "sys": {"country": "ZZ", "sunrise": 1704096000, "sunset": 1704124800},
        "weather": [{"main": "Rain", "description": "light rain"}],
        "main": {"temp": 5, "feels_like": 3, "temp_min": 4, "temp_max": 6, "pressure": 1000, "humidity": 90},
        "wind": {"speed": 3.5, "deg": 90}, "clouds": {"all": 75}, "visibility": 9000,
    }
    return 200, json.dumps(doc), None


def test_fetch_one_request_per_place(spark):
    places = spark.createDataFrame([(51.5, -0.1, "A"), (0.0, 10.0, "B"), (-33.9, 151.2, None)], schemas.LOCATIONS)
    fetched = fetch_payloads(places, "https://weather.invalid/w", KEY, transport=stand_in, partitions=2)
    rows = fetched.collect()
    assert len(rows) == 3
    failed = [r for r in rows if r["status"] == 401]
    assert len(failed) == 1 and KEY not in failed[0]["error"]
    payloads = fetched.selectExpr("cast(row_number() over (order by lat) as bigint) as request_id",
                                  "cast(1 as bigint) as run_id", "*")
    landed, rejects = land_payloads(payloads.select(*schemas.names(schemas.PAYLOADS)))
    assert landed.count() == 2 and rejects.count() == 1


def test_register_views(spark):
    warehouse = tempfile.mkdtemp(prefix="cumulus-views-")
    refresh_batch(spark, warehouse, spark.createDataFrame(BATCH_A, schemas.WEATHER_RAW))
    names = register_views(spark, warehouse, prefix="v_")
    assert "v_fact_weather" in names
    assert spark.sql("select count(*) from v_fact_weather").first()[0] == 3


def test_climate_clusters_cover_every_location(spark, sf001):
    result = climate_clusters(spark, sf001, k=3).collect()
    keys = [r["location_key"] for r in result]
    assert len(keys) == len(set(keys))
    staged_keys = {r[0] for r in inputs.weather_raw(spark, sf001).selectExpr(
        "md5(concat_ws('|', regexp_replace(cast(latitude as string), '\\\\.?0+$', ''), "
        "regexp_replace(cast(longitude as string), '\\\\.?0+$', ''), city_name))").distinct().collect()}
    assert set(keys) == staged_keys
    assert {r["cluster"] for r in result if r["cluster"] is not None} <= {0, 1, 2}


def test_locations_split_with_reasons(spark):
    from cumulus.sources.locations import split_locations

    # Made-up request list with a repeat, a NULL latitude and a longitude out of range.
    raw = spark.createDataFrame(
        [(52.4, -1.9, "A"), (52.4, -1.9, "A"), (52.4, -1.9, " a "), (None, 3.0, "B"), (10.0, 200.0, "C"),
         (90.0, -180.0, None)],
        schemas.LOCATIONS,
    )
    valid, dropped = split_locations(raw)
    assert sorted(valid.collect(), key=str) == sorted(
        [(52.4, -1.9, "A"), (52.4, -1.9, " a "), (90.0, -180.0, None)], key=str)
    assert sorted(r["reason"] for r in dropped.collect()) == ["latitude missing", "longitude out of range"]
