"""Landing and rejecting single lookups, case by case."""

from __future__ import annotations

import copy
import datetime as dt
import json
from decimal import Decimal

import pytest

from cumulus import schemas
from cumulus.sources.payloads import classify_payloads, land_payloads

# A made-up lookup answer used as the base of every case below.
BASE = {
    "name": "Alpha", "coord": {"lat": 47.25, "lon": 8.61},
    "sys": {"country": "GB", "sunrise": 1704096000, "sunset": 1704124800},
    "weather": [{"main": "Clouds", "description": "few clouds"}],
    "main": {"temp": 10, "feels_like": 8.5, "temp_min": 8, "temp_max": 12, "pressure": 1013, "humidity": 80},
    "wind": {"speed": 4.1, "deg": 200, "gust": 7.2}, "clouds": {"all": 20}, "visibility": 10000,
}
FETCHED = dt.datetime(2024, 1, 1, 11, 5)
# A made-up API key, as it would appear in a client's error text.
SECRET = "fd92f9b46c607ecae3b36f303e4ac66a"
URL = f"https://wx.example.invalid/data/2.5/weather?appid={SECRET}&units=metric&lat=47.25&lon=8.61"


def doc(change=None) -> str:
    d = copy.deepcopy(BASE)
    if change:
        change(d)
    return json.dumps(d)


def lookup(request_id, body, status=200, error=None):
    return (request_id, 1, 47.25, 8.61, "Alpha", status, body, error, FETCHED)


def _set(path, value):
    def change(d):
        node = d
        for k in path[:-1]:
            node = node[k]
        node[path[-1]] = value
    return change


def _drop(path):
    def change(d):
        node = d
        for k in path[:-1]:
            node = node[k]
        del node[path[-1]]
    return change


CASES = [
    ("base", lookup(1, doc()), None),
    ("extra keys", lookup(2, doc(_set(["dt"], 1704100000))), None),
    ("gust absent", lookup(3, doc(_drop(["wind", "gust"]))), None),
    ("visibility null", lookup(4, doc(_set(["visibility"], None))), None),
    ("visibility absent", lookup(5, doc(_drop(["visibility"]))), "missing"),
    ("country absent", lookup(6, doc(_drop(["sys", "country"]))), "missing"),
    ("country null", lookup(7, doc(_set(["sys", "country"], None))), None),
    ("sunrise null", lookup(8, doc(_set(["sys", "sunrise"], None))), "missing"),
    ("weather empty", lookup(9, doc(_set(["weather"], []))), "missing"),
    ("weather twice", lookup(10, doc(_set(["weather"], [{"main": "Rain", "description": "light rain"},
                                                        {"main": "Mist", "description": "mist"}]))), None),
    ("pressure fraction", lookup(11, doc(_set(["main", "pressure"], 1013.5))), None),
    ("invalid json", lookup(12, '{"name": "Alpha", "coord": {'), "json"),
    ("http 401", lookup(13, '{"cod":401}', 401, f"401 Client Error: Unauthorized for url: {URL}"), "http"),
    ("http 500", lookup(14, "<html>500</html>", 500, f"500 Server Error for url: {URL}"), "http"),
    ("timeout", lookup(15, None, None, f"Read timed out. (read timeout=10) url={URL}"), "http"),
    ("temp not a number", lookup(16, doc(_set(["main", "temp"], "x"))), "value"),
    ("repeated key", lookup(17, doc().replace('"name": "Alpha"', '"name": "Alpha", "name": "Beta"')), "json"),
    ("temp as numeric text", lookup(18, doc(_set(["main", "temp"], "12.5"))), None),
    ("temp boolean", lookup(19, doc(_set(["main", "temp"], True))), "value"),
    ("top-level array", lookup(20, "[1, 2]"), "json"),
    ("body null", lookup(21, None), "json"),
    ("html with 200", lookup(22, "<html>ok</html>"), "json"),
    ("text after the object", lookup(23, doc() + " x"), "json"),
    ("two objects", lookup(24, doc() + doc()), "json"),
    ("extra brace", lookup(25, doc() + "}"), "json"),
    ("extra bracket", lookup(26, doc() + "]x"), "json"),
    ("two listed objects", lookup(27, doc() + ',"end"'), "json"),
    ("closing mark of its own", lookup(28, doc() + ',"end"]'), "json"),
    ("white space around", lookup(29, f" \n{doc()}\n "), None),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [c[1] for c in CASES]
    rows.append(lookup(1, doc()))  # the same request delivered twice
    df = spark.createDataFrame(rows, schemas.PAYLOADS)
    return {r["request_id"]: r for r in classify_payloads(df).collect()}


@pytest.mark.parametrize("name,row,reason", CASES, ids=[c[0] for c in CASES])
def test_reason(classified, name, row, reason):
    assert classified[row[0]]["reason"] == reason


def test_base_values(classified):
    r = classified[1]
    assert (r["country"], r["city_name"], r["latitude"], r["longitude"]) == ("GB", "Alpha", Decimal("47.25"), Decimal("8.61"))
    assert (r["weather_main"], r["weather_description"]) == ("Clouds", "few clouds")
    assert (r["temp"], r["feels_like"], r["pressure"], r["humidity"]) == (Decimal(10), Decimal("8.5"), 1013, 80)
    assert (r["wind_speed"], r["wind_deg"], r["wind_gust"], r["cloudiness"], r["visibility"]) == (
        Decimal("4.1"), 200, Decimal("7.2"), 20, 10000)
    assert r["sunrise"] == dt.datetime(2024, 1, 1, 8, 0)
    assert r["sunset"] == dt.datetime(2024, 1, 1, 16, 0)
    assert r["entry_date"] == FETCHED


def test_optional_and_null_values(classified):
    assert classified[3]["wind_gust"] is None
    assert classified[4]["visibility"] is None
    assert classified[7]["country"] is None
    assert classified[10]["weather_main"] == "Rain"
    assert classified[11]["pressure"] == 1014
    assert classified[18]["temp"] == Decimal("12.5")


def test_delivered_twice_lands_once(spark):
    df = spark.createDataFrame([lookup(1, doc()), lookup(1, doc()), lookup(2, doc())], schemas.PAYLOADS)
    landed, rejects = land_payloads(df)
    assert landed.count() == 2
    assert rejects.count() == 0


def test_secret_is_masked(classified):
    for rid in (13, 14, 15):
        error = classified[rid]["error"]
        assert SECRET not in error
        assert "appid=***" in error


def test_landed_plus_rejected_is_every_request(spark):
    df = spark.createDataFrame([c[1] for c in CASES], schemas.PAYLOADS)
    landed, rejects = land_payloads(df)
    ids = {r[0] for r in landed.select("request_id").collect()} | {r[0] for r in rejects.select("request_id").collect()}
    assert ids == {c[1][0] for c in CASES}
    assert landed.count() + rejects.count() == len(CASES)


def test_reject_rate_per_location_adds_up(spark, sf001):
    from cumulus.plans import intake

    rates = intake.reject_rate_per_location(spark, sf001).collect()
    rejects = intake.payload_rejects(spark, sf001)
    landed = intake.land_payloads(spark, sf001)
    assert sum(r["requests"] for r in rates) == rejects.count() + landed.count()
    assert sum(r["rejected"] for r in rates) == rejects.count()
    for r in rates:
        assert (r["top_reason"] is None) == (r["rejected"] == 0)
        assert 0.0 <= r["share"] <= 1.0
    reasons = {}
    for row in rejects.collect():
        reasons.setdefault(row["reason"], 0)
        reasons[row["reason"]] += 1
    assert {r["top_reason"] for r in rates if r["top_reason"]} <= set(reasons)
