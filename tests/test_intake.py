"""Intake reports against counts worked out without Spark."""

from __future__ import annotations

import json
from collections import Counter

from cumulus.plans import intake
from tests.conftest import duck


def one_object(body):
    """The fields of a body that is one JSON object without repeated keys, else None."""
    def unique(pairs):
        if len({key for key, _ in pairs}) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        value = json.loads(body or "", object_pairs_hook=unique)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def lookups(folder):
    return duck(folder, "select distinct on (request_id) request_id, run_id, status, body, fetched_at from payloads")


def test_field_inventory(spark, sf001):
    fields, nulls = Counter(), Counter()
    for _id, _run, status, body, _at in lookups(sf001):
        for name, value in (one_object(body) or {}).items() if status == 200 else ():
            fields[name] += 1
            nulls[name] += value is None
    found = intake.payload_field_inventory(spark, sf001).collect()
    assert {r["field"]: (r["documents"], r["null_values"]) for r in found} == {f: (fields[f], nulls[f]) for f in fields}


def test_counts_per_run_and_reject_reasons(spark, sf001):
    rows = lookups(sf001)
    per_run = Counter(row[1] for row in rows)
    counts = {r["run_id"]: r for r in intake.load_counts_per_run(spark, sf001).collect()}
    assert {run: r["requests"] for run, r in counts.items() if r["requests"]} == per_run
    assert all(r["landed"] + r["rejected"] == r["requests"] <= r["deliveries"] for r in counts.values())

    expected = Counter()
    for _id, _run, status, body, fetched_at in rows:
        reason = "http" if status != 200 else "json" if one_object(body) is None else None
        if reason:
            expected[fetched_at.date(), reason] += 1
    reasons = intake.reject_reasons_per_day(spark, sf001).collect()
    assert {(r["day"], r["reason"]): r["rejected"] for r in reasons if r["reason"] in ("http", "json")} == expected
    per_day = Counter(row[4].date() for row in rows)
    assert all(abs(r["share"] - r["rejected"] / per_day[r["day"]]) < 1e-12 for r in reasons)
    assert sum(r["rejected"] for r in reasons) == sum(r["rejected"] for r in counts.values())
    assert intake.payload_rejects(spark, sf001).count() == sum(r["rejected"] for r in reasons)


def test_refresh_jobs_write_what_one_run_holds(spark, sf001):
    (run,) = duck(sf001, "select run_id from runs order by run_ts desc, run_id desc limit 1")[0]
    asked = {request for request, run_id, *_ in lookups(sf001) if run_id == run}
    landed = [r for r in intake.land_payloads(spark, sf001).collect() if r["request_id"] in asked]
    hours = {(r["latitude"], r["longitude"], r["city_name"], r["entry_date"].replace(minute=0, second=0, microsecond=0))
             for r in landed}
    expected = {
        "weather_raw": len(landed), "payload_rejects": len(asked) - len(landed), "stg_weather_raw": len(hours),
        "dim_time": len({hour for *_, hour in hours}), "fact_weather_history": len(hours)}
    first = {r["table_name"]: r["rows_written"] for r in intake.daily_refresh(spark, sf001).collect()}
    assert {name: first[name] for name in expected} == expected and landed

    appended = ("dim_location", "dim_condition", "dim_time", "fact_weather_history")
    again = {r["table_name"]: r["rows_written"] for r in intake.rerun_same_run(spark, sf001).collect()}
    assert again == {**first, **dict.fromkeys(appended, 0)}

    bad = any(not -50 <= (r["temp"] or 0) <= 60 or not 0 <= (r["humidity"] or 0) <= 100 or r["country"] is None for r in landed)
    gated = {r["table_name"]: r["rows_written"] for r in intake.gated_refresh(spark, sf001).collect()}
    assert bad and gated == {**first, **dict.fromkeys((*appended, "fact_weather"), 0)}


def test_place_name_mismatches(spark, sf001):
    answers = {r["request_id"]: r for r in intake.land_payloads(spark, sf001).collect()}
    asked = duck(sf001, "select distinct on (request_id) request_id, lat, lon, city_name from payloads")
    landed, wrong = Counter(), Counter()
    for request, lat, lon, name in asked:
        if request in answers:
            answer = answers[request]["city_name"]
            landed[lat, lon, name] += 1
            wrong[lat, lon, name, answer] += name is not None and (
                answer is None or answer.lower().strip(" ") != name.lower().strip(" "))
    found = intake.place_name_mismatches(spark, sf001).collect()
    assert {(r["lat"], r["lon"], r["requested_name"], r["answered_name"]): (r["mismatches"], r["landed"]) for r in found} == {
        key: (n, landed[key[:3]]) for key, n in wrong.items() if n}
