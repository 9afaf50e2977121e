"""Location keys of one place are found and merged."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from cumulus.plans import places
from cumulus.plans.refresh import read_warehouse_table
from cumulus.session import stored
from cumulus.sources import inputs
from tests.conftest import data_root


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def agree(a, b) -> bool:
    """a and b are (latitude, longitude, name) in millionths of a degree."""
    missing = sum(x is None or y is None for x, y in zip(a, b))
    return missing < 2 and all(
        x is None or y is None or (edits(x, y) <= 2 if isinstance(x, str) else abs(x - y) <= 10_000) for x, y in zip(a, b))


def merged(rows) -> dict[str, tuple[str, int]]:
    """Place and row count of each key, from rows (location_key, latitude, longitude, city_name)."""
    counts: dict[str, int] = {}
    for key, *_ in rows:
        counts[key] = counts.get(key, 0) + 1
    parts = {(key, None if lat is None else round(float(lat) * 1e6), None if lon is None else round(float(lon) * 1e6),
              (name or "").strip(" ").lower() or None) for key, lat, lon, name in rows}
    group = {key: key for key in counts}

    def find(key):
        while group[key] != key:
            key = group[key]
        return key

    parts = list(parts)
    for i, a in enumerate(parts):
        for b in parts[:i]:
            if find(a[0]) != find(b[0]) and agree(a[1:], b[1:]):
                group[find(a[0])] = find(b[0])
    best: dict[str, tuple[int, str]] = {}
    for key, rows_of_key in counts.items():
        best[find(key)] = min(best.get(find(key), (1, "")), (-rows_of_key, key))
    return {key: (best[find(key)][1], counts[key]) for key in counts}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keys_of_one_place(spark, folder):
    data = os.path.join(data_root(), folder)
    raw = inputs.weather_raw(spark, data).select(
        places.location_key(F.col("latitude"), F.col("longitude"), F.col("city_name")), "latitude", "longitude", "city_name")
    expected = merged([tuple(row) for row in raw.collect()])
    found = places.merge_location_keys(spark, data).collect()
    assert len(found) == len(expected)
    assert {r["location_key"]: (r["place_key"], r["rows"]) for r in found} == expected


def test_agreeing_locations_of_made_up_places(spark):
    rng = random.Random(7)
    names = ["", None, "a", "ab", "Bern", " bern", "Berne", "Brno", "Bremen", "São Tomé", "sao tome", "Llanfair", "Lanfar", "Xlanfar"]
    rows = [(str(i), rng.choice((None, 46.94, 46.95, 46.951, 46.96)), rng.choice((None, -7.44, -7.45, -7.46)), rng.choice(names))
            for i in range(150)]
    table = spark.createDataFrame(rows, "location_key string, latitude double, longitude double, city_name string").select(
        "location_key", F.col("latitude").cast("decimal(12,6)"), F.col("longitude").cast("decimal(12,6)"), "city_name")
    parts = [(key, lat and round(lat * 1e6), lon and round(lon * 1e6), (name or "").strip().lower() or None)
             for key, lat, lon, name in rows]
    expected = {frozenset((a[0], b[0])) for a in parts for b in parts if a[0] != b[0] and agree(a[1:], b[1:])}
    assert {frozenset(row) for row in places.agreeing_locations(table).collect()} == expected


def test_keys_of_small_tables_are_not_sent_to_every_task(spark, capsys):
    # A stored table has a known size, which says nothing of how many keys its rows have.
    table = stored(spark, spark.range(20).selectExpr(
        "cast(id as string) as location_key", "cast(id as decimal(12,6)) as latitude", "cast(id as decimal(12,6)) as longitude",
        "'Bern' as city_name"), "few-locations")
    places.agreeing_locations(table).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_names_few_edits_apart_share_a_key(spark):
    rng = random.Random(8)
    pairs = []
    for _ in range(400):
        name = "".join(rng.choice("abc") for _ in range(rng.randrange(12)))
        other = list(name)
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(other) + 1)
            other[at : at + rng.randrange(2)] = rng.choice(("", "a", "x"))
        pairs.append((name, "".join(other)))
    table = spark.createDataFrame(pairs, "a string, b string")
    apart = table.where(~F.arrays_overlap(places.edit_keys(F.col("a")), places.edit_keys(F.col("b"))))
    assert all(edits(a, b) > 2 for a, b in apart.collect())


def test_warehouse_under_one_key_for_each_place(spark, sf0001, tmp_path):
    keys = places.merge_places(spark, sf0001, str(tmp_path))
    known = {row[0] for row in keys.select("place_key").distinct().collect()}
    members = [row[0] for row in read_warehouse_table(spark, str(tmp_path), "dim_location").select("location_key").collect()]
    assert len(members) == len(set(members)) and set(members) == known
    history = read_warehouse_table(spark, str(tmp_path), "fact_weather_history")
    assert {row[0] for row in history.select("location_key").distinct().collect()} == known
    assert history.count() == history.select("location_key", "entry_date").distinct().count()
