"""The board at reading time and the as-of join behind it."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import types as T

from cumulus import schemas
from cumulus.operators.asof import best_as_of
from cumulus.plans import board
from cumulus.plans.board import _newest_first
from tests.conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_board_matches_reference_sql(spark, folder):
    data = os.path.join(data_root(), folder)
    assert_same_rows(board.board_at_reading_time(spark, data), duck(data, board.BOARD_AT_READING_TIME_SQL))


def test_best_version_across_slices(spark):
    rng = random.Random(4)

    def moment():
        return dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(400))

    rows = [(rng.choice("ab"), i, moment()) for i in range(200)] + [("a", 900, None), (None, 901, moment())]
    versions = [(rng.choice("abc"), moment(), (rng.randrange(1000), i)) for i in range(30)]
    found = best_as_of(
        spark.createDataFrame(rows, "key string, n int, at timestamp_ntz"),
        spark.createDataFrame(versions, "key string, since timestamp_ntz, best struct<rank:int,id:int>"),
        ["key"], "at", "since", "best", slice_micros=20 * 3_600_000_000).collect()
    expected = {
        n: min((best for other, since, best in versions if other == key and since <= at), default=None)
        for key, n, at in rows if key and at}
    assert len(found) == len(expected)
    assert {r["n"]: r["best"] and tuple(r["best"]) for r in found} == expected


def test_versions_sort_like_staging_and_stay_small(spark):
    columns = spark.createDataFrame([], schemas.WEATHER_RAW).select(_newest_first().alias("shown")).schema["shown"].dataType
    assert not [field.name for field in columns if isinstance(field.dataType, T.StructType)]
