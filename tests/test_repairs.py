"""Repairs of the archive and filled series agree with their reference SQL."""

from __future__ import annotations

import os
import shutil

import duckdb
import pytest

from cumulus.plans import repairs
from cumulus.plans.series import FILLED_SERIES_SQL, fill_hourly_series
from cumulus.sources import inputs
from cumulus.sources.tables import replace_table
from tests.conftest import assert_same_rows, data_root, duck


@pytest.fixture(params=["sf0.01", "odd"])
def data(request) -> str:
    return os.path.join(data_root(), request.param)


def test_filled_series(spark, data):
    assert_same_rows(fill_hourly_series(spark, data), duck(data, FILLED_SERIES_SQL))


def test_corrected_locations(spark, data):
    found = repairs.correct_location_dimension(spark, data)
    assert_same_rows(found, duck(data, repairs.CORRECTED_LOCATIONS_SQL))


def test_correcting_locations_again_changes_nothing(spark, sf001):
    raw = inputs.weather_raw(spark, sf001)
    members = repairs.location_members(repairs.staged_by_run(spark, sf001))
    once = repairs.corrected_locations(members, raw)
    assert once.count() == members.select("location_key").distinct().count()
    assert repairs.corrected_locations(once, raw).exceptAll(once).isEmpty()


def test_only_one_history_is_written(spark, sf0001, monkeypatch):
    written = []
    monkeypatch.setattr(repairs, "replace_table", lambda table, path, *rest: written.append(path) or replace_table(table, path, *rest))
    repairs.repair_kelvin_readings(spark, sf0001)
    assert len(written) == 1
