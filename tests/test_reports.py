"""Reporting queries agree with their reference SQL; approximate ones stay within their bounds."""

from __future__ import annotations

import pytest

from cumulus.plans import reports
from tests.conftest import assert_same_rows, duck

CASES = [
    (reports.daily_temperature_summary, reports.DAILY_TEMPERATURE_SUMMARY_SQL),
    (reports.diurnal_temperature_profile, reports.DIURNAL_TEMPERATURE_PROFILE_SQL),
    (reports.rolling_24h_temperature, reports.ROLLING_24H_TEMPERATURE_SQL),
    (reports.temperature_anomalies, reports.TEMPERATURE_ANOMALIES_SQL),
    (reports.hottest_locations_per_day, reports.HOTTEST_LOCATIONS_PER_DAY_SQL),
    (reports.condition_frequency_per_day, reports.CONDITION_FREQUENCY_PER_DAY_SQL),
    (reports.wind_direction_summary, reports.WIND_DIRECTION_SUMMARY_SQL),
    (reports.rain_spells, reports.RAIN_SPELLS_SQL),
    (reports.condition_changes_per_location, reports.CONDITION_CHANGES_PER_LOCATION_SQL),
    (reports.current_conditions, reports.CURRENT_CONDITIONS_SQL),
    (reports.location_freshness, reports.LOCATION_FRESHNESS_SQL),
    (reports.missing_hours_per_location, reports.MISSING_HOURS_PER_LOCATION_SQL),
    (reports.busiest_locations, reports.BUSIEST_LOCATIONS_SQL),
    (reports.locations_reporting_per_day, reports.LOCATIONS_REPORTING_PER_DAY_SQL),
    (reports.late_arrivals, reports.LATE_ARRIVALS_SQL),
    (reports.duplicate_readings, reports.DUPLICATE_READINGS_SQL),
    (reports.location_key_variants, reports.LOCATION_KEY_VARIANTS_SQL),
    (reports.condition_text_variants, reports.CONDITION_TEXT_VARIANTS_SQL),
    (reports.duplicate_location_keys, reports.DUPLICATE_LOCATION_KEYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck(sf001, sql), rel=1e-9)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r["day"]: r["locations"] for r in reports.locations_reporting_per_day(spark, sf001).collect()}
    approx = reports.approx_distinct_locations_per_day(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        assert abs(r["distinct_locations"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_approx_quantiles_rank_bounds(spark, sf001):
    staged = duck(sf001, f"""
        with staged as ({reports.STAGED_ROWS_SQL})
        select country, list(temp order by temp) from staged
        where country is not null and temp between -50 and 60 group by country""")
    temps = {c: t for c, t in staged}
    rows = reports.approx_temperature_quantiles_per_country(spark, sf001).collect()
    assert len(rows) == len(temps)
    for r in rows:
        values = temps[r["country"]]
        n = len(values)
        assert r["readings"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1
