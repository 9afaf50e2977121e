"""Streaming queries over the input folder: each runs until every present file is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.plans.warehouse import LOCATION_KEY_SQL
from cumulus.session import new_folder
from cumulus.sources.inputs import stream_source
from cumulus.sources.tables import table_path
from cumulus.streaming.hourly_stats import hourly_stats, run_hourly_stats
from cumulus.streaming.ingest import ingested_history, run_ingest
from cumulus.streaming.silences import run_silence_watch, silences


def stream_hourly_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly statistics per location maintained by a stream over the landing archive."""
    warehouse = new_folder(spark, "hourly-stats")
    folder, files = stream_source(spark, data_dir, "weather_raw")
    run_hourly_stats(spark, folder, warehouse, table_path(warehouse, "_checkpoint"), file_glob=files)
    return hourly_stats(spark, warehouse)


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """History built by continuously ingesting the lookup results."""
    warehouse = new_folder(spark, "payload-stream")
    folder, files = stream_source(spark, data_dir, "payloads")
    run_ingest(spark, folder, warehouse, table_path(warehouse, "_checkpoint"), file_glob=files)
    return ingested_history(spark, warehouse)


def stream_silent_places(spark: SparkSession, data_dir: str, limit_hours: int = 36) -> DataFrame:
    """Spans longer than the limit in which a place did not report, watched by a stream over the landing archive."""
    warehouse = new_folder(spark, "silent-places")
    folder, files = stream_source(spark, data_dir, "weather_raw")
    run_silence_watch(spark, folder, warehouse, table_path(warehouse, "_checkpoint"), limit_hours, file_glob=files)
    return silences(spark, warehouse, limit_hours)


STREAM_HOURLY_STATS_SQL = f"""
with r as (
    select {LOCATION_KEY_SQL} as location_key,
        date_trunc('hour', entry_date) as observation_hour, temp, wind_speed
    from weather_raw where entry_date is not null)
select location_key, observation_hour, count(*) as rows,
    cast(avg(case when temp between -50 and 60 then temp end) as double) as avg_temp,
    max(cast(wind_speed as double)) as max_wind_speed
from r group by all
"""

STREAM_SILENT_PLACES_SQL = f"""
with r as (select distinct {LOCATION_KEY_SQL} as location_key, entry_date from weather_raw where entry_date is not null),
n as (select *, lead(entry_date) over (partition by location_key order by entry_date) as resumed_at,
    (select max(entry_date) from r) as newest from r)
select location_key, entry_date as silent_since, resumed_at from n
where coalesce(resumed_at, newest) - entry_date > interval 36 hours
"""
