"""What the weather board showed at the moment of each reading.

A run loads readings that may be days old, and a reading reaches the board only
with its run. Comparing each reading with what the board held for its place at
that time shows how stale or wrong the board was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus import schemas
from cumulus.functions import epoch_micros, location_key
from cumulus.operators.asof import best_as_of
from cumulus.plans.reports import readings
from cumulus.plans.warehouse import LOCATION_KEY_SQL, STAGED_ROWS_SQL
from cumulus.session import stored
from cumulus.sources import inputs


def _null_last(field: T.StructField) -> list[Column]:
    """Columns that sort like the field with NULL last; for numbers and times one, with a value above all others for NULL."""
    value = F.col(field.name)
    if isinstance(field.dataType, T.DecimalType):
        wider = T.DecimalType(field.dataType.precision + 1, field.dataType.scale)
        beyond = 10 ** (field.dataType.precision - field.dataType.scale)
        return [F.coalesce(value.cast(wider), F.lit(beyond).cast(wider)).alias(field.name)]
    if isinstance(field.dataType, T.IntegerType):
        return [F.coalesce(value.cast("long"), F.lit(1 << 31)).alias(field.name)]
    if isinstance(field.dataType, T.TimestampNTZType):
        return [F.coalesce(epoch_micros(value), F.lit((1 << 63) - 1)).alias(field.name)]
    return [value.isNull().alias(f"{field.name}_missing"), value.alias(field.name)]


def _newest_first() -> Column:
    """A struct that sorts landing rows like staging does: newest first, ties by the other columns, NULL last.

    Many of them are sorted at a time, so it is kept flat and small.
    """
    others = [column for field in schemas.LANDING.fields if field.name != "entry_date" for column in _null_last(field)]
    return F.struct(
        (-epoch_micros(F.col("entry_date"))).alias("age"), *others,
        F.col("entry_date").alias("shown_entry_date"), F.col("temp").cast("double").alias("shown_temp"))


def board_at_reading_time(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Each dated reading with the last run before it and the reading that the board then showed for its place.

    A run's rows are on the board from the run's clock on. Of those of a place,
    the board shows the newest, whichever run brought it. ``last_run_id`` is the
    last run by then, whether or not it loaded the place.
    """
    runs = inputs.runs(spark, data_dir)
    rows = readings(spark, data_dir, staged).select("location_key", "observation_hour", "entry_date", "temp")
    rows = stored(spark, rows.where("entry_date is not null"), "dated-readings")

    # An hour has at most one reading of each place, so its slice stays small.
    latest = runs.select("run_ts", F.struct(
        (-epoch_micros(F.col("run_ts"))).alias("age"), (-F.col("run_id")).alias("run_id")).alias("run"))
    with_run = best_as_of(rows, latest, [], "entry_date", "run_ts", "run", slice_micros=3_600_000_000)

    landed = inputs.weather_raw(spark, data_dir).where("entry_date is not null").join(runs.select("run_id", "run_ts"), "run_id")
    # One version for each place and run: only the newest row of a run can be shown.
    versions = stored(
        spark,
        landed.select(
            location_key(F.col("latitude"), F.col("longitude"), F.col("city_name")).alias("location_key"), "run_ts",
            _newest_first().alias("shown"))
        .groupBy("location_key", "run_ts").agg(F.min("shown").alias("shown")), "board-versions")
    return best_as_of(with_run, versions, ["location_key"], "entry_date", "run_ts", "shown").select(
        "location_key", "observation_hour", "entry_date", "temp", (-F.col("run.run_id")).alias("last_run_id"),
        "shown.shown_entry_date", "shown.shown_temp")


_ORDER = ", ".join(f"w.{name} asc nulls last" for name in schemas.names(schemas.LANDING) if name != "entry_date")

# Reference SQL (DuckDB dialect): each reading meets every earlier version of its place.
BOARD_AT_READING_TIME_SQL = f"""
with staged as ({STAGED_ROWS_SQL}),
landed as (select *, {LOCATION_KEY_SQL} as key from weather_raw),
shown as (
    select s.location_key, s.observation_hour, w.entry_date as shown_entry_date, w.temp::double as shown_temp
    from staged s join landed w on w.key = s.location_key and w.entry_date is not null
    join runs on runs.run_id = w.run_id and runs.run_ts <= s.entry_date
    qualify row_number() over (partition by s.location_key, s.observation_hour order by w.entry_date desc, {_ORDER}) = 1)
select s.location_key, s.observation_hour, s.entry_date, s.temp,
    (select max_by(run_id, (run_ts, run_id)) from runs where run_ts <= s.entry_date) as last_run_id,
    shown_entry_date, shown_temp
from staged s left join shown using (location_key, observation_hour)
where s.entry_date is not null
"""
