"""The warehouse models: staging, three dimensions, the snapshot fact and history.

Each model is a pure function from DataFrames to a DataFrame; the refresh job
decides where results are stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus import schemas
from cumulus.functions import (
    calendar_parts,
    celsius_to_fahrenheit,
    clock_literal,
    condition_key,
    fill_default,
    hour_key,
    location_key,
    mps_to_kmh,
    presence_flag,
    truncate_day,
    truncate_hour,
)
from cumulus.operators import dimension, latest_per_key, resolve_keys, unseen

TIME_KEY_MODES = ("observation", "run")

LANDING_COLUMNS = schemas.names(schemas.LANDING)
STAGING_COLUMNS = schemas.names(schemas.STAGING)
HISTORY_COLUMNS = schemas.names(schemas.FACT_HISTORY)
FACT_MEASURES = [c for c in schemas.names(schemas.FACT_WEATHER) if not c.endswith("_key")]


def stage(
    landing: DataFrame,
    time_key_mode: str = "observation",
    run_ts: dt.datetime | str | Column | None = None,
    batch_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Clean a landing batch and keep the latest reading per location and hour.

    Measures become doubles, temperature and wind get converted copies computed
    exactly, a missing gust becomes 0.0, visibility gets a presence flag, and
    three surrogate keys are derived. Out-of-range values pass through.

    ``batch_cols`` stages many batches at once: each distinct value of these
    columns is de-duplicated on its own, exactly as if it were staged alone,
    and the columns are kept after the staged ones.

    ``time_key_mode="observation"`` hashes the observed hour. ``"run"`` hashes
    the hour of ``run_ts`` for every row, as a scheduler that stamps the key at
    staging time does; all rows of the batch then share one time key.
    """
    if time_key_mode not in TIME_KEY_MODES:
        raise ValueError(f"time_key_mode must be one of {TIME_KEY_MODES}")
    if time_key_mode == "run" and run_ts is None:
        raise ValueError("run mode needs the run's clock, run_ts")

    keyed = landing.select(*LANDING_COLUMNS, *batch_cols).withColumns({
        "location_key": location_key(F.col("latitude"), F.col("longitude"), F.col("city_name")),
        "observation_hour": truncate_hour(F.col("entry_date")),
    })
    tiebreak = [c for c in LANDING_COLUMNS if c != "entry_date"]
    latest = latest_per_key(keyed, [*batch_cols, "location_key", "observation_hour"], "entry_date", tiebreak)

    if time_key_mode == "observation":
        time_key = hour_key(F.col("observation_hour"))
    else:
        clock = run_ts if isinstance(run_ts, Column) else clock_literal(run_ts)
        time_key = hour_key(truncate_hour(clock))

    def dbl(c: str):
        return F.col(c).cast("double").alias(c)

    return latest.select(
        "country",
        "city_name",
        "latitude",
        "longitude",
        "weather_main",
        "weather_description",
        dbl("temp"),
        celsius_to_fahrenheit(F.col("temp")).alias("temp_fahrenheit"),
        dbl("feels_like"),
        dbl("temp_min"),
        dbl("temp_max"),
        F.col("pressure").cast("int").alias("pressure"),
        F.col("humidity").cast("int").alias("humidity"),
        dbl("wind_speed"),
        mps_to_kmh(F.col("wind_speed")).alias("wind_speed_kmh"),
        "location_key",
        condition_key(F.col("weather_main"), F.col("weather_description")).alias("condition_key"),
        F.col("wind_deg").cast("int").alias("wind_deg"),
        fill_default(F.col("wind_gust").cast("double"), 0.0).alias("wind_gust"),
        F.col("cloudiness").cast("int").alias("cloudiness"),
        F.col("visibility").cast("int").alias("visibility"),
        presence_flag(F.col("visibility")).alias("visibility_flag"),
        "sunrise",
        "sunset",
        "observation_hour",
        time_key.alias("time_key"),
        "entry_date",
        "row_num",
        *batch_cols,
    )


def dim_location(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New location members: distinct key, country, city and coordinates.

    A key seen with two countries yields two rows; the unique check reports it.
    """
    members = dimension(staged, "location_key", ["country", "city_name", "latitude", "longitude"])
    return unseen(members, existing, ["location_key"])


def dim_condition(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New condition members: distinct key, main group and description."""
    members = dimension(staged, "condition_key", ["weather_main", "weather_description"])
    return unseen(members, existing, ["condition_key"])


def dim_time(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New hour members: observed hours with their day and calendar parts.

    Only observed hours appear; rows without a time key are left out so the
    key stays usable for anti joins.
    """
    parts = calendar_parts(F.col("entry_date"))
    members = staged.where(F.col("time_key").isNotNull()).select(
        "time_key",
        "observation_hour",
        truncate_day(F.col("entry_date")).alias("observation_date"),
        *[col.alias(name) for name, col in parts.items()],
    ).distinct()
    return unseen(members, existing, ["time_key"])


def fact_snapshot(
    staged: DataFrame, locations: DataFrame, conditions: DataFrame, hours: DataFrame, shared_hour: bool = False
) -> DataFrame:
    """The current batch keyed into the star schema through the full dimensions.

    With ``shared_hour`` all rows carry one time key, so each repeats once for
    every row of ``hours``; that join comes last and is spread over all tasks.
    """
    return resolve_keys(
        staged,
        {"location_key": locations, "condition_key": conditions, "time_key": hours},
        FACT_MEASURES,
        last_repeats=shared_hour,
    ).select(*schemas.names(schemas.FACT_WEATHER))


def fact_history(
    staged: DataFrame,
    existing: DataFrame | None = None,
    staged_has_null_dates: bool | None = None,
    history_has_null_dates: bool | None = None,
) -> DataFrame:
    """Staged rows whose (entry_date, location_key) history does not hold yet.

    A NULL entry_date on either side counts as a match once the location
    matches, so a replayed batch appends nothing. Passing ``False`` for a side
    known to hold no NULL entry_date leaves the join for such rows out.
    """
    rows = staged.select(*HISTORY_COLUMNS)
    if existing is None:
        return rows
    return unseen(
        rows,
        existing.select("location_key", "entry_date"),
        ["location_key"],
        nullable=["entry_date"],
        df_has_nulls=staged_has_null_dates,
        existing_has_nulls=history_has_null_dates,
    )
