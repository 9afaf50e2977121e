"""Reporting queries over the landing archive and its staged readings.

Staged readings hold at most one row per location and hour, so a window
partitioned by location is bounded by the number of hours in the archive's
time span, however many raw readings a busy location produces. Queries over
raw rows use aggregations only, which combine map-side before the shuffle, so
a location holding a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cumulus.functions import (
    clock_literal,
    hour_index,
    in_range,
    location_key,
    normalize_text,
    utc_day,
    whole_hours_between,
    whole_seconds_between,
)
from cumulus.plans import models
from cumulus.plans.warehouse import LOCATION_KEY_SQL, STAGED_ROWS_SQL, staged_archive
from cumulus.sources import inputs

VALID_TEMP = (-50.0, 60.0)
VALID_WIND = (0.0, 150.0)
# weather_main groups that count as rain.
RAINY_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm")
COMPASS_SECTORS = 16


def readings(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Staged readings: the given staged table, or the landing archive staged as one batch.

    Pass a stored staging table (for example the refresh job's) to run many
    reports from one staging pass instead of re-staging the archive each time.
    """
    return staged if staged is not None else staged_archive(spark, data_dir)


def valid_temp(col: str = "temp") -> Column:
    return in_range(F.col(col), *VALID_TEMP)


def _valid_temp_or_null() -> Column:
    return F.when(valid_temp(), F.col("temp"))


def daily_temperature_summary(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Daily min, max and mean of valid temperatures per location."""
    staged = readings(spark, data_dir, staged).where(valid_temp())
    return staged.groupBy("location_key", utc_day(F.col("observation_hour")).alias("day")).agg(
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.avg("temp").alias("avg_temp"),
        F.count(F.lit(1)).alias("readings"),
    )


def diurnal_temperature_profile(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Mean valid temperature per location by UTC hour of day."""
    staged = readings(spark, data_dir, staged).where(valid_temp())
    return staged.groupBy("location_key", F.hour("observation_hour").cast("int").alias("hour_of_day")).agg(
        F.avg("temp").alias("avg_temp"),
        F.count(F.lit(1)).alias("readings"),
    )


def rolling_24h_temperature(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Trailing 24-hour mean of valid temperatures at every observed hour of every location."""
    staged = readings(spark, data_dir, staged).where(F.col("observation_hour").isNotNull())
    staged = staged.withColumn("_h", hour_index(F.col("observation_hour")))
    window = Window.partitionBy("location_key").orderBy("_h").rangeBetween(-23, 0)
    valid = _valid_temp_or_null()
    return staged.select(
        "location_key",
        "observation_hour",
        F.avg(valid).over(window).alias("window_avg_temp"),
        F.count(valid).over(window).alias("window_readings"),
    )


def temperature_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0, staged: DataFrame | None = None) -> DataFrame:
    """Readings whose temperature lies more than ``threshold`` population deviations from their location's mean."""
    staged = readings(spark, data_dir, staged).where(valid_temp())
    by_location = Window.partitionBy("location_key")
    scored = staged.select(
        "location_key",
        "observation_hour",
        "temp",
        F.avg("temp").over(by_location).alias("_mean"),
        F.stddev_pop("temp").over(by_location).alias("_sd"),
    ).where(F.col("_sd") > 0)
    z = (F.col("temp") - F.col("_mean")) / F.col("_sd")
    return scored.select("location_key", "observation_hour", "temp", z.alias("z")).where(F.abs(F.col("z")) > threshold)


def hottest_locations_per_day(spark: SparkSession, data_dir: str, k: int = 3, staged: DataFrame | None = None) -> DataFrame:
    """The k locations with the highest valid temperature of each day.

    The ``rank <= k`` filter lets Spark keep only k rows per day on each side
    of the shuffle, so no day's full location list is gathered in one task.
    """
    staged = readings(spark, data_dir, staged).where(valid_temp())
    daily = staged.groupBy(utc_day(F.col("observation_hour")).alias("day"), "location_key").agg(
        F.max("temp").alias("max_temp")
    )
    window = Window.partitionBy("day").orderBy(F.col("max_temp").desc(), F.col("location_key").asc())
    ranked = daily.withColumn("rank", F.row_number().over(window))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "location_key", "max_temp")


def condition_frequency_per_day(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Readings per condition and day, with the share of that day's readings."""
    staged = readings(spark, data_dir, staged).where(F.col("observation_hour").isNotNull())
    counts = staged.groupBy(utc_day(F.col("observation_hour")).alias("day"), "condition_key").agg(
        F.count(F.lit(1)).alias("readings")
    )
    totals = counts.groupBy("day").agg(F.sum("readings").alias("_day_total"))
    return counts.join(totals, "day").select(
        "day", "condition_key", "readings", (F.col("readings") / F.col("_day_total")).alias("share")
    )


def wind_direction_summary(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Wind rose per location: readings and mean speed in each of 16 compass sectors."""
    staged = readings(spark, data_dir, staged).where(
        F.col("wind_deg").isNotNull() & in_range(F.col("wind_speed"), *VALID_WIND)
    )
    width = 360.0 / COMPASS_SECTORS
    sector = F.floor(F.pmod(F.col("wind_deg") + F.lit(width / 2), F.lit(360.0)) / F.lit(width)).cast("int")
    return staged.groupBy("location_key", sector.alias("sector")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("wind_speed").alias("avg_wind_speed"),
    )


def rain_spells(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Maximal runs of consecutive rainy hours per location (gaps and islands)."""
    staged = readings(spark, data_dir, staged).where(
        F.col("observation_hour").isNotNull() & F.col("weather_main").isin(*RAINY_CONDITIONS)
    )
    window = Window.partitionBy("location_key").orderBy("observation_hour")
    islands = staged.select(
        "location_key",
        "observation_hour",
        (hour_index(F.col("observation_hour")) - F.row_number().over(window)).alias("_island"),
    )
    return islands.groupBy("location_key", "_island").agg(
        F.min("observation_hour").alias("spell_start"),
        F.max("observation_hour").alias("spell_end"),
        F.count(F.lit(1)).alias("hours"),
    ).drop("_island")


def condition_changes_per_location(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Readings per location and how often the condition differs from the previous reading."""
    staged = readings(spark, data_dir, staged).where(F.col("observation_hour").isNotNull())
    window = Window.partitionBy("location_key").orderBy("observation_hour")
    changed = staged.select(
        "location_key",
        (F.lag("condition_key").over(window).isNotNull()
         & (F.lag("condition_key").over(window) != F.col("condition_key"))).alias("_changed"),
    )
    return changed.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("_changed").alias("changes"),
    )


CURRENT_COLUMNS = ("city_name", "country", "observation_hour", "entry_date", "temp", "weather_main", "weather_description")


def current_conditions(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """The latest staged reading of every location.

    An aggregate (``max_by``) rather than a window: it combines map-side, so
    a location with many readings is reduced before the shuffle.
    """
    staged = readings(spark, data_dir, staged).where(F.col("observation_hour").isNotNull())
    latest = staged.groupBy("location_key").agg(
        F.max_by(F.struct(*CURRENT_COLUMNS), F.col("observation_hour")).alias("_r")
    )
    return latest.select("location_key", *[F.col(f"_r.{c}").alias(c) for c in CURRENT_COLUMNS])


def location_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """When each location last reported and how many whole hours ago, against ``as_of``.

    ``as_of`` defaults to the latest entry date in the archive, computed as a
    scalar subquery.
    """
    raw = inputs.weather_raw(spark, data_dir)
    ref = raw.select(F.max("entry_date")).scalar() if as_of is None else clock_literal(as_of)
    staged = models.stage(raw).where(F.col("entry_date").isNotNull())
    latest = staged.groupBy("location_key").agg(
        F.max("entry_date").alias("last_entry_date"),
        F.count(F.lit(1)).alias("readings"),
    )
    return latest.select(
        "location_key", "last_entry_date", "readings",
        whole_hours_between(F.col("last_entry_date"), ref).alias("stale_hours"),
    )


def missing_hours_per_location(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Hours with no reading between each location's first and last reading."""
    staged = readings(spark, data_dir, staged).where(F.col("observation_hour").isNotNull())
    span = staged.groupBy("location_key").agg(
        F.min("observation_hour").alias("first_hour"),
        F.max("observation_hour").alias("last_hour"),
        F.count_distinct("observation_hour").alias("observed_hours"),
    )
    total = whole_hours_between(F.col("first_hour"), F.col("last_hour")) + 1
    return span.select("location_key", "first_hour", "last_hour", "observed_hours",
                       (total - F.col("observed_hours")).alias("missing_hours"))


def _raw_with_location_key(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.weather_raw(spark, data_dir)
    return raw.withColumn("location_key", location_key(F.col("latitude"), F.col("longitude"), F.col("city_name")))


def busiest_locations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k locations with the most raw rows, and their share of all rows.

    Counting combines map-side; the top k is taken per partition and merged,
    and the total is a scalar subquery rather than a join.
    """
    raw = _raw_with_location_key(spark, data_dir)
    total = inputs.weather_raw(spark, data_dir).select(F.count(F.lit(1))).scalar()
    counts = raw.groupBy("location_key").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("location_key").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("location_key").asc())))
    return ranked.select(F.col("rank").cast("int"), "location_key", "rows", (F.col("rows") / total).alias("share"))


def locations_reporting_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct reporting locations and raw rows per UTC day."""
    raw = _raw_with_location_key(spark, data_dir).where(F.col("entry_date").isNotNull())
    return raw.groupBy(utc_day(F.col("entry_date")).alias("day")).agg(
        F.count_distinct("location_key").alias("locations"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_distinct_locations_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct reporting locations per day, with exact row counts.

    At ``rsd=0.01`` the estimate's standard error is 1%, so it stays well
    within 5% of the exact count, using fixed memory per day.
    """
    raw = _raw_with_location_key(spark, data_dir).where(F.col("entry_date").isNotNull())
    return raw.groupBy(utc_day(F.col("entry_date")).alias("day")).agg(
        F.approx_count_distinct("location_key", rsd).cast("double").alias("distinct_locations"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_temperature_quantiles_per_country(spark: SparkSession, data_dir: str, accuracy: int = 10000, staged: DataFrame | None = None) -> DataFrame:
    """Approximate median and 90th percentile of valid staged temperatures per country.

    ``percentile_approx`` keeps a bounded sketch per group whose rank error is
    at most n / accuracy, and it returns values that occur in the data.
    """
    staged = readings(spark, data_dir, staged).where(F.col("country").isNotNull() & valid_temp())
    q = F.percentile_approx("temp", [0.5, 0.9], accuracy)
    return staged.groupBy("country").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "country", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def late_arrivals(spark: SparkSession, data_dir: str, threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per run: rows, rows fetched earlier than the run clock minus ``threshold``, and the largest lag."""
    raw = inputs.weather_raw(spark, data_dir).select("run_id", "entry_date")
    runs = inputs.runs(spark, data_dir).select("run_id", "run_ts")
    micros = int(threshold.total_seconds() * 1_000_000)
    cutoff = F.timestamp_add("MICROSECOND", F.lit(-micros), F.col("run_ts"))
    joined = raw.join(runs, "run_id", "left")
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("entry_date") < cutoff).alias("late_rows"),
        F.max(whole_seconds_between(F.col("entry_date"), F.col("run_ts"))).alias("max_lag_seconds"),
    )


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place-and-time combinations recorded more than once, and how many distinct rows they hold."""
    raw = inputs.weather_raw(spark, data_dir)
    keys = ["city_name", "latitude", "longitude", "entry_date"]
    whole = F.struct(*[F.col(c) for c in raw.columns])
    return raw.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(whole).alias("distinct_rows"),
    ).where(F.col("n") > 1)


def location_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates that carry several location keys because the name text differs."""
    raw = _raw_with_location_key(spark, data_dir).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return raw.groupBy("latitude", "longitude").agg(
        F.count_distinct("location_key").alias("keys"),
        F.array_sort(F.collect_set("city_name")).alias("names"),
    ).where(F.col("keys") > 1)


def condition_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions that differ only in case or spacing, splitting one condition into several keys."""
    raw = inputs.weather_raw(spark, data_dir).where(
        F.col("weather_main").isNotNull() & F.col("weather_description").isNotNull()
    )
    return raw.groupBy("weather_main", normalize_text(F.col("weather_description")).alias("normalized")).agg(
        F.count_distinct("weather_description").alias("variants"),
        F.count(F.lit(1)).alias("rows"),
    ).where(F.col("variants") > 1)


def duplicate_location_keys(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Location keys held by more than one dimension row, with their distinct countries."""
    dim = models.dim_location(readings(spark, data_dir, staged))
    return dim.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_set("country")).alias("countries"),
    ).where(F.col("n") > 1)


# Reference SQL (DuckDB dialect, input tables registered as views by name) stating
# what each query above returns; the test suite compares the Spark results with it.

_VALID = "temp is not null and temp between -50 and 60"
_RAW_KEY = LOCATION_KEY_SQL

DAILY_TEMPERATURE_SUMMARY_SQL = f"""
with staged as ({STAGED_ROWS_SQL})
select location_key, cast(observation_hour as date) as day,
    min(temp) as min_temp, max(temp) as max_temp, avg(temp) as avg_temp, count(*) as readings
from staged where {_VALID} group by all
"""

DIURNAL_TEMPERATURE_PROFILE_SQL = f"""
with staged as ({STAGED_ROWS_SQL})
select location_key, cast(hour(observation_hour) as integer) as hour_of_day,
    avg(temp) as avg_temp, count(*) as readings
from staged where {_VALID} group by all
"""

ROLLING_24H_TEMPERATURE_SQL = f"""
with staged as ({STAGED_ROWS_SQL})
select location_key, observation_hour,
    avg(case when {_VALID} then temp end) over w as window_avg_temp,
    count(case when {_VALID} then temp end) over w as window_readings
from staged where observation_hour is not null
window w as (partition by location_key order by observation_hour
             range between interval 23 hours preceding and current row)
"""

TEMPERATURE_ANOMALIES_SQL = f"""
with staged as ({STAGED_ROWS_SQL}),
v as (select * from staged where {_VALID}),
s as (select location_key, avg(temp) as m, stddev_pop(temp) as sd from v group by location_key)
select v.location_key, v.observation_hour, v.temp, (v.temp - s.m) / s.sd as z
from v join s using (location_key)
where s.sd > 0 and abs((v.temp - s.m) / s.sd) > 3
"""

HOTTEST_LOCATIONS_PER_DAY_SQL = f"""
with staged as ({STAGED_ROWS_SQL}),
d as (select cast(observation_hour as date) as day, location_key, max(temp) as max_temp
      from staged where {_VALID} group by all),
r as (select *, row_number() over (partition by day order by max_temp desc, location_key asc) as rank from d)
select day, cast(rank as integer) as rank, location_key, max_temp from r where rank <= 3
"""

CONDITION_FREQUENCY_PER_DAY_SQL = f"""
with staged as ({STAGED_ROWS_SQL}),
c as (select cast(observation_hour as date) as day, condition_key, count(*) as readings
      from staged where observation_hour is not null group by all)
select day, condition_key, readings, readings / sum(readings) over (partition by day) as share from c
"""

WIND_DIRECTION_SUMMARY_SQL = f"""
with staged as ({STAGED_ROWS_SQL})
select location_key,
    cast(floor((((wind_deg + 11.25) % 360 + 360) % 360) / 22.5) as integer) as sector,
    count(*) as readings, avg(wind_speed) as avg_wind_speed
from staged
where wind_deg is not null and wind_speed is not null and wind_speed between 0 and 150
group by all
"""

RAIN_SPELLS_SQL = f"""
with staged as ({STAGED_ROWS_SQL}),
r as (select location_key, observation_hour,
        cast(epoch(observation_hour) // 3600 as bigint)
        - row_number() over (partition by location_key order by observation_hour) as island
      from staged
      where observation_hour is not null and weather_main in ('Rain', 'Drizzle', 'Thunderstorm'))
select location_key, min(observation_hour) as spell_start, max(observation_hour) as spell_end,
    count(*) as hours
from r group by location_key, island
"""

CONDITION_CHANGES_PER_LOCATION_SQL = f"""
with staged as ({STAGED_ROWS_SQL}),
l as (select location_key, condition_key,
        lag(condition_key) over (partition by location_key order by observation_hour) as prev
      from staged where observation_hour is not null)
select location_key, count(*) as readings,
    count(*) filter (where prev is not null and prev <> condition_key) as changes
from l group by location_key
"""

CURRENT_CONDITIONS_SQL = f"""
with staged as ({STAGED_ROWS_SQL}),
r as (select *, row_number() over (partition by location_key order by observation_hour desc) as rn
      from staged where observation_hour is not null)
select location_key, city_name, country, observation_hour, entry_date, temp, weather_main, weather_description
from r where rn = 1
"""

LOCATION_FRESHNESS_SQL = f"""
with staged as ({STAGED_ROWS_SQL}),
a as (select location_key, max(entry_date) as last_entry_date, count(*) as readings
      from staged where entry_date is not null group by location_key)
select location_key, last_entry_date, readings,
    cast(floor(epoch_us((select max(entry_date) from weather_raw) - last_entry_date) / 3600000000) as bigint)
        as stale_hours
from a
"""

MISSING_HOURS_PER_LOCATION_SQL = f"""
with staged as ({STAGED_ROWS_SQL}),
a as (select location_key, min(observation_hour) as first_hour, max(observation_hour) as last_hour,
        count(distinct observation_hour) as observed_hours
      from staged where observation_hour is not null group by location_key)
select location_key, first_hour, last_hour, observed_hours,
    cast(epoch(last_hour - first_hour) // 3600 + 1 - observed_hours as bigint) as missing_hours
from a
"""

BUSIEST_LOCATIONS_SQL = f"""
with c as (select {_RAW_KEY} as location_key, count(*) as rows from weather_raw group by 1),
r as (select *, row_number() over (order by rows desc, location_key asc) as rank from c)
select cast(rank as integer) as rank, location_key, rows,
    rows / (select count(*) from weather_raw) as share
from r where rank <= 10
"""

LOCATIONS_REPORTING_PER_DAY_SQL = f"""
select cast(entry_date as date) as day, count(distinct {_RAW_KEY}) as locations, count(*) as rows
from weather_raw where entry_date is not null group by 1
"""

LATE_ARRIVALS_SQL = """
select w.run_id, count(*) as rows,
    count(*) filter (where w.entry_date < r.run_ts - interval 1 hour) as late_rows,
    max(cast(floor(epoch_us(r.run_ts - w.entry_date) / 1000000) as bigint)) as max_lag_seconds
from weather_raw w left join runs r using (run_id)
group by w.run_id
"""

DUPLICATE_READINGS_SQL = """
select city_name, latitude, longitude, entry_date, count(*) as n,
    count(distinct (country, city_name, latitude, longitude, weather_main, weather_description, temp,
        feels_like, temp_min, temp_max, pressure, humidity, wind_speed, wind_deg, wind_gust,
        cloudiness, visibility, sunrise, sunset, entry_date, run_id)) as distinct_rows
from weather_raw group by city_name, latitude, longitude, entry_date having count(*) > 1
"""

LOCATION_KEY_VARIANTS_SQL = f"""
select latitude, longitude, count(distinct {_RAW_KEY}) as keys,
    list_sort(list(distinct city_name) filter (where city_name is not null)) as names
from weather_raw where latitude is not null and longitude is not null
group by latitude, longitude having count(distinct {_RAW_KEY}) > 1
"""

CONDITION_TEXT_VARIANTS_SQL = """
select weather_main, trim(regexp_replace(lower(weather_description), '\\s+', ' ', 'g')) as normalized,
    count(distinct weather_description) as variants, count(*) as rows
from weather_raw where weather_main is not null and weather_description is not null
group by 1, 2 having count(distinct weather_description) > 1
"""

DUPLICATE_LOCATION_KEYS_SQL = f"""
with staged as ({STAGED_ROWS_SQL}),
d as (select distinct location_key, country, city_name, latitude, longitude from staged)
select location_key, count(*) as n,
    list_sort(list(distinct country) filter (where country is not null)) as countries
from d group by location_key having count(*) > 1
"""
