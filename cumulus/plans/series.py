"""Even hourly temperature series, for charts and models that need equal steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cumulus.functions import whole_hours_between
from cumulus.plans.reports import readings, valid_temp
from cumulus.plans.warehouse import STAGED_ROWS_SQL


def fill_hourly_series(spark: SparkSession, data_dir: str, most_hours: int = 36, staged: DataFrame | None = None) -> DataFrame:
    """Each place's valid temperatures, and estimates for the hours between two readings.

    An estimate lies on the straight line between them. Gaps longer than
    ``most_hours`` stay open, since nobody knows what happened in a missed run.
    A place has at most one reading an hour, so its series fits in one task.
    """
    rows = readings(spark, data_dir, staged).where(valid_temp() & F.col("observation_hour").isNotNull())
    series = Window.partitionBy("location_key").orderBy("observation_hour")
    following = rows.select(
        "location_key", "observation_hour", "temp", F.lead("temp").over(series).alias("next_temp"),
        whole_hours_between(F.col("observation_hour"), F.lead("observation_hour").over(series)).alias("gap"))
    steps = F.when(F.col("gap") <= most_hours, F.col("gap").cast("int")).otherwise(F.lit(1))
    hours = following.withColumn("step", F.explode(F.sequence(F.lit(0), steps - 1)))
    between = F.col("temp") + (F.col("next_temp") - F.col("temp")) * F.col("step") / F.col("gap")
    return hours.select(
        "location_key", (F.col("observation_hour") + F.make_dt_interval(hours=F.col("step"))).alias("observation_hour"),
        F.when(F.col("step") == 0, F.col("temp")).otherwise(between).alias("temp"), (F.col("step") > 0).alias("estimated"))


# Reference SQL (DuckDB dialect).
FILLED_SERIES_SQL = f"""
with r as (
    select location_key, observation_hour as h, temp, lead(observation_hour) over w as next_h, lead(temp) over w as next_temp
    from ({STAGED_ROWS_SQL}) where observation_hour is not null and temp between -50 and 60
    window w as (partition by location_key order by observation_hour))
select location_key, h, temp, false as estimated from r
union all
select location_key, hour, temp + (next_temp - temp) * date_diff('hour', h, hour) / date_diff('hour', h, next_h), true
from (select *, unnest(generate_series(h + interval 1 hour, next_h - interval 1 hour, interval 1 hour)) as hour
      from r where next_h - h <= interval 36 hours)
"""
