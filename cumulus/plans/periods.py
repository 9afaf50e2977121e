"""Answers for any period of days from small stored summaries instead of the readings.

Each batch of rows adds one summary for every day it touches: a sketch that
counts distinct places, the number of valid temperatures, and 200 of these at
even ranks. Summaries of a day, and of days, are merged when a period is asked
for, so late rows cost a summary of their own and no second look at earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cumulus.functions import in_range, location_key, utc_day
from cumulus.plans.reports import VALID_TEMP
from cumulus.session import new_folder
from cumulus.sources import inputs
from cumulus.sources.tables import read_table

# Each stored temperature stands for a 200th of its day's, which is off by half a step at most.
RANKS = 200
# 2**14 registers count places to within about 1%.
SKETCH_SIZE = 14
ACCURACY = 10_000

DAY_SUMMARY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("places", T.BinaryType()),
    T.StructField("readings", T.LongType()),
    T.StructField("temps", T.ArrayType(T.DoubleType())),
])


def summarise_days(landing: DataFrame) -> DataFrame:
    """One small summary for each day of a set of landing rows. Undated rows are left out."""
    valid = F.when(in_range(F.col("temp"), *VALID_TEMP), F.col("temp").cast("double"))
    ranks = F.array(*[F.lit((i + 0.5) / RANKS) for i in range(RANKS)])
    return (
        landing.where("entry_date is not null")
        .select(utc_day(F.col("entry_date")).alias("day"), valid.alias("temp"),
                location_key(F.col("latitude"), F.col("longitude"), F.col("city_name")).alias("place"))
        .groupBy("day").agg(
            F.hll_sketch_agg("place", SKETCH_SIZE).alias("places"), F.count("temp").alias("readings"),
            F.percentile_approx("temp", ranks, ACCURACY).alias("temps")))


def add_batch(landing: DataFrame, folder: str, batch_id: str) -> None:
    """Store the summaries of a batch; storing the same batch again replaces them."""
    summarise_days(landing).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DAY_SUMMARY, {"batch": T.StringType()})


def trailing_periods(summaries: DataFrame, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """For every day from the first to the last one, the periods of some lengths that end on it."""
    span = summaries.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low is not null")
    days = span.select(F.explode(F.sequence("low", "high")).alias("last_day"))
    length = F.explode(F.array(*[F.lit(n) for n in lengths]))
    return days.select("last_day", length.alias("n")).select(F.date_sub("last_day", F.col("n") - 1).alias("first_day"), "last_day")


def answer_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Places, readings, median and 90th percentile of each period (first_day, last_day), both days included.

    The number of places is an estimate. The quantiles are temperatures that
    were measured, at most a hundredth of all readings away from the exact rank.
    """
    periods = periods.select("first_day", "last_day").distinct()
    key = ["first_day", "last_day"]
    days = periods.where("first_day <= last_day").select(*key, F.explode(F.sequence("first_day", "last_day")).alias("day"))
    parts = days.join(summaries, "day")
    totals = parts.groupBy(*key).agg(
        F.hll_sketch_estimate(F.hll_union_agg("places")).cast("double").alias("distinct_locations"), F.sum("readings").alias("readings"))

    weighed = (
        parts.where("readings > 0").select(*key, F.explode("temps").alias("temp"), (F.col("readings") / RANKS).alias("weight"))
        .groupBy(*key, "temp").agg(F.sum("weight").alias("weight")))
    period = Window.partitionBy(*key)
    ranked = weighed.select(
        *key, "temp", (F.sum("weight").over(period.orderBy("temp")) / F.sum("weight").over(period)).alias("share"))
    # Rounding must not push a value that reaches its rank exactly below it.
    quantiles = ranked.groupBy(*key).agg(*[
        F.min(F.when(F.col("share") >= q - 1e-9, F.col("temp"))).alias(name) for q, name in ((0.5, "p50"), (0.9, "p90"))])
    return periods.join(totals, key, "left").join(quantiles, key, "left").select(
        *key, F.coalesce("distinct_locations", F.lit(0.0)).alias("distinct_locations"),
        F.coalesce("readings", F.lit(0)).alias("readings"), "p50", "p90")


def period_summaries(spark: SparkSession, data_dir: str, periods: DataFrame | None = None) -> DataFrame:
    """Places, readings and typical temperatures of each period, by default the 7 and 30 days up to every day."""
    folder = new_folder(spark, "day-summaries")
    add_batch(inputs.weather_raw(spark, data_dir), folder, "archive")
    summaries = read_summaries(spark, folder)
    return answer_periods(summaries, trailing_periods(summaries) if periods is None else periods)
