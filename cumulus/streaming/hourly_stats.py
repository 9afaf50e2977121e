"""Hourly statistics per location, maintained continuously over landing rows.

No reading is ever too late to count, so a watermark cannot bound the state
of a streaming aggregation. Instead each micro-batch is reduced to partial
aggregates per (location, hour) that are written under the micro-batch's id,
and the statistics are the merge of all partials. The state is the partials
table itself, in the shared warehouse folder:

- a restart resumes from the checkpoint and reads only new files;
- a micro-batch that is run again after a failure overwrites its own
  partition, so nothing is counted twice;
- each micro-batch also writes the merged totals of the keys it touched to
  ``hourly_updates`` (its emitted updates), reading only the days it touched;
- every so many micro-batches, the partials written so far are folded into one
  base, so neither readers nor later micro-batches open the folded ones again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus import schemas
from cumulus.functions import in_range, location_key, truncate_hour
from cumulus.sources.tables import (
    clustered,
    exists,
    list_children,
    partition_folder,
    read_folders,
    read_table,
    replace_table,
    table_path,
)

KEYS = ["location_key", "observation_hour"]
# Micro-batches after which their partials are folded into the base.
COMPACT_EVERY = 50
PARTIALS = T.StructType([
    T.StructField("location_key", T.StringType(), True),
    T.StructField("observation_hour", T.TimestampNTZType(), True),
    T.StructField("rows", T.LongType(), True),
    T.StructField("temp_sum", T.DecimalType(38, 6), True),
    T.StructField("temp_n", T.LongType(), True),
    T.StructField("max_wind_speed", T.DoubleType(), True),
])
PARTITIONS = {"batch_id": T.LongType(), "obs_day": T.DateType()}


def readings(landing: DataFrame) -> DataFrame:
    """Keyed readings: rows without an entry date are ignored."""
    return landing.where(F.col("entry_date").isNotNull()).select(
        location_key(F.col("latitude"), F.col("longitude"), F.col("city_name")).alias("location_key"),
        truncate_hour(F.col("entry_date")).alias("observation_hour"),
        "temp",
        "wind_speed",
    )


def partial_stats(rows: DataFrame) -> DataFrame:
    """Mergeable partial aggregates of a set of readings per (location, hour)."""
    valid = F.when(in_range(F.col("temp"), -50.0, 60.0), F.col("temp"))
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(valid).cast("decimal(38,6)").alias("temp_sum"),
        F.count(valid).alias("temp_n"),
        F.max(F.col("wind_speed").cast("double")).alias("max_wind_speed"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Final statistics from any set of partials of the same keys."""
    merged = partials.groupBy(*KEYS).agg(
        F.sum("rows").alias("rows"),
        F.sum("temp_sum").alias("_temp_sum"),
        F.sum("temp_n").alias("_temp_n"),
        F.max("max_wind_speed").alias("max_wind_speed"),
    )
    avg = F.when(F.col("_temp_n") > 0, F.col("_temp_sum").cast("double") / F.col("_temp_n"))
    return merged.select(*KEYS, F.col("rows").cast("long"), avg.alias("avg_temp"), "max_wind_speed")


def _process(spark: SparkSession, warehouse: str, compact_every: int = COMPACT_EVERY):
    partials_path = table_path(warehouse, "hourly_partials")
    updates_path = table_path(warehouse, "hourly_updates")

    def process(batch: DataFrame, batch_id: int) -> None:
        partial = partial_stats(readings(batch)).withColumns({
            "batch_id": F.lit(batch_id).cast("long"),
            "obs_day": F.col("observation_hour").cast("date"),
        })
        (
            clustered(partial, ["obs_day"]).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "obs_day")
            .parquet(partials_path)
        )
        own = [partition_folder("batch_id", batch_id)]
        mine = read_folders(spark, partials_path, PARTIALS, PARTITIONS, own)
        days = [row[0] for row in mine.select("obs_day").distinct().collect()]
        touched = current_partials(spark, warehouse, days).join(mine.select(*KEYS), KEYS, "left_semi")
        (
            merge_partials(touched).withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(updates_path)
        )
        if (batch_id + 1) % compact_every == 0:
            compact_hourly_stats(spark, warehouse)

    return process


def run_hourly_stats(
    spark: SparkSession,
    source: str,
    warehouse: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Process every landing file that has arrived since the last run, then stop.

    ``source`` is a folder; ``file_glob`` optionally restricts which file
    names in it belong to the stream. ``compact_every`` micro-batches share a base.
    """
    reader = spark.readStream.schema(schemas.WEATHER_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(_process(spark, warehouse, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


BASE = "hourly_base"
BASE_PARTITIONS = {"obs_day": T.DateType()}


def _latest_base(spark: SparkSession, warehouse: str) -> int | None:
    """The highest batch id folded into a completely written base, if any."""
    root = table_path(warehouse, BASE)
    done = [
        int(n.split("=", 1)[1])
        for n in list_children(spark, root)
        if n.startswith("upto=") and exists(spark, f"{root}/{n}/_SUCCESS")
    ]
    return max(done, default=None)


def _batches(spark: SparkSession, warehouse: str, after: int | None) -> list[int]:
    """Ids of the micro-batches with partials that no base up to ``after`` holds."""
    folders = [n for n in list_children(spark, table_path(warehouse, "hourly_partials")) if n.startswith("batch_id=")]
    return sorted(i for i in (int(n.split("=", 1)[1]) for n in folders) if after is None or i > after)


def current_partials(
    spark: SparkSession, warehouse: str, days: list[dt.date] | None = None, last: int | None = None
) -> DataFrame:
    """Partials still needed: the latest compacted base plus every later micro-batch, up to ``last``.

    ``days`` limits both to some observation days.
    """
    upto = _latest_base(spark, warehouse)
    batches = [partition_folder("batch_id", i) for i in _batches(spark, warehouse, upto) if last is None or i <= last]
    partials = read_folders(
        spark, table_path(warehouse, "hourly_partials"), PARTIALS, PARTITIONS, batches).drop("batch_id")
    if days is not None:
        partials = partials.where(F.col("obs_day").isin(days))
    if upto is not None:
        path = f"{table_path(warehouse, BASE)}/upto={upto}"
        partials = partials.unionByName(
            read_table(spark, path, PARTIALS, BASE_PARTITIONS, keep_partition_columns=True) if days is None
            else read_folders(spark, path, PARTIALS, BASE_PARTITIONS, [partition_folder("obs_day", d) for d in days]))
    return partials.drop("obs_day")


def compact_hourly_stats(spark: SparkSession, warehouse: str) -> int | None:
    """Fold every micro-batch written so far into one base snapshot; returns its last batch id.

    Reads then touch the base and only the micro-batches after it. Nothing is
    deleted: a new base is written under its own folder, so a reader or a
    rerun never sees a half-written state.
    """
    before = _latest_base(spark, warehouse)
    upto = max(_batches(spark, warehouse, before), default=before)
    if upto == before:
        return before
    merged = current_partials(spark, warehouse, last=upto).groupBy(*KEYS).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("temp_sum").cast("decimal(38,6)").alias("temp_sum"),
        F.sum("temp_n").cast("long").alias("temp_n"),
        F.max("max_wind_speed").alias("max_wind_speed"),
    ).withColumn("obs_day", F.col("observation_hour").cast("date"))
    replace_table(merged, f"{table_path(warehouse, BASE)}/upto={upto}", partition_by=["obs_day"])
    return upto


def hourly_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """The current statistics: the compacted base and all later partials, merged."""
    path = table_path(warehouse, "hourly_partials")
    if not exists(spark, path):
        return spark.createDataFrame([], merge_partials(spark.createDataFrame([], PARTIALS)).schema)
    return merge_partials(current_partials(spark, warehouse))
