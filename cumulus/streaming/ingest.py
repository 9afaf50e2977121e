"""Continuous ingestion of weather lookups into the warehouse.

New payload files are read as a stream with a declared schema; each
micro-batch is one warehouse refresh: lookups are classified, rejects are
quarantined, landing rows are archived, and staging, dimensions, the
snapshot and history are refreshed from that batch.

Every write of a micro-batch is idempotent, so a batch that runs again after
a stop (same batch id, same input) leaves the same tables:

- archived landing rows and rejects are stored by fetch day and batch id,
  and a rerun overwrites its own partitions;
- a request delivered again in a later batch is dropped because an earlier
  batch already archived or rejected it;
- dimensions and history are appended only with keys they do not hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus import schemas
from cumulus.plans.refresh import FETCH_DAY, REJECTS_PARTITION, REJECTS_PARTITIONS, read_warehouse_table, refresh_batch
from cumulus.session import stored
from cumulus.sources.payloads import classify_payloads, split_payloads
from cumulus.sources.tables import clustered, partition_folder, read_folders, table_path

ARCHIVE = "landing_archive"


def batch_name(batch_id: int) -> str:
    return f"stream-{batch_id:012d}"


def _seen_requests(spark: SparkSession, warehouse: str, batch: str, days: list[dt.date]) -> DataFrame:
    """Request ids archived or rejected by other micro-batches on the given fetch days.

    A repeated delivery is an identical row, so it has the same fetch day, and
    only those days' folders are listed and read.
    """
    folders = [partition_folder(FETCH_DAY, day) for day in days]
    archived, rejected = (
        read_folders(spark, table_path(warehouse, name), schema, REJECTS_PARTITIONS, folders)
        .where(F.col(REJECTS_PARTITION) != F.lit(batch)).select("request_id", FETCH_DAY)
        for name, schema in ((ARCHIVE, schemas.LANDED_PAYLOADS), ("payload_rejects", schemas.REJECTS)))
    return archived.union(rejected)


def _process(spark: SparkSession, warehouse: str):
    def process(batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_name(batch_id)
        day = F.col("fetched_at").cast("date")
        days = [row[0] for row in batch_df.select(day).distinct().collect()]
        seen = _seen_requests(spark, warehouse, batch, days)
        fresh = classify_payloads(batch_df).withColumn(FETCH_DAY, day).join(seen, ["request_id", FETCH_DAY], "left_anti")
        landed, rejects = split_payloads(stored(spark, fresh.drop(FETCH_DAY), "classified-lookups"))
        dated = landed.withColumns({FETCH_DAY: F.col("entry_date").cast("date"), REJECTS_PARTITION: F.lit(batch)})
        (
            clustered(dated, [FETCH_DAY])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(FETCH_DAY, REJECTS_PARTITION)
            .parquet(table_path(warehouse, ARCHIVE))
        )
        own = [f"{partition_folder(FETCH_DAY, d)}/{partition_folder(REJECTS_PARTITION, batch)}" for d in days]
        archived = read_folders(spark, table_path(warehouse, ARCHIVE), schemas.LANDED_PAYLOADS, REJECTS_PARTITIONS, own)
        landing = archived.drop("request_id", REJECTS_PARTITION, FETCH_DAY)
        refresh_batch(spark, warehouse, landing, rejects, batch_id=batch, store_landing=False)

    return process


def run_ingest(
    spark: SparkSession,
    source: str,
    warehouse: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Ingest every payload file that has arrived since the last run, then stop.

    ``source`` is a folder; ``file_glob`` optionally restricts which file
    names in it belong to the stream.
    """
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(_process(spark, warehouse))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_history(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_warehouse_table(spark, warehouse, "fact_weather_history")
