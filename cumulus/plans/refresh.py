"""One warehouse refresh: a batch taken through landing, staging, dimensions and facts.

Writes happen in dependency order, each table is read back before the next
step uses it (so no step recomputes an earlier one), and every append is
idempotent. Replaying a batch after a stop therefore leaves the appended
tables unchanged and rewrites the replaced ones with the same content.

Storage layout under the warehouse root, one folder per table:

- ``weather_raw``: the current batch's landing rows (replaced), unless the
  batch is already a stored table and is staged in place.
- ``payload_rejects``: set-aside lookups, partitioned by fetch day and
  ``batch_id``; a batch's partitions are replaced, so a replay does not
  duplicate them.
- ``stg_weather_raw``, ``fact_weather``: the current batch (replaced).
- ``dim_location``, ``dim_condition``, ``dim_time``: insert-only.
- ``fact_weather_history``: insert-only, partitioned by entry day. A batch
  compares itself only with the days it touches (and the NULL-day partition),
  so a daily run does not read all of history.
- ``pending_history``: the readings that history is taking in, so that an
  append that stops halfway is completed by the next one.
- ``landing_checks``: the quality gate's last report (replaced).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus import schemas
from cumulus.operators import counted
from cumulus.operators.quality import Rule, run_checks
from cumulus.plans import models
from cumulus.sources.tables import (
    append_batch,
    clustered,
    exists,
    list_children,
    partition_folder,
    read_table,
    replace_table,
    reset_table,
    table_path,
)

PUBLISH_ORDER = (
    "weather_raw",
    "payload_rejects",
    "stg_weather_raw",
    "dim_location",
    "dim_condition",
    "dim_time",
    "fact_weather",
    "fact_weather_history",
)
HISTORY_PARTITION = "entry_day"
# The rows that an append is adding to history, kept until all of them are stored.
PENDING_HISTORY = "pending_history"
REJECTS_PARTITION = "batch_id"
FETCH_DAY = "fetch_day"
# Storage partitions of the rejects table: the fetch day, then the batch.
REJECTS_PARTITIONS = {FETCH_DAY: T.DateType(), REJECTS_PARTITION: T.StringType()}

HISTORY_STORED = T.StructType(
    schemas.FACT_HISTORY.fields + [T.StructField(HISTORY_PARTITION, T.DateType(), True)]
)


def read_warehouse_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    path = table_path(warehouse, name)
    if name == "fact_weather_history":
        return read_table(spark, path, schemas.FACT_HISTORY, {HISTORY_PARTITION: T.DateType()})
    if name == "payload_rejects":
        return read_table(spark, path, schemas.REJECTS, REJECTS_PARTITIONS)
    if name == "weather_raw":
        return read_table(spark, path, schemas.WEATHER_RAW)
    return read_table(spark, path, schemas.WAREHOUSE_TABLES[name])


def register_views(spark: SparkSession, warehouse: str, prefix: str = "") -> list[str]:
    """Expose every stored warehouse table as a temporary view for ``spark.sql``."""
    names = []
    for name in PUBLISH_ORDER:
        if exists(spark, table_path(warehouse, name)):
            read_warehouse_table(spark, warehouse, name).createOrReplaceTempView(f"{prefix}{name}")
            names.append(f"{prefix}{name}")
    return names


def write_rejects(rejects: DataFrame, warehouse: str, batch_id: str) -> int:
    """Replace this batch's partitions of the rejects table (one per fetch day)."""
    out = rejects.select(*schemas.names(schemas.REJECTS)).withColumns({
        FETCH_DAY: F.col("fetched_at").cast("date"),
        REJECTS_PARTITION: F.lit(batch_id),
    })
    out, obs = counted(clustered(out, [FETCH_DAY]))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(FETCH_DAY, REJECTS_PARTITION)
        .parquet(table_path(warehouse, "payload_rejects"))
    )
    return int(obs.get.get("rows", 0))


def clear_rejects(spark: SparkSession, warehouse: str, batch_id: str) -> None:
    """Empty a batch's partitions of the rejects table before the batch runs again.

    A day on which nothing is rejected any more would otherwise keep its old rejects.
    """
    path = table_path(warehouse, "payload_rejects")
    for day in list_children(spark, path):
        old = f"{path}/{day}/{partition_folder(REJECTS_PARTITION, batch_id)}"
        if day.startswith(f"{FETCH_DAY}=") and exists(spark, old):
            reset_table(spark, old, schemas.REJECTS)


def history_candidates(spark: SparkSession, path: str, dated: DataFrame) -> DataFrame:
    """The part of stored history that rows with an entry date can collide with.

    Rows of the batch's entry days plus the NULL-day partition; a semi join on
    the day lets Spark prune history partitions at run time.
    """
    stored = read_table(spark, path, schemas.FACT_HISTORY, {HISTORY_PARTITION: T.DateType()}, keep_partition_columns=True)
    days = dated.select(F.col("entry_date").cast("date").alias(HISTORY_PARTITION)).distinct()
    touched = stored.join(days, on=HISTORY_PARTITION, how="left_semi")
    return touched.unionByName(stored.where(F.col(HISTORY_PARTITION).isNull()))


def _store_pending(spark: SparkSession, warehouse: str, resumed: bool) -> None:
    """Move the pending readings into history; a resumed move leaves out those that are there already.

    A batch has one reading for each place and entry date, and none that
    history held before, so a reading found there came from the same append.
    """
    path, pending_path = table_path(warehouse, "fact_weather_history"), table_path(warehouse, PENDING_HISTORY)
    pending = read_table(spark, pending_path, HISTORY_STORED)
    if resumed and exists(spark, path):
        dated = pending.where(F.col("entry_date").isNotNull())
        held = history_candidates(spark, path, dated).select(
            F.col("location_key").alias("held_key"), F.col("entry_date").alias("held_date"))
        pending = pending.join(
            held, (F.col("location_key") == F.col("held_key")) & F.col("entry_date").eqNullSafe(F.col("held_date")), "left_anti")
    append_batch(pending, path, HISTORY_STORED, partition_by=[HISTORY_PARTITION])
    reset_table(spark, pending_path, HISTORY_STORED)


def finish_append(spark: SparkSession, warehouse: str) -> None:
    """Complete a history append that stopped while its readings were being stored, if there is one."""
    path = table_path(warehouse, PENDING_HISTORY)
    if exists(spark, f"{path}/_SUCCESS") and not read_table(spark, path, HISTORY_STORED).isEmpty():
        _store_pending(spark, warehouse, resumed=True)


def append_history(
    spark: SparkSession,
    warehouse: str,
    staged: DataFrame,
    has_null_dates: bool | None = None,
    history_has_null_dates: bool | None = None,
) -> int:
    """Append a staged batch's unseen readings to history; returns rows appended.

    Rows with an entry date are compared only with the history days they
    touch. A row without one collides with any reading of its location, so
    it is compared with the distinct locations of history, which combine
    map-side; no step shuffles the whole of history. ``has_null_dates``
    (whether the batch holds a NULL entry_date) may be passed when already
    known, saving one job; with ``history_has_null_dates`` known too, the
    join for stored NULL-dated rows is left out when there are none.

    A reading without an entry date keeps out all later ones of its place, so
    half an append must never be taken for history. The unseen readings are
    therefore written aside first; if storing them stops halfway, the next
    append completes it before it looks for unseen readings of its own.
    """
    finish_append(spark, warehouse)
    path = table_path(warehouse, "fact_weather_history")
    if not exists(spark, path):
        fresh = models.fact_history(staged)
    else:
        if has_null_dates is None:
            has_null_dates = not staged.where(F.col("entry_date").isNull()).isEmpty()
        dated = staged.where(F.col("entry_date").isNotNull()) if has_null_dates else staged
        existing = history_candidates(spark, path, dated)
        fresh = models.fact_history(dated, existing, False, history_has_null_dates)
        if has_null_dates:
            locations = read_table(spark, path, schemas.FACT_HISTORY).select("location_key").distinct()
            undated = models.fact_history(staged.where(F.col("entry_date").isNull()))
            fresh = fresh.unionByName(undated.join(locations, on="location_key", how="left_anti"))
    fresh = fresh.withColumn(HISTORY_PARTITION, F.col("entry_date").cast("date"))
    count = replace_table(fresh, table_path(warehouse, PENDING_HISTORY), HISTORY_STORED)
    if count or not exists(spark, path):
        _store_pending(spark, warehouse, resumed=False)
    return count


def refresh_batch(
    spark: SparkSession,
    warehouse: str,
    landed: DataFrame,
    rejects: DataFrame | None = None,
    batch_id: str = "batch",
    run_ts: dt.datetime | str | Column | None = None,
    time_key_mode: str = "observation",
    gate_rules: Sequence[Rule] | None = None,
    store_landing: bool = True,
) -> dict[str, int]:
    """Take one batch of landing rows through the warehouse; returns rows written per table.

    ``landed`` holds landing rows (with ``run_id``). With ``gate_rules``, the
    landing rules are checked after staging and, if any fails, the
    dimensions and facts are left as they were. ``store_landing=False`` uses
    ``landed`` in place, for a batch that is already a stored table (such as
    an archive), instead of copying it into the warehouse's landing table.
    """
    written = dict.fromkeys(PUBLISH_ORDER, 0)

    if store_landing:
        landing_path = table_path(warehouse, "weather_raw")
        written["weather_raw"] = replace_table(landed, landing_path, schemas.WEATHER_RAW)
        landing = read_table(spark, landing_path, schemas.WEATHER_RAW)
    else:
        landing = landed

    if rejects is not None:
        written["payload_rejects"] = write_rejects(rejects, warehouse, batch_id)

    stg_path = table_path(warehouse, "stg_weather_raw")
    written["stg_weather_raw"] = replace_table(models.stage(landing, time_key_mode, run_ts), stg_path, schemas.STAGING)
    staged = read_table(spark, stg_path, schemas.STAGING)

    if gate_rules is not None:
        report_path = table_path(warehouse, "landing_checks")
        landing_rules = [r for r in gate_rules if r.table_name == "weather_raw"]
        replace_table(run_checks(spark, {"weather_raw": landing}, landing_rules), report_path, schemas.QUALITY_REPORT)
        report = read_table(spark, report_path, schemas.QUALITY_REPORT)
        if not report.where(~F.col("passed")).isEmpty():
            return written

    dims = {}
    for name, model in (
        ("dim_location", models.dim_location),
        ("dim_condition", models.dim_condition),
        ("dim_time", models.dim_time),
    ):
        path = table_path(warehouse, name)
        schema = schemas.WAREHOUSE_TABLES[name]
        existing = read_table(spark, path, schema) if exists(spark, path) else None
        # A key's rows share one file, so a commit that is cut short stores all of them or none.
        members = model(staged, existing).repartition(schema.fieldNames()[0])
        written[name] = append_batch(members, path, schema)
        dims[name] = read_table(spark, path, schema)

    fact_path = table_path(warehouse, "fact_weather")
    snapshot = models.fact_snapshot(staged, dims["dim_location"], dims["dim_condition"], dims["dim_time"])
    written["fact_weather"] = replace_table(snapshot, fact_path, schemas.FACT_WEATHER)

    written["fact_weather_history"] = append_history(spark, warehouse, staged)
    return written


def rows_written_frame(spark: SparkSession, written: dict[str, int]) -> DataFrame:
    """The per-table write counts of a refresh as a small DataFrame."""
    return spark.createDataFrame([(t, int(written[t])) for t in PUBLISH_ORDER], schemas.ROWS_WRITTEN)
