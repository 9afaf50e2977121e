"""Intake of weather lookups: landing, rejects, per-run refreshes and intake reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cumulus import schemas
from cumulus.functions import is_json_null, json_field, parse_document, utc_day
from cumulus.operators.quality import load_rules
from cumulus.plans.refresh import (
    clear_rejects,
    read_warehouse_table,
    refresh_batch,
    rows_written_frame,
    write_rejects,
)
from cumulus.session import new_folder, stored
from cumulus.sources import inputs
from cumulus.sources.locations import split_locations
from cumulus.sources.payloads import classify_payloads, mask_secrets, split_payloads
from cumulus.sources.tables import exists, read_table, replace_table, table_path


def land_lookups(spark: SparkSession, payloads: DataFrame, warehouse: str, batch_id: str) -> dict[str, int]:
    """Write the landing rows (with request ids) and the rejects of a set of lookups."""
    landed, rejects = split_payloads(stored(spark, classify_payloads(payloads), "classified-lookups"))
    landed_rows = replace_table(landed, table_path(warehouse, "landed_payloads"), schemas.LANDED_PAYLOADS)
    rejected_rows = write_rejects(rejects, warehouse, batch_id)
    return {"landed_payloads": landed_rows, "payload_rejects": rejected_rows}


def land_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landing rows of every lookup that lands, one per request."""
    warehouse = new_folder(spark, "land-payloads")
    land_lookups(spark, inputs.payloads(spark, data_dir), warehouse, "archive")
    return read_table(spark, table_path(warehouse, "landed_payloads"), schemas.LANDED_PAYLOADS)


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups that cannot land, with the first failing reason and a masked error."""
    warehouse = new_folder(spark, "payload-rejects")
    _landed, rejects = split_payloads(classify_payloads(inputs.payloads(spark, data_dir)))
    write_rejects(rejects, warehouse, "archive")
    return read_warehouse_table(spark, warehouse, "payload_rejects")


def select_run(spark: SparkSession, data_dir: str, run_id: int | None = None):
    """(run_id, run_ts) of the given run, by default the one with the latest clock."""
    runs = inputs.runs(spark, data_dir)
    if run_id is not None:
        runs = runs.where(F.col("run_id") == F.lit(run_id))
    row = runs.orderBy(F.col("run_ts").desc(), F.col("run_id").desc()).select("run_id", "run_ts").first()
    if row is None:
        raise ValueError(f"no run {run_id}")
    return int(row["run_id"]), row["run_ts"]


def refresh_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    run_id: int,
    run_ts,
    gate: bool = False,
) -> dict[str, int]:
    """Land one run's lookups and refresh the warehouse with them."""
    lookups = inputs.payloads(spark, data_dir).where(F.col("run_id") == F.lit(run_id))
    rules = load_rules(inputs.check_rules(spark, data_dir)) if gate else None
    return refresh_from_lookups(spark, lookups, warehouse, run_id, run_ts, rules)


def refresh_from_lookups(spark: SparkSession, lookups: DataFrame, warehouse: str, run_id: int, run_ts, rules=None):
    """Classify lookups, store the outcome once and refresh the warehouse with it."""
    landed, rejects = split_payloads(stored(spark, classify_payloads(lookups), "classified-lookups"))
    batch = f"run-{run_id}"
    clear_rejects(spark, warehouse, batch)
    return refresh_batch(
        spark, warehouse, landed.drop("request_id"), rejects, batch_id=batch, run_ts=run_ts, gate_rules=rules)


def live_refresh(
    spark: SparkSession, places: DataFrame, warehouse: str, run_id: int, run_ts,
    look_up: Callable[[DataFrame], DataFrame],
) -> dict[str, int]:
    """Look up every place once, store the responses and bring them into the warehouse.

    ``look_up`` turns places (lat, lon, city_name) into responses, as
    ``fetch_payloads`` does. A run whose responses are already stored is
    replayed from them without a request, and then appends nothing. Request
    ids are hashes of the run and the place. Failed lookups go to the rejects table.
    """
    path = table_path(warehouse, f"responses/run-{run_id}")
    if not exists(spark, table_path(path, "_SUCCESS")):
        run = F.lit(run_id).cast("long")
        responses = look_up(places).withColumns({
            "request_id": F.xxhash64(run, "lat", "lon", "city_name"), "run_id": run, "error": mask_secrets(F.col("error"))})
        replace_table(responses, path, schemas.PAYLOADS)
    return refresh_from_lookups(spark, read_table(spark, path, schemas.PAYLOADS), warehouse, run_id, run_ts)


def daily_refresh(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """The scheduled run into an empty warehouse: rows written per table."""
    rid, rts = select_run(spark, data_dir, run_id)
    written = refresh_run(spark, data_dir, new_folder(spark, "daily-refresh"), rid, rts)
    return rows_written_frame(spark, written)


def rerun_same_run(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Run the same run twice on one warehouse; report what the second pass wrote."""
    rid, rts = select_run(spark, data_dir, run_id)
    warehouse = new_folder(spark, "rerun")
    refresh_run(spark, data_dir, warehouse, rid, rts)
    return rows_written_frame(spark, refresh_run(spark, data_dir, warehouse, rid, rts))


def gated_refresh(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """The scheduled run that publishes only when every landing rule passes.

    The rule outcomes are kept in the warehouse's ``landing_checks`` table.
    """
    rid, rts = select_run(spark, data_dir, run_id)
    written = refresh_run(spark, data_dir, new_folder(spark, "gated-refresh"), rid, rts, gate=True)
    return rows_written_frame(spark, written)


def load_counts_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: distinct requests, deliveries (copies included), landed and rejected."""
    payloads = inputs.payloads(spark, data_dir)
    deliveries = payloads.groupBy("run_id").agg(F.count(F.lit(1)).alias("deliveries"))
    outcomes = classify_payloads(payloads).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("reason").isNull()).alias("landed"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    runs = inputs.runs(spark, data_dir).select("run_id")
    joined = runs.join(outcomes, "run_id", "left").join(deliveries, "run_id", "left")
    return joined.select(
        "run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("requests", "deliveries", "landed", "rejected")],
    )


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many valid documents carry each top-level field, and how many hold JSON null.

    Fields are exploded per document and de-duplicated on (request, field), so
    repeated deliveries count once without shuffling the bodies themselves.
    """
    ok = inputs.payloads(spark, data_dir).where(F.col("status") == 200)
    doc = parse_document(F.col("body"))
    fields = ok.select("request_id", json_field(doc, "$", "map<string,variant>").alias("m"))
    exploded = fields.select("request_id", F.explode("m").alias("field", "value")).select(
        "request_id", "field", is_json_null(F.col("value")).alias("is_null")
    )
    return exploded.dropDuplicates(["request_id", "field"]).groupBy("field").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if("is_null").alias("null_values"),
    )


def reject_reasons_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rejected requests by reason, with their share of that day's requests."""
    classified = classify_payloads(inputs.payloads(spark, data_dir)).select(
        utc_day(F.col("fetched_at")).alias("day"), "reason"
    )
    counts = classified.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    with_total = counts.withColumn("requests", F.sum("rejected").over(Window.partitionBy("day")))
    return with_total.where("reason is not null and day is not null").select(
        "day", "reason", "rejected", (F.col("rejected") / F.col("requests")).alias("share")
    )


def reject_rate_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested place: distinct requests, how many were rejected, the share, and the commonest reason.

    Places are the request coordinates and name, not the answer's, so a place
    the service never answers still shows up; NULL names or coordinates group
    together. Ties between reasons go to the reason tested first (http, json,
    missing, value).
    """
    place = ["lat", "lon", "city_name"]
    requested = inputs.payloads(spark, data_dir).withColumnsRenamed({c: f"requested_{c}" for c in place})
    classified = classify_payloads(requested, carry=tuple(f"requested_{c}" for c in place))
    classified = classified.drop(*place).withColumnsRenamed({f"requested_{c}": c for c in place})
    by_reason = classified.groupBy(*place, "reason").agg(F.count(F.lit(1)).alias("n"))
    rejected = F.col("reason").isNotNull()
    test_order = (
        F.when(F.col("reason") == "http", 0).when(F.col("reason") == "json", 1)
        .when(F.col("reason") == "missing", 2).otherwise(3)
    )
    per_place = by_reason.groupBy(*place).agg(
        F.sum("n").alias("requests"),
        F.sum(F.when(rejected, F.col("n")).otherwise(0)).alias("rejected"),
        F.min_by(F.col("reason"), F.when(rejected, F.struct(-F.col("n"), test_order))).alias("top_reason"),
    )
    return per_place.select(
        *place,
        F.col("requests").cast("long"),
        F.col("rejected").cast("long"),
        (F.col("rejected") / F.col("requests")).alias("share"),
        "top_reason",
    )


def place_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested places that the service answers with another place's name.

    Names are compared in lower case and without spaces at the ends. ``landed``
    counts all landed requests for the place and name, so a place that is always
    answered wrongly stands out from a single slip.
    """
    requested = inputs.payloads(spark, data_dir).selectExpr(
        "* except (lat, lon, city_name)", "struct(lat, lon, city_name as requested_name) as place")
    landed = classify_payloads(requested, carry=("place",)).where("reason is null")
    same = F.trim(F.lower("city_name")) == F.trim(F.lower("place.requested_name"))
    counts = landed.groupBy("place", F.col("city_name").alias("answered_name")).agg(
        F.count("*").alias("requests"),
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.first(F.col("place.requested_name").isNotNull() & ~F.coalesce(same, F.lit(False))).alias("differs"))
    return counts.withColumn("landed", F.sum("requests").over(Window.partitionBy("place"))).where("differs").select(
        "place.*", "answered_name", F.col("requests").alias("mismatches"), "landed", "countries")


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request list validated: distinct places with usable coordinates.

    Rows dropped for missing or out-of-range coordinates are written with
    their reason to a ``locations_dropped`` table next to the result.
    """
    raw = spark.read.schema(schemas.LOCATIONS).parquet(inputs.input_path(data_dir, "locations"))
    valid, dropped = split_locations(raw)
    folder = new_folder(spark, "locations")
    replace_table(dropped, table_path(folder, "locations_dropped"))
    replace_table(valid, table_path(folder, "locations"), schemas.LOCATIONS)
    return read_table(spark, table_path(folder, "locations"), schemas.LOCATIONS)


# Reference SQL (DuckDB dialect, input tables registered as views by name).

USABLE_LOCATIONS_SQL = """
select distinct lat, lon, city_name from locations
where lat is not null and lon is not null and lat between -90 and 90 and lon between -180 and 180
"""
