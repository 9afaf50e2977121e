"""Quality reports driven by the rule table, and quarantine of bad landing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus import schemas
from cumulus.operators.quality import flag_rows, load_rules, run_checks
from cumulus.plans.refresh import read_warehouse_table, refresh_batch
from cumulus.session import new_folder
from cumulus.sources import inputs
from cumulus.sources.tables import read_table, replace_table, table_path

QUARANTINE = T.StructType(
    schemas.WEATHER_RAW.fields + [T.StructField("failed_rules", T.ArrayType(T.IntegerType()), True)]
)


def landing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing rule evaluated on the whole archive, repeats included."""
    rules = [r for r in load_rules(inputs.check_rules(spark, data_dir)) if r.table_name == "weather_raw"]
    return run_checks(spark, {"weather_raw": inputs.weather_raw(spark, data_dir)}, rules)


def warehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule, declared and relationship, on a warehouse built from the archive as one batch.

    The archive goes through the refresh job into a fresh warehouse; the
    report is evaluated on the stored tables and stored as ``quality_report``.
    """
    warehouse = new_folder(spark, "warehouse-quality")
    archive = inputs.weather_raw(spark, data_dir)
    refresh_batch(spark, warehouse, archive, batch_id="archive", store_landing=False)
    tables = {
        name: read_warehouse_table(spark, warehouse, name)
        for name in ("stg_weather_raw", "dim_location", "dim_condition", "dim_time", "fact_weather", "fact_weather_history")
    }
    tables["weather_raw"] = archive
    report = run_checks(spark, tables, load_rules(inputs.check_rules(spark, data_dir)))
    path = table_path(warehouse, "quality_report")
    replace_table(report, path, schemas.QUALITY_REPORT)
    return read_table(spark, path, schemas.QUALITY_REPORT)


def quarantine_bad_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows that break a row-level landing rule, with the rule ids they break.

    Quarantined rows go to ``quarantine``; rows that pass every rule continue
    unchanged to ``weather_raw_clean``.
    """
    rules = [r for r in load_rules(inputs.check_rules(spark, data_dir)) if r.table_name == "weather_raw"]
    flagged = flag_rows(inputs.weather_raw(spark, data_dir), rules)
    warehouse = new_folder(spark, "quarantine")
    bad = F.size("failed_rules") > 0
    quarantine_path = table_path(warehouse, "quarantine")
    replace_table(flagged.where(bad), quarantine_path, QUARANTINE)
    replace_table(flagged.where(~bad).drop("failed_rules"), table_path(warehouse, "weather_raw_clean"), schemas.WEATHER_RAW)
    return read_table(spark, quarantine_path, QUARANTINE)
