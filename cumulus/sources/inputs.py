"""Readers for the raw inputs of the warehouse, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus import schemas


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file name pattern) to stream an input table from.

    A table stored as a folder is its own source. A single file can't be one,
    so its parent folder is, with the file's name as the pattern.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(input_path(data_dir, name))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (input_path(data_dir, name), None) if status.isDirectory() else (data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (locations, runs, payloads, weather_raw, check_rules)."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(input_path(data_dir, name))


def weather_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "weather_raw")


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "payloads")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "runs")


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "check_rules")


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "locations")
