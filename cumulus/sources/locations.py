"""The list of places to observe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cumulus import schemas


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """Both coordinates present, latitude within -90..90 and longitude within -180..180."""
    return (
        lat.isNotNull() & lon.isNotNull()
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )


def drop_reason(lat: Column, lon: Column) -> Column:
    """Why a place cannot be looked up, or NULL when its coordinates are usable."""
    return (
        F.when(lat.isNull(), F.lit("latitude missing"))
        .when(lon.isNull(), F.lit("longitude missing"))
        .when(~lat.between(-90.0, 90.0), F.lit("latitude out of range"))
        .when(~lon.between(-180.0, 180.0), F.lit("longitude out of range"))
    )


def split_locations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct usable places, dropped rows with a ``reason``)."""
    tagged = raw.withColumn("reason", drop_reason(F.col("lat"), F.col("lon")))
    valid = tagged.where(F.col("reason").isNull()).drop("reason").distinct()
    dropped = tagged.where(F.col("reason").isNotNull())
    return valid, dropped


def load_locations(spark: SparkSession, path: str) -> tuple[DataFrame, Observation]:
    """Read and validate a location list with its declared schema.

    Returns the distinct valid places and an observation that, once the result
    has been computed, reports ``rows_read`` and ``invalid_rows`` (dropped for
    bad coordinates). The name is only a label: NULL, padded or differently
    cased names are kept as they are.
    """
    raw = spark.read.schema(schemas.LOCATIONS).parquet(path)
    report = Observation("locations")
    ok = valid_coordinates(F.col("lat"), F.col("lon"))
    checked = raw.observe(
        report,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~ok).alias("invalid_rows"),
    )
    return checked.where(ok).distinct(), report
