"""Column-level cleaning used by staging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_int(value: Column) -> Column:
    """Cast to int rounding half away from zero (1013.5 gives 1014), not truncating."""
    return F.round(value.cast("decimal(38,6)"), 0).cast("int")


def fill_default(value: Column, default: float) -> Column:
    """Replace NULL with a default; unreported and calm then look alike."""
    return F.coalesce(value, F.lit(default))


def presence_flag(value: Column) -> Column:
    """'missing' when the value is NULL, otherwise 'present'; the value itself is kept."""
    return F.when(value.isNull(), F.lit("missing")).otherwise(F.lit("present"))


def in_range(value: Column, low: float, high: float) -> Column:
    """Non-NULL and within inclusive bounds."""
    return value.isNotNull() & (value >= F.lit(low)) & (value <= F.lit(high))


def normalize_text(value: Column) -> Column:
    """Lower-case, collapse white-space runs to one space and trim."""
    return F.trim(F.regexp_replace(F.lower(value), r"\s+", " "))
