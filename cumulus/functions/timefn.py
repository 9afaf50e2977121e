"""Zone-independent time helpers for UTC wall-clock ``timestamp_ntz`` values.

``date_trunc`` and ``date_format`` route through the session time zone, which
moves hours around daylight-saving gaps. Everything here works on the
wall-clock fields directly, so results do not depend on the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def truncate_hour(ts: Column) -> Column:
    """Start of the hour of a wall-clock timestamp, as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def truncate_day(ts: Column) -> Column:
    """Midnight of the day of a wall-clock timestamp, still a timestamp."""
    return ts.cast("date").cast("timestamp_ntz")


def utc_day(ts: Column) -> Column:
    """Calendar day of a wall-clock timestamp, as a date."""
    return ts.cast("date")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Hour, day of month and month as doubles and the year as int."""
    return {
        "observation_hour_number": F.hour(ts).cast("double"),
        "observation_day": F.dayofmonth(ts).cast("double"),
        "observation_month": F.month(ts).cast("double"),
        "observation_year": F.year(ts).cast("int"),
    }


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, independent of zone.

    Built from calendar fields: ``timestamp_diff`` would first turn the
    wall-clock value into an instant in the session zone and gain or lose an
    hour across a daylight-saving change.
    """
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(MICROS_PER_HOUR)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def hour_index(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 (floor) of a wall-clock timestamp."""
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("long")


def clock_literal(moment: dt.datetime | str) -> Column:
    """A fixed clock reading as ``timestamp_ntz``.

    Cast from ISO text: a Python datetime literal would be shifted by the
    session time zone on its way to ``timestamp_ntz``.
    """
    text = moment.isoformat(sep=" ") if isinstance(moment, dt.datetime) else str(moment)
    return F.lit(text).cast("timestamp_ntz")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """end - start of two wall-clock timestamps in whole seconds, rounded down."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000)).cast("long")


def whole_hours_between(start: Column, end: Column) -> Column:
    """end - start of two wall-clock timestamps in whole hours, rounded down."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(MICROS_PER_HOUR)).cast("long")
