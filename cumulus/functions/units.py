"""Unit conversions done in exact decimal arithmetic and rounded to double once.

Converting in doubles first gives a different last digit for a large share of
ordinary two-decimal readings, so the factor is applied to the decimal landing
value and only the result is cast.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def celsius_to_fahrenheit(celsius: Column) -> Column:
    """temp * 9 / 5 + 32, exact, then rounded to the nearest double."""
    return (celsius * F.lit(Decimal("1.8")) + F.lit(32)).cast("double")


def mps_to_kmh(speed: Column) -> Column:
    """Metres per second to kilometres per hour, exact, then rounded to double."""
    return (speed * F.lit(Decimal("3.6"))).cast("double")
