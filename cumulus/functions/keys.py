"""Surrogate keys of the star schema: lowercase hex MD5 over text parts.

The keys are content hashes, so equal text always gives an equal key on any
executor and in any run, and no key lookup table has to be shared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def numeric_text(value: Column) -> Column:
    """Render a coordinate as plain decimal text without trailing zeros or exponent.

    74 prints as ``74``, 4.90 as ``4.9`` and -0.0001 as ``-0.0001``. The value is
    first fixed to six decimals so that doubles and decimals print alike.
    """
    fixed = value.cast("decimal(12,6)").cast("string")
    return F.regexp_replace(fixed, r"\.?0+$", "")


def surrogate_key(*parts: Column) -> Column:
    """MD5 of the parts joined by '|', skipping NULL parts; all NULL hashes ''."""
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def location_key(latitude: Column, longitude: Column, city_name: Column) -> Column:
    return surrogate_key(numeric_text(latitude), numeric_text(longitude), city_name)


def condition_key(weather_main: Column, weather_description: Column) -> Column:
    return surrogate_key(weather_main, weather_description)


def hour_key(hour_start: Column) -> Column:
    """MD5 of an hour printed as ``YYYY-MM-DD HH:00:00+00``; NULL for a NULL hour.

    Casting a ``timestamp_ntz`` to string does not consult the session time zone,
    so the key is the same whatever zone the session runs in.
    """
    return F.md5(F.concat(hour_start.cast("string"), F.lit("+00")))
