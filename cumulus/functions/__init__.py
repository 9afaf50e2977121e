"""Column functions: units, surrogate keys, wall-clock time and cleaning."""

from cumulus.functions.cleaning import fill_default, in_range, normalize_text, presence_flag, to_int
from cumulus.functions.documents import is_json_null, json_field, parse_document
from cumulus.functions.keys import condition_key, hour_key, location_key, numeric_text, surrogate_key
from cumulus.functions.timefn import (
    calendar_parts,
    clock_literal,
    epoch_micros,
    hour_index,
    truncate_day,
    truncate_hour,
    utc_day,
    whole_hours_between,
    whole_seconds_between,
)
from cumulus.functions.units import celsius_to_fahrenheit, mps_to_kmh

__all__ = [
    "calendar_parts",
    "celsius_to_fahrenheit",
    "clock_literal",
    "condition_key",
    "epoch_micros",
    "fill_default",
    "hour_index",
    "hour_key",
    "in_range",
    "is_json_null",
    "json_field",
    "location_key",
    "mps_to_kmh",
    "normalize_text",
    "numeric_text",
    "parse_document",
    "presence_flag",
    "surrogate_key",
    "to_int",
    "truncate_day",
    "truncate_hour",
    "utc_day",
    "whole_hours_between",
    "whole_seconds_between",
]
