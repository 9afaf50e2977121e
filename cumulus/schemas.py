"""Declared schemas of every table the warehouse reads or writes.

Tables are always read with one of these schemas, never inferred: an empty or
partitioned table has nothing to infer from, and a drifting upstream file must
fail loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURE = T.DecimalType(12, 6)


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


LOCATIONS = _struct([
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("city_name", T.StringType()),
])

RUNS = _struct([
    ("run_id", T.LongType()),
    ("run_ts", T.TimestampNTZType()),
    ("trigger", T.StringType()),
])

PAYLOADS = _struct([
    ("request_id", T.LongType()),
    ("run_id", T.LongType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("city_name", T.StringType()),
    ("status", T.IntegerType()),
    ("body", T.StringType()),
    ("error", T.StringType()),
    ("fetched_at", T.TimestampNTZType()),
])

# The twenty columns of one flattened weather lookup, in landing order.
LANDING = _struct([
    ("country", T.StringType()),
    ("city_name", T.StringType()),
    ("latitude", MEASURE),
    ("longitude", MEASURE),
    ("weather_main", T.StringType()),
    ("weather_description", T.StringType()),
    ("temp", MEASURE),
    ("feels_like", MEASURE),
    ("temp_min", MEASURE),
    ("temp_max", MEASURE),
    ("pressure", T.IntegerType()),
    ("humidity", T.IntegerType()),
    ("wind_speed", MEASURE),
    ("wind_deg", T.IntegerType()),
    ("wind_gust", MEASURE),
    ("cloudiness", T.IntegerType()),
    ("visibility", T.IntegerType()),
    ("sunrise", T.TimestampNTZType()),
    ("sunset", T.TimestampNTZType()),
    ("entry_date", T.TimestampNTZType()),
])

# The landing archive: landing rows plus the run that loaded them.
WEATHER_RAW = T.StructType(LANDING.fields + [T.StructField("run_id", T.LongType(), True)])

# Landing rows produced from lookups keep the request they came from.
LANDED_PAYLOADS = T.StructType(
    [T.StructField("request_id", T.LongType(), True), T.StructField("run_id", T.LongType(), True)]
    + LANDING.fields
)

REJECTS = _struct([
    ("request_id", T.LongType()),
    ("run_id", T.LongType()),
    ("reason", T.StringType()),
    ("error", T.StringType()),
    ("fetched_at", T.TimestampNTZType()),
])

STAGING = _struct([
    ("country", T.StringType()),
    ("city_name", T.StringType()),
    ("latitude", MEASURE),
    ("longitude", MEASURE),
    ("weather_main", T.StringType()),
    ("weather_description", T.StringType()),
    ("temp", T.DoubleType()),
    ("temp_fahrenheit", T.DoubleType()),
    ("feels_like", T.DoubleType()),
    ("temp_min", T.DoubleType()),
    ("temp_max", T.DoubleType()),
    ("pressure", T.IntegerType()),
    ("humidity", T.IntegerType()),
    ("wind_speed", T.DoubleType()),
    ("wind_speed_kmh", T.DoubleType()),
    ("location_key", T.StringType()),
    ("condition_key", T.StringType()),
    ("wind_deg", T.IntegerType()),
    ("wind_gust", T.DoubleType()),
    ("cloudiness", T.IntegerType()),
    ("visibility", T.IntegerType()),
    ("visibility_flag", T.StringType()),
    ("sunrise", T.TimestampNTZType()),
    ("sunset", T.TimestampNTZType()),
    ("observation_hour", T.TimestampNTZType()),
    ("time_key", T.StringType()),
    ("entry_date", T.TimestampNTZType()),
    ("row_num", T.LongType()),
])

DIM_LOCATION = _struct([
    ("location_key", T.StringType()),
    ("country", T.StringType()),
    ("city_name", T.StringType()),
    ("latitude", MEASURE),
    ("longitude", MEASURE),
])

DIM_CONDITION = _struct([
    ("condition_key", T.StringType()),
    ("weather_main", T.StringType()),
    ("weather_description", T.StringType()),
])

DIM_TIME = _struct([
    ("time_key", T.StringType()),
    ("observation_hour", T.TimestampNTZType()),
    ("observation_date", T.TimestampNTZType()),
    ("observation_hour_number", T.DoubleType()),
    ("observation_day", T.DoubleType()),
    ("observation_month", T.DoubleType()),
    ("observation_year", T.IntegerType()),
])

FACT_WEATHER = _struct([
    ("location_key", T.StringType()),
    ("time_key", T.StringType()),
    ("condition_key", T.StringType()),
    ("temp", T.DoubleType()),
    ("feels_like", T.DoubleType()),
    ("temp_min", T.DoubleType()),
    ("temp_max", T.DoubleType()),
    ("pressure", T.IntegerType()),
    ("humidity", T.IntegerType()),
    ("wind_speed", T.DoubleType()),
    ("wind_deg", T.IntegerType()),
    ("wind_gust", T.DoubleType()),
    ("cloudiness", T.IntegerType()),
    ("visibility", T.IntegerType()),
    ("sunrise", T.TimestampNTZType()),
    ("sunset", T.TimestampNTZType()),
])

# History keeps every staged column except the window's row number.
FACT_HISTORY = T.StructType([f for f in STAGING.fields if f.name != "row_num"])

CHECK_RULES = _struct([
    ("rule_id", T.IntegerType()),
    ("table_name", T.StringType()),
    ("rule", T.StringType()),
    ("column_names", T.ArrayType(T.StringType())),
    ("min_value", T.DoubleType()),
    ("max_value", T.DoubleType()),
    ("parent_table", T.StringType()),
    ("parent_column", T.StringType()),
    ("declared", T.BooleanType()),
])

QUALITY_REPORT = _struct([
    ("rule_id", T.IntegerType()),
    ("table_name", T.StringType()),
    ("rule", T.StringType()),
    ("column_names", T.StringType()),
    ("failures", T.LongType()),
    ("passed", T.BooleanType()),
])

ROWS_WRITTEN = _struct([
    ("table_name", T.StringType()),
    ("rows_written", T.LongType()),
])

# Warehouse tables by name, as the quality rules and the refresh job refer to them.
WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "weather_raw": LANDING,
    "payload_rejects": REJECTS,
    "stg_weather_raw": STAGING,
    "dim_location": DIM_LOCATION,
    "dim_condition": DIM_CONDITION,
    "dim_time": DIM_TIME,
    "fact_weather": FACT_WEATHER,
    "fact_weather_history": FACT_HISTORY,
}

# Input tables of the project, by file name.
INPUT_TABLES: dict[str, T.StructType] = {
    "locations": LOCATIONS,
    "runs": RUNS,
    "payloads": PAYLOADS,
    "weather_raw": WEATHER_RAW,
    "check_rules": CHECK_RULES,
}
