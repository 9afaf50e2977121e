"""Turn raw weather lookups into typed landing rows and a rejects table.

A lookup lands when its HTTP status is 200 and its body is one JSON object,
without repeated keys, that holds every required field with a value castable
to the landing type. Everything else is set aside with the first reason that
applies, and the error text is stripped of the API key it may quote.

The body is parsed once per row into a ``variant``; every field is then a
path lookup on that value, all inside one projection that Spark compiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus import schemas
from cumulus.functions import parse_document

# Landing column -> (JSON path in the response body, kind of value).
# Every path is required except wind.gust; sunrise and sunset must not be null.
FIELDS: dict[str, tuple[str, str]] = {
    "country": ("$.sys.country", "text"),
    "city_name": ("$.name", "text"),
    "latitude": ("$.coord.lat", "decimal"),
    "longitude": ("$.coord.lon", "decimal"),
    "weather_main": ("$.weather[0].main", "text"),
    "weather_description": ("$.weather[0].description", "text"),
    "temp": ("$.main.temp", "decimal"),
    "feels_like": ("$.main.feels_like", "decimal"),
    "temp_min": ("$.main.temp_min", "decimal"),
    "temp_max": ("$.main.temp_max", "decimal"),
    "pressure": ("$.main.pressure", "int"),
    "humidity": ("$.main.humidity", "int"),
    "wind_speed": ("$.wind.speed", "decimal"),
    "wind_deg": ("$.wind.deg", "int"),
    "wind_gust": ("$.wind.gust", "decimal"),
    "cloudiness": ("$.clouds.all", "int"),
    "visibility": ("$.visibility", "int"),
    "sunrise": ("$.sys.sunrise", "epoch"),
    "sunset": ("$.sys.sunset", "epoch"),
}
OPTIONAL_FIELDS = frozenset({"wind_gust"})
NON_NULL_FIELDS = frozenset({"sunrise", "sunset"})

# Reasons a lookup is set aside, in the order they are tested.
REASONS = ("http", "json", "missing", "value")

# Unix seconds that still make a valid timestamp (years 1 to 9999).
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799

_SECRET = r"appid=([^&\s'\"]+)"
MASK = "***"


def mask_secrets(error: Column) -> Column:
    """Remove the value of every ``appid=`` parameter, wherever else it recurs."""
    secrets = F.regexp_extract_all(error, F.lit(_SECRET), 1)
    masked = F.regexp_replace(error, _SECRET, "appid=" + MASK)
    return F.aggregate(secrets, masked, lambda acc, s: F.replace(acc, s, F.lit(MASK)))


def _convert_sql(raw: str, kind: str) -> str:
    """SQL converting one extracted value to its landing type; NULL when it cannot be cast."""
    text = f"try_variant_get({raw}, '$', 'string')"
    if kind == "text":
        # Objects and arrays serialise starting with a bracket; scalars never do.
        return f"CASE WHEN substring(to_json({raw}), 1, 1) NOT IN ('{{', '[') THEN {text} END"
    if kind == "decimal":
        return f"try_cast({text} AS decimal(12,6))"
    if kind == "int":
        return f"try_cast(round(try_cast({text} AS decimal(38,6)), 0) AS int)"
    if kind == "epoch":
        seconds = f"try_cast({text} AS decimal(24,6))"
        micros = f"CAST(round({seconds} * 1000000, 0) AS BIGINT)"
        return (
            f"CASE WHEN {seconds} BETWEEN {_MIN_EPOCH_SECONDS} AND {_MAX_EPOCH_SECONDS} "
            f"THEN timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00') END"
        )
    raise ValueError(kind)


def flatten_payloads(
    payloads: DataFrame,
    body_col: str = "body",
    fetched_at_col: str = "fetched_at",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Parse every lookup and classify it.

    Returns the request columns, the twenty landing columns (NULL unless the
    lookup lands) and ``reason``: NULL for a landing row, otherwise one of
    ``http``, ``json``, ``missing`` or ``value``. Values come from the body,
    not from the request; ``entry_date`` is the fetch time. Columns named in
    ``carry`` (such as the requested coordinates) are passed through.

    The work is split into projections (parse once, extract each path once,
    convert once, then classify) so no expression is evaluated twice. The
    projections are written as SQL expressions so that each is handed to
    Spark in one call instead of hundreds of small ones.
    """
    keep = ["request_id", "run_id", "status", "error", fetched_at_col, *carry]
    parsed = payloads.select(*keep, body_col, parse_document(F.col(body_col)).alias("_doc"))
    extracted = parsed.select(
        *keep,
        F.col("_doc").isNotNull().alias("_parsed"),
        # A body that parses and opens with a brace is one JSON object.
        F.coalesce(F.col(body_col).rlike(r"^\s*\{"), F.lit(False)).alias("_object"),
        *[F.expr(f"try_variant_get(_doc, '{path}') AS _raw_{name}") for name, (path, _) in FIELDS.items()],
    )
    converted = extracted.selectExpr(
        *keep,
        "_parsed",
        "_object",
        *[f"_raw_{n} IS NOT NULL AS _has_{n}" for n in FIELDS],
        *[f"coalesce(is_variant_null(_raw_{n}), false) AS _null_{n}" for n in FIELDS],
        *[f"{_convert_sql(f'_raw_{n}', kind)} AS {n}" for n, (_, kind) in FIELDS.items()],
    )

    missing = [f"NOT _has_{n}" for n in FIELDS if n not in OPTIONAL_FIELDS]
    missing += [f"_null_{n}" for n in sorted(NON_NULL_FIELDS)]
    bad = [f"(_has_{n} AND NOT _null_{n} AND {n} IS NULL)" for n in FIELDS]
    reason = (
        "CASE WHEN status IS NULL OR status <> 200 THEN 'http' "
        "WHEN NOT _parsed OR NOT _object THEN 'json' "
        f"WHEN {' OR '.join(missing)} THEN 'missing' "
        f"WHEN {' OR '.join(bad)} THEN 'value' END"
    )
    landing = [
        f"CAST({f.name if f.name in FIELDS else fetched_at_col} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in schemas.LANDING.fields
    ]
    classified = converted.selectExpr(
        "request_id", "run_id", *landing, f"{reason} AS reason", "error", f"{fetched_at_col} AS fetched_at", *carry
    )
    return classified.withColumn("error", mask_secrets(F.col("error")))


def classify_payloads(payloads: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Flatten and keep one row per request: a request delivered twice counts once.

    Copies of a request are identical, so any copy may stand for it. The
    duplicate check runs on the flattened rows, not on the raw bodies, so the
    shuffle carries compact typed columns instead of JSON text.
    """
    return flatten_payloads(payloads, carry=carry).dropDuplicates(["request_id"])


def split_payloads(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landing rows with request and run ids, rejects with reason and masked error)."""
    landed = classified.where(F.col("reason").isNull()).select(*schemas.names(schemas.LANDED_PAYLOADS))
    rejects = classified.where(F.col("reason").isNotNull()).select(*schemas.names(schemas.REJECTS))
    return landed, rejects


def land_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classify lookups once and return (landing rows, rejects)."""
    return split_payloads(classify_payloads(payloads))
