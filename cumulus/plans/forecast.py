"""Temperature forecasts from the pattern that each place showed before.

A regression over all places learns how latitude, season and the sun's time of
day move the temperature. Each place adds what it was warmer or colder than that
on average, drawn towards zero when it has few readings.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce
from operator import add

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions import in_range
from cumulus.plans.warehouse import staged_archive
from cumulus.session import stored

HORIZON = dt.timedelta(days=7)
# Readings without any deviation that every place is given before its average is taken.
PRIOR_READINGS = 0.5


def pattern_features() -> dict[str, Column]:
    """What the forecast knows of a place and an hour. A missing coordinate counts as 0."""
    latitude, longitude = (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("latitude", "longitude"))
    north = latitude / 90
    sun = (F.hour("observation_hour") + longitude / 15) * (2 * math.pi / 24)
    year = F.dayofyear("observation_hour") * (2 * math.pi / 365.25)
    return {
        "north": north,
        "from_equator": north * north,
        "sun_cos": F.cos(sun),
        "sun_sin": F.sin(sun),
        "season_cos": north * F.cos(year),
        "season_sin": north * F.sin(year),
    }


def forecast(readings: DataFrame, cut_off: dt.datetime) -> DataFrame:
    """Each reading from ``cut_off`` on, with the temperature forecast from the readings before it.

    Only places with an earlier reading are forecast. Later measurements have no influence.
    """
    features = pattern_features()
    known = readings.where(F.col("observation_hour") < F.lit(cut_off))
    later = readings.where(F.col("observation_hour") >= F.lit(cut_off))
    if known.isEmpty():
        return later.select("location_key", "observation_hour", "temp", F.col("temp").alias("predicted_temp")).limit(0)
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        known.select("temp", *[column.alias(name) for name, column in features.items()]))
    model = LinearRegression(labelCol="temp", regParam=0.01, solver="normal").fit(vectors)
    weighed = [F.lit(float(w)) * column for w, column in zip(model.coefficients, features.values())]
    pattern = reduce(add, weighed, F.lit(float(model.intercept)))
    places = known.groupBy("location_key").agg(
        (F.sum(F.col("temp") - pattern) / (F.count("*") + F.lit(PRIOR_READINGS))).alias("warmer"))
    return later.join(places, "location_key").select(
        "location_key", "observation_hour", "temp", (pattern + F.col("warmer")).alias("predicted_temp"))


def temperature_forecast(spark: SparkSession, data_dir: str, cut_off: dt.datetime | None = None) -> DataFrame:
    """Forecast and measured temperature of every place and hour after a cut-off, by default the last 7 days."""
    readings = stored(
        spark,
        staged_archive(spark, data_dir)
        .where(F.col("observation_hour").isNotNull() & in_range(F.col("temp"), -50.0, 60.0))
        .select("location_key", "latitude", "longitude", "observation_hour", "temp"),
        "forecast-readings")
    if cut_off is None:
        latest = readings.agg(F.max("observation_hour")).first()[0]
        cut_off = latest - HORIZON if latest else dt.datetime.max
    return forecast(readings, cut_off)
