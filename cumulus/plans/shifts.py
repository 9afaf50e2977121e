"""Days on which a place's temperature moves to another level, as after a moved or replaced sensor.

A place is compared with others of like latitude on the same day, which takes
out the season and the weather they share. What is left is cut into the
segments that explain it best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions import in_range, utc_day
from cumulus.plans.reports import readings, valid_temp
from cumulus.plans.warehouse import STAGED_ROWS_SQL
from cumulus.session import stored

BAND_DEGREES = 10


def level_segments(values: np.ndarray, penalty: float, shortest: int) -> list[int]:
    """Where each segment starts if the values are cut at the least cost.

    A segment costs its squared differences from its mean plus the penalty, and
    has at least ``shortest`` values. Of equal costs, fewer segments win, then
    earlier cuts. Costs that differ only by rounding are equal. Each start is
    weighed against all ends at once, from the last value backwards.
    """
    count = len(values)
    # Sums of differences from the overall mean stay small, which keeps them precise.
    centred = values - values.mean() if count else values
    sums, squares = (np.concatenate([[0.0], np.cumsum(part)]) for part in (centred, centred**2))
    cost, pieces, following = np.full(count + 1, np.inf), np.zeros(count + 1, np.int64), np.full(count + 1, count)
    cost[count] = 0.0
    for start in range(count - shortest, -1, -1):
        ends = np.arange(start + shortest, count + 1)
        inside = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(inside, 0.0) + penalty + cost[ends]
        equal = np.flatnonzero(total <= total.min() + 1e-9 * max(1.0, abs(total.min()))) if np.isfinite(total.min()) else []
        if len(equal):
            at = equal[np.argmin(pieces[ends[equal]])]
            cost[start], pieces[start], following[start] = total[at], pieces[ends[at]] + 1, ends[at]
    starts, at = [0], int(following[0])
    while at < count:
        starts.append(at)
        at = int(following[at])
    return starts


def temperature_level_shifts(
    spark: SparkSession, data_dir: str, penalty: float = 100.0, shortest: int = 7, staged: DataFrame | None = None,
) -> DataFrame:
    """Each day on which a place's level changes, with its mean deviation before and after.

    The deviation of a day is the place's mean temperature less the median of all
    places within the same ten degrees of latitude. A place has one value a day,
    so what one task holds grows with the time span only.
    """
    valid = readings(spark, data_dir, staged).where(valid_temp() & in_range(F.col("latitude"), -90, 90))
    daily = stored(
        spark,
        valid.groupBy("location_key", utc_day(F.col("observation_hour")).alias("day")).agg(
            F.avg("temp").alias("mean"), F.floor(F.first("latitude") / BAND_DEGREES).alias("band"))
        .where("day is not null"), "daily-means")
    usual = daily.groupBy("band", "day").agg(F.median("mean").alias("usual"))
    deviations = daily.join(usual, ["band", "day"]).select("location_key", "day", (F.col("mean") - F.col("usual")).alias("deviation"))

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        values = rows["deviation"].to_numpy()
        starts = level_segments(values, penalty, shortest) if len(values) >= 2 * shortest else [0]
        levels = [part.mean() for part in np.split(values, starts[1:])]
        return pd.DataFrame({
            "location_key": rows["location_key"].iloc[0], "day": rows["day"].to_numpy()[starts[1:]],
            "level_before": levels[:-1], "level_after": levels[1:]})

    return deviations.groupBy("location_key").applyInPandas(
        shifts, "location_key string, day date, level_before double, level_after double")


# Reference SQL (DuckDB dialect) for the deviations that are cut into levels.
DAILY_DEVIATIONS_SQL = f"""
with daily as (
    select location_key, observation_hour::date as day, avg(temp) as mean, floor(any_value(latitude) / 10) as band
    from ({STAGED_ROWS_SQL}) where temp between -50 and 60 and latitude between -90 and 90 and observation_hour is not null
    group by 1, 2)
select location_key, day, mean - median(mean) over (partition by band, day) as deviation from daily
"""
