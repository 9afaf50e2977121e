"""Places that stop reporting, watched continuously over the stream of landing rows.

Each place has a small keyed state: the spans of time in which it reported
without a break longer than the limit. A row extends a span, joins two or
starts one, however late it comes; what lies between the spans are the silences.

A place that falls silent sends nothing that could trigger a report, so each
state sets a timer for when its last span will have ended for too long. Timers
follow the newest reading of the whole stream. To let late rows pass all the
same, only a second copy of each input batch's newest row carries a real event
time; all other rows are marked as never late.

Every micro-batch stores the states that changed under its own id, so one that
is run again after a stop replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.window import Window

from cumulus import schemas
from cumulus.functions import epoch_micros, location_key
from cumulus.sources.tables import read_table, table_path

MICROS_PER_HOUR = 3_600_000_000
# Start of the year 2200: later than any reading, and within what pandas can hold.
NEVER_LATE = 7_258_118_400
_SPANS = "location_key string, first long, last long"
_STATE = "starts array<long>, stops array<long>"
UPDATES = T.StructType([
    T.StructField("location_key", T.StringType()),
    T.StructField("starts", T.ArrayType(T.LongType())),
    T.StructField("stops", T.ArrayType(T.LongType())),
    T.StructField("silent", T.BooleanType()),
])


def merge_spans(starts: np.ndarray, stops: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Join spans that overlap or lie at most ``limit`` apart; ascending."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] - reach[:-1] > limit)
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def _spans_of_batch(limit: int):
    """Reduce rows (location_key, at) to spans, so a busy place sends few rows to its state."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            places, names = pd.factorize(batch["location_key"])
            times = batch["at"].to_numpy()
            order = np.lexsort((times, places))
            places, times = places[order], times[order]
            starts = np.flatnonzero(np.append(True, (np.diff(places) != 0) | (np.diff(times) > limit)))
            stops = np.append(starts[1:], len(times)) - 1
            yield pd.DataFrame({"location_key": names[places[starts]], "first": times[starts], "last": times[stops]})

    return run


def _newest_of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        newest = batch.nlargest(1, "at")
        yield pd.DataFrame({"location_key": newest["location_key"], "first": newest["at"], "last": newest["at"]})


def _watch(limit: int):
    """Update a place's spans from new rows, or note that it has fallen silent."""

    def run(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, stops = (np.array(part, np.int64) for part in (state.get if state.exists else ([], [])))
        if not state.hasTimedOut:
            for batch in batches:
                starts, stops = merge_spans(
                    np.concatenate([starts, batch["first"].to_numpy()]), np.concatenate([stops, batch["last"].to_numpy()]), limit)
            state.update((starts.tolist(), stops.tolist()))
        due, now = (int(stops[-1]) + limit) // 1000 + 1, state.getCurrentWatermarkMs()
        if due > now:
            state.setTimeoutTimestamp(due)
        yield pd.DataFrame({
            "location_key": [key[0]], "starts": [starts.tolist()], "stops": [stops.tolist()], "silent": [due <= now]})

    return run


def run_silence_watch(
    spark: SparkSession, source: str, warehouse: str, checkpoint: str, limit_hours: int = 36,
    max_files_per_trigger: int | None = None, file_glob: str | None = None,
) -> None:
    """Take in every landing file that has arrived since the last run, then stop.

    ``source`` is a folder; ``file_glob`` optionally restricts which file names
    in it belong to the stream.
    """
    limit = limit_hours * MICROS_PER_HOUR
    reader = spark.readStream.schema(schemas.WEATHER_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    rows = reader.parquet(source).where("entry_date is not null").select(
        location_key(F.col("latitude"), F.col("longitude"), F.col("city_name")).alias("location_key"),
        epoch_micros(F.col("entry_date")).alias("at"))
    clock = rows.mapInPandas(_newest_of_batch, _SPANS).withColumn("clock", F.timestamp_micros("last"))
    spans = rows.mapInPandas(_spans_of_batch(limit), _SPANS).withColumn("clock", F.timestamp_seconds(F.lit(NEVER_LATE)))
    watched = (
        clock.withWatermark("clock", "0 seconds").unionByName(spans.withWatermark("clock", "0 seconds"))
        .groupBy("location_key").applyInPandasWithState(
            _watch(limit), UPDATES, _STATE, "update", GroupStateTimeout.EventTimeTimeout))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path(warehouse, 'silence_updates')}/batch_id={batch_id}")

    query = (
        watched.writeStream.foreachBatch(store).outputMode("update")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def silence_updates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every change of a place's state, with the micro-batch that saw it; ``silent`` marks a place that fell silent."""
    path = table_path(warehouse, "silence_updates")
    return read_table(spark, path, UPDATES, {"batch_id": T.LongType()}, keep_partition_columns=True)


def silences(spark: SparkSession, warehouse: str, limit_hours: int = 36) -> DataFrame:
    """All silences known so far: (location_key, silent_since, resumed_at), the last NULL while a place is silent."""
    updates = silence_updates(spark, warehouse)
    newest = updates.groupBy("location_key").agg(F.max_by(F.struct("starts", "stops"), "batch_id").alias("spans"))
    places = newest.select("location_key", "spans.*").withColumn(
        "newest", F.max(F.element_at("stops", -1)).over(Window.partitionBy()))
    still = F.col("newest") - F.element_at("stops", -1) > limit_hours * MICROS_PER_HOUR
    gaps = F.transform("stops", lambda stop, i: F.struct(stop.alias("since"), F.get("starts", i + 1).alias("until")))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")

    def moment(micros: str):
        return epoch + F.make_dt_interval(secs=(F.col(micros) / F.lit(1_000_000).cast("decimal(18,6)")).cast("decimal(18,6)"))

    return places.withColumn("gap", F.explode(gaps)).where(F.col("gap.until").isNotNull() | still).select(
        "location_key", moment("gap.since").alias("silent_since"), moment("gap.until").alias("resumed_at"))
