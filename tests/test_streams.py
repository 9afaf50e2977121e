"""Streaming jobs resume from their checkpoint without double counting."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cumulus import schemas
from cumulus.plans import models
from cumulus.plans.streams import STREAM_HOURLY_STATS_SQL, stream_hourly_location_stats, stream_payload_ingest
from cumulus.sources.payloads import land_payloads
from cumulus.streaming import hourly_stats as hs
from cumulus.streaming import ingest
from tests.conftest import assert_same_rows, data_root, duck, rows_of


def _odd(name):
    return os.path.join(data_root(), "odd", f"{name}.parquet")


def _write_part(spark, df, folder, i):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_tmp{i}"))
    tmp = os.path.join(folder, f"_tmp{i}")
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"part-{i}.parquet"))


def _split(spark, name, schema, folder, parts=3):
    df = spark.read.schema(schema).parquet(_odd(name))
    return [df.where(F.pmod(F.col("run_id"), F.lit(parts)) == i) for i in range(parts)]


def test_hourly_stats_resume(spark):
    root = tempfile.mkdtemp(prefix="cumulus-hourly-")
    source, warehouse, checkpoint = (os.path.join(root, p) for p in ("in", "wh", "ckpt"))
    os.makedirs(source)
    pieces = _split(spark, "weather_raw", schemas.WEATHER_RAW, source)
    _write_part(spark, pieces[0], source, 0)
    _write_part(spark, pieces[1], source, 1)
    hs.run_hourly_stats(spark, source, warehouse, checkpoint, max_files_per_trigger=1, file_glob="part-*.parquet", compact_every=2)
    _write_part(spark, pieces[2], source, 2)
    hs.run_hourly_stats(spark, source, warehouse, checkpoint, max_files_per_trigger=1, file_glob="part-*.parquet")
    assert_same_rows(hs.hourly_stats(spark, warehouse), duck(os.path.join(data_root(), "odd"), STREAM_HOURLY_STATS_SQL))


def test_rerun_micro_batch_counts_once(spark):
    warehouse = tempfile.mkdtemp(prefix="cumulus-hourly-rerun-")
    batch = spark.read.schema(schemas.WEATHER_RAW).parquet(_odd("weather_raw"))
    process = hs._process(spark, warehouse)
    process(batch, 0)
    process(batch, 0)
    assert_same_rows(hs.hourly_stats(spark, warehouse), duck(os.path.join(data_root(), "odd"), STREAM_HOURLY_STATS_SQL))


def test_payload_ingest_resume(spark):
    root = tempfile.mkdtemp(prefix="cumulus-ingest-")
    source, warehouse, checkpoint = (os.path.join(root, p) for p in ("in", "wh", "ckpt"))
    os.makedirs(source)
    pieces = _split(spark, "payloads", schemas.PAYLOADS, source)
    _write_part(spark, pieces[0], source, 0)
    _write_part(spark, pieces[1], source, 1)
    ingest.run_ingest(spark, source, warehouse, checkpoint, max_files_per_trigger=1, file_glob="part-*.parquet")
    _write_part(spark, pieces[2], source, 2)
    ingest.run_ingest(spark, source, warehouse, checkpoint, max_files_per_trigger=1, file_glob="part-*.parquet")
    # A restart with nothing new changes nothing.
    ingest.run_ingest(spark, source, warehouse, checkpoint, max_files_per_trigger=1, file_glob="part-*.parquet")

    history = ingest.ingested_history(spark, warehouse)
    assert history.groupBy("location_key", "entry_date").count().where("count > 1").isEmpty()

    landed, _ = land_payloads(spark.read.schema(schemas.PAYLOADS).parquet(_odd("payloads")))
    latest = models.stage(landed.drop("request_id"))
    # Every location-hour with a landed reading is present, with its latest entry date.
    missing = latest.select("location_key", "observation_hour", "entry_date").join(
        history.select("location_key", "observation_hour", "entry_date"),
        on=["location_key", "observation_hour", "entry_date"], how="left_anti",
    )
    assert missing.isEmpty()
    archive = spark.read.parquet(os.path.join(warehouse, ingest.ARCHIVE))
    assert archive.groupBy("request_id").count().where("count > 1").isEmpty()


def test_compaction_keeps_results(spark):
    root = tempfile.mkdtemp(prefix="cumulus-compact-")
    source, warehouse, checkpoint = (os.path.join(root, p) for p in ("in", "wh", "ckpt"))
    os.makedirs(source)
    pieces = _split(spark, "weather_raw", schemas.WEATHER_RAW, source)
    expected = duck(os.path.join(data_root(), "odd"), STREAM_HOURLY_STATS_SQL)
    _write_part(spark, pieces[0], source, 0)
    _write_part(spark, pieces[1], source, 1)
    hs.run_hourly_stats(spark, source, warehouse, checkpoint, max_files_per_trigger=1, file_glob="part-*.parquet")
    assert hs.compact_hourly_stats(spark, warehouse) == 1
    _write_part(spark, pieces[2], source, 2)
    hs.run_hourly_stats(spark, source, warehouse, checkpoint, max_files_per_trigger=1, file_glob="part-*.parquet")
    assert_same_rows(hs.hourly_stats(spark, warehouse), expected)
    assert hs.compact_hourly_stats(spark, warehouse) == 2
    assert hs.compact_hourly_stats(spark, warehouse) == 2
    assert_same_rows(hs.hourly_stats(spark, warehouse), expected)


def test_micro_batches_leave_folded_ones_alone(spark):
    warehouse = tempfile.mkdtemp(prefix="cumulus-hourly-level-")
    raw = spark.read.schema(schemas.WEATHER_RAW).parquet(_odd("weather_raw"))
    parts = [raw.where(F.pmod(F.col("run_id"), F.lit(3)) == i) for i in range(3)]
    process = hs._process(spark, warehouse)
    process(parts[0], 0)
    process(parts[1], 1)
    assert hs.compact_hourly_stats(spark, warehouse) == 1
    process(parts[2], 2)
    days = [r[0] for r in hs.readings(parts[2]).select(F.col("observation_hour").cast("date")).distinct().collect()]
    files = hs.current_partials(spark, warehouse, days[:1]).inputFiles()
    assert files and not any("batch_id=0" in f or "batch_id=1" in f for f in files)
    assert all(f"obs_day={days[0]}" in f for f in files if "hourly_base" in f)
    updates = spark.read.parquet(os.path.join(warehouse, "hourly_updates")).where("batch_id = 2").drop("batch_id")
    touched = hs.partial_stats(hs.readings(parts[2])).select(*hs.KEYS)
    final = hs.hourly_stats(spark, warehouse).join(touched, hs.KEYS, "left_semi")
    assert_same_rows(updates.select(*final.columns), [tuple(r) for r in final.collect()])


def test_emitted_updates_hold_merged_totals(spark):
    warehouse = tempfile.mkdtemp(prefix="cumulus-hourly-updates-")
    raw = spark.read.schema(schemas.WEATHER_RAW).parquet(_odd("weather_raw"))
    first = raw.where(F.pmod(F.col("run_id"), F.lit(2)) == 0)
    second = raw.where(F.pmod(F.col("run_id"), F.lit(2)) == 1)
    process = hs._process(spark, warehouse)
    process(first, 0)
    process(second, 1)
    updates = spark.read.parquet(os.path.join(warehouse, "hourly_updates")).where("batch_id = 1").drop("batch_id")
    touched = hs.partial_stats(hs.readings(second)).select(*hs.KEYS)
    final = hs.hourly_stats(spark, warehouse).join(touched, hs.KEYS, "left_semi")
    assert_same_rows(updates.select(*final.columns), [tuple(r) for r in final.collect()])


def test_folder_tables_stream_like_files(spark):
    odd = os.path.join(data_root(), "odd")
    folder = tempfile.mkdtemp(prefix="cumulus-folders-")
    for name in ("weather_raw", "payloads"):
        spark.read.parquet(_odd(name)).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for query in (stream_hourly_location_stats, stream_payload_ingest):
        from_file = rows_of(query(spark, odd))
        assert from_file
        assert_same_rows(query(spark, folder), from_file)
