"""Turn a table of raw documents into shards ready for training.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before left, and the folder with the other tables, and returns a
DataFrame. ``run`` applies them to the folder's documents and stores every
step's result in the shared folder, so a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.llm import decontamination, mixing, quality_rules, sharding, simhash
from cumulus.session import stored
from cumulus.sources.inputs import input_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.keep_good_texts(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(spark, docs, shingle=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(input_path(data_dir, "benchmark"))
    return decontamination.drop_contaminated(spark, docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mixed_documents(spark, docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's shard and slot in it; the copies that the mix drew fall apart by chance."""
    return sharding.assign_shards(spark, docs, spread_copies=True).select("doc_id", "size", "text_crc32", "shard", "slot")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(input_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
