"""Corpus reports: each applies one operator to a whole table of a data folder.

Every function takes the session and the folder that holds the tables
(``documents``, ``benchmark``, ``labels``, ``pages``, one Parquet file or folder
each) and returns one row per document or page.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import (
    centroids,
    decontamination,
    licenses,
    merkle,
    mixing,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
    simhash,
    token_counts,
    toxicity,
    url_filters,
)
from cumulus.llm.labelled import is_held_out
from cumulus.sources.inputs import input_path

# Host, path and verdict of the rules that pages are judged by.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, with shards near equal in bytes, tokens and rows."""
    shards = sharding.assign_shards(spark, _table(spark, data_dir, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target.

    ``mix_shard`` and ``mix_order`` list the shard and the place in it of every copy.
    """
    plan, sizes = mixing.plan_mix(spark, _table(spark, data_dir, "documents"))
    taken = mixing.deal_copies(sizes, plan)
    sources = plan.sources.select(F.col("source").alias("named"), "source_size", "target")
    return taken.join(sources, F.col("source").eqNullSafe(F.col("named"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "mix_shard", "mix_order")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and in which items."""
    report = decontamination.contamination(
        spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.transform(F.coalesce("items", F.array().cast("array<long>")), lambda i: i.cast("string")))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text measures and whether the quality rules keep it."""
    return quality_rules.judge_texts(spark, _table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, how complete it is and where it stands."""
    return licenses.license_notices(_table(spark, data_dir, "documents"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every encoded length as a context limit: documents, tokens, quantile and truncated total."""
    return token_counts.length_histogram(spark, _table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labels outside the held-out fold."""
    scores = toxicity.toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "flagged")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labels outside the held-out fold."""
    scores = quality_classifier.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, the URL rule that fits best and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near copies."""
    groups = simhash.near_duplicate_groups(spark, _table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster, its distance to the centroid, and how tight its cluster and all clusters are."""
    assigned, found = centroids.cluster_vectors(spark, _table(spark, data_dir, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()) for i, centroid in enumerate(found)]
    clusters = centroids.cluster_inertia(assigned).join(
        spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    # One row for each cluster, however many vectors there are.
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf and proof in the dataset's hash tree, and whether it passes an audit.

    The audit stands for a copy of the dataset in which a fifth of the texts
    lost their capitals: each document found there is folded to the root.
    """
    docs = _table(spark, data_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    digest = merkle.record_digest(*fields, F.col("text"))
    records = docs.select(
        F.col("doc_id").alias("id"), "source", digest.alias("digest"),
        F.when(altered, merkle.record_digest(*fields, lowered)).otherwise(digest).alias("found"))
    return merkle.fold_records(merkle.build_manifest(spark, records), "found").select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document repeats from earlier ones, and a digest of what is left without them."""
    return repeats.remove_repeats(spark, _table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
