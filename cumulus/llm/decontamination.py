"""Find benchmark passages in training texts.

Winnowing keeps the smallest hash in each window of consecutive word runs. Two
texts that share a passage of at least the guaranteed length share such a hash,
so an equi-join on the kept hashes finds every document that can hold a passage.
The hits are then extended: all passages of those documents are compared with
all passages of the benchmark, and the words they cover are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.session import stored
from cumulus.llm.text import alphanumeric_words, covered_words, let, positions, run_hashes

RUN = 5


def winnowed(words: Column, passage: int, run: int = RUN) -> Column:
    """Distinct hashes of runs of words, at least one from every ``passage`` consecutive words."""
    window = passage - run + 1

    def smallest(hashes: Column) -> Column:
        return F.transform(
            positions(F.size(hashes) - (window - 1)),
            lambda i: F.least(*[F.get(hashes, i + j) for j in range(window)]) if window > 1 else F.get(hashes, i))

    return F.array_distinct(let(run_hashes(words, run), smallest))


def benchmark_passages(benchmark: DataFrame, id_column: str, text_column: str, passage: int) -> DataFrame:
    """Every passage of every item: (item_id, length, hash). A shorter item is one passage of its own length."""
    words = benchmark.select(
        F.col(id_column).alias("item_id"), alphanumeric_words(F.col(text_column)).alias("words")
    ).where(F.size("words") > 0)
    whole = [
        words.where(F.size("words") == length).select(
            "item_id", F.lit(length).alias("length"), F.explode(run_hashes(F.col("words"), length)).alias("hash"))
        for length in range(1, passage)
    ]
    passages = words.select(
        "item_id", F.lit(passage).alias("length"), F.explode(run_hashes(F.col("words"), passage)).alias("hash"))
    for short in whole:
        passages = passages.union(short)
    return passages.distinct()


def contamination(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, passage: int = 10,
    id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """How much of each document repeats benchmark items.

    Words are digits, letters and non-ASCII characters with A-Z lower-cased. A
    document word is hit if it lies in a run of ``passage`` words (or in a whole
    shorter item) that a benchmark item also has. One row per document id:
    (id, n_words, n_hit, items array of item ids). NULL texts have no words;
    items without words match nothing. Rows that repeat an id count as one
    document if their texts are equal; ids should be unique otherwise.
    """
    passages = stored(spark, benchmark_passages(benchmark, item_column, item_text_column, passage), "passages")
    lengths = sorted(row[0] for row in passages.select("length").distinct().collect())
    items = benchmark.select(alphanumeric_words(F.col(item_text_column)).alias("words"))
    marks = stored(
        spark,
        items.select(F.explode(winnowed(F.col("words"), passage)).alias("mark"))
        .union(passages.where(F.col("length") < passage).select("hash")).distinct(),
        "benchmark-marks")

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    words = texts.select("id", alphanumeric_words(F.col("text")).alias("words"))
    short = [run_hashes(F.col("words"), length) for length in lengths if length < passage]
    marked = words.select(
        "id", F.size("words").cast("long").alias("n_words"),
        F.explode_outer(F.concat(winnowed(F.col("words"), passage), *short)).alias("mark"))
    known = marks.withColumn("known", F.lit(True))
    judged = stored(
        spark,
        marked.join(known, "mark", "left").groupBy("id").agg(
            F.max("n_words").alias("n_words"), F.coalesce(F.bool_or("known"), F.lit(False)).alias("suspect")),
        "judged")

    suspects = stored(spark, judged.where("suspect").select("id"), "suspects")
    doubtful = texts.join(suspects, "id", "left_semi").select("id", alphanumeric_words(F.col("text")).alias("words"))
    windows = doubtful.select("id", F.explode(F.concat(*[
        F.transform(run_hashes(F.col("words"), length), lambda hash, at: F.struct(
            at.alias("at"), F.lit(length).alias("length"), hash.alias("hash")))
        for length in lengths
    ] or [F.array().cast("array<struct<at:int,length:int,hash:bigint>>")])).alias("run")).select("id", "run.*")
    hits = stored(spark, windows.join(passages.select("hash").distinct(), "hash", "left_semi"), "hits")
    covered = hits.groupBy("id").agg(covered_words(F.collect_set(F.struct("at", "length"))).alias("n_hit"))
    found = (
        hits.select("id", "hash").distinct().join(passages.select("hash", "item_id"), "hash")
        .groupBy("id").agg(F.collect_set("item_id").alias("items")))
    return (
        judged.join(covered, "id", "left").join(found, "id", "left")
        .select(F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                "items"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark passage, with all their columns. Rows with a NULL id stay."""
    id_column = options.get("id_column", "doc_id")
    report = contamination(spark, docs, benchmark, **options)
    bad = stored(spark, report.where("n_hit > 0").select(id_column), "contaminated")
    return docs.join(bad, id_column, "left_anti")
