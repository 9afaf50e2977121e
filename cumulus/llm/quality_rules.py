"""Quality rules over whole texts, run as a short-circuit cascade.

Each rule is a boolean column that is true for a text to reject. The order of
the rules never changes which texts are kept, only what it costs to find out:
every rule is tried on a small sample, and the rules that reject most texts per
second of work go first, so later rules see only the texts that are left.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.session import stored
from cumulus.llm.text import covered_words, let, positions, whitespace_words

SYMBOLS = r"[^#*$%&|<>]+"
REPEAT_WINDOW = 3


def repeated_window_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside runs of ``window`` words that occur more than once in the text.

    A run's 64-bit hash is moved up by as many bits as the text's positions
    need, and its position fills the gap. One sort of plain integers then
    brings equal runs together. Should two different runs have met there, the
    text's runs are sorted by their words instead, so the count is always exact.
    """

    def run(words: Column, at: Column) -> list[Column]:
        return [F.get(words, at + j) for j in range(window)]

    def tagged(words: Column, bits: Column) -> Column:
        return F.sort_array(F.transform(
            positions(F.size(words) - (window - 1)),
            lambda i: _shift("shiftleft", F.xxhash64(*run(words, i)), bits).bitwiseOR(i.cast("long")),
        ))

    def covered(pairs: Column, place: Callable[[Column], Column]) -> Column:
        again = F.array_distinct(F.concat(pairs, F.transform(pairs, lambda i: i + 1)))
        return covered_words(F.transform(again, lambda i: F.struct(
            place(i).alias("at"), F.lit(window).alias("length"))))

    def by_words(words: Column) -> Column:
        runs = F.sort_array(F.transform(
            positions(F.size(words) - (window - 1)),
            lambda i: F.struct(F.array(*run(words, i)).alias("run"), i.cast("long").alias("at"))))
        return let(runs, lambda runs: covered(
            F.filter(positions(F.size(runs) - 1), lambda i: F.get(runs, i)["run"] == F.get(runs, i + 1)["run"]),
            lambda i: F.get(runs, i)["at"]))

    def by_hashes(words: Column, runs: Column, bits: Column) -> Column:
        def place(i: Column) -> Column:
            return F.get(runs, i).bitwiseAND(_shift("shiftleft", F.lit(1).cast("long"), bits) - 1)

        def differ(i: Column) -> Column:
            here, there = (run(words, place(at).cast("int")) for at in (i, i + 1))
            return reduce(or_, (a != b for a, b in zip(here, there)))

        pairs = F.filter(
            positions(F.size(runs) - 1),
            lambda i: _shift("shiftright", F.get(runs, i).bitwiseXOR(F.get(runs, i + 1)), bits) == 0,
        )
        return let(pairs, lambda pairs: F.when(F.exists(pairs, differ), by_words(words)).otherwise(covered(pairs, place)))

    return let(words, lambda words: let(
        F.length(F.bin(F.size(words))), lambda bits: let(
            tagged(words, bits), lambda runs: by_hashes(words, runs, bits))))


def _shift(direction: str, value: Column, bits: Column) -> Column:
    return F.call_function(direction, value, bits)


def text_measures(text: Column, words: Column | None = None) -> dict[str, Column]:
    """Counts that the rules judge. A NULL text counts as an empty one.

    ``words`` may name a column that already holds the text's words. Without
    it each measure cuts the text itself, and so costs nothing until it is
    needed.
    """
    words = whitespace_words(text) if words is None else words
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long"),
        "n_repeat_words": repeated_window_words(words),
        "n_capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long"),
    }


def base_rules(m: Mapping[str, Column]) -> dict[str, Column]:
    """Rules that every corpus gets: too short, or mostly repeated phrases."""
    return {
        "few_words": m["n_words"] < 50,
        "repeated_phrases": m["n_repeat_words"] * 100 > m["n_words"] * 50,
    }


def style_rules(m: Mapping[str, Column]) -> dict[str, Column]:
    """Rules against text that is not running prose."""
    return {
        "symbols": m["n_symbols"] * 10 > m["n_words"] * 3,
        "shouting": m["n_capitals"] * 10 > m["word_chars"] * 3,
        "repeated_lines": m["n_dup_lines"] * 10 > m["n_lines"] * 5,
        "word_length": (m["word_chars"] < m["n_words"] * 2) | (m["word_chars"] > m["n_words"] * 25),
    }


def sample_texts(
    spark: SparkSession, docs: DataFrame, text_column: str, rows: int = 200, longest: int = 100_000
) -> DataFrame:
    """The first ``rows`` texts of at most ``longest`` characters, to measure rules on.

    Reads only as many partitions as it takes to find them.
    """
    texts = docs.select(text_column).where(F.length(text_column) <= longest).take(rows)
    return spark.createDataFrame([tuple(row) for row in texts], f"`{text_column}` string")


def cascade_order(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Rule names by texts rejected per second of work, most first, each rule run alone on a sample.

    The sample decides only the order, so it changes the speed and never a verdict.
    """
    sample.agg(F.count("*")).collect()
    gain = {}
    for name, rejects in rules.items():
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        gain[name] = rejected / (time.perf_counter() - start)
    return sorted(rules, key=lambda name: (-gain[name], name))


def passes(rules: Mapping[str, Column], order: list[str]) -> Column:
    """True when no rule rejects the row. Stops at the first rule that does."""
    verdict = F
    for name in order:
        verdict = verdict.when(rules[name], F.lit(False))
    return F.lit(True) if verdict is F else verdict.otherwise(F.lit(True))


def keep_good_texts(spark: SparkSession, docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that pass every rule, with their columns as they were.

    A NULL or empty text has no words and is rejected. Repeated rows are judged
    alike and all stay or all go. An empty table gives an empty table.
    """
    text = F.col(text_column)
    alone = text_measures(text)
    sample = sample_texts(spark, docs, text_column)
    order = cascade_order(sample, base_rules(alone) | style_rules(alone))

    def verdict(words: Column) -> Column:
        measures = text_measures(text, words)
        return passes(base_rules(measures) | style_rules(measures), order)

    return docs.where(let(whitespace_words(text), verdict))


def judge_texts(
    spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document's measures and the cascade's verdict, for reports and tuning.

    One row per input row: the id, the measures, ``base_failed`` (a base rule
    rejects it) and ``kept`` (no rule rejects it). Other columns are left out,
    so clashing names don't matter. The order of the rules comes from the full
    cost of each, cutting the text included.
    """
    texts = docs.select(F.col(id_column), F.col(text_column).alias("_text"))
    alone = text_measures(F.col("_text"))
    order = cascade_order(sample_texts(spark, texts, "_text"), base_rules(alone) | style_rules(alone))
    reported = {name: column for name, column in text_measures(F.col("_text"), F.col("_words")).items()
                if name != "n_capitals"}
    known = {name: F.col(name) for name in reported} | {"n_capitals": alone["n_capitals"]}
    base = base_rules(known)
    return (
        texts.withColumn("_words", whitespace_words(F.col("_text")))
        .select(id_column, "_text", *[column.alias(name) for name, column in reported.items()])
        .select(
            id_column, *reported,
            (base["few_words"] | base["repeated_phrases"]).alias("base_failed"),
            passes(base | style_rules(known), order).alias("kept"),
        )
    )
