"""Exact histogram of encoded document lengths.

Documents are encoded once and counted by length. Running and suffix sums over
the histogram then answer, for every context limit, how many documents and
tokens there are, where quantiles lie and how many tokens truncation leaves.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# How the byte-pair vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# White space this long is encoded apart: matching it with the pattern takes memory for every character.
LONG_SPACE = 1 << 16

_counters: dict[int, Callable[[str], int]] = {}


def token_counter(ranks: bytes, long_space: int = LONG_SPACE) -> Callable[[str], int]:
    """A function that counts a text's tokens, for a rank file's content."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    words, spaces = (
        tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=merges, special_tokens={}).encode_ordinary
        for pattern in (SPLIT_PATTERN, r"\s+"))
    # The vocabulary's white space does not include the four separator characters.
    long_run = re.compile(r"[^\S\x1C-\x1F]{%d,}" % long_space)

    def count(text: str) -> int:
        total, at = 0, 0
        for run in long_run.finditer(text) if len(text) >= long_space else ():
            # The last space before a word belongs to the word.
            stop = run.end() - (run.end() < len(text))
            total += len(words(text[at : run.start()])) + len(spaces(text[run.start() : stop]))
            at = stop
        return total + len(words(text[at:]))

    return count


def _counter(ranks: bytes) -> Callable[[str], int]:
    """The counter for a rank file's content, built once in each worker."""
    key = hash(ranks)
    if key not in _counters:
        _counters[key] = token_counter(ranks)
    return _counters[key]


def encoded_lengths(docs: DataFrame, ranks: bytes, text_column: str = "text") -> DataFrame:
    """(n_tokens long), one row per document; NULL and empty texts have 0 tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(ranks)
        for batch in batches:
            lengths = np.fromiter((count(text.as_py() or "") for text in batch.column(0)), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(lengths)], names=["n_tokens"])

    return docs.select(text_column).mapInArrow(run, "n_tokens long")


def length_histogram(
    spark: SparkSession, docs: DataFrame, vocabulary: str | None = None, text_column: str = "text"
) -> DataFrame:
    """One row per encoded length that occurs, usable as a context limit.

    - ``n_tokens``: the length; ``n_docs``: documents of that length
    - ``docs_upto``, ``tokens_upto``: documents no longer than it, and their tokens
    - ``docs_beyond``: longer documents
    - ``quantile``: share of all documents no longer than it
    - ``truncated_tokens``: tokens left if every document is cut to this length

    ``vocabulary`` is a rank file that the driver can read; by default the
    50k byte-pair one in the folder that TOKENIZER_DIR names. Its bytes travel with the
    task, so executors need no copy. The histogram has at most as many rows as
    the longest document has tokens. An empty table gives no rows.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    with open(path, "rb") as file:
        ranks = file.read()
    histogram = encoded_lengths(docs, ranks, text_column).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    upto, everything = Window.orderBy("n_tokens"), Window.partitionBy()
    return (
        histogram.select(
            "n_tokens", "n_docs", F.sum("n_docs").over(upto).alias("docs_upto"),
            F.sum(F.col("n_docs") * F.col("n_tokens")).over(upto).alias("tokens_upto"),
            F.sum("n_docs").over(everything).alias("docs"))
        .withColumn("docs_beyond", F.col("docs") - F.col("docs_upto"))
        .withColumn("quantile", F.col("docs_upto") / F.col("docs"))
        .withColumn("truncated_tokens", F.col("tokens_upto") + F.col("docs_beyond") * F.col("n_tokens"))
        .drop("docs"))
