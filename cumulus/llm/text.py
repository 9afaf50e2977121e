"""Column expressions that cut texts into words and hash runs of words, all inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]+"
# Everything that is not a digit, a lower-case ASCII letter or a non-ASCII character.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _cut(text: Column, separators: str, edges: str) -> Column:
    """Split at runs of separators, without the empty words that separators at the ends would leave."""
    trimmed = F.btrim(text, F.lit(edges))
    return F.when(trimmed != "", F.split(trimmed, separators)).otherwise(F.array().cast("array<string>"))


def whitespace_words(text: Column) -> Column:
    """The words between ASCII white space; a NULL text has none."""
    return _cut(F.coalesce(text, F.lit("")), WHITESPACE, " \t\n\v\f\r")


def alphanumeric_words(text: Column) -> Column:
    """Words of digits, letters and non-ASCII characters, A-Z lower-cased; a NULL text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    others = "".join(c for c in map(chr, range(128)) if c not in string.digits + string.ascii_lowercase)
    return _cut(lowered, NOT_ALPHANUMERIC, others)


def positions(count: Column) -> Column:
    """0 .. count-1, empty for a count of zero or less."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def run_hashes(words: Column, length: int) -> Column:
    """64-bit hash of every run of ``length`` consecutive words, in order of position.

    The length is part of the hash, so runs of different lengths never meet.
    """
    return F.transform(
        positions(F.size(words) - (length - 1)),
        lambda i: F.xxhash64(F.lit(length), *[F.get(words, i + j) for j in range(length)]),
    )


def covered_words(runs: Column) -> Column:
    """How many words the runs, structs (at, length), cover together."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))

    def extend(state: Column, run: Column) -> Column:
        stop = F.greatest(state["end"], run["at"].cast("long") + run["length"])
        fresh = F.greatest(F.lit(0).cast("long"), stop - F.greatest(state["end"], run["at"].cast("long")))
        return F.struct((state["total"] + fresh).alias("total"), stop.alias("end"))

    return F.aggregate(F.sort_array(runs), start, extend, lambda state: state["total"])
