"""Bounded samples of labelled texts to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1


def is_held_out(id_column: str = "doc_id") -> F.Column:
    """True for ids whose labels no model may learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(FOLDS)) == HELD_OUT_FOLD, F.lit(False))


def training_rows(
    docs: DataFrame, labels: DataFrame, label: str, most_rows: int, extra: tuple[str, ...] = (),
    id_column: str = "doc_id", text_column: str = "text",
) -> list:
    """At most ``most_rows`` labelled texts outside the held-out fold, as rows (text, label, *extra).

    The ids with the smallest hashes are taken, which is a random sample that
    reruns repeat. Rows with a NULL label are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & ~is_held_out(id_column)).select(id_column, F.col(label).alias("label"))
        .distinct().orderBy(F.xxhash64(id_column), id_column, "label").limit(most_rows))
    rows = docs.join(F.broadcast(chosen), id_column).select(
        F.coalesce(text_column, F.lit("")).alias("text"), "label", *extra, F.xxhash64(id_column).alias("order"))
    return sorted(rows.collect(), key=lambda row: (row["order"], row["text"]))
