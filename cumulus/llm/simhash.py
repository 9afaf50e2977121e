"""Near-duplicate detection on SimHash fingerprints.

Texts whose 64-bit fingerprints differ in few bits are linked, and documents
that links connect form one group. Links are found with an inverted index on
the fingerprint's bytes: fingerprints at most ``max_bits`` bits apart agree in
at least ``8 - max_bits`` of their 8 bytes. One half of the fingerprint then
holds at least half of the agreeing bytes, so the index keys are all byte
combinations of that size within either half. Fingerprints that meet under a
key are tallied for agreeing bytes, and those that reach the guaranteed count
are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.components import connected_components
from cumulus.session import stored

# Fingerprints compared together; a key with more is split into blocks that meet in pairs.
BLOCK_ROWS = 20_000
_HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a whole text over word shingles, repeats included; 0 for a text without words.

    A-Z count as a-z. A bit is set when it is set in more than half of the
    shingles' XXH64 hashes (seed 42). Fewer words than a shingle make one short shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(run), 42) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int = 3) -> DataFrame:
    """(id, fingerprint long) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (text_fingerprint(text.as_py(), shingle) for text in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def byte_keys(fingerprint: str, max_bits: int) -> F.Column:
    """One (part, key) per byte combination under which close fingerprints must meet."""
    together = (8 - max_bits + 1) // 2
    masks = [
        sum(0xFF << (8 * byte) for byte in chosen)
        for half in (range(4), range(4, 8)) for chosen in combinations(half, together)
    ]
    signed = [mask - (1 << 64) if mask >= 1 << 63 else mask for mask in masks]
    return F.array(*[
        F.struct(F.lit(part).alias("part"), F.col(fingerprint).bitwiseAND(F.lit(mask).cast("long")).alias("key"))
        for part, mask in enumerate(signed)
    ])


def spanning_links(values: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect exactly what all links of at most ``max_bits`` bits connect.

    Walks outward from one fingerprint at a time and compares it only with those
    not reached yet, so a group of many near copies gives one link for each
    member and not one for each pair. Returns index arrays (from, to).
    """
    sources, targets = [], []
    left, queue = np.arange(1, len(values)), [0]
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
            continue
        at = queue.pop()
        differing = values[left] ^ values[at]
        shared_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        close = shared_bytes >= 8 - max_bits
        close[close] = np.bitwise_count(differing[close]) <= max_bits
        found = left[close]
        if len(found):
            sources.append(np.full(len(found), at))
            targets.append(found)
            queue.extend(found)
            left = left[~close]
    return sources, targets


def _links_of_sorted_runs(max_bits: int):
    """Links within each run of rows that share (part, key, a, b); rows must come sorted by them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: np.ndarray | None = None
        for batch in batches:
            rows = np.column_stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch])
            rows = rows if held is None else np.concatenate([held, rows])
            if not len(rows):
                continue
            starts = np.flatnonzero(np.append(True, (rows[1:, :4] != rows[:-1, :4]).any(1)))
            yield links(rows, starts)
            held = rows[starts[-1]:]
        if held is not None and len(held):
            yield links(held, np.array([0, len(held)]))

    def links(rows: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        values, ids = rows[:, 4].astype(np.uint64), rows[:, 5]
        sources, targets = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if stop - start > 1:
                a, b = spanning_links(np.ascontiguousarray(values[start:stop]), max_bits)
                sources += [x + start for x in a]
                targets += [x + start for x in b]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[np.concatenate(sources)]), pa.array(ids[np.concatenate(targets)])], names=["u", "v"])

    return run


def fingerprint_links(unique: DataFrame, max_bits: int = 3, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (u, v) between rows (rep long, fingerprint long) with fingerprints at most ``max_bits`` apart.

    Not every close pair is listed, but whatever close pairs connect, the links connect.
    A key that many fingerprints share is split into blocks; every two blocks
    meet in a task of their own, so no pair is missed and no task grows with the key.
    """
    postings = unique.select("rep", "fingerprint", F.explode(byte_keys("fingerprint", max_bits)).alias("at"))
    postings = postings.select("at.part", "at.key", "fingerprint", "rep")
    sizes = postings.groupBy("part", "key").count().where("count > 1")
    blocks = F.ceil(F.col("count") / block_rows).cast("int")
    own = F.pmod(F.hash("fingerprint"), F.col("blocks"))
    cells = postings.join(sizes, ["part", "key"]).withColumn("blocks", blocks).select(
        "part", "key", "fingerprint", "rep",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                              lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b"))
                              )).alias("cell"))
    rows = cells.select("part", "key", "cell.a", "cell.b", "fingerprint", "rep")
    keys = ["part", "key", "a", "b"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _links_of_sorted_runs(max_bits), "u long, v long")


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, shingle: int = 3, max_bits: int = 3,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The near-duplicate group of every document: (doc_id, fingerprint long, component_id).

    ``component_id`` is the smallest id in the group, the document's own id if
    it has no near copy. NULL and empty texts have fingerprint 0 and are linked
    like any others. Repeated rows give repeated result rows. A row with a NULL
    id takes part with its text, but never names a group unless the group has no other id.
    Equal fingerprints are merged first, so exact copies cost nothing further.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7")
    prints = stored(spark, fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    unique = stored(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")), "unique-fingerprints")
    links = fingerprint_links(unique.where("rep is not null"), max_bits)
    groups = connected_components(spark, links)
    named = unique.join(groups, unique["rep"] == groups["vertex"], "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle: int = 3, max_bits: int = 3,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns.

    Of several rows with that id one stays. Rows with a NULL id can't be told
    apart and all stay.
    """
    groups = near_duplicate_groups(spark, docs, shingle, max_bits, id_column, text_column)
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(firsts, docs[id_column].cast("long") == firsts["_first"], "left_semi")
    return kept.dropDuplicates([id_column]).unionByName(docs.where(F.col(id_column).isNull()))
