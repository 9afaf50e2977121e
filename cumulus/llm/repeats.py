"""Find and remove long passages that documents repeat from earlier ones, word for word.

Every text is an earlier text's reference as well as a probe. References are
cut into blocks that don't overlap, half as long as the shortest passage, so
each passage holds a whole block wherever it starts. Every run of words of that
length, at any position, probes the blocks. Around each hit the match is then
extended over all positions that a passage can take, and what is equal in an
earlier document is joined to maximal repeats.

The probes are the bulk of the work: one for each word. They travel packed in
arrays, one for each piece of input and range of hashes. Blocks that several
texts of a piece share are noted in the piece and sent once, so a passage in a
third of all documents doesn't fill one task. Copies of a whole text count as
that text, under a hash of it, and only its first document is looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.rolling import WORD_BASES, run_hashes, text_bytes, word_hashes
from cumulus.session import stored

# Words probed together, and the number of probes that one task compares at a time.
PIECE_WORDS = 1 << 21
RANGE_WORDS = 1 << 20
_PACKED = "part int, texts binary, blocks binary"


def _groups(order: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts in the sorted order, and its end."""
    ranked = keys[order]
    return np.append(np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])), len(order))


def _probes(texts: dict[bytes, int], length: int, parts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Packed probes (part, marks of texts, hashes) of different texts, each with its mark.

    The lowest bit of a hash tells whether it is also a block. Negative parts
    hold hashes that several of the texts share.
    """
    marks = np.fromiter(texts.values(), np.int64, len(texts))
    words, bounds = word_hashes(list(texts))
    hashes = run_hashes(words, length)
    owner = np.repeat(np.arange(len(marks)), np.diff(bounds))[: len(hashes)]
    at = np.arange(len(hashes))
    inside = at + length <= bounds[owner + 1]
    owner, at = owner[inside], at[inside]
    keys = hashes[inside] >> np.uint64(1)
    blocks = (at - bounds[owner]) % length == 0
    if not len(keys):
        return

    order = np.argsort(keys, kind="stable")
    edges = _groups(order, keys)
    sizes = np.diff(edges)
    shared = owner[order[edges[:-1]]] != owner[order[edges[1:] - 1]]
    known = np.zeros(len(keys), bool)
    known[order[np.repeat(shared, sizes)]] = True
    blocks[order[edges[:-1]]] = np.logical_or.reduceat(blocks[order], edges[:-1])
    packed = (keys << np.uint64(1)) | blocks
    sent = np.zeros(len(keys), bool)
    sent[order[edges[:-1]]] = True

    part = (keys % np.uint64(parts)).astype(np.int64)
    for chosen, sign in ((sent, False), (known, True)):
        rows = np.flatnonzero(chosen)
        rows = rows[np.argsort(part[rows], kind="stable")]
        edges = _groups(np.arange(len(rows)), part[rows]) if len(rows) else [0]
        for start, stop in zip(edges[:-1], edges[1:]):
            own = rows[start:stop]
            to = int(part[own[0]])
            yield -1 - to if sign else to, marks[owner[own]], packed[own]


def _packed_probes(length: int, parts: int, piece_words: int):
    """For batches (mark, text): the packed probes of their texts, equal texts of a piece only once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[bytes, int] = {}
        held = 0

        def flush() -> pa.RecordBatch:
            rows = [(part, marks.tobytes(), hashes.tobytes()) for part, marks, hashes in _probes(texts, length, parts)]
            columns = zip(*rows) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays(
                [pa.array(list(column), kind) for column, kind in zip(columns, (pa.int32(), pa.binary(), pa.binary()))],
                names=["part", "texts", "blocks"])

        for batch in batches:
            for mark, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                if text not in texts:
                    held += len(text)
                    texts[text] = mark
                # A word and its space take about five bytes.
                if held > 5 * piece_words:
                    yield flush()
                    texts, held = {}, 0
        yield flush()

    return run


def _hits(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The blocks of one range of hashes that several texts hold, with each piece's text."""
    marks = np.frombuffer(b"".join(table.column("texts").to_pylist()), np.int64)
    packed = np.frombuffer(b"".join(table.column("blocks").to_pylist()), np.uint64)
    keys = packed >> np.uint64(1)
    if key[0].as_py() >= 0:
        order = np.argsort(keys)
        edges = _groups(order, keys)
        own, starts = marks[order], edges[:-1]
        several = np.minimum.reduceat(own, starts) != np.maximum.reduceat(own, starts)
        is_block = np.logical_or.reduceat((packed[order] & np.uint64(1)).astype(bool), starts)
        found = order[np.repeat(several & is_block, np.diff(edges))]
        marks, keys = marks[found], keys[found]
    return pa.table({"text_mark": marks, "block": keys.astype(np.int64)})


def _passages(length: int, passage: int):
    """For batches (doc, mark, text, blocks): every passage that holds one of the blocks, hashed twice.

    ``place`` packs the text's mark and the passage's first word.
    """

    def windows(text: bytes, blocks: np.ndarray) -> tuple[np.ndarray, ...]:
        words, _ = word_hashes([text])
        blocks = np.sort(blocks)
        hashes = (run_hashes(words, length) >> np.uint64(1)).astype(np.int64)
        at = np.flatnonzero(blocks[np.minimum(np.searchsorted(blocks, hashes), len(blocks) - 1)] == hashes)
        # A passage that holds the hit starts at most this far before it.
        ahead = passage - length
        change = np.bincount(np.maximum(at - ahead, 0), minlength=len(words) + 1) - np.bincount(at + 1, minlength=len(words) + 1)
        starts = np.flatnonzero(np.cumsum(change)[: max(0, len(words) - passage + 1)])
        return starts, *[run_hashes(words, passage, base)[starts].view(np.int64) for base in WORD_BASES]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        sizes = [len(starts) for _, _, (starts, _, _) in rows]
        docs, marks = (np.repeat(np.array([row[i] for row in rows], np.int64), sizes) for i in (0, 1))
        starts, first, second = (np.concatenate([np.empty(0, np.int64), *[row[2][i] for row in rows]]) for i in range(3))
        return pa.RecordBatch.from_arrays(
            [pa.array(docs), pa.array(marks << 32 | starts), pa.array(first), pa.array(second)],
            names=["doc", "place", "first", "second"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for i, (doc, mark, text) in enumerate(zip(
                    batch.column(0).to_pylist(), batch.column(1).to_pylist(), text_bytes(batch.column(2)))):
                rows.append((doc, mark, windows(text, batch.column(3)[i].values.to_numpy())))
                held += len(rows[-1][2][0])
                if held > PIECE_WORDS // 8:
                    yield packed(rows)
                    rows, held = [], 0
        yield packed(rows)

    return run


def _without_repeats(passage: int):
    """For batches (row id, text, is a copy, starts): words, removed words, their spans and the text left."""
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def judge(text: bytes, copy: bool | None, starts: list[int] | None) -> tuple[int, int, list[dict], bytes]:
        words = text.split()
        if copy and len(words) >= passage:
            spans = [{"start": 0, "stop": len(words)}]
        else:
            spans = []
            for start in sorted(starts or []):
                if spans and start <= spans[-1]["stop"]:
                    spans[-1]["stop"] = start + passage
                else:
                    spans.append({"start": start, "stop": start + passage})
        kept, at = [], 0
        for span in spans:
            kept += words[at : span["start"]]
            at = span["stop"]
        kept += words[at:]
        return len(words), len(words) - len(kept), spans, b" ".join(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge(*row) for row in zip(
                text_bytes(batch.column(1)), batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            words, removed, spans, kept = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, spans_type),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc", "n_words", "n_removed", "spans", "kept"])

    return run


def short_mark(text: str) -> Column:
    """31 bits of a text's hash."""
    return F.xxhash64(text).bitwiseAND(F.lit(0x7FFFFFFF)).alias("mark")


def repeated_passages(
    spark: SparkSession, docs: DataFrame, passage: int = 50, id_column: str = "doc_id", text_column: str = "text",
    piece_words: int = PIECE_WORDS, range_words: int = RANGE_WORDS,
) -> DataFrame:
    """Where documents repeat earlier ones: (doc, mark, copy boolean, starts array<int>).

    A row for each document with a repeat; ``starts`` are the first words of
    all repeated passages. A document whose whole text is a copy of an earlier
    one has ``copy`` set instead. ``mark`` is ``short_mark`` of the text, which
    tells apart texts that share an id.
    """
    length = (passage + 1) // 2
    text_mark = F.xxhash64("text").alias("text_mark")
    # A passage of so many words has at least as many characters and the spaces between them.
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")).where(
        F.col("doc").isNotNull() & (F.length("text") >= 2 * passage - 1))
    texts = stored(spark, rows.select(
        "doc", text_mark, F.md5("text").alias("digest"), F.octet_length("text").cast("long").alias("bytes")), "texts")
    firsts = stored(
        spark, texts.groupBy("text_mark", "digest").agg(F.min("doc").alias("original"), F.count("*").alias("rows")), "first-copies")
    copies = texts.join(firsts.where("rows > 1"), ["text_mark", "digest"]).where("doc > original")

    total = texts.agg(F.sum("bytes")).first()[0] or 0
    parts = max(1, total // (5 * range_words))
    probes = rows.select(text_mark, "text").mapInArrow(_packed_probes(length, parts, piece_words), _PACKED)
    hits = stored(spark, probes.groupBy("part").applyInArrow(_hits, "text_mark long, block long"), "block-hits")
    blocks = hits.groupBy("text_mark").agg(F.collect_set("block").alias("blocks"))
    suspects = stored(spark, blocks.join(firsts, "text_mark").select(
        F.col("original").alias("doc"), "text_mark", "blocks"), "suspects")
    windows = stored(
        spark,
        rows.withColumn("text_mark", text_mark).join(suspects, ["doc", "text_mark"])
        .select("doc", short_mark("text"), "text", "blocks").mapInArrow(
            _passages(length, passage), "doc long, place long, first long, second long"), "passages")
    # Stored on its own, so that the join can split a passage that very many documents share.
    earliest = stored(
        spark,
        windows.groupBy("first", "second").agg(F.min("doc").alias("original"), F.max("doc").alias("latest"))
        .where("latest > original").drop("latest"), "repeated-passages")
    repeats = (
        windows.join(earliest, ["first", "second"]).where("doc > original")
        .groupBy("doc", F.shiftright("place", 32).alias("mark")).agg(
            F.collect_set(F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")).alias("starts")))
    whole = copies.select("doc", F.col("text_mark").bitwiseAND(F.lit(0x7FFFFFFF)).alias("mark")).distinct()
    return stored(spark, repeats.select("doc", "mark", F.lit(False).alias("copy"), "starts").unionByName(
        whole.select("doc", "mark", F.lit(True).alias("copy"), F.lit(None).cast("array<int>").alias("starts"))), "repeats")


def remove_repeats(
    spark: SparkSession, docs: DataFrame, passage: int = 50, id_column: str = "doc_id", text_column: str = "text", **options,
) -> DataFrame:
    """Every document without the passages it repeats: (id, n_words, n_removed, spans, kept).

    A word is removed if it lies in ``passage`` consecutive words that also
    stand in a document with a smaller id. ``spans`` are the maximal repeats,
    from word ``start`` to before word ``stop``; ``kept`` are the words left,
    joined by single spaces. Words stand between ASCII white space. All
    documents are compared as they came, not as they are left. A NULL or empty
    text has no words. Repeated rows don't repeat each other, as their ids are
    equal; a row with a NULL id neither loses words nor takes them from others.
    """
    repeats = repeated_passages(spark, docs, passage, id_column, text_column, **options)
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    return rows.withColumn("mark", short_mark("text")).join(repeats, ["doc", "mark"], "left").select(
        "doc", "text", "copy", "starts").mapInArrow(
        _without_repeats(passage),
        "doc long, n_words long, n_removed long, spans array<struct<start:int,stop:int>>, kept string",
    ).withColumnRenamed("doc", id_column)
