"""Clusters, manifests and repeated passages against brute force, on small made-up rows with nulls and copies."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

from cumulus.llm import centroids, merkle, queries, repeats
from cumulus.llm.rolling import run_hashes, word_hashes

# Extra columns whose names the operators also use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, at int, digest string, mark string, tree string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(rng: random.Random, count: int) -> list[str]:
    return [rng.choice("abcdefgh") + rng.choice(("x", "Ý", "z,")) for _ in range(count)]


def documents() -> list[tuple]:
    """Random texts that share passages of about 50 words, with whole copies and odd texts."""
    rng = random.Random(1)
    shared = [words_of(rng, 60) for _ in range(5)]
    texts: list[str | None] = []
    for _ in range(60):
        words = words_of(rng, rng.randrange(120))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)[rng.randrange(12) : rng.randrange(48, 61)]
        texts.append(" ".join(words))
    texts += [texts[7], texts[7], None, "", " \t\n", f"\n{texts[8]}  x\n", " ".join(["la"] * 300), " ".join(["la"] * 70)]
    return [(i, text, "en", (None, "", "b", "b", "b", "é")[i % 6], i, 1, "d", "m", "t") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def without_repeats(texts: dict[int, str | None], passage: int) -> dict[int, tuple[int, int, str]]:
    split = {i: (text or "").split() for i, text in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(split):
        for at in range(len(split[i]) - passage + 1):
            first.setdefault(tuple(split[i][at : at + passage]), i)
    expected = {}
    for i, words in split.items():
        gone = {at + j for at in range(len(words) - passage + 1) if first[tuple(words[at : at + passage])] < i
                for j in range(passage)}
        expected[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    return expected


@pytest.mark.parametrize("passage,piece,part", [(50, 300, 500), (50, 10**6, 10**6), (7, 200, 300)])
def test_repeated_passages(spark, passage, piece, part):
    rows = documents()
    table = spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(4)
    expected = without_repeats({row[0]: row[1] for row in rows}, passage)
    found = repeats.remove_repeats(spark, table, passage, piece_words=piece, range_words=part).collect()
    assert len(found) == len(rows) + 1
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == expected
    for row in found:
        assert sum(span["stop"] - span["start"] for span in row["spans"]) == row["n_removed"]


def test_repeats_of_odd_rows(spark, empty):
    text = " ".join(words_of(random.Random(2), 80))
    # The NULL id takes nothing from others; two texts with one id are judged apart.
    rows = [(None, text), (1, text), (2, text), (2, "other words"), (3, f"new {text}")]
    found = repeats.remove_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_removed"]) for r in found) == [
        ("1", 80, 0), ("2", 2, 0), ("2", 80, 80), ("3", 81, 80), ("None", 80, 0)]
    assert repeats.remove_repeats(spark, empty).count() == 0


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    texts = [b"one two  one", b"", b"\ttwo\n", b"a-word-longer-than-a-block-of-the-test two"]
    hashes, bounds = word_hashes(texts)
    assert bounds.tolist() == [0, 3, 3, 4, 6]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] == hashes[5] and len(set(hashes.tolist())) == 3
    monkeypatch.setattr("cumulus.llm.rolling.BLOCK_BYTES", 7)
    again, _ = word_hashes(texts)
    assert (again == hashes).all()
    assert run_hashes(hashes, 1)[0] == run_hashes(hashes[2:], 1)[0]


def test_nearest_centroid_is_exact():
    rng = np.random.default_rng(0)
    vectors, listed = rng.integers(-40, 40, (3000, 8)), rng.integers(-40, 40, (13, 8))
    listed[5] = listed[2]
    distances = ((vectors[:, None] - listed[None]) ** 2).sum(2)
    cluster, distance = centroids.nearest_centroids(vectors, listed)
    assert (cluster == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(i % 3, 0.4, 4)).tolist(), 7) for i in range(200)]
    odd = [(200, None, 1), (201, [1.0] * 3, 1), (202, [1.0, None, 1.0, 1.0], 1), (203, [float("nan")] * 4, 1),
           (204, [float("inf"), 0.0, 0.0, 0.0], 1), rows[5]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, cluster int").repartition(3)
    cells = {i: [int(np.floor(256 * x)) for x in vector] for i, vector, _ in rows}
    members = [*cells, 5]
    current = [cells[i] for i in sorted(members, key=lambda i: sha(f"2:{i}"))[:6]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), n) for n, c in enumerate(current))

    for _ in range(3):
        chosen = [(nearest(cells[i])[1], cells[i]) for i in members]
        current = [
            [sum(axis) // len(own) for axis in zip(*own)] if (own := [v for n, v in chosen if n == number]) else old
            for number, old in enumerate(current)]
    assigned, found = centroids.cluster_vectors(spark, table, clusters=6, rounds=3, dimensions=4)
    assert found == current
    result = assigned.collect()
    assert len(result) == len(members)
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in result} == {i: nearest(cells[i]) for i in members}
    inertia = centroids.cluster_inertia(assigned).collect()
    assert sum(r["cluster_inertia"] for r in inertia) == inertia[0]["inertia"] == sum(r["distance"] for r in result)

    nothing, none = centroids.cluster_vectors(spark, table.limit(0), dimensions=4)
    assert nothing.count() == 0 and none == []


def record(row: tuple, text: str | None) -> str:
    fields = (row[0], row[3], row[2], row[4], text)
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


def path_of(nodes: list[str], at: int) -> str:
    path = ""
    while len(nodes) > 1:
        start = at - at % 16
        path += "".join(nodes[start:at] + nodes[at + 1 : start + 16])
        nodes, at = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)], at // 16
    return path


def test_manifest_against_plain_tree(spark, tmp_path):
    # The largest source has more leaves than a branch, and there are more sources than a run is wide.
    rows = [(i, f"Text {i}" if i % 11 else None, None if i % 5 == 0 else "en",
             None if i % 9 == 0 else "Zoë" if i % 90 == 1 else "hot" if i % 4 else f"s{i % 40}", i, 1, "", "", "")
            for i in range(7000)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    trees: dict[str | None, list[tuple]] = {}
    for row in rows:
        trees.setdefault(row[3], []).append(row)
    assert len(trees["hot"]) > merkle.BRANCH
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [record(row, row[1]) for row in trees[s]] for s in order}
    subroots = [root_of(leaves[s]) for s in order]
    root = root_of(subroots)

    found = {r["doc_id"]: r for r in queries.manifest_proofs(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for number, source in enumerate(order):
        for at, row in enumerate(trees[source]):
            tampered = bool(zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1])
            result = found[row[0]]
            assert (result["leaf"], result["subroot"], result["root"], result["verified"]) == (
                leaves[source][at], subroots[number], root, not tampered)
            # Hashing the whole tree again for a leaf is slow, so only some are followed to the root.
            if at % 150 == 0 or at == len(trees[source]) - 1:
                now, tops = leaves[source].copy(), subroots.copy()
                now[at] = record(row, row[1].lower()) if tampered else now[at]
                tops[number] = root_of(now)
                proof = sha(path_of(leaves[source], at) + path_of(subroots, number))
                assert (result["folded_root"], result["proof_sha256"]) == (root_of(tops), proof)


def test_manifest_of_odd_rows(spark, empty):
    records = "id long, source string, digest string"
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (2, None, "z")]
    found = merkle.fold_records(merkle.build_manifest(spark, spark.createDataFrame(rows, records))).collect()
    a = sha("yxx")
    assert {r["root"] for r in found} == {r["folded_root"] for r in found} == {sha("z" + a)}
    assert sorted((str(r["id"]), r["subroot"]) for r in found) == [("1", a), ("1", a), ("2", "z"), ("None", a)]
    single = merkle.fold_records(merkle.build_manifest(spark, spark.createDataFrame(rows[:1], records))).first()
    assert single["root"] == single["subroot"] == "x" and single["proof"] == sha("")
    assert merkle.fold_records(merkle.build_manifest(spark, spark.createDataFrame([], records))).count() == 0
