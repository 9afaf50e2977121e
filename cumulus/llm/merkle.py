"""A manifest that proves what a dataset holds: a tree of SHA-256 digests.

Each record is a leaf. Per source, runs of 16 nodes are hashed into parents
until one is left, and the sources' top nodes likewise give the root. A parent
keeps a copy of its hash state from before each child. To see what the root
would be with another record in a leaf's place, the state before that leaf is
resumed with the new digest and the siblings to its right; those to its left
are never hashed again.

Nodes are grouped into branches of up to 4096, three levels high, and each
branch is one group of a Spark job. Its states live only inside that job. What
lies above a branch is the same for all its leaves and comes as one short path.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cumulus.session import stored

WIDTH = 16
HEIGHT = 3
BRANCH = WIDTH**HEIGHT
_PATH = "lefts array<string>, rights array<string>, subroot string, root string"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record's fields, each as its UTF-8 byte count, a colon and its text, or ``-`` for NULL."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def grow(digests: list[str]) -> tuple[list[str], list]:
    """One level up: the parents' digests, and for each child its parent's hash state before it."""
    parents, states = [], []
    nodes = iter(digests)
    while run := list(islice(nodes, WIDTH)):
        parent = sha256()
        for child in run:
            states.append(parent.copy())
            parent.update(child.encode())
        parents.append(parent.hexdigest())
    return parents, states


def branch_levels(digests: list[str], nodes: int) -> list[tuple[list[str], list]]:
    """The levels of a branch from the bottom, each with its digests and the states before them.

    ``nodes`` counts the nodes of the whole tree on the branch's bottom level. The last level has one digest.
    """
    levels = []
    while nodes > 1 and len(levels) < HEIGHT:
        above, states = grow(digests)
        levels.append((digests, states))
        digests, nodes = above, -(-nodes // WIDTH)
    return [*levels, (digests, [])]


def siblings(digests: list[str], at: int) -> tuple[str, str]:
    """The other digests of a node's run, joined: those to its left and those to its right."""
    start = at - at % WIDTH
    return "".join(digests[start:at]), "".join(digests[at + 1 : start + WIDTH])


def _sorted(table: pa.Table) -> pa.Table:
    return table.sort_by("at")


def _tops(table: pa.Table) -> pa.Table:
    """The top digest of one branch."""
    rows = _sorted(table)
    nodes = rows.column("nodes")[0].as_py()
    (top,), _ = branch_levels(rows.column("digest").to_pylist(), nodes)[-1]
    return pa.table({
        "tree": rows.column("tree").slice(0, 1), "at": pa.array([rows.column("at")[0].as_py() // BRANCH]),
        "nodes": pa.array([-(-nodes // BRANCH)]), "digest": [top]})


def _path_rows(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The siblings on the way from each node of a branch to the root, level by level."""
    rows, (path,) = _sorted(nodes), above.to_pylist()
    levels = branch_levels(rows.column("digest").to_pylist(), rows.column("nodes")[0].as_py())[:-1]
    lefts, rights = [], []
    for at in range(len(rows)):
        own = [siblings(digests, at // WIDTH**level) for level, (digests, _) in enumerate(levels)]
        lefts.append([left for left, _ in own] + path["lefts"])
        rights.append([right for _, right in own] + path["rights"])
    return pa.table({
        "tree": rows.column("tree"), "at": rows.column("at"), "digest": rows.column("digest"), "lefts": lefts,
        "rights": rights, "subroot": [path["subroot"]] * len(rows), "root": [path["root"]] * len(rows)})


def _folded_rows(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """For each leaf the digest of its siblings up to the root, and the root with ``found`` in its place."""
    rows, (path,) = _sorted(leaves), above.to_pylist()
    levels = branch_levels(rows.column("digest").to_pylist(), rows.column("nodes")[0].as_py())[:-1]
    outer = "".join(left + right for left, right in zip(path["lefts"], path["rights"])).encode()
    resumed = [(sha256(left.encode()), right) for left, right in zip(path["lefts"], path["rights"])]
    proofs, roots = [], []
    for at, node in enumerate(rows.column("found").to_pylist()):
        proof = sha256()
        for level, (digests, states) in enumerate(levels):
            place = at // WIDTH**level
            left, right = siblings(digests, place)
            proof.update((left + right).encode())
            state = states[place].copy()
            state.update((node + right).encode())
            node = state.hexdigest()
        proof.update(outer)
        for before, right in resumed:
            state = before.copy()
            state.update((node + right).encode())
            node = state.hexdigest()
        proofs.append(proof.hexdigest())
        roots.append(node)
    return pa.table({
        "id": rows.column("id"), "leaf": rows.column("digest"), "proof": proofs, "folded_root": roots,
        "subroot": [path["subroot"]] * len(rows), "root": [path["root"]] * len(rows)})


def _numbered(spark: SparkSession, rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the row's place in its tree, and ``nodes``, the tree's number of rows.

    The rows are sorted over all tasks, and only the tasks' row counts are added up, so a large tree is never
    gathered in one task.
    """
    keys = [F.col("tree"), *[F.col(name).asc_nulls_first() for name in order]]
    table = stored(spark, rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "row", F.monotonically_increasing_id()), "ordered-nodes").withColumn("task", F.shiftright("row", 33))
    counts = table.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = counts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("nodes"))
    return table.join(places, ["tree", "task"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "shift", "task")


def _climb(spark: SparkSession, nodes: DataFrame) -> list[DataFrame]:
    """The bottoms of all branches, from the given nodes up to one node for each tree."""
    levels = [nodes]
    while (levels[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        tops = levels[-1].select("tree", "at", "nodes", "digest").groupBy("tree", F.floor(F.col("at") / BRANCH)).applyInArrow(
            _tops, "tree string, at long, nodes long, digest string")
        levels.append(stored(spark, tops, "branches"))
    return levels


def _beneath(nodes: DataFrame, paths: DataFrame, rows, schema: str) -> DataFrame:
    """Bring each branch together with the path of the node on top of it."""
    branches = nodes.withColumn("branch", F.floor(F.col("at") / BRANCH)).groupBy("tree", "branch")
    return branches.cogroup(paths.groupBy("tree", "at")).applyInArrow(rows, schema)


def _descend(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the nodes on the lowest of the levels, from those of the trees' top nodes."""
    for nodes in reversed(levels):
        paths = _beneath(
            nodes.select("tree", "at", "nodes", "digest"), paths, _path_rows,
            f"tree string, at long, digest string, {_PATH}").drop("digest")
    return paths


@dataclass(frozen=True)
class Manifest:
    """A dataset's tree: its records as leaves, and the way from each branch of leaves to the root."""

    leaves: DataFrame  # tree, id, digest, at, nodes and further columns of the records
    paths: DataFrame  # tree, at (the branch), lefts, rights, subroot, root


def build_manifest(spark: SparkSession, records: DataFrame) -> Manifest:
    """Hash records (id, source, digest, ...) into a tree.

    Leaves stand in order of id within their source, NULL ids first, and equal
    ids in order of digest. Sources stand in order of their UTF-8 bytes, NULL
    first. An empty table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source")), F.lit("0"))
    leaves = stored(spark, _numbered(spark, records.withColumn("tree", tree).drop("source"), ["id", "digest"]), "leaves")
    levels = _climb(spark, leaves)
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("named"), "digest")
    sources = stored(spark, _numbered(spark, subroots, ["named"]), "subroots")
    above = _climb(spark, sources)
    nothing = F.array().cast("array<string>")
    top = above[-1].select(
        "tree", F.lit(0).cast("long").alias("at"), nothing.alias("lefts"), nothing.alias("rights"),
        F.lit("").alias("subroot"), F.col("digest").alias("root"))
    outer = _descend(above[:-1], top).drop("tree", "subroot").join(sources.select("at", "named", "digest"), "at")
    tops = outer.select(
        F.col("named").alias("tree"), F.lit(0).cast("long").alias("at"), "lefts", "rights",
        F.col("digest").alias("subroot"), "root")
    return Manifest(leaves, stored(spark, _descend(levels[1:-1], tops), "paths"))


def fold_records(manifest: Manifest, found: str = "digest") -> DataFrame:
    """What the root would be if each leaf held the digest in column ``found``, one leaf at a time.

    Gives (id, leaf, proof, folded_root, subroot, root). ``proof`` is the digest
    of all siblings from the leaf to the root. A record is unchanged if its
    ``folded_root`` equals ``root``.
    """
    kind = manifest.leaves.schema["id"].dataType.simpleString()
    leaves = manifest.leaves.select("tree", "at", "nodes", "id", "digest", F.col(found).alias("found"))
    return _beneath(
        leaves, manifest.paths, _folded_rows,
        f"id {kind}, leaf string, proof string, folded_root string, subroot string, root string")
