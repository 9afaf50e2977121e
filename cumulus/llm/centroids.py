"""Cluster vectors around centroids, found with the threshold algorithm.

For each dimension the centroids are kept in a list sorted by their value
there. From a vector's own value the lists are walked outward, nearest value
first, in all dimensions at once. Each centroid met is compared exactly. One
not met yet is at least as far away in every dimension as the frontiers are,
so the walk stops when their squared distances add up to more than the best
exact distance. Components are whole numbers, so all results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cumulus.session import stored

# Vectors walked together; those with an equal value in a dimension share its steps.
SLAB = 4096


def _outward(values: np.ndarray, listed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each value, the places in the sorted list and their squared distances, nearest first."""
    left = np.searchsorted(listed, values) - 1
    right = left + 1
    padded = np.concatenate([listed, listed[:1]])
    for _ in range(len(listed)):
        below, above = values - padded[left], padded[right] - values
        go_left = (right == len(listed)) | ((left >= 0) & (below <= above))
        gap = np.where(go_left, below, above)
        yield np.where(go_left, left, right), gap * gap
        left, right = left - go_left, right + ~go_left


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid and its squared distance; of equally near ones the first.

    Both arguments hold whole numbers, one vector a row.
    """
    count, dimensions = vectors.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    distinct, place, walks, offset = [], np.empty(vectors.shape, np.int64), [], 0
    for axis in range(dimensions):
        values, at = np.unique(vectors[:, axis], return_inverse=True)
        place[:, axis] = at + offset
        walks.append(_outward(values, centroids[order[:, axis], axis]))
        distinct.append(order[:, axis])
        offset += len(values)

    best = np.full(count, np.iinfo(np.int64).max)
    chosen = np.zeros(count, np.int64)
    met = np.zeros((count, len(centroids)), bool)
    open_rows = np.arange(count)
    for step in zip(*walks):
        ids = np.concatenate([listed[at] for listed, (at, _) in zip(distinct, step)])
        gaps = np.concatenate([gap for _, gap in step])
        places = place[open_rows]
        fresh = np.zeros((len(open_rows), len(centroids)), bool)
        fresh[np.arange(len(open_rows))[:, None], ids[places]] = True
        fresh &= ~met[open_rows]
        met[open_rows] |= fresh
        for centroid in np.flatnonzero(fresh.any(0)):
            rows = open_rows[fresh[:, centroid]]
            away = vectors[rows] - centroids[centroid]
            distance = np.einsum("ij,ij->i", away, away)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (centroid < chosen[rows]))
            best[rows[closer]], chosen[rows[closer]] = distance[closer], centroid
        open_rows = open_rows[gaps[places].sum(1) <= best[open_rows]]
        if not len(open_rows):
            break
    return chosen, best


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def _sums_per_cluster(centroids: np.ndarray):
    """For batches (cells): each task's sum in every dimension of the vectors nearest to each centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), centroids.shape[1])
            for at in range(0, len(vectors), SLAB):
                slab = vectors[at : at + SLAB]
                cluster, _ = nearest_centroids(slab, centroids)
                order = np.argsort(cluster, kind="stable")
                found, starts = np.unique(cluster[order], return_index=True)
                totals[found] += np.add.reduceat(slab[order], starts, axis=0)
                members += np.bincount(cluster, minlength=len(centroids))
        cluster, axis = np.divmod(np.arange(totals.size), centroids.shape[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(axis), pa.array(totals.ravel()), pa.array(members[cluster])],
            names=["cluster", "axis", "total", "members"])

    return run


def _assigned(centroids: np.ndarray):
    """For batches (id, cells): the nearest centroid and its distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), centroids.shape[1])
            parts = [nearest_centroids(vectors[at : at + SLAB], centroids) for at in range(0, len(vectors), SLAB)]
            cluster, distance = (np.concatenate(part) for part in zip(*parts)) if parts else (np.empty(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["id", "cluster", "distance"])

    return run


def whole_vectors(
    vectors: DataFrame, dimensions: int, scale: int, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """(id, cells array<int>): each component times ``scale``, rounded down.

    Vectors of another length and those with a NULL or non-finite component are
    left out. Components are held within a range in which distances fit in 64 bits.
    """
    limit = float(1 << ((61 - (dimensions - 1).bit_length()) // 2))
    sound = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where((F.size(vector_column) == dimensions) & sound).select(
        F.col(id_column).alias("id"),
        F.transform(vector_column, lambda x: F.floor(
            F.greatest(F.lit(-limit), F.least(F.lit(limit), x.cast("double") * scale))).cast("int")).alias("cells"))


def cluster_vectors(
    spark: SparkSession, vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64,
    scale: int = 256, seed: int = 2, id_column: str = "vec_id", vector_column: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """Every vector's cluster and squared distance to its centroid, and the centroids.

    The table is (id, cluster, distance). The first centroids are the vectors
    whose ids have the smallest hashes with ``seed``; fewer vectors than
    ``clusters`` give fewer centroids. Each round moves a centroid to the mean
    of its vectors, rounded down in every component; one without vectors stays.
    Rows that repeat an id count as vectors of their own, a NULL id is taken as
    a first centroid only if others run out, and an empty table gives no rows
    and no centroids. The driver holds the centroids and their sums, nothing
    that grows with the number of vectors.
    """
    table = stored(spark, whole_vectors(vectors, dimensions, scale, id_column, vector_column), "vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = table.select(digest.alias("digest"), "cells").orderBy(F.col("digest").asc_nulls_last(), "cells").limit(clusters)
    centroids = np.array([row["cells"] for row in first.collect()], np.int64).reshape(-1, dimensions)

    for _ in range(rounds if len(centroids) else 0):
        sums = (
            table.select("cells").mapInArrow(_sums_per_cluster(centroids), "cluster long, axis long, total long, members long")
            .groupBy("cluster", "axis").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
            .where("members > 0").collect())
        centroids = centroids.copy()
        for row in sums:
            centroids[row["cluster"], row["axis"]] = row["total"] // row["members"]

    kind = table.schema["id"].dataType.simpleString()
    assigned = table.mapInArrow(_assigned(centroids), f"id {kind}, cluster int, distance long")
    return stored(spark, assigned, "clusters").withColumnRenamed("id", id_column), centroids.tolist()


def cluster_inertia(assigned: DataFrame) -> DataFrame:
    """(cluster, cluster_inertia, inertia): squared distances summed over each cluster and over all.

    A sum that exceeds 64 bits is NULL.
    """
    sums = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    return sums.withColumn("inertia", F.try_sum("cluster_inertia").over(Window.partitionBy()))
