"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.session import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Each link (u, v) with ``m``, the least of u and all its neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least, "u").select("u", "v", F.least("u", "least").alias("m"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every vertex of ``links`` (u, v) with the least vertex it can reach.

    Returns (vertex, component), one row per vertex that has a link to another.
    Vertices are numbers or texts. Rows with a NULL end and links of a vertex
    to itself are ignored. Large and small star steps alternate until the links
    form stars; the number of rounds grows with the logarithm of the longest
    path. Each round is stored in the shared folder, so a lost executor costs
    one round. No step gathers the neighbours of a vertex: it needs only their
    minimum.
    """
    state, before = stored(spark, links.where("u != v").select("u", "v").distinct(), "links"), None
    while True:
        both = state.union(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        outward = (
            _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        inward = _least_neighbour(outward.where("u != v"))
        state = stored(spark, inward.select(
            F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("link")
        ).select("link.u", F.col("link.m").alias("v")).where("u != v").distinct(), "links")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
        before = now
