"""Deal documents into shards that are equal in bytes, tokens and rows at once.

Vector bin packing over a bounded number of items. Documents with equal texts
form a group and stay together. Large groups are items of their own; all others
are pre-aggregated into a fixed number of bundles. Items are placed largest
first, each in the shard where the dot product of its load with the shard's
residual capacity is highest. A group too large for what any shard has left is
placed piece by piece.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cumulus.session import stored
from cumulus.llm.text import whitespace_words

LOADS = ("bytes", "tokens", "rows")


def place(groups: np.ndarray, loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item. Items with the same group number go together if they fit.

    ``loads`` has one row per item and one column per resource.
    """
    capacity = np.maximum(loads.sum(0) / shards, 1e-9)
    loads = loads / capacity
    residual = np.ones((shards, loads.shape[1]))
    _, member = np.unique(groups, return_inverse=True)
    together = np.zeros((member.max(initial=-1) + 1, loads.shape[1]))
    np.add.at(together, member, loads)
    by_group = np.argsort(member, kind="stable")
    first = np.searchsorted(member[by_group], np.arange(len(together) + 1))
    result = np.empty(len(loads), np.int64)

    def put(items: np.ndarray, load: np.ndarray, room: np.ndarray) -> None:
        at = int(np.argmax(np.where(room, residual @ load, -np.inf)))
        residual[at] -= load
        result[items] = at

    for group in np.argsort(-together.max(1), kind="stable"):
        items, load = by_group[first[group] : first[group + 1]], together[group]
        room = (residual >= load).all(1)
        if room.any() or len(items) == 1:
            put(items, load, room if room.any() else np.ones(shards, bool))
        else:
            for item in items[np.argsort(-loads[items].max(1), kind="stable")]:
                room = (residual >= loads[item]).all(1)
                put(np.array([item]), loads[item], room if room.any() else np.ones(shards, bool))
    return result


def assign_shards(
    spark: SparkSession, docs: DataFrame, shards: int = 24, bundles_per_shard: int = 256,
    row_overhead: int = 8, id_column: str = "doc_id", text_column: str = "text", spread_copies: bool = False,
) -> DataFrame:
    """The shard and the place in it of every row: (id, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 bytes plus ``row_overhead``; a NULL text has no
    bytes. Slots run from 0 without gaps in each shard. Repeated rows each get
    a slot. With ``spread_copies``, rows that repeat a document are groups of
    their own, so that the copies of a mixed corpus fall apart by chance, and
    slots follow a hash instead of the ids. The driver sees one row per bundle and per piece of a large group:
    at most ``bundles_per_shard * shards`` bundles and about three times as many
    pieces, whatever the number of documents.
    """
    bundles = shards * bundles_per_shard
    text = F.coalesce(text_column, F.lit(""))
    rows = stored(spark, docs.select(
        F.col(id_column), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        (F.octet_length(text) + F.lit(row_overhead)).cast("long").alias("size"),
        F.size(whitespace_words(F.col(text_column))).cast("long").alias("tokens"),
    ), "shard-rows")
    if spread_copies:
        copy = F.row_number().over(Window.partitionBy(id_column, "text_hash").orderBy("size"))
        rows = stored(spark, rows.withColumn("text_hash", F.xxhash64(id_column, "text_hash", copy)), "spread-rows")
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    whole = rows.agg(*sums).first()

    # Pieces a group needs so that none exceeds the load of an average bundle.
    pieces = F.greatest(*[F.ceil(F.col(load) * bundles / F.lit(max(whole[load] or 0, 1))) for load in LOADS])
    large = stored(spark, rows.groupBy("text_hash").agg(*sums).select("text_hash", pieces.cast("int").alias("pieces"))
                   .where("pieces > 4"), "large-groups")
    items = rows.join(large, "text_hash", "left").select(
        id_column, "size", "tokens", "text_crc32", (F.col("text_hash") if spread_copies else F.col(id_column)).alias("place_order"),
        F.coalesce("pieces", F.lit(0)).alias("pieces"),
        F.when(F.col("pieces").isNull(), F.pmod("text_hash", F.lit(bundles))).otherwise(F.col("text_hash")).alias("item"),
        F.coalesce(F.pmod(F.xxhash64(id_column), F.col("pieces")), F.lit(0)).alias("piece"))
    key = ["pieces", "item", "piece"]
    loads = items.groupBy(*key).agg(*sums).orderBy(*key).collect()

    group_ids: dict[tuple[int, int], int] = {}
    groups = np.array([group_ids.setdefault((r["pieces"], r["item"]), len(group_ids)) for r in loads], np.int64)
    shard_of = place(groups, np.array([[r[load] for load in LOADS] for r in loads], float).reshape(-1, 3), shards)
    filled = [0] * shards
    placements = []
    for row, shard in zip(loads, shard_of.tolist()):
        placements.append((row["pieces"], row["item"], row["piece"], shard, filled[shard]))
        filled[shard] += row["rows"]
    where = spark.createDataFrame(placements, "pieces int, item long, piece long, shard int, first_slot long")
    order = Window.partitionBy(*key, "shard", "first_slot").orderBy("place_order", "text_crc32")
    return items.join(F.broadcast(where), key).select(
        id_column, "size", "text_crc32", "shard",
        (F.col("first_slot") + F.row_number().over(order) - 1).alias("slot"))
