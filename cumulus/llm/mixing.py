"""Mix the sources of a corpus to target weights.

Each source gets a target in words and a quota of blocks in proportion to it. A
hash puts the source's documents in random order, pass after pass, and the
quota's blocks cut this sequence evenly up to where the target is reached: what
lies in them is in the mix. A splitting tree deals the blocks among the output
shards: at each node a random draw without replacement sends the due number of
blocks to the left half, so the counts per source follow the multivariate
hypergeometric law and no block lands twice.

Where the sequence is cut, a long document may leave a gap. Shorter ones that
come later in the sequence fill it, as part of the last block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cumulus.session import stored
from cumulus.llm.text import positions, whitespace_words


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by code point and NULL last, the weights in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.get(F.array(*map(F.lit, weights)), F.pmod(rank, F.lit(len(weights))))
                          .cast("double").alias("weight"))


def source_targets(sources: DataFrame, most_passes: int = 3) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): shares of the total size by weight.

    No target exceeds ``most_passes`` times its source's size; the excess goes to
    the other sources by weight. Sources in order of size per weight reach their
    limit first, so the common share per weight is the largest that any prefix
    of full sources leaves over. One row per source passes through one window.
    """
    limit = F.col("source_size") * F.lit(float(most_passes))
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sources.withColumn("share", left / weights)
        .withColumn("target", F.least(limit, F.col("weight") * F.max("share").over(everything)))
        .drop("share"))


def split_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each source's blocks among shards: (source, blocks) gives (source, block, shard).

    Splits the range of shards in halves until each has one shard. The blocks
    of a node are permuted, and the left half takes the first of them in
    proportion to its shards.
    """
    dealt = quotas.select(
        "source", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.lit(0).alias("shard"), F.lit(shards).alias("width"))
    level = 0
    while (1 << level) < shards:
        node = Window.partitionBy("shard", "width")
        rank = F.row_number().over(node.orderBy(F.xxhash64("source", "block", F.lit(seed + level)), "source", "block"))
        half = F.floor(F.col("width") / 2).cast("int")
        left = rank <= F.round(F.count("*").over(node) * half / F.col("width"))
        dealt = dealt.withColumn("left", left).select(
            "source", "block",
            F.when(F.col("left"), F.col("shard")).otherwise(F.col("shard") + half).alias("shard"),
            F.when(F.col("left"), half).otherwise(F.col("width") - half).alias("width"))
        level += 1
    return dealt.select("source", "block", "shard")


@dataclass(frozen=True)
class MixPlan:
    """What decides how often a document is drawn and where its copies go. All tables are small."""

    sources: DataFrame  # one row per source: sizes, target, whole passes, blocks and where the last pass is cut
    fitting: DataFrame  # the ids that fill the gap at the end of a target
    blocks: DataFrame  # per source the shards of its blocks, in order
    seed: int


def _rank(seed: int) -> Column:
    """A document's place in its source's random order, from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / F.lit(float(1 << 53))


def _until(rows: DataFrame, room: str) -> DataFrame:
    """Where to cut rows (named, rank, size, room, count) in order of rank so that the sizes before fit in the room.

    Gives (named, cut, left): the first rank beyond it and the room that is
    left. The order is cut into as many cells as each of them has rows, so
    neither the cells of a source nor the rows of the cell where it ends are many.
    """
    cells = rows.withColumn("cell", F.floor(F.col("rank") * F.ceil(F.sqrt("count"))))
    sums = cells.groupBy("named", "cell").agg(F.sum("size").alias("cell_size"), F.first(room).alias("room"))
    upto = F.sum("cell_size").over(Window.partitionBy("named").orderBy("cell"))
    ends = (
        sums.withColumn("upto", upto).where("upto > room").groupBy("named")
        .agg(F.min(F.struct("cell", (F.col("room") - F.col("upto") + F.col("cell_size")).alias("room"))).alias("end"))
        .select(F.col("named").alias("ending"), F.col("end.cell").alias("end_cell"), F.col("end.room").alias("cell_room")))
    inside = cells.join(ends, F.col("named").eqNullSafe(F.col("ending")) & (F.col("cell") == F.col("end_cell")))
    # Rows of one rank share an id and are taken or left together.
    upto = F.sum("size").over(Window.partitionBy("named").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0))
    beyond = F.when(F.col("upto") > F.col("cell_room"), F.col("rank"))
    before = F.when(F.col("upto") <= F.col("cell_room"), F.col("upto"))
    return inside.withColumn("upto", upto).groupBy("named").agg(
        F.min(beyond).alias("cut"), (F.first("cell_room") - F.coalesce(F.max(before), F.lit(0))).alias("left"))


def _fitting(spark: SparkSession, placed: DataFrame, most_passes: int, attempts: int = 6) -> DataFrame:
    """The documents that fill the gap before each cut: (fit_source, fit_id, fit_copies).

    Candidates are the next copies in the sequence that are no larger than the
    gap, as many as would fill it 32 times over, so their number depends on
    the gap and not on the source. Of these, the largest that fit are taken
    first. Each attempt fills what the one before left open.
    """
    used = F.col("passes") + (F.col("rank") < F.col("cut")).cast("int")
    whole = (
        placed.where((F.col("size") > 0) & (F.col("size") <= F.col("left")))
        .select("*", F.explode(F.transform(positions(F.lit(most_passes) - used), lambda i: i + used)).alias("turn"))
        .groupBy("named", "id", "turn").agg(
            F.sum("size").alias("size"), F.first("left").alias("left"), F.first("count").alias("count"),
            F.first((F.col("turn") + F.col("rank")) / most_passes).alias("rank"))
        .where("size <= left").withColumn("several", F.col("left") * 32))
    candidates = stored(spark, whole, "mix-candidates")
    ends = _until(candidates, "several").select(F.col("named").alias("ending"), "cut")
    pool = candidates.join(ends, F.col("named").eqNullSafe(F.col("ending")), "left").where("cut is null or rank < cut")

    source = Window.partitionBy("named")
    largest = source.orderBy(F.col("size").desc(), "rank", "id").rowsBetween(Window.unboundedPreceding, 0)
    pool = pool.select("named", "id", "size", "rank", "left", F.lit(False).alias("taken"))
    for _ in range(attempts):
        pool = pool.withColumn("open", F.col("left") - F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).over(source))
        fits = ~F.col("taken") & (F.col("size") <= F.col("open"))
        pool = pool.withColumn("upto", F.sum(F.when(fits, F.col("size")).otherwise(0)).over(largest)).withColumn(
            "taken", F.col("taken") | (fits & (F.col("upto") <= F.col("open"))))
    return pool.where("taken").groupBy(F.col("named").alias("fit_source"), F.col("id").alias("fit_id")).agg(
        F.count("*").cast("int").alias("fit_copies"))


def plan_mix(
    spark: SparkSession, docs: DataFrame, weights: DataFrame | None = None, shards: int = 24,
    most_passes: int = 3, blocks_per_shard: int = 64, seed: int = 17,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> tuple[MixPlan, DataFrame]:
    """Decide the mix: the plan, and a table (id, source, size) of all documents.

    ``weights`` is a table (source, weight > 0); without it the weights are 1, 2
    and 3 in turn. Sizes count words between white space; a NULL text has none,
    NULL is a source like any other. Ids may be of any type. Rows that repeat
    an id are taken or left together. Everything follows from ids and the seed,
    so reruns agree. The tables of the plan have a row per source, per block
    (``shards`` times ``blocks_per_shard``) or per document that fills the end of a target.
    """
    sizes = stored(spark, docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.size(whitespace_words(F.col(text_column))).cast("long").alias("size")), "mix-sizes")
    totals = stored(spark, sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("count")), "mix-sources")
    chosen = cyclic_weights(totals) if weights is None else weights
    weighed = totals.join(
        chosen.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    share = F.coalesce(F.try_divide("target", F.sum("target").over(Window.partitionBy())), F.lit(0.0))
    quotas = stored(spark, source_targets(weighed, most_passes).select(
        F.col("source").alias("named"), "source_size", "count", "target", passes.alias("passes"),
        (F.col("target") - F.col("source_size") * passes).alias("rest"),
        F.greatest(F.lit(1), F.round(share * shards * blocks_per_shard)).cast("int").alias("blocks")), "mix-quotas")

    placed = sizes.join(quotas, F.col("source").eqNullSafe(F.col("named"))).select(
        "named", "id", "size", "count", "passes", "rest", _rank(seed).alias("rank"))
    cuts = stored(spark, _until(placed, "rest").withColumnRenamed("named", "cut_source"), "mix-cuts")
    fitting = _fitting(spark, placed.join(cuts, F.col("named").eqNullSafe(F.col("cut_source"))), most_passes)
    sources = quotas.join(cuts, F.col("named").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("named").alias("source"), "source_size", "target", "passes", "blocks",
        # After the last pass allowed nothing is taken, not even documents without words.
        F.when(F.col("passes") >= most_passes, F.lit(0.0)).otherwise(F.coalesce("cut", F.lit(1.0))).alias("cut"))
    blocks = (
        split_blocks(quotas.select(F.col("named").alias("source"), "blocks"), shards, seed).groupBy("source")
        .agg(F.sort_array(F.collect_list(F.struct("block", "shard")))["shard"].alias("block_shards"))
        .withColumnRenamed("source", "block_source"))
    return MixPlan(
        stored(spark, sources, "mix-plan"), stored(spark, fitting, "mix-fitting"), stored(spark, blocks, "mix-blocks"), seed), sizes


def deal_copies(rows: DataFrame, plan: MixPlan) -> DataFrame:
    """Add ``copies``, ``mix_shard`` and ``mix_order`` to rows (id, source, ...), one row each.

    ``copies`` is how often the row is drawn. The other two are arrays with the
    shard of each copy and its place in the shard's order, empty for a row that
    the mix leaves out. The rows meet only the plan's small tables, so wide rows
    need no shuffle here.
    """
    sources = plan.sources.select(F.col("source").alias("named"), "passes", "blocks", "cut")
    copies = F.col("passes") + (F.col("rank") < F.col("cut")).cast("int") + F.coalesce("fit_copies", F.lit(0))

    def block(copy: Column) -> Column:
        """The block that holds this copy's place in the sequence; what fills the end belongs to the last one."""
        place = F.try_divide(copy + F.col("rank"), F.col("passes") + F.col("cut"))
        return F.least(F.floor(place * F.col("blocks")), F.col("blocks") - 1).cast("int")

    return (
        rows.withColumn("rank", _rank(plan.seed))
        .join(sources, F.col("source").eqNullSafe(F.col("named")))
        .join(plan.fitting, F.col("source").eqNullSafe(F.col("fit_source")) & (F.col("id") == F.col("fit_id")), "left")
        .join(plan.blocks, F.col("source").eqNullSafe(F.col("block_source")), "left")
        .withColumn("copies", copies)
        .select(
            *rows.columns, "copies",
            F.transform(positions(F.col("copies")), lambda copy: F.get("block_shards", block(copy))).alias("mix_shard"),
            F.transform(positions(F.col("copies")), lambda copy: F.xxhash64("id", copy, F.lit(plan.seed + 1))).alias("mix_order")))


def draw_copies(rows: DataFrame, plan: MixPlan) -> DataFrame:
    """Add ``copies``, ``copy``, ``mix_shard`` and ``mix_order`` to rows (id, source, ...), one row per copy.

    ``copies`` is how often the row is drawn and ``copy`` counts from 0. A row that
    the mix leaves out stays once, with 0 copies and the other three NULL.
    """
    dealt = deal_copies(rows, plan)
    return dealt.select(
        *rows.columns, "copies", F.posexplode_outer(F.arrays_zip("mix_shard", "mix_order")).alias("copy", "place")
    ).select(*rows.columns, "copies", "copy", "place.mix_shard", "place.mix_order")


def mixed_documents(
    spark: SparkSession, docs: DataFrame, weights: DataFrame | None = None, shards: int = 24,
    id_column: str = "doc_id", source_column: str = "source", **options,
) -> DataFrame:
    """The mixed corpus: every drawn copy of every document, shuffled within its shard.

    The shards follow each other, each in its order, and are cut into partitions
    of like size. Columns stay as they were. A document drawn more than once
    appears as often.
    """
    plan, _ = plan_mix(spark, docs, weights, shards, id_column=id_column, source_column=source_column, **options)
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.struct("*").alias("doc"))
    return (
        draw_copies(rows, plan).where("copy is not null")
        .repartitionByRange("mix_shard", "mix_order").sortWithinPartitions("mix_shard", "mix_order").select("doc.*"))
