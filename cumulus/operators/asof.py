"""As-of join: for each row, the best of the versions that were valid by its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cumulus.functions import epoch_micros

DAY_MICROS = 86_400_000_000


def best_as_of(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str, best: str,
    slice_micros: int = 7 * DAY_MICROS,
) -> DataFrame:
    """Add column ``best``: of the versions with equal ``keys`` and ``since`` <= ``at``, the smallest ``best``.

    ``versions`` has the keys, ``since`` and ``best``, a struct that sorts the
    preferred version first. Rows without a version that early get NULL. Rows
    with a NULL time or key are left out.

    Time is cut into slices, and each slice of a key is a group of its own, so a
    busy key is spread over many tasks. What the earlier slices of a key offer
    is one value, which enters the slice as a version valid from its start.
    """
    def sliced(table: DataFrame, time: str) -> DataFrame:
        micros = epoch_micros(F.col(time))
        known = table.where(F.col(time).isNotNull()).dropna(subset=list(keys))
        return known.withColumns({"_time": micros, "_slice": F.floor(micros / slice_micros)})

    kind = versions.schema[best].dataType
    facts, offers = sliced(rows, at), sliced(versions.select(*keys, since, best), since)
    group = [*keys, "_slice"]
    slices = facts.select(*group).distinct().withColumn("_offer", F.lit(None).cast(kind)).unionByName(
        offers.groupBy(*group).agg(F.min(best).alias("_offer")))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rangeBetween(Window.unboundedPreceding, -1)
    heads = slices.withColumn("_offer", F.min("_offer").over(earlier)).distinct().where("_offer is not null")

    content = F.struct(*[F.col(name) for name in rows.columns])
    nothing = F.lit(None).cast(rows.select(content.alias("row")).schema["row"].dataType)
    # Versions sort before the rows of the same instant.
    together = (
        facts.select(*group, "_time", F.lit(1).alias("_kind"), F.lit(None).cast(kind).alias("_offer"), content.alias("_row"))
        .unionByName(offers.select(*group, "_time", F.lit(0).alias("_kind"), F.col(best).alias("_offer"), nothing.alias("_row")))
        .unionByName(heads.select(
            *group, F.lit(-(1 << 62)).alias("_time"), F.lit(0).alias("_kind"), "_offer", nothing.alias("_row"))))
    so_far = Window.partitionBy(*group).orderBy("_time", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return together.withColumn("_best", F.min("_offer").over(so_far)).where("_kind = 1").select(
        "_row.*", F.col("_best").alias(best))
