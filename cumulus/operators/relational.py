"""Generic relational operators the warehouse models are composed of.

None of these know about weather: keys, order columns and tie-breaks are
arguments. Each is a plain DataFrame plan, so Catalyst can push filters and
prune columns through it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tiebreak: Sequence[str] = (),
    row_num: str = "row_num",
) -> DataFrame:
    """Keep the newest row of each key group; ``row_num`` (always 1) stays.

    The newest row has the largest ``order_col`` (NULL first, so a group whose
    order value is NULL still yields a row); equal values break on ``tiebreak``
    ascending with NULLs last. The filter on ``row_number() = 1`` lets Spark
    insert a group limit on both sides of the shuffle, so a hot key is reduced
    to one row per map partition before it is exchanged.
    """
    order = [F.col(order_col).desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(row_num, F.row_number().over(window).cast("long"))
    return ranked.where(F.col(row_num) == 1)


def dimension(df: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Distinct members over the key and its attributes (not the key alone)."""
    return df.select(key, *attrs).distinct()


def unseen(
    df: DataFrame,
    existing: DataFrame | None,
    keys: Sequence[str],
    nullable: Sequence[str] = (),
    df_has_nulls: bool | None = None,
    existing_has_nulls: bool | None = None,
) -> DataFrame:
    """Rows of ``df`` whose key is not held by ``existing`` (``NOT IN`` semantics).

    ``keys`` must be equal. A column listed in ``nullable`` also matches when
    either side is NULL, which is how a tuple ``NOT IN`` treats NULLs: a NULL
    on either side blocks the row once the other keys match.

    The NULL rule is split into three equi anti joins instead of one join with
    an ``OR`` condition, so every join stays a hash or sort-merge join on its
    keys and never compares all pairs within a hot key.

    ``df_has_nulls`` or ``existing_has_nulls`` may be passed as ``False`` when
    that side is known to hold no NULL in the nullable columns; the join only
    such rows need is then left out, saving a scan and a shuffle of
    ``existing``.
    """
    if existing is None:
        return df
    keys = list(keys)
    nullable = list(nullable)
    if not nullable:
        return df.join(existing.select(*keys), on=keys, how="left_anti")

    full = keys + nullable
    any_null = F.lit(False)
    for c in nullable:
        any_null = any_null | F.col(c).isNull()

    # Existing rows with a NULL in a nullable column block every row of their key.
    blocking_keys = existing.where(any_null).select(*keys).distinct()
    all_keys = existing.select(*keys).distinct()

    complete = df.where(~any_null).join(existing.where(~any_null).select(*full), on=full, how="left_anti")
    if existing_has_nulls is not False:
        complete = complete.join(blocking_keys, on=keys, how="left_anti")
    if df_has_nulls is False:
        return complete
    # A row with a NULL in a nullable column is blocked by any existing row of its key.
    partial = df.where(any_null).join(all_keys, on=keys, how="left_anti")
    return complete.unionByName(partial)


def resolve_keys(
    fact: DataFrame, lookups: Mapping[str, DataFrame], keep: Sequence[str], last_repeats: bool = False
) -> DataFrame:
    """Left-join a fact to its dimensions, taking each key from the dimension side.

    A fact key missing from its dimension becomes NULL, and a dimension key held
    by several rows repeats the fact row once per match. ``keep`` lists the fact
    columns to carry after the keys.

    ``last_repeats`` tells that the last lookup is small but repeats most rows
    many times. The rows are then dealt out evenly before it, and each task
    repeats its own.
    """
    joined = fact.alias("f")
    for i, (key, dim) in enumerate(lookups.items()):
        alias = f"d{i}"
        if last_repeats and i == len(lookups) - 1:
            joined = joined.repartition(int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")))
            dim = F.broadcast(dim)
        joined = joined.join(dim.select(key).alias(alias), F.col(f"f.{key}") == F.col(f"{alias}.{key}"), "left")
    key_cols = [F.col(f"d{i}.{key}").alias(key) for i, key in enumerate(lookups)]
    return joined.select(*key_cols, *[F.col(f"f.{c}").alias(c) for c in keep])


def counted(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled by whatever action runs the plan.

    The count rides along with the write instead of costing a second job.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
