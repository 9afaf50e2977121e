"""Table storage: typed reads, full replacement and key-checked appends.

Tables are Parquet directories under a warehouse root, one per table, always
read with their declared schema. Appends are idempotent: rows whose key the
table already holds are dropped before writing, so replaying a batch after a
failure adds nothing. One writer per table is assumed.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.functions import to_int
from cumulus.operators import counted, unseen


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types; fractions round to whole numbers."""
    fractional = (T.DecimalType, T.DoubleType, T.FloatType)

    def cast(field: T.StructField):
        whole = isinstance(field.dataType, T.IntegerType) and isinstance(df.schema[field.name].dataType, fractional)
        return to_int(F.col(field.name)) if whole else F.col(field.name).cast(field.dataType)

    return df.select(*[cast(f).alias(f.name) for f in schema.fields])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written (its commit marker or any file exists)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partitions: dict[str, T.DataType] | None = None,
    keep_partition_columns: bool = False,
) -> DataFrame:
    """Read a Parquet table with an explicit schema; a missing table reads empty.

    ``partitions`` names the storage partition columns and their types. They
    are read so filters on them prune folders, and dropped from the result
    unless asked for.
    """
    partitions = dict(partitions or {})
    extra = [T.StructField(c, t, True) for c, t in partitions.items() if c not in schema.fieldNames()]
    full = T.StructType(schema.fields + extra)
    if not exists(spark, path):
        empty = spark.createDataFrame([], full)
        return empty if keep_partition_columns else empty.drop(*[f.name for f in extra])
    df = spark.read.schema(full).parquet(path)
    if extra and not keep_partition_columns:
        df = df.drop(*[f.name for f in extra])
    return df


def partition_folder(column: str, value: object) -> str:
    """The folder in which Spark stores one partition, such as ``day=2025-03-01``."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def read_folders(
    spark: SparkSession, path: str, schema: T.StructType, partitions: dict[str, T.DataType], folders: Iterable[str]
) -> DataFrame:
    """Read only some partition folders of a table, without listing the others; missing ones read empty.

    The partition columns are part of the result.
    """
    full = T.StructType(schema.fields + [T.StructField(c, t, True) for c, t in partitions.items()])
    present = [f"{path}/{folder}" for folder in folders if exists(spark, f"{path}/{folder}")]
    return spark.read.schema(full).option("basePath", path).parquet(*present) if present else spark.createDataFrame([], full)


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by storage partition before a partitioned write.

    Without it every task writes a file into every partition it holds. The
    rebalance hint lets adaptive execution gather each partition's rows into
    few tasks while still splitting a partition that is too large for one.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def reset_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Replace a table with an empty one of the given schema."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def replace_table(df: DataFrame, path: str, schema: T.StructType | None = None, partition_by: Sequence[str] = ()) -> int:
    """Overwrite a table with a query result; returns the number of rows written."""
    out = conform(df, schema) if schema is not None else df
    out, obs = counted(clustered(out, partition_by))
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def append_batch(df: DataFrame, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> int:
    """Append a batch coerced to the table's types; returns rows written."""
    out, obs = counted(clustered(conform(df, schema), partition_by))
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def store_appends(df: DataFrame, folder: str, append_col: str, partition_by: str) -> dict[str, list[tuple[str, str]]]:
    """Write the rows of many coming appends in one job; returns each append's files and their partitions.

    ``append_col`` is a number. ``folder`` must be new. Each append has files of its own, one or more for
    each storage partition, so ``append_stored`` only has to move them.
    """
    spark = df.sparkSession
    # One folder for each append and partition: making folders takes as long as writing such small files.
    part = F.concat_ws("_", append_col, F.coalesce(F.col(partition_by).cast("string"), F.lit("")))
    rows = df.drop(append_col, partition_by).columns
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = df.select(*rows, part.alias("part")).repartition(tasks, "part")
    parts.write.partitionBy("part").parquet(folder)
    files = defaultdict(list)
    for file in spark.read.schema(parts.schema).parquet(folder).inputFiles():
        part, name = file.rsplit("/", 2)[1:]
        append, _, value = part.removeprefix("part=").partition("_")
        files[append].append((f"{part}/{name}", partition_folder(partition_by, value or None)))
    return files


def append_stored(spark: SparkSession, folder: str, files: Iterable[tuple[str, str]], path: str, number: int) -> None:
    """Append rows that ``store_appends`` wrote by moving their files into the table.

    That is also how Spark commits an append, but takes no job. The file names
    start with the append's number, so a partition lists its appends in order.
    """
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for file, partition in files:
        source = jvm.org.apache.hadoop.fs.Path(f"{folder}/{file}")
        target = jvm.org.apache.hadoop.fs.Path(f"{path}/{partition}/append-{number:08d}-{os.path.basename(file)}")
        # A file can't be moved into a partition that the table doesn't have yet.
        if not fs.exists(target.getParent()):
            fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"can't move {source} to {target}")


def append_new(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    nullable: Sequence[str] = (),
    existing: DataFrame | None = None,
    partition_by: Sequence[str] = (),
) -> int:
    """Append only rows whose key the table does not hold yet; stored rows never change.

    The first write takes everything. ``existing`` may narrow what is compared
    against (for example to the partitions a batch can touch); by default the
    whole table is read. Appending to the directory that is being read is safe
    because the anti join completes before new files are committed.
    """
    if existing is None and exists(spark, path):
        existing = read_table(spark, path, schema)
    fresh = unseen(df, existing, keys, nullable) if existing is not None else df
    return append_batch(fresh, path, schema, partition_by)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty if the folder does not exist)."""
    if not exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [os.path.basename(str(s.getPath().toString())) for s in fs.listStatus(hpath)]
