"""Where a job may keep intermediate and output tables.

On a cluster the shared folder is the session's checkpoint directory
(``spark.checkpoint.dir``), which every executor can reach and which survives
the loss of an executor. Only a local session without one gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job tables and checkpoints."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cumulus-checkpoints-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(spark: SparkSession, table: DataFrame, purpose: str) -> DataFrame:
    """Write a table once and read it back.

    Cuts the lineage, survives lost executors, and gives the optimizer the
    table's real size, so that it broadcasts the table only when it is small.
    """
    folder = new_folder(spark, purpose)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
