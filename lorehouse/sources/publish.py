"""Publishing tables under the cluster's shared folder.

Jobs that must write (raw tables, CSV exports, a warehouse build) write a
folder of their own on every call, under the folder that the session names
in ``spark.checkpoint.dir``, and return what they wrote.  Nothing is deleted
or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ..session import checkpoint_root


def new_attempt(folder: str) -> str:
    return f"{folder}/attempt-{uuid.uuid4().hex}"


def materialize(df, name: str, kind: str = "view", folder: str | None = None, cluster_by: list[str] | None = None):
    """Publish a model as a temporary view, or as a table written to a fresh folder.

    Tables are sorted within partitions by ``cluster_by`` so Parquet
    statistics let readers skip row groups; no global sort is made.
    Returns the DataFrame to read from (the view, or the written table).
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    target = f"{folder or checkpoint_root(spark) + '/lorehouse/tables'}/{name}-{uuid.uuid4().hex}"
    out = df.sortWithinPartitions(*cluster_by) if cluster_by else df
    out.write.parquet(target)
    return spark.read.parquet(target)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``DataFrame.checkpoint`` writes to."""
    return checkpoint_root(spark)
