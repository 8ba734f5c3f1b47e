"""Reading landed tables.

Raw tables are Parquet directories named after ``<source>_<endpoint>`` under
one root folder; every column but ``id`` is text.  Reads are lazy, so the
columns and filters a model uses are pruned and pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
