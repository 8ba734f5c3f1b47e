"""Intermediate results that outlive the executors that made them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lorehouse.session import checkpoint_root


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once to the shared checkpoint folder and read them from there.

    Later steps then neither repeat the work nor depend on an executor that
    may be lost.
    """
    folder = f"{checkpoint_root(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
