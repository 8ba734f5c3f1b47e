"""Bounded samples of labelled rows for fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chosen(key: str, share: Column | float) -> Column:
    """True for about ``share`` of the keys, the same ones each time."""
    return F.pmod(F.xxhash64(F.lit(41), F.col(key).cast("string")), F.lit(1 << 30)) < F.lit(float(1 << 30)) * share


def labels_by_key(labels: DataFrame, key: str, label: str) -> DataFrame:
    """One ``label`` per non-null key, the higher one where rows disagree; null labels are left out."""
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
    return known.groupBy(F.col(key).alias("labelled")).agg(F.max(label).cast("int").alias("label"))
