"""Landed API pages: flatten paginated responses and resolve list entries to details.

APIs deliver lists in pages wrapped in an envelope (``results``, ``result``
or ``data``), and detail documents per record.  Page files are read whole,
parsed with a declared envelope schema and exploded with their position, so
(file, position) keeps arrival order without any driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_pages(spark: SparkSession, path: str, envelope: str, entry_schema: str) -> DataFrame:
    """One row per record of every page file under ``path``.

    ``envelope`` names the list field of a page; a page without it adds no
    rows.  Columns: ``page_file``, ``position`` (from 0) and ``entry``.
    """
    pages = spark.read.option("wholetext", True).text(path).select(
        F.input_file_name().alias("page_file"), F.col("value").alias("page")
    )
    return parse_pages(pages, envelope, entry_schema)


def parse_pages(pages: DataFrame, envelope: str, entry_schema: str) -> DataFrame:
    parsed = pages.select(
        "page_file", F.from_json("page", f"struct<{envelope}:array<{entry_schema}>>")[envelope].alias("entries")
    )
    return parsed.select("page_file", F.posexplode("entries").alias("position", "entry"))


def attach_details(index: DataFrame, details: DataFrame, on: str = "url") -> DataFrame:
    """Resolve each list entry to its detail document; entries without one are dropped."""
    return index.join(details, on, "inner")


def flatten_record(df: DataFrame, path: str, id_field: str = "uid", defaults: dict | None = None) -> DataFrame:
    """Lift the fields of a nested struct (such as ``properties``) to columns; ``id_field`` becomes ``id``.

    ``defaults`` fills missing values, for example ``{"films": "[]"}``.
    """
    lifted = df.select(F.col(id_field).try_cast("bigint").alias("id"), f"{path}.*")
    for c, v in (defaults or {}).items():
        if c in lifted.columns:
            lifted = lifted.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
        else:
            lifted = lifted.withColumn(c, F.lit(v))
    return lifted


def export_csv(frames: dict[str, DataFrame], folder: str) -> list[str]:
    """One CSV dataset with a header per non-empty frame; returns the names written."""
    written = []
    for name, df in frames.items():
        if df.isEmpty():
            continue
        df.write.option("header", True).csv(f"{folder}/{name}")
        written.append(name)
    return written
