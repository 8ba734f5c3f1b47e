"""Row numbers spread over ranges equal a plain window, and use one stored set of range bounds."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from lorehouse.operators.relational import spread_row_numbers


def test_many_rows_of_few_entities(spark):
    rows = spark.range(200_000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 50).alias("entity"),
        F.xxhash64("id").alias("first"), F.xxhash64("id", F.lit(1)).alias("second"))
    numbered = spread_row_numbers(rows, "entity", [("first", "by_first"), ("second", "by_second")], "size")
    assert "percentile_approx" not in numbered._jdf.queryExecution().toString()
    plain = numbered.select("*", *(F.row_number().over(Window.partitionBy("entity").orderBy(c)).alias(f"plain_{c}") for c in ("first", "second")))
    wrong = plain.filter((F.col("by_first") != F.col("plain_first")) | (F.col("by_second") != F.col("plain_second")))
    assert (numbered.count(), wrong.count()) == (200_000, 0)
