"""Residents per planet, kept current while people records land.

The stream's state holds one row per person: where the newest record puts
them.  Taking the newest of a set of records gives the same result in any
order and with any repeats, so neither late rows nor a restart counts anyone
twice.  Tasks reduce their own rows first, so that a person landed all the
time costs one row per task.

After each step the counts are appended under the step's number.  A step that
is repeated after a stop appends them again as another attempt, and readers
take the last attempt of the last step.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.json import strict_json
from ..sources.landing import RECORD_SCHEMA

COUNTS = "planet_id bigint, residents bigint, step bigint, attempt bigint"


def record_stream(spark: SparkSession, path: str, files_per_step: int = 1000) -> DataFrame:
    """Landed records as a stream of the files at ``path``, which may be a pattern."""
    return spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", files_per_step).parquet(path)


def planet_of(homeworld: Column) -> Column:
    """The id that a planet's address ends in, NULL if it ends in anything else."""
    return F.nullif(F.regexp_extract(homeworld, r"/([0-9]+)\z", 1), F.lit("")).try_cast("bigint")


def homes(records: DataFrame) -> DataFrame:
    """Each person's planet by their newest batch, of which the first copy counts."""
    fields = strict_json("body", "map<string,string>")
    people = records.filter("source = 'swapi' AND endpoint = 'people' AND record_key IS NOT NULL")
    people = people.select("record_key", "batch_at", "batch_id", "page", "position", fields.alias("fields")).filter("fields IS NOT NULL")
    newest = F.max(F.struct("batch_at", "batch_id", -F.col("page"), -F.col("position"), planet_of(F.col("fields")["homeworld"]).alias("planet_id")))
    return people.groupBy("record_key").agg(newest.alias("newest")).select("record_key", "newest.planet_id")


def keep_residents(records: DataFrame, folder: str) -> StreamingQuery:
    """Start counting the residents of every planet in ``folder``, or go on where an earlier run stopped.

    The query ends when all records that are there now have been counted.
    """

    def publish(people: DataFrame, step: int) -> None:
        # People without a planet are counted too, so that no step is without rows.
        counts = people.groupBy("planet_id").agg(F.count("*").alias("residents"))
        counts = counts.withColumns({"step": F.lit(step).cast("bigint"), "attempt": F.lit(time.time_ns())})
        counts.write.mode("append").partitionBy("step", "attempt").parquet(f"{folder}/counts")

    stream = homes(records).writeStream.outputMode("complete").option("checkpointLocation", f"{folder}/progress")
    return stream.foreachBatch(publish).trigger(availableNow=True).start()


def residents(spark: SparkSession, folder: str) -> DataFrame:
    """The number of residents per planet after the last step counted in ``folder``."""
    counts = spark.read.schema(COUNTS).parquet(f"{folder}/counts")
    last = counts.agg(F.max(F.struct("step", "attempt")).alias("last")).first()["last"]
    if last is not None:
        counts = counts.filter((F.col("step") == last["step"]) & (F.col("attempt") == last["attempt"]))
    return counts.filter("planet_id IS NOT NULL").select("planet_id", "residents")
