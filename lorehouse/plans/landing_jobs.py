"""Landing jobs over the landed API record documents.

The three sources key their records differently: saga records by the
API's record key, creature records by the body's ``id`` and card records by
the body's ``code``.  Saga bodies reference other records by URL; landing
reduces those links to the ids they end in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import strict_json, url_host, url_path
from ..operators.relational import last_per_key
from ..session import checkpoint_root
from ..sources import landing, publish
from ..sources.tables import table_path

# Body field holding each source's key (None: the record_key column).
KEY_FIELDS = {"swapi": None, "pokeapi": "id", "netrunner": "code"}
# Sources whose bodies carry links to other records.
LINK_SOURCES = ["swapi"]


def parsed_records(records: DataFrame) -> DataFrame:
    return landing.parse_records(records, KEY_FIELDS, LINK_SOURCES)


def latest_record_version(records: DataFrame) -> DataFrame:
    """The newest landed copy of each record (exact repeats count once)."""
    keyed = records.filter(F.col("record_key").isNotNull()).select(
        "source", "endpoint", "record_key", "batch_at", "batch_id", "page", "position", "fetched_at", "body"
    )
    newest = last_per_key(
        keyed, ["source", "endpoint", "record_key"],
        [F.col("batch_at"), F.col("batch_id"), F.col("page"), F.col("position")],
    )
    return newest.select("source", "endpoint", "record_key", "batch_id", "fetched_at", "body")


def landing_batch_profile(records: DataFrame) -> DataFrame:
    """Per batch and endpoint: rows, distinct keys, repeated rows, bad bodies, late rows.

    Whole-row copies are found by a SHA-256 fingerprint of the full row (its
    JSON rendering, which tells NULL from text), so the shuffle that
    collapses copies carries a few small columns per row instead of the
    bodies.  The second aggregation then sees each distinct row once and
    needs a single distinct count.
    """
    fingerprint = F.sha2(F.to_json(F.struct(*[F.col(c) for c in records.columns]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)
    flagged = records.select(
        "batch_id", "source", "endpoint", "record_key", fingerprint.alias("_row"),
        strict_json("body", "map<string,string>").isNull().alias("_bad"),
        (F.col("fetched_at") < F.col("batch_at")).alias("_late"),
    )
    distinct_rows = flagged.groupBy("batch_id", "source", "endpoint", "_row", "record_key", "_bad", "_late").agg(
        F.count(F.lit(1)).alias("_copies"))
    return distinct_rows.groupBy("batch_id", "source", "endpoint").agg(
        F.sum("_copies").alias("rows"),
        F.count_distinct("record_key").alias("distinct_keys"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("duplicate_rows"),
        F.sum(F.when(F.col("_bad"), F.col("_copies")).otherwise(0)).alias("bad_bodies"),
        F.sum(F.when(F.col("_late"), F.col("_copies")).otherwise(0)).alias("late_rows"),
    )


def record_url_parts(records: DataFrame) -> DataFrame:
    return records.select("url", url_host("url").alias("url_host"), url_path("url").alias("url_path"))


def raw_state(records: DataFrame) -> DataFrame:
    """Final raw state of every endpoint in long form, computed by replaying all batches."""
    return landing.replay_upserts(parsed_records(records))


def load_raw_tables(spark: SparkSession, records_path: str, out_folder: str | None = None) -> DataFrame:
    """Land records into one raw table per endpoint and return the final state in long form.

    Written under a new folder on every call: ``tables/`` the long-form state by source and endpoint,
    ``raw/<source>_<endpoint>.parquet`` the wide raw tables, ``losses/`` the
    dropped rows per batch.
    """
    records = landing.read_records(spark, records_path)
    folder = out_folder or f"{checkpoint_root(spark)}/lorehouse/raw_tables"
    attempt = publish.new_attempt(folder)
    parsed = parsed_records(records)
    # One pass over the landed records: the per-batch digest is written
    # once and both the winners and the batch field sets read it.
    landing.digest_batches(parsed).write.parquet(f"{attempt}/digest")
    digest = spark.read.parquet(f"{attempt}/digest")
    landing.replay_upserts(parsed, digest).write.partitionBy("source", "endpoint").parquet(f"{attempt}/tables")
    landing.digest_losses(digest).write.parquet(f"{attempt}/losses")
    # One wide raw table per endpoint (id plus one text column per field), as
    # the staging models read them.
    long = spark.read.parquet(f"{attempt}/tables")
    field_lists = long.groupBy("source", "endpoint").agg(F.sort_array(F.collect_set("field")).alias("fields"))
    for row in field_lists.collect():
        mine = long.filter((F.col("source") == row["source"]) & (F.col("endpoint") == row["endpoint"]))
        landing.to_wide(mine, row["fields"]).write.parquet(f"{attempt}/raw/{row['source']}_{row['endpoint']}.parquet")
    tables = spark.read.parquet(f"{attempt}/tables")
    return tables.select("source", "endpoint", "id", "field", "value")


def export_landed_csv(spark: SparkSession, records_path: str, out_folder: str | None = None) -> DataFrame:
    """Write each dataset of each batch as one CSV file with a header; return what was written.

    A dataset is the batch's usable records of one endpoint, one row per id
    (the first by page and position), with one column per field the
    endpoint carries.  Empty datasets produce no files.  Files land in
    ``<source>_<endpoint>/batch_id=<n>/`` under the job's attempt folder.
    """
    records = landing.read_records(spark, records_path)
    folder = out_folder or f"{checkpoint_root(spark)}/lorehouse/landed_csv"
    attempt = publish.new_attempt(folder)
    # Written once: the field lists, the files and the counts all read these rows.
    stored = f"{folder}/rows-{attempt[-32:]}"
    landing.winners_by_id(landing.digest_batches(parsed_records(records))).write.parquet(stored)
    rows = spark.read.parquet(stored)
    field_lists = rows.select("source", "endpoint", F.explode_outer(F.map_keys("fields")).alias("field")).groupBy("source", "endpoint").agg(
        F.sort_array(F.collect_set("field")).alias("fields"))
    for source, endpoint, fields in sorted(tuple(row) for row in field_lists.collect()):
        mine = rows.filter((F.col("source") == source) & (F.col("endpoint") == endpoint))
        wide = mine.select("batch_id", "id", *[F.col("fields")[f].alias(f) for f in fields if f != "id"])
        # One file per batch: a file has one writer, so each batch's rows go to one task.
        wide.repartition("batch_id").write.partitionBy("batch_id").option("header", True).csv(f"{attempt}/{source}_{endpoint}")
    return rows.groupBy("source", "endpoint", "batch_id").agg(F.count_distinct("id").alias("records"))


def records_path(root: str) -> str:
    return table_path(root, "api_records")
