"""Landing API record documents as raw tables.

Records arrive as rows of (source, endpoint, record_key, batch, page,
position, url, body) where ``body`` is the JSON document.  Landing turns
them into one raw table per (source, endpoint), keyed by an integer id:

1. read with a declared schema and parse each body once into a
   ``map<string,string>`` (strings unquoted, nested values as compact JSON);
2. drop rows whose body is not a JSON object or whose key is NULL, and
   count what was dropped;
3. give every endpoint an integer id: the key itself when every key of the
   endpoint is all digits, otherwise a stable hash of it;
4. within a batch the first row per id (by page, then position) wins;
5. batches apply in arrival order: a winning row overwrites every field the
   batch carries (with NULL where its own body lacks it) and leaves other
   fields as they were; new fields appear as new columns.

Step 5 is computed set-wise: the final value of (id, field) is the value
written by the latest batch that carried the field and had a winner for the
id, so a whole history replays in a single aggregation instead of one join
per batch.  ``upsert`` applies one batch at a time for incremental loads and
gives the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import strict_json
from ..functions.keys import hashed_id
from ..operators.relational import first_per_key

# Declared schema of landed record documents.
RECORD_SCHEMA = (
    "source string, endpoint string, record_key string, batch_id bigint, batch_at timestamp, "
    "page int, position int, fetched_at timestamp, url string, body string"
)

BATCH_ORDER = ["batch_at", "batch_id"]
ROW_ORDER = ["page", "position"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read landed records with the declared schema (columns not declared are ignored)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def parse_records(
    records: DataFrame, key_fields: Mapping[str, str | None], link_sources: Sequence[str] = ()
) -> DataFrame:
    """Parse bodies and pick each row's key text.

    ``key_fields`` maps a source to the body field holding its key, or to
    ``None`` when the source's ``record_key`` column is the key.  Values of
    the sources in ``link_sources`` have their API links reduced to ids.
    """
    fields = strict_json("body", "map<string,string>")
    if link_sources:
        fields = F.when(F.col("source").isin(list(link_sources)), clean_links(fields)).otherwise(fields)
    parsed = records.withColumn("fields", fields)
    key = None
    for source, field in key_fields.items():
        value = F.col("record_key") if field is None else F.col("fields")[field]
        key = F.when(F.col("source") == source, value) if key is None else key.when(F.col("source") == source, value)
    key = key.otherwise(F.col("record_key")) if key is not None else F.col("record_key")
    return parsed.withColumn("key", F.when(F.col("fields").isNotNull(), key))


def usable(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("fields").isNotNull() & F.col("key").isNotNull())


def landing_losses(parsed: DataFrame) -> DataFrame:
    """Rows dropped at landing per source, endpoint and batch, by reason."""
    return parsed.groupBy("source", "endpoint", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("fields").isNull()).alias("unparsable_bodies"),
        F.count_if(F.col("fields").isNotNull() & F.col("key").isNull()).alias("null_keys"),
    )


def endpoint_id_rule(rows: DataFrame) -> DataFrame:
    """Per endpoint: whether every key is a whole number that fits an id (one row per endpoint)."""
    return rows.groupBy("source", "endpoint").agg(
        F.bool_and(F.col("key").rlike(r"\A[0-9]+\z") & F.col("key").try_cast("bigint").isNotNull()).alias("numeric_keys")
    )


def with_ids(rows: DataFrame) -> DataFrame:
    """Attach the integer ``id`` by the endpoint's rule.

    The rule table has one row per endpoint and is broadcast.  A shuffle by
    endpoint would bring all rows of an endpoint into one task, and later
    steps that group by more columns would keep them there.
    """
    rule = F.broadcast(endpoint_id_rule(rows))
    out = rows.join(rule, ["source", "endpoint"])
    ident = F.when(F.col("numeric_keys"), F.col("key").try_cast("bigint")).otherwise(hashed_id("key"))
    return out.withColumn("id", ident).drop("numeric_keys")


def clean_links(fields: Column, keep: Sequence[str] = ("url",)) -> Column:
    """Replace API links by the id they end in; links ending in ``/`` stay.

    Applies to single values and to JSON lists of strings; the fields named
    in ``keep`` are left as they are.
    """

    def is_link(v: Column) -> Column:
        return v.rlike(r"\Ahttps?://") & ~v.endswith("/")

    def one(v: Column) -> Column:
        return F.when(is_link(v), F.substring_index(v, "/", -1)).otherwise(v)

    def value(k: Column, v: Column) -> Column:
        as_list = F.from_json(v, "array<string>")
        cleaned_list = F.to_json(F.transform(as_list, one))
        return (
            F.when(k.isin(list(keep)), v)
            .when(v.startswith("[") & F.exists(as_list, is_link), cleaned_list)
            .otherwise(one(v))
        )

    return F.transform_values(fields, value)


def digest_batches(parsed: DataFrame) -> DataFrame:
    """One row per (source, endpoint, batch, key): the batch's first row for the key and the
    field sets its bodies carry.

    This is the only pass over the landed records: bodies are parsed once,
    on the map side of this aggregation, and the winner is a ``min_by`` that
    combines map-side, so a record landed thousands of times in one batch
    costs one row per task.  Rows without a key (or with an unparsable body)
    form their own group per batch, which still contributes its field names.
    """
    return parsed.groupBy("source", "endpoint", "batch_id", "key").agg(
        F.min_by(F.struct("batch_at", "page", "position", "fields"), F.struct("page", "position")).alias("_w"),
        F.collect_set(F.map_keys("fields")).alias("_field_sets"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("fields").isNull()).alias("_unparsable"),
    )


def digest_losses(digest: DataFrame) -> DataFrame:
    """Rows dropped at landing per source, endpoint and batch, read from the digest."""
    return digest.groupBy("source", "endpoint", "batch_id").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_unparsable").alias("unparsable_bodies"),
        F.sum(F.when(F.col("key").isNull(), F.col("_rows") - F.col("_unparsable")).otherwise(0)).alias("null_keys"),
    )


def batch_fields(digest: DataFrame) -> DataFrame:
    """The fields each batch carries: the union of the keys of its bodies."""
    return digest.select(
        "source", "endpoint", "batch_id", F.explode(F.array_distinct(F.flatten("_field_sets"))).alias("field")
    ).distinct()


def keyed_winners(digest: DataFrame) -> DataFrame:
    """The winning row of each keyed record in each batch."""
    return digest.filter(F.col("key").isNotNull() & F.col("_w.fields").isNotNull()).select(
        "source", "endpoint", "batch_id", "key", "_w.batch_at", "_w.page", "_w.position", "_w.fields"
    )


def batch_winners(rows: DataFrame, identity: str = "id") -> DataFrame:
    """The first row per (source, endpoint, batch, identity) by page and position.

    Few rows share an identity, so they are dealt out before they are grouped:
    combining them first would sort all bodies that a task reads, and a task
    that reads well-compressed files would hold gigabytes.
    """
    record = ["source", "endpoint", "batch_id", identity]
    slim = rows.select(*record, "batch_at", "page", "position", "fields")
    return first_per_key(slim.repartition(*record), record, [F.col("page"), F.col("position")])


def winners_by_id(digest: DataFrame) -> DataFrame:
    """Batch winners keyed by the integer id (keys that map to one id keep the first row)."""
    return batch_winners(with_ids(keyed_winners(digest)), "id")


def field_writes(winners: DataFrame, fields: DataFrame, identity: str = "id") -> DataFrame:
    """Every (record, field) value a batch writes, stamped with the batch's arrival order.

    A batch's winning row writes every field the batch carries; a field its
    own body lacks is written as NULL.  The field lists, one row per batch
    and endpoint, are broadcast: a shuffle by batch would bring all rows of
    a batch into one task.
    """
    batch = ["source", "endpoint", "batch_id"]
    lists = fields.groupBy(*batch).agg(F.collect_set("field").alias("_names"))
    return winners.join(F.broadcast(lists), batch).withColumn("field", F.explode("_names")).select(
        "source", "endpoint", identity, "field",
        F.struct(*[F.col(c) for c in BATCH_ORDER]).alias("written_at"),
        F.col("fields")[F.col("field")].alias("value"),
    )


def latest_writes(writes: DataFrame, identity: str = "id") -> DataFrame:
    """The last write per (record, field) in arrival order; NULL writes are kept.

    Taking the latest of a set of writes is associative, so states merge
    incrementally: latest(old state + new writes) equals replaying all batches.
    """
    return writes.groupBy("source", "endpoint", identity, "field").agg(
        F.max_by(F.struct("value", "written_at"), "written_at").alias("_w")
    ).select("source", "endpoint", identity, "field", "_w.value", "_w.written_at")


def record_states(winners: DataFrame, fields: DataFrame, identity: str = "id") -> DataFrame:
    """One row per record with its last write of every field in the map ``fields``; NULL writes are kept.

    Gives what ``latest_writes`` of ``field_writes`` gives, but groups whole
    rows, one per record and batch, instead of one row for each of their fields.
    """
    batch = ["source", "endpoint", "batch_id"]
    lists = fields.groupBy(*batch).agg(F.collect_set("field").alias("_names"))
    entries = F.transform("_names", lambda name: F.struct(name.alias("field"), F.col("fields")[name].alias("value")))
    writes = winners.join(F.broadcast(lists), batch).select("source", "endpoint", identity, F.struct(*BATCH_ORDER, entries.alias("entries")).alias("_write"))
    newest_first = F.sort_array(F.collect_list("_write"), asc=False)
    older = lambda known, write: F.filter(write["entries"], lambda entry: ~F.map_contains_key(known, entry["field"]))
    state = F.aggregate("_writes", F.create_map().cast("map<string,string>"), lambda known, write: F.map_concat(known, F.map_from_entries(older(known, write))))
    return writes.groupBy("source", "endpoint", identity).agg(newest_first.alias("_writes")).select("source", "endpoint", identity, state.alias("fields"))


def replay_upserts(parsed: DataFrame, digest: DataFrame | None = None) -> DataFrame:
    """Final raw state in long form: (source, endpoint, id, field, value), non-NULL values only.

    Pass a materialised ``digest`` (see ``digest_batches``) to read the landed
    records only once; otherwise the digest is recomputed per branch.
    """
    digest = digest if digest is not None else digest_batches(parsed)
    return state_values(record_states(winners_by_id(digest), batch_fields(digest)))


def state_values(states: DataFrame) -> DataFrame:
    """The non-NULL values of ``record_states`` in long form."""
    return states.select("source", "endpoint", "id", F.explode("fields").alias("field", "value")).filter(F.col("value").isNotNull())


# --------------------------------------------------------------- incremental


def evolve_schema(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the batch's unseen columns to the target as NULL columns."""
    missing = [c for c in batch.columns if c not in target.columns]
    return target.select("*", *[F.lit(None).cast(batch.schema[c].dataType).alias(c) for c in missing])


def upsert(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Insert new keys; on a match overwrite every batch column, even with NULL.

    Columns the batch does not carry keep their values; nothing is deleted.
    A full outer join with a presence flag (not ``coalesce``), so a NULL in
    the batch does overwrite.
    """
    target = evolve_schema(target, batch)
    columns = target.columns
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in batch.columns], F.lit(True).alias("_in_batch"))
    joined = target.join(b, target[key] == b[f"_b_{key}"], "full_outer")
    out = []
    for c in columns:
        if c == key:
            out.append(F.coalesce(F.col(f"_b_{key}"), F.col(key)).alias(key))
        elif c in batch.columns:
            out.append(F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def batch_table(parsed_batch: DataFrame) -> DataFrame:
    """One landed batch of one endpoint as a wide table: ``id`` plus one column per field."""
    digest = digest_batches(parsed_batch)
    rows = winners_by_id(digest)
    fields = sorted(r[0] for r in batch_fields(digest).select("field").distinct().collect())
    return rows.select("id", *[F.col("fields")[f].alias(f) for f in fields if f != "id"])


def to_long(table: DataFrame, source: str, endpoint: str) -> DataFrame:
    """A wide raw table in long form, NULL values dropped."""
    value_cols = [c for c in table.columns if c != "id"]
    long = table.select("id", *[F.col(c).cast("string") for c in value_cols]).unpivot(
        ["id"], value_cols, "field", "value"
    )
    return long.filter(F.col("value").isNotNull()).select(
        F.lit(source).alias("source"), F.lit(endpoint).alias("endpoint"), "id", "field", "value"
    )


def to_wide(long: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One endpoint's long-form state as a raw table: ``id`` plus one text column per field.

    A field an older record never received is NULL for it, so a field that
    appears in a later batch becomes a new column.  ``fields`` is the
    endpoint's field list (metadata, a few dozen names).
    """
    values = [f for f in fields if f != "id"]
    return long.groupBy("id").pivot("field", values).agg(F.first("value")).select(
        "id", *[F.col(f"`{f}`").cast("string").alias(f) for f in values]
    )
