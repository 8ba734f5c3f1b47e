"""What happened to landed records over time, and whether the stored tables agree with them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import json_content, json_fields, json_members, strict_json
from ..operators.quality import changed_rows
from ..operators.relational import first_per_key, spread_neighbour
from ..sources import landing
from ..sources.publish import materialize
from .landing_jobs import parsed_records

PERSON_FIELDS = [
    "name", "height", "mass", "hair_color", "skin_color", "eye_color", "birth_year", "gender", "homeworld", "films", "url", "created", "edited", "affiliation",
]


def differing(a: Column, b: Column, names: Column) -> Column:
    """The names, in order, under which two maps hold different values; a missing value is null."""
    return F.array_sort(F.filter(names, lambda name: ~a[name].eqNullSafe(b[name])))


def record_history(records: DataFrame) -> DataFrame:
    """Every version of every record with the period in which it was the newest.

    Of a batch only the first copy of a record counts.  A copy opens a new
    version when a top-level field changed in content; white space and key
    order don't matter.  A record has at most one row per batch after the
    first step, however often it lands, so a version chain is short.
    """
    record = ["source", "endpoint", "record_key"]
    usable = records.filter(F.col("record_key").isNotNull() & strict_json("body", "map<string,string>").isNotNull())
    copies = first_per_key(usable.select(*record, "batch_id", "batch_at", "page", "position", "body"), [*record, "batch_id"], [F.col("page"), F.col("position")])
    in_order = Window.partitionBy(*record).orderBy("batch_at", "batch_id")
    compared = copies.withColumn("fields", json_fields("body")).withColumn("before", F.lag("fields").over(in_order))
    names = F.array_distinct(F.concat(F.map_keys("fields"), F.map_keys("before")))
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(differing(F.col("fields"), F.col("before"), names))
    versions = compared.withColumn("changed_fields", changed).filter(F.col("before").isNull() | (F.size("changed_fields") > 0))
    end = F.lead("batch_at").over(in_order)
    return versions.select(
        *record, F.row_number().over(in_order).alias("version"), "batch_id", F.col("batch_at").alias("valid_from"), end.alias("valid_to"),
        F.lead("batch_id").over(in_order).isNull().alias("is_current"), "changed_fields", "body",
    )


def landed_digest(records: DataFrame) -> DataFrame:
    """The first copy of each record in each batch, written once for all that read it."""
    return materialize(landing.digest_batches(parsed_records(records)), "landed_digest", kind="table")


def raw_table_wide(records: DataFrame, source: str = "swapi", endpoint: str = "people", columns: Sequence[str] = PERSON_FIELDS) -> DataFrame:
    """One endpoint's final state as a table: ``id`` and a text column per field.

    ``columns`` come first and exist even if no record has them; other fields
    that any usable record holds follow by name.
    """
    mine = records.filter((F.col("source") == source) & (F.col("endpoint") == endpoint))
    digest = landed_digest(mine)
    fields = landing.batch_fields(digest)
    held = {row["field"] for row in fields.select("field").distinct().collect()}
    rows = landing.record_states(landing.winners_by_id(digest), fields)
    names = [*columns, *sorted(held - set(columns) - {"id"})]
    return rows.select("id", *[F.col("fields")[name].alias(name) for name in names])


def short(value: Column) -> Column:
    """The value itself, or a digest where that is shorter."""
    return F.when(F.length(value) > 64, F.sha2(value, 256)).otherwise(value)


def reconcile_raw_tables(records: DataFrame, tables: Mapping[str, tuple[str, str, DataFrame]]) -> DataFrame:
    """Compare stored raw tables with the state that the landed records lead to.

    ``tables`` maps a table's name to its source, endpoint and rows.  Both
    sides become one row per record with a map of short field digests, so
    tables of any schema are matched in a single shuffle.  Compared are the
    fields that a table has and its endpoint delivers, except ``id``.
    """
    digest = landed_digest(records)
    key = F.col("key")
    record_id = F.when(key.rlike(r"\A[0-9]+\z"), F.regexp_replace(key, r"\A0+(?=[0-9])", "")).otherwise(key)
    winners = landing.batch_winners(landing.keyed_winners(digest).withColumn("record_id", record_id), "record_id")
    fields = landing.batch_fields(digest)
    names = None
    for name, (source, endpoint, _) in tables.items():
        here = (F.col("source") == source) & (F.col("endpoint") == endpoint)
        names = F.when(here, F.lit(name)) if names is None else names.when(here, F.lit(name))
    writes = landing.latest_writes(landing.field_writes(winners, fields, "record_id"), "record_id").withColumn("table_name", names)
    entry = F.struct("field", short(json_content("value")).alias("value"))
    landed = writes.filter(F.col("table_name").isNotNull()).groupBy("table_name", "record_id").agg(F.map_from_entries(F.collect_list(entry)).alias("landed"))
    sides = landed.withColumn("raw", F.lit(None).cast("map<string,string>")).withColumn("stored", F.array().cast("array<string>"))
    for name, (_, _, table) in tables.items():
        columns = [column for column in table.columns if column != "id"]
        values = F.map_from_arrays(F.array(*map(F.lit, columns)), F.array(*[short(json_content(F.col(column).cast("string"))) for column in columns]))
        sides = sides.unionByName(table.select(
            F.lit(name).alias("table_name"), F.col("id").cast("string").alias("record_id"), F.lit(None).cast("map<string,string>").alias("landed"),
            values.alias("raw"), F.array(*map(F.lit, columns)).alias("stored")))
    both = sides.groupBy("table_name", "record_id").agg(
        F.first("landed", ignorenulls=True).alias("landed"), F.first("raw", ignorenulls=True).alias("raw"), F.max("stored").alias("stored"))
    # The fields that an endpoint delivers are a few dozen names.
    delivered = fields.withColumn("table_name", names).filter(F.col("table_name").isNotNull()).groupBy("table_name").agg(F.collect_set("field").alias("delivered"))
    matched = both.join(delivered, "table_name", "left")
    common = F.array_intersect("stored", F.coalesce("delivered", F.array().cast("array<string>")))
    different = F.when(F.col("landed").isNotNull() & F.col("raw").isNotNull(), differing(F.col("landed"), F.col("raw"), common)).otherwise(F.array().cast("array<string>"))
    status = F.when(F.col("landed").isNull(), "only_raw").when(F.col("raw").isNull(), "only_landed").when(F.size("different_columns") > 0, "different").otherwise("equal")
    return matched.withColumn("different_columns", different).select("table_name", "record_id", status.alias("status"), "different_columns")


def missing_record_ranges(records: DataFrame) -> DataFrame:
    """Gaps in the numeric ids that each endpoint has delivered, so that those records can be fetched again."""
    ids = landing.usable(parsed_records(records)).filter(F.col("key").rlike(r"\A[0-9]+\z")).select("source", "endpoint", F.col("key").try_cast("bigint").alias("id"))
    near = spread_neighbour(ids.filter(F.col("id").isNotNull()).distinct(), ["id"], ["id"], ["source", "endpoint"], "before")
    first, last = F.col("before.id") + 1, F.col("id") - 1
    return near.filter(first <= last).select("source", "endpoint", first.alias("first_id"), last.alias("last_id"), (last - first + 1).alias("missing"))


def landed_schema_history(records: DataFrame) -> DataFrame:
    """When each field of an endpoint's documents came and went, and which JSON types it held.

    Documents are counted by the set of their fields and types first; a batch
    has few such sets, however many documents it delivers.
    """
    endpoint, batch = ["source", "endpoint"], ["batch_at", "batch_id"]
    start = lambda text: F.substring(text, 1, 1)
    kind = lambda text: (
        F.when(text == "null", F.lit(None)).when(start(text) == '"', "string").when(start(text) == "[", "array").when(start(text) == "{", "object")
        .when(text.isin("true", "false"), "boolean").otherwise("number"))
    members = F.array_sort(F.transform(F.map_entries(json_members("body")), lambda entry: F.struct(entry["key"].alias("field"), kind(entry["value"]).alias("type"))))
    usable = records.filter(strict_json("body", "map<string,string>").isNotNull())
    sets = materialize(usable.groupBy(*endpoint, *batch, members.alias("members")).agg(F.count("*").alias("bodies")), "field_sets", kind="table")
    batches = sets.groupBy(*endpoint, *batch).agg(F.sum("bodies").alias("all_bodies"))
    holding = sets.select(*endpoint, *batch, "bodies", F.inline("members")).groupBy(*endpoint, *batch, "field").agg(
        F.sum("bodies").alias("bodies"), F.collect_set("type").alias("types"))
    order = F.struct(*batch)
    fields = holding.join(batches, [*endpoint, *batch]).groupBy(*endpoint, "field").agg(
        F.min_by("batch_id", order).alias("first_batch_id"), F.max_by("batch_id", order).alias("last_batch_id"),
        F.count_if(F.col("bodies") == F.col("all_bodies")).alias("full_batches"), F.count_if(F.col("bodies") < F.col("all_bodies")).alias("partial_batches"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("json_types"))
    held = F.col("full_batches") + F.col("partial_batches")
    return fields.join(batches.groupBy(*endpoint).agg(F.count("*").alias("batches")), endpoint).select(
        *endpoint, "field", "first_batch_id", "last_batch_id", "full_batches", "partial_batches", (F.col("batches") - held).alias("missing_batches"), "json_types")


def homeworld_as_of(records: DataFrame) -> DataFrame:
    """Each landed copy of a person with the homeworld as it was known in that batch.

    A planet's copies are given the period until the next one, so that people
    find theirs by an equality join that also bounds the time; a planet that
    many call home is split like any other large key.
    """
    batch = F.struct("batch_at", "batch_id")
    saga = records.filter((F.col("source") == "swapi") & F.col("endpoint").isin("people", "planets") & F.col("record_key").isNotNull())
    parsed = saga.select("endpoint", "record_key", "batch_at", "batch_id", "page", "position", strict_json("body", "map<string,string>").alias("fields")).filter(F.col("fields").isNotNull())
    copies = first_per_key(parsed, ["endpoint", "record_key", "batch_at", "batch_id"], [F.col("page"), F.col("position")])
    field = lambda name: F.col("fields")[name]
    people = copies.filter("endpoint = 'people'").select(
        F.col("record_key").alias("people_key"), "batch_at", "batch_id", field("name").alias("name"), F.substring_index(field("homeworld"), "/", -1).alias("planet_key"))
    until = F.lead(batch).over(Window.partitionBy("record_key").orderBy("batch_at", "batch_id"))
    planets = copies.filter("endpoint = 'planets'").select(
        F.col("record_key").alias("known_key"), batch.alias("since"), until.alias("until"), F.col("batch_id").alias("planet_batch_id"),
        field("name").alias("planet_name"), field("population").alias("planet_population"))
    now = F.struct(people["batch_at"], people["batch_id"])
    known = (people["planet_key"] == planets["known_key"]) & (planets["since"] <= now) & (planets["until"].isNull() | (now < planets["until"]))
    return people.join(planets, known, "left").select(
        "people_key", "batch_at", "batch_id", "name", "planet_key", "planet_batch_id", "planet_name", "planet_population")


def raw_changes_since(records: DataFrame, since: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Every value of the raw tables that differs between the state before ``since`` and the newest one.

    Only the net difference counts; white space and key order of nested
    values don't matter.  ``new_record`` marks records that hadn't landed before.
    """
    record = ["source", "endpoint", "id"]
    digest = landed_digest(records)
    winners = materialize(landing.winners_by_id(digest), "winners", kind="table")
    fields = landing.batch_fields(digest)
    state = lambda rows: landing.state_values(landing.record_states(rows, fields)).select(*record, "field", json_content("value").alias("content"), "value")
    before, after = state(winners.filter(F.col("batch_at") < F.lit(since))), state(winners)
    before, after = materialize(before, "state_before", kind="table"), materialize(after, "state_after", kind="table")
    keys = [*record, "field"]
    changed = changed_rows(before, after, keys, "content").select(*keys)
    old, new = (rows.select(*keys, F.col("value").alias(name)) for rows, name in ((before, "old_value"), (after, "new_value")))
    known = winners.filter(F.col("batch_at") < F.lit(since)).select(*record, F.lit(False).alias("new_record")).distinct()
    return changed.join(old, keys, "left").join(new, keys, "left").join(known, record, "left").select(
        *keys, "old_value", "new_value", F.coalesce("new_record", F.lit(True)).alias("new_record"))


def publish_people(records: DataFrame) -> dict[str, DataFrame]:
    """Land the saga people, and publish those that pass the quality rules.

    Writes three tables: ``people``, ``quarantine`` with each failed person's
    first reason, and ``reasons`` with the number of people for each.
    """
    whole = lambda name: F.when(F.col(name).rlike(r"\A[0-9]+\z"), F.col(name).try_cast("bigint")).alias(name)
    people = raw_table_wide(records).select(F.col("id").alias("people_id"), "name", whole("height"), whole("mass"), "gender", "homeworld")
    reason = (
        F.when(F.col("name").isNull(), "Missing name").when(F.col("height").isNull(), "Missing height").when(F.trim("name") == "", "Empty name")
        .when(F.col("mass") == 0, "Invalid mass").when(F.col("height") == 0, "Invalid height"))
    checked = materialize(people.withColumn("reason", reason), "checked_people", kind="table")
    failed = checked.filter(F.col("reason").isNotNull())
    tables = {
        "people": checked.filter(F.col("reason").isNull()).drop("reason"), "quarantine": failed.select("people_id", "reason"),
        "reasons": failed.groupBy("reason").agg(F.count("*").alias("people")),
    }
    return {name: materialize(table, name, kind="table") for name, table in tables.items()}
