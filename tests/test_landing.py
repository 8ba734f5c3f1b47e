"""Landing: incremental upserts, stream landing and batch replay agree; odd rows behave."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lorehouse.plans import landing_jobs
from lorehouse.sources import landing


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_overwrites_batch_columns_keeps_others_and_adds_new(spark):
    target = spark.createDataFrame([(1, "a1", "b1"), (2, "a2", "b2")], "id bigint, a string, b string")
    batch = spark.createDataFrame([(1, None, "c1"), (3, "a3", "c3")], "id bigint, a string, c string")
    got = _rows(landing.upsert(target, batch).select("id", "a", "b", "c"))
    assert got == [(1, None, "b1", "c1"), (2, "a2", "b2", None), (3, "a3", None, "c3")]


def test_upsert_with_empty_batch_changes_nothing(spark):
    target = spark.createDataFrame([(1, "a1")], "id bigint, a string")
    batch = spark.createDataFrame([], "id bigint, a string")
    assert _rows(landing.upsert(target, batch)) == [(1, "a1")]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a1", "b1")], "id bigint, a string, b string")
    batch = spark.createDataFrame([(1, "x", None), (2, "y", None)], "id bigint, a string, b string")
    once = landing.upsert(target, batch)
    assert _rows(landing.upsert(once, batch)) == _rows(once)


def _records(spark, rows):
    # made-up landed records for the test
    schema = landing.RECORD_SCHEMA
    return spark.createDataFrame(rows, schema)


def test_replay_equals_applying_batches_one_by_one(spark):
    import datetime as dt

    t1, t2, t3 = (dt.datetime(2025, 1, d) for d in (1, 2, 3))
    rows = [
        ("swapi", "people", "1", 1, t1, 0, 0, t1, "u", '{"name": "A", "mass": "70", "homeworld": "https://x.example/api/planets/4"}'),
        ("swapi", "people", "1", 1, t1, 0, 1, t1, "u", '{"name": "A-late-copy", "mass": "71"}'),
        ("swapi", "people", "2", 1, t1, 0, 2, t1, "u", '{"name": "B", "mass": "50"}'),
        ("swapi", "people", "1", 2, t2, 0, 0, t2, "u", '{"name": "A2", "affiliation": "x"}'),
        ("swapi", "people", None, 2, t2, 0, 1, t2, "u", '{"name": "no key"}'),
        ("swapi", "people", "3", 3, t3, 0, 0, t3, "u", '{"name": "C", "films": ["https://x.example/api/films/1/"]}'),
        ("swapi", "people", "2", 3, t3, 0, 1, t3, "u", '{"name": "B3", "trunc'),
    ]
    parsed = landing_jobs.parsed_records(_records(spark, rows))
    got = _rows(landing.replay_upserts(parsed))
    # batch 1: id 1 -> A/70/4 (first by position), id 2 -> B/50; batch 2 carries name and
    # affiliation only: id 1 name A2, affiliation x, mass kept; batch 3 carries name and films.
    assert got == [
        ("swapi", "people", 1, "affiliation", "x"),
        ("swapi", "people", 1, "homeworld", "4"),
        ("swapi", "people", 1, "mass", "70"),
        ("swapi", "people", 1, "name", "A2"),
        ("swapi", "people", 2, "mass", "50"),
        ("swapi", "people", 2, "name", "B"),
        ("swapi", "people", 3, "films", '["https://x.example/api/films/1/"]'),
        ("swapi", "people", 3, "name", "C"),
    ]


def test_digest_losses_count_dropped_rows(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    rows = [
        ("netrunner", "cards", "1", 1, t, 0, 0, t, "u", '{"code": "1"}'),
        ("netrunner", "cards", "2", 1, t, 0, 1, t, "u", '{"title": "no code"}'),
        ("netrunner", "cards", "3", 1, t, 0, 2, t, "u", '{"code": '),
        ("netrunner", "cards", "4", 1, t, 0, 3, t, "u", None),
    ]
    digest = landing.digest_batches(landing_jobs.parsed_records(_records(spark, rows)))
    got = [tuple(r) for r in landing.digest_losses(digest).collect()]
    assert got == [("netrunner", "cards", 1, 4, 2, 1)]
    assert [tuple(r) for r in landing.landing_losses(landing_jobs.parsed_records(_records(spark, rows))).collect()] == got


def test_export_writes_one_csv_file_per_dataset_and_batch(spark, root_odd, scratch_dir):
    out = os.path.join(scratch_dir, "csv")
    summary = landing_jobs.export_landed_csv(spark, landing_jobs.records_path(root_odd), out)
    attempt = [d for d in os.listdir(out) if d.startswith("attempt-")][0]
    datasets = 0
    for dataset in os.listdir(os.path.join(out, attempt)):
        folder = os.path.join(out, attempt, dataset)
        if not os.path.isdir(folder):
            continue
        for batch in os.listdir(folder):
            if batch.startswith("batch_id="):
                files = [f for f in os.listdir(os.path.join(folder, batch)) if f.endswith(".csv")]
                assert len(files) == 1, (dataset, batch, files)
                datasets += 1
    assert datasets == summary.count()


def test_wide_raw_tables_round_trip_to_the_long_state(spark, root_odd, scratch_dir):
    out = os.path.join(scratch_dir, "landed")
    long = landing_jobs.load_raw_tables(spark, landing_jobs.records_path(root_odd), out)
    attempt = [d for d in os.listdir(out) if d.startswith("attempt-")][0]
    raw = os.path.join(out, attempt, "raw")
    tables = sorted(os.listdir(raw))
    assert "swapi_people.parquet" in tables
    back = None
    for t in tables:
        source, endpoint = t[: -len(".parquet")].split("_", 1)
        wide = spark.read.parquet(os.path.join(raw, t))
        assert wide.columns[0] == "id" and wide.select("id").distinct().count() == wide.count()
        cols = [c for c in wide.columns if c != "id"]
        one = wide.unpivot(["id"], cols, "field", "value").filter("value IS NOT NULL").select(
            F.lit(source).alias("source"), F.lit(endpoint).alias("endpoint"), "id", "field", "value")
        back = one if back is None else back.unionByName(one)
    # A body's own "id" field is the table's integer id column, so it is compared apart.
    fields = long.filter("field <> 'id'")
    assert back.count() == fields.count() and back.exceptAll(fields).count() == 0
    body_ids = long.filter("field = 'id'")
    assert body_ids.filter(F.col("value") != F.col("id").cast("string")).count() == 0


def test_clean_links_on_odd_values(spark):
    # made-up record fields for the test
    df = spark.createDataFrame([({
        "homeworld": "https://x.example/api/planets/12",
        "films": '["https://x.example/api/films/3/","https://x.example/api/films/4"]',
        "url": "https://x.example/api/people/1",
        "name": "[not a list",
        "note": "plain text",
        "kept": "https://x.example/api/planets/",
    },)], "fields map<string,string>")
    got = df.select(landing.clean_links(F.col("fields")).alias("f")).first()["f"]
    assert got["homeworld"] == "12"
    assert got["films"] == '["https://x.example/api/films/3/","4"]'
    assert got["url"] == "https://x.example/api/people/1"
    assert got["name"] == "[not a list" and got["note"] == "plain text"
    assert got["kept"] == "https://x.example/api/planets/"


def test_to_wide_adds_later_fields_as_null_columns(spark):
    long = spark.createDataFrame(
        [(1, "name", "A"), (1, "mass", "70"), (2, "name", "B"), (2, "affiliation", "x")],
        "id bigint, field string, value string",
    )
    wide = landing.to_wide(long, ["affiliation", "id", "mass", "name"])
    assert wide.columns == ["id", "affiliation", "mass", "name"]
    assert sorted(tuple(x) for x in wide.collect()) == [(1, None, "70", "A"), (2, "x", None, "B")]


def test_batch_table_and_evolving_upserts_match_the_replay(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [
        ("netrunner", "cards", "1", 1, t1, 0, 0, t1, "u", '{"code": "1", "title": "A", "cost": 2}'),
        ("netrunner", "cards", "2", 1, t1, 0, 1, t1, "u", '{"code": "2", "title": "B", "cost": 3}'),
        ("netrunner", "cards", "1", 2, t2, 0, 0, t2, "u", '{"code": "1", "title": "A2", "flavor": "new"}'),
    ]
    records = _records(spark, rows)
    first = landing.batch_table(landing_jobs.parsed_records(records.filter("batch_id = 1")))
    second = landing.batch_table(landing_jobs.parsed_records(records.filter("batch_id = 2")))
    state = landing.upsert(first, second)
    long = landing.to_long(state, "netrunner", "cards").filter("field <> 'code'")
    replay = landing.replay_upserts(landing_jobs.parsed_records(records)).filter("field <> 'code'")
    assert sorted(tuple(x) for x in long.collect()) == sorted(tuple(x) for x in replay.collect())


def test_bodies_and_links_are_read_strictly(spark):
    # Made-up records: text after the object, a list of numbers, a key too long for a whole number.
    rows = [("7", '{"name":"A"} trailing'), ("8", '{"sizes":[1, 2]}'), ("99999999999999999999", '{"films":["https://x.test/films/3"]}')]
    frame = spark.createDataFrame(rows, "record_key string, body string").selectExpr("'swapi' source", "'people' endpoint", "*")
    parsed = landing.usable(landing.parse_records(frame, landing_jobs.KEY_FIELDS, landing_jobs.LINK_SOURCES))
    found = {r["record_key"]: r for r in landing.with_ids(parsed).collect()}
    assert set(found) == {"8", "99999999999999999999"}
    assert found["8"]["fields"] == {"sizes": "[1,2]"}
    assert found["99999999999999999999"]["fields"] == {"films": '["3"]'}
    assert len({r["id"] for r in found.values()} - {None}) == 2


def _many_people(spark):
    # made-up landed records for the test: one endpoint, two batches, the second without a mass
    body = F.when(F.col("id") < 300, F.format_string('{"name": "N%d", "mass": "7"}', "id")).otherwise(F.format_string('{"name": "M%d", "skin": null}', F.col("id") - 300))
    late = F.col("id") >= 300
    at = F.when(late, F.lit("2025-01-02")).otherwise(F.lit("2025-01-01")).cast("timestamp")
    return spark.range(600).select(
        F.lit("swapi").alias("source"), F.lit("people").alias("endpoint"), (F.col("id") % 300).cast("string").alias("record_key"), F.when(late, 2).otherwise(1).cast("bigint").alias("batch_id"),
        at.alias("batch_at"), F.lit(0).alias("page"), F.col("id").cast("int").alias("position"), at.alias("fetched_at"), F.lit("u").alias("url"), body.alias("body"))


def test_rows_of_one_endpoint_stay_spread_over_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        digest = landing.digest_batches(landing_jobs.parsed_records(_many_people(spark)))
        winners = landing.winners_by_id(digest)
        for rows in (winners, landing.field_writes(winners, landing.batch_fields(digest)), landing.replay_upserts(None, digest)):
            assert rows.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_record_states_hold_the_latest_writes(spark):
    digest = landing.digest_batches(landing_jobs.parsed_records(_many_people(spark)))
    winners, fields = landing.winners_by_id(digest), landing.batch_fields(digest)
    states = landing.record_states(winners, fields)
    latest = landing.latest_writes(landing.field_writes(winners, fields)).select("source", "endpoint", "id", "field", "value")
    long = states.select("source", "endpoint", "id", F.explode("fields").alias("field", "value"))
    assert long.count() == 900 and long.exceptAll(latest).isEmpty() and latest.exceptAll(long).isEmpty()
    assert states.filter("id = 5").first()["fields"] == {"name": "M5", "skin": None, "mass": "7"}


def test_bodies_are_dealt_out_before_they_are_sorted(spark):
    columns = "source string, endpoint string, batch_id long, id long, batch_at timestamp, page int, position int, fields map<string,string>"
    plan = landing.batch_winners(spark.createDataFrame([], columns).repartition(2))._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange hashpartitioning(source"):]
    assert "Sort" in plan and "Sort" not in below and "Aggregate" not in below
