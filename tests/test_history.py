"""Record history, wide raw tables, reconciliation and gaps on hand-worked records.

The records are made up for these tests, deliberately malformed bodies included.
"""

from __future__ import annotations

import datetime as dt
import os

from lorehouse.plans import history, landing_jobs
from lorehouse.sources.landing import RECORD_SCHEMA, read_records


def record(key, batch, body, position=0, endpoint="people", source="swapi"):
    at = dt.datetime(2025, 1, batch)
    return (source, endpoint, key, batch, at, 1, position, at, "https://api.example/x", body)


def frame(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_versions_open_only_when_content_changes(spark):
    rows = [
        record("1", 1, '{"a":{"x":1,"y":2},"b":7}'),
        record("1", 2, '{ "b": 7, "a": {"y": 2, "x": 1}, "c": null }'),
        record("1", 3, '{"a":{"x":1,"y":2},"b":"7"}'),
        record("1", 3, '{"a":0}', position=1),
        record("1", 4, '{"b":"7"}] stray'),
        record("1", 5, '{"b":"7","d":[1,2]}'),
        record("1", 6, '{"b":"7","d":[2,1]}'),
        record(None, 6, '{"b":1}'),
    ]
    found = history.record_history(frame(spark, rows)).orderBy("version").collect()
    assert [(r["version"], r["batch_id"], r["changed_fields"], r["is_current"]) for r in found] == [
        (1, 1, [], False), (2, 3, ["b"], False), (3, 5, ["a", "d"], False), (4, 6, ["d"], True)]
    assert [r["valid_to"] for r in found] == [r["valid_from"] for r in found[1:]] + [None]


def test_wide_table_keeps_old_fields_and_all_ids(spark):
    rows = [
        record("1", 1, '{"name":"Ada","mass":"5","id":9}'), record("2", 1, '{"name":"Bo","mass":"6"}'),
        record("1", 2, '{"name":"Ada B","extra":"x"}'), record("3", 2, '{"name":null}'), record("4", 2, '{"name":"Di"}}'),
    ]
    found = history.raw_table_wide(frame(spark, rows), columns=["name", "mass", "height"])
    assert found.columns == ["id", "name", "mass", "height", "extra"]
    assert sorted(map(tuple, found.collect())) == [(1, "Ada B", "5", None, "x"), (2, "Bo", "6", None, None), (3, None, None, None, None)]


def test_wide_table_holds_the_landed_state(spark, root_odd):
    records = read_records(spark, os.path.join(root_odd, "api_records.parquet"))
    state = landing_jobs.raw_state(records).filter("source = 'swapi' AND endpoint = 'people' AND field <> 'id'")
    wide = history.raw_table_wide(records)
    long = wide.unpivot(["id"], wide.columns[1:], "field", "value").filter("value IS NOT NULL")
    assert sorted(map(tuple, long.collect())) == sorted((r["id"], r["field"], r["value"]) for r in state.collect())


def test_reconciliation_tells_missing_surplus_and_differing_records(spark):
    rows = [
        record("007", 1, '{"name":"Ada","tags":["a", "b"],"new":"n"}'), record("8", 1, '{"name":"Bo","tags":null}'),
        record("x1", 1, '{"name":"Cy"}'), record("9", 1, '{"name":"Di","tags":"' + "long " * 30 + '"}'), record("5", 1, '{"code":"05","name":"no saga"}', endpoint="cards", source="netrunner"),
    ]
    stored = spark.createDataFrame(
        [(7, "Ada", '["a","b"]', "q"), (8, "Bob", "t", None), (9, "Di", "long " * 30, None), (10, "Ed", None, None)], "id long, name string, tags string, own string")
    cards = spark.createDataFrame([(5, "no saga")], "id long, name string")
    found = history.reconcile_raw_tables(frame(spark, rows), {"folk": ("swapi", "people", stored), "cards": ("netrunner", "cards", cards)})
    assert sorted(map(tuple, found.collect())) == [
        ("cards", "5", "equal", []), ("folk", "10", "only_raw", []), ("folk", "7", "equal", []), ("folk", "8", "different", ["name", "tags"]),
        ("folk", "9", "equal", []), ("folk", "x1", "only_landed", [])]


def test_gaps_between_delivered_ids(spark):
    rows = [record(key, 1, "{}") for key in ("3", "004", "9", "x", None, "99999999999999999999")] + [record("6", 2, "{}]"), record("12", 2, "{}")]
    found = history.missing_record_ranges(frame(spark, rows)).collect()
    assert sorted((r["first_id"], r["last_id"], r["missing"]) for r in found) == [(5, 8, 4), (10, 11, 2)]
