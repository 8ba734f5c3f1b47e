"""Page flattening, detail attachment, record flattening and helper operators."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lorehouse import functions as lf
from lorehouse.operators import relational as r
from lorehouse.sources import pages


def test_read_pages_flattens_envelopes_in_order(spark, scratch_dir):
    # made-up API pages for the test; the third page has no envelope
    folder = os.path.join(scratch_dir, "pages")
    os.makedirs(folder)
    docs = {
        "p1.json": '{"next": "p2", "results": [{"uid": "1", "url": "u/1"}, {"uid": "2", "url": "u/2"}]}',
        "p2.json": '{"next": null, "results": [{"uid": "3", "url": "u/3"}]}',
        "p3.json": '{"message": "not found"}',
    }
    for name, text in docs.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    got = pages.read_pages(spark, folder, "results", "struct<uid:string,url:string>")
    rows = sorted((os.path.basename(x["page_file"]), x["position"], x["entry"]["uid"]) for x in got.collect())
    assert rows == [("p1.json", 0, "1"), ("p1.json", 1, "2"), ("p2.json", 0, "3")]


def test_attach_details_and_flatten_record(spark):
    index = spark.createDataFrame([("u/1", "1"), ("u/2", "2")], "url string, uid string")
    details = spark.createDataFrame([("u/1", ("Ann", None))], "url string, properties struct<name:string,films:string>")
    flat = pages.flatten_record(pages.attach_details(index, details), "properties", "uid", {"films": "[]"})
    assert [tuple(x) for x in flat.collect()] == [(1, "Ann", "[]")]


def test_pick_element_and_array_total(spark):
    df = spark.createDataFrame([([(1, 5), (2, 7)],), ([],)], "a array<struct<slot:int,v:int>>")
    got = df.select(lf.pick_element("a", lambda x: x["slot"] == 2, "v"), lf.array_total("a", "v"),
                    lf.array_total("a", count=True)).collect()
    assert [tuple(x) for x in got] == [(7, 12, 2), (None, None, None)]


def test_blank_to_null_star_and_join_on_cast(spark):
    df = spark.createDataFrame([(1, "", "x"), (2, "7", None)], "k int, a string, b string")
    assert [tuple(x) for x in r.blank_to_null(df).orderBy("k").collect()] == [(1, None, "x"), (2, "7", None)]
    assert r.star(df, ["b"], prefix="p_").columns == ["p_k", "p_a"]
    right = spark.createDataFrame([(7, "seven")], "id bigint, name string")
    assert [x["name"] for x in r.join_on_cast(df, right, "a", "id").collect()] == ["seven"]


def test_sort_by_rank_and_union_distinct(spark):
    df = spark.createDataFrame([("Short",), ("Tall",), ("Unknown",), ("Medium",)], "band string")
    got = [x[0] for x in r.sort_by_rank(df, "band", ["Tall", "Medium", "Short"]).collect()]
    assert got == ["Tall", "Medium", "Short", "Unknown"]
    assert r.union_distinct(df, df).count() == 4


def test_with_audit_literal(spark):
    df = lf.with_audit(spark.range(1), "loaded_at", "2025-01-01 00:00:00")
    assert str(df.select(F.col("loaded_at").cast("string")).first()[0]) == "2025-01-01 00:00:00"


def test_export_csv_skips_empty_frames_and_writes_headers(spark, scratch_dir):
    frames = {
        "cards": spark.createDataFrame([(1, "a")], "id bigint, title string"),
        "rulings": spark.createDataFrame([], "id bigint, text string"),
    }
    folder = os.path.join(scratch_dir, "export")
    assert pages.export_csv(frames, folder) == ["cards"]
    back = spark.read.option("header", True).csv(os.path.join(folder, "cards"))
    assert back.columns == ["id", "title"] and back.count() == 1
    assert not os.path.exists(os.path.join(folder, "rulings"))


def test_materialize_series_and_with_total(spark, scratch_dir):
    from lorehouse.sources import publish

    df = spark.createDataFrame([(2, "b"), (1, "a")], "k int, v string")
    view = publish.materialize(df, "lorehouse_test_view", "view")
    assert spark.table("lorehouse_test_view").count() == 2 and view.count() == 2
    table = publish.materialize(df, "things", "table", folder=os.path.join(scratch_dir, "tables"), cluster_by=["k"])
    assert sorted(tuple(x) for x in table.collect()) == [(1, "a"), (2, "b")]
    assert [x[0] for x in r.series(spark, 4).collect()] == [1, 2, 3, 4]
    totals = r.with_total(df, df.groupBy().count(), "n").collect()
    assert {x["n"] for x in totals} == {2}
