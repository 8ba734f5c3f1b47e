"""Relational operators against brute-force versions on small rows with odd values."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from lorehouse.functions import surrogate_key
from lorehouse.operators import relational as r


def test_percent_rank_matches_a_global_window(spark):
    rows = [(i, v) for i, v in enumerate([5, 3, 3, None, 9, 5, 5, 1, None, 7])]
    df = spark.createDataFrame(rows, "id int, v int")
    got = {x["id"]: x["pr"] for x in r.percent_rank_of(df, "v", "pr").collect()}
    brute = df.select("id", F.percent_rank().over(Window.orderBy(F.asc_nulls_last("v"))).alias("pr"))
    want = {x["id"]: x["pr"] for x in brute.collect()}
    assert got == want


def test_percent_rank_single_row_is_zero(spark):
    df = spark.createDataFrame([(1, 4)], "id int, v int")
    assert r.percent_rank_of(df, "v", "pr").first()["pr"] == 0.0


def test_first_and_last_per_key_pick_by_order_with_hot_key(spark):
    rows = [(1, p, f"v{p}") for p in range(200)] + [(2, 5, "a"), (2, 3, "b"), (None, 1, "n")]
    df = spark.createDataFrame(rows, "k int, p int, v string").repartition(7)
    first = {x["k"]: x["v"] for x in r.first_per_key(df, ["k"], [F.col("p")]).collect()}
    last = {x["k"]: x["v"] for x in r.last_per_key(df, ["k"], [F.col("p")]).collect()}
    assert first == {1: "v0", 2: "b", None: "n"}
    assert last == {1: "v199", 2: "a", None: "n"}


def test_edges_keep_repeats_and_drop_bad_elements(spark):
    # made-up id arrays, including malformed text and non-integer elements
    df = spark.createDataFrame(
        [(1, '["1","1"]'), (2, "[]"), (3, None), (4, "null"), (5, '["x", "7", "2.5"]'), (6, "[oops")],
        "id bigint, arr string",
    )
    got = sorted(tuple(x) for x in r.edges(df, "id", "arr", "t").collect())
    assert got == [(1, 1), (1, 1), (5, 7)]


def test_reconcile_edges_is_a_distinct_union(spark):
    a = spark.createDataFrame([(1, 2), (1, 2), (3, 4)], "f bigint, c bigint")
    b = spark.createDataFrame([(1, 2), (5, 6)], "f bigint, c bigint")
    assert sorted(tuple(x) for x in r.reconcile_edges(a, b, ["f", "c"]).collect()) == [(1, 2), (3, 4), (5, 6)]


def test_ordered_concat_skips_nulls_and_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, "b", 2, 1), (1, "a", None, 2), (1, None, 1, 3), (1, "c", 1, 4), (2, None, 1, 1)],
        "g int, v string, o int, id int",
    )
    got = {x["g"]: x["s"] for x in df.groupBy("g").agg(r.ordered_concat("v", ", ", "o ASC NULLS LAST, id").alias("s")).collect()}
    assert got == {1: "c, b, a", 2: None}


def test_pivot_values_fills_missing_names(spark):
    df = spark.createDataFrame([(1, "hp", 5), (1, "speed", 9), (2, "hp", 7)], "k int, n string, v int")
    got = {x["k"]: (x["hp"], x["speed"]) for x in r.pivot_values(df, "k", "n", "v", ["hp", "speed"]).collect()}
    assert got == {1: (5, 9), 2: (7, 0)}


def test_unpivot_keeps_null_values(spark):
    df = spark.createDataFrame([(1, None, 3)], "k int, a int, b int")
    got = sorted((x["field_name"], x["value"]) for x in r.unpivot(df, ["k"], ["a", "b"]).collect())
    assert got == [("a", None), ("b", "3")]


def test_surrogate_key_matches_the_golden_value(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(surrogate_key("x", "y", "z")).first()[0] == "4f32a73dc87b7bbb7a654d8898d58c7e"


def test_day_spine_excludes_the_end(spark):
    df = spark.createDataFrame([("2018-01-01", "2018-01-10")], "a string, b string").select(
        F.to_date("a").alias("a"), F.to_date("b").alias("b"))
    days = [str(x["day"]) for x in r.day_spine(df, "a", "b").orderBy("day").collect()]
    assert len(days) == 9 and days[0] == "2018-01-01" and days[-1] == "2018-01-09"


def test_co_occurrence_limits_to_listed_pairs_first(spark):
    a = spark.createDataFrame([(1, 10), (1, 11), (2, 10)], "via int, ship int")
    b = spark.createDataFrame([(1, 20), (2, 21), (2, 20)], "via int, pilot int")
    pairs = spark.createDataFrame([(10, 20), (11, 21)], "ship int, pilot int")
    got = sorted(tuple(x) for x in r.co_occurrence(a, b, "via", "ship", "pilot", pairs).collect())
    assert got == [(10, 20)]


def test_spread_row_number_matches_a_window_with_a_hot_entity(spark):
    import random

    rnd = random.Random(7)
    rows = [(1, p) for p in rnd.sample(range(100000), 3000)]  # one entity holds most rows
    rows += [(e, p) for e in range(2, 40) for p in rnd.sample(range(100000), rnd.randint(0, 20))]
    rows += [(None, 5), (None, 9)]
    df = spark.createDataFrame(rows, "e int, p long").repartition(9)
    got = {(x["e"], x["p"]): (x["rn"], x["n"]) for x in r.spread_row_number(df, "e", "p", "rn", "n", buckets=16).collect()}
    w = Window.partitionBy("e").orderBy("p")
    brute = df.select("e", "p", F.row_number().over(w).alias("rn"), F.count(F.lit(1)).over(Window.partitionBy("e")).alias("n"))
    assert got == {(x["e"], x["p"]): (x["rn"], x["n"]) for x in brute.collect()}


def test_ordered_position_follows_the_sort(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101, None if i % 7 == 0 else i % 5) for i in range(300)],
                               "id int, a int, b int").repartition(5)
    pos = r.ordered_position(df, "id", F.asc_nulls_last("b"), F.col("a"), F.col("id"), name="pos")
    by_pos = [x["id"] for x in pos.orderBy("pos").collect()]
    expected = [x["id"] for x in df.orderBy(F.asc_nulls_last("b"), "a", "id").collect()]
    assert by_pos == expected


def test_order_code_orders_like_the_keys(spark):
    big = 2**63 - 1
    rows = [(1, -big - 1), (1, big), (999, 0), (-5, 3), (1, 0), (2**31 - 1, -1)]
    df = spark.createDataFrame(rows, "a int, b long")
    code = r.order_code((F.col("a"), -(2**31), 2**31 - 1), (F.col("b"), -(2**63), 2**63 - 1))
    by_code = [(x["a"], x["b"]) for x in df.orderBy(code).collect()]
    assert by_code == sorted(rows)


def test_general_pivot_and_column_values(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a"), (2, "b"), (3, None)], "k int, c string")
    got = {x["k"]: (x["n_a"], x["n_b"]) for x in r.pivot(df, ["k"], "c", ["a", "b"], prefix="n_").collect()}
    assert got == {1: (2, 1), 2: (0, 1), 3: (0, 0)}
    top = [(x["c"], x["count"]) for x in r.column_values(df, "c", limit=2).collect()]
    assert top == [("a", 2), ("b", 2)]


def test_union_helpers(spark):
    a = spark.createDataFrame([(1, "x")], "k int, s string")
    b = spark.createDataFrame([(2, 3.5)], "k int, d double")
    u = r.union_relations({"a": a, "b": b}, "_source")
    assert sorted(u.columns) == ["_source", "d", "k", "s"]
    assert sorted((x["_source"], x["k"]) for x in u.collect()) == [("a", 1), ("b", 2)]
    conformed = r.conform_union([a.withColumnRenamed("s", "v"), b.withColumnRenamed("d", "v")], [("k", "bigint"), ("v", "string")])
    assert sorted(tuple(x) for x in conformed.collect()) == [(1, "x"), (2, "3.5")]
    assert r.except_distinct(conformed, conformed.filter("k = 1")).count() == 1


def test_neighbours_across_ranges(spark):
    """One group dealt over many tasks, and groups whose rows lie in different ranges."""
    values = [(i % 7 == 0, 3 * i) for i in range(400)] + [(None, 5), (None, None)]
    df = spark.createDataFrame(values, "part boolean, value int").repartition(5)
    ordered = sorted((v for _, v in values), key=lambda v: (v is not None, v))
    for after in (False, True):
        found = r.spread_neighbour(df, ["value"], ["value"], name="near", after=after).collect()
        pairs = zip(ordered, ordered[1:] + [None]) if after else zip(ordered, [None] + ordered[:-1])
        none = lambda v: -1 if v is None else v
        assert sorted((none(x["value"]), none(x["near"] and x["near"]["value"])) for x in found) == sorted((none(a), none(b)) for a, b in pairs)
    found = r.spread_neighbour(df, ["value"], ["value"], ["part"], "near").collect()
    assert all(x["near"]["value"] == x["value"] - 21 for x in found if x["part"] and x["value"])
    assert sum(x["near"] is None for x in found) == 3


def test_deduplicate(spark):
    df = spark.createDataFrame([("u", 1, "a"), ("u", 2, "b"), ("v", 1, "c")], "user string, version int, val string")
    newest = {x["user"]: x["version"] for x in r.deduplicate(df, ["user"], [F.col("version")], descending=True).collect()}
    assert newest == {"u": 2, "v": 1}


def test_humanize_extract_digits_width_bucket(spark):
    from decimal import Decimal

    from lorehouse import functions as lf

    df = spark.createDataFrame([(1500.0, "12abc34", 5.0), (2500000.0, "x7", 12.0), (None, None, -1.0)], "v double, s string, w double")
    got = [tuple(x) for x in df.select(lf.humanize("v"), lf.extract_digits("s"), lf.extract_digits("s", "all"),
                                       lf.width_bucket("w", 0, 10, 5)).collect()]
    assert got == [("1.5K", 12, 1234, 3), ("2.5M", None, 7, 6), (None, None, None, 0)]
    assert Decimal("1") == Decimal("1")


def test_spread_row_numbers_two_orders_match_windows(spark):
    import random

    rnd = random.Random(11)
    rows = [(1 if i % 3 else rnd.randint(2, 30), rnd.randint(0, 10**6), rnd.randint(0, 10**6), i) for i in range(2500)]
    df = spark.createDataFrame(rows, "e int, a long, b long, t int")
    got = r.spread_row_numbers(df, "e", [("a", "ra"), ("b", "rb")], "n", buckets=8, tiebreak=["t"])
    got = {x["t"]: (x["ra"], x["rb"], x["n"]) for x in got.collect()}
    wa = Window.partitionBy("e").orderBy("a", "t")
    wb = Window.partitionBy("e").orderBy("b", "t")
    brute = df.select("t", F.row_number().over(wa).alias("ra"), F.row_number().over(wb).alias("rb"),
                      F.count(F.lit(1)).over(Window.partitionBy("e")).alias("n"))
    assert got == {x["t"]: (x["ra"], x["rb"], x["n"]) for x in brute.collect()}
