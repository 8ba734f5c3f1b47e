"""Data-quality checks catch planted violations and pass clean rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from lorehouse.operators import quality as q
from lorehouse.plans import checks


def test_move_bounds_check_reports_each_broken_bound(spark):
    moves = spark.createDataFrame(
        [(1, 101, 0, 1, 250), (2, None, 101, 41, 251), (3, 50, 50, 0, None), (4, 0, 100, 40, 0)],
        "move_id bigint, accuracy bigint, effect_chance bigint, pp bigint, power bigint",
    )
    got = sorted(tuple(r) for r in checks.move_bounds_check(moves).collect())
    assert got == [(1, "accuracy", 101), (2, "effect_chance", 101), (2, "power", 251), (2, "pp", 41), (3, "pp", 0)]


def test_character_quality_first_failed_rule(spark):
    people = spark.createDataFrame(
        [(1, None, "170", "70"), (2, "A", "unknown", "70"), (3, "   ", "170", "70"),
         (4, "B", "170", "0"), (5, "C", "0", "70"), (6, "D", "170", "80"), (7, "E", "170", None)],
        "id bigint, name string, height string, mass string",
    )
    got = sorted(tuple(r) for r in checks.character_quality_check(people).collect())
    assert got == [(1, 1, "Missing name"), (2, 2, "Missing height"), (3, 3, "Empty name"),
                   (4, 4, "Invalid mass"), (5, 5, "Invalid height")]


def test_generic_checks_catch_planted_rows(spark):
    df = spark.createDataFrame(
        [(1, "a", 5), (1, "b", None), (2, None, 7), (3, "", 11)], "k bigint, s string, v int"
    )
    assert q.unique(df, "k").count() == 1
    assert q.not_null(df, "s").count() == 1
    assert q.accepted_values(df, "s", ["a", "b", None]).count() == 1
    assert q.accepted_range(df, "v", 0, 10).count() == 1
    assert q.expression_is_true(df, "v > 5").count() == 1
    assert q.not_empty_string(df, "s").count() == 1
    assert q.unique_combination(df, ["k"]).count() == 1
    assert q.not_null_proportion(df, "v", at_least=0.9).count() == 1
    parent = spark.createDataFrame([(1,), (2,)], "k bigint")
    assert q.relationships(df, "k", parent, "k").count() == 1
    assert q.equal_rowcount(df, parent).count() == 1
    assert q.fewer_rows_than(parent, df).count() == 0
    assert q.equality(df.select("k"), parent).count() == 1
    assert q.sequential_values(parent.unionByName(spark.createDataFrame([(4,)], "k bigint")), "k").count() == 1


def test_check_report_fuses_rules_and_sets_status(spark):
    df = spark.createDataFrame([(1, None), (1, 3), (2, -1)], "k bigint, v int")
    suite = q.TableChecks(
        "t", df,
        [q.RowRule("v_not_null", F.col("v").isNull(), "warn"), q.RowRule("v_not_negative", F.col("v") < 0)],
        [q.TableRule("unique_k", q.unique(df, "k"))],
    )
    got = {r["check_name"]: (r["failures"], r["status"]) for r in q.check_report([suite]).collect()}
    assert got == {"v_not_null": (1, "warn"), "v_not_negative": (1, "error"), "unique_k": (1, "error")}


def test_remaining_checks_catch_planted_rows(spark):
    a = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y"), (4, None)], "k int, g string")
    b = spark.createDataFrame([(1, "x"), (2, "y"), (3, "y")], "k int, g string")
    assert q.cardinality_equality(a, "g", b, "g").count() > 0
    assert q.cardinality_equality(a, "g", a, "g").count() == 0

    groups = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "grp string, v int")
    assert [r["grp"] for r in q.at_least_one(groups, "v", ["grp"]).collect()] == ["a"]
    const = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2)], "grp string, v int")
    assert [r["grp"] for r in q.not_constant(const, "v", ["grp"]).collect()] == ["a"]
    assert [r["g"] for r in q.not_accepted_values(a, "g", ["y", None]).collect()] == ["y"]

    ranges = spark.createDataFrame(
        [("p", 0, 5), ("p", 5, 9), ("p", 8, 12), ("q", 3, 1), ("r", None, 4), ("s", 0, 2), ("s", 3, 4)],
        "part string, lo int, hi int",
    )
    bad = sorted((r["part"], r["lo"]) for r in q.mutually_exclusive_ranges(ranges, "lo", "hi", ["part"]).collect())
    assert bad == [("p", 5), ("q", 3), ("r", None)]
    gaps = sorted((r["part"], r["lo"]) for r in
                  q.mutually_exclusive_ranges(ranges, "lo", "hi", ["part"], gaps="not_allowed").collect())
    assert ("s", 0) in gaps


def test_freshness_passes_and_warns(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("2020-05-01",), ("2011-01-01",), (None,)], "d string").select(F.to_date("d").alias("d"))
    ok = q.freshness(df, "d", F.to_date(F.lit("2029-06-30"))).first()
    assert ok["status"] == "pass" and str(ok["comparison_date"]) == "2019-06-30"
    late = q.freshness(df, "d", F.to_date(F.lit("2031-01-01"))).first()
    assert late["status"] == "warn"
    empty = q.freshness(df.filter("d IS NULL"), "d", F.to_date(F.lit("2020-01-01"))).first()
    assert empty["status"] == "warn"


def test_changed_rows_between_versions(spark):
    """Compared with a full join, also when all rows share few buckets."""
    old = spark.createDataFrame([(i, f"v{i}") for i in range(300)] + [(900, "gone"), (901, None)], "id int, value string")
    new = spark.createDataFrame([(i, f"v{i}" if i % 50 else "new") for i in range(300)] + [(901, "now"), (902, "more"), (903, None)], "id int, value string")
    expected = sorted([(i, f"v{i}", "new") for i in range(0, 300, 50)] + [(900, "gone", None), (901, None, "now"), (902, None, "more")])
    for buckets in (1, 7, 1 << 14):
        assert sorted(map(tuple, q.changed_rows(old, new, ["id"], "value", buckets).collect())) == expected
    assert q.changed_rows(old, old, ["id"], "value").count() == 0


def test_typing_losses_tell_measures_from_words(spark):
    from lorehouse.functions import digits
    from lorehouse.plans.checks import typing_losses

    raw = spark.createDataFrame([(1, "5", "a"), (2, "78.2", "b"), (3, "unknown", None), (4, "", "c"), (5, None, "d")], "id long, `order` string, name string")
    staged = raw.select("id", digits("`order`").alias("place"), "name")
    assert [tuple(row) for row in typing_losses({"things": (raw, staged, {"order": "place"})}).collect()] == [("things", "order", 4, 3, 1)]
