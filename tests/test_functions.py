"""Column functions on hand-written odd values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from lorehouse import functions as lf
from lorehouse.plans import pokemon, staging


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_digit_guard_rejects_anything_but_ascii_digits(spark):
    got = _one_col(spark, ["77", "78.2", "1,358", "unknown", "", None, "-5", " 7", "7\n", "99999999999999999999"],
                   lf.digits)
    assert got == [77, None, None, None, None, None, None, None, None, None]


def test_starship_measures_strip_units_and_separators(spark):
    raw = spark.createDataFrame(
        [(1, "1,600", "1000km", "30-165", "2.5"), (2, "n/a", "n/a", "1,000", "unknown")],
        "id bigint, length string, max_atmosphering_speed string, passengers string, hyperdrive_rating string",
    )
    for c in ["name", "model", "manufacturer", "starship_class", "crew", "cost_in_credits", "cargo_capacity",
              "MGLT", "pilots", "films"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    got = {r["starship_id"]: (r["length"], r["max_atmosphering_speed"], r["passengers"], r["hyperdrive_rating"])
           for r in staging.stg_swapi_starships(raw).collect()}
    assert got[1] == (Decimal("1600"), Decimal("1000"), None, Decimal("2.5"))
    assert got[2] == (None, None, Decimal("1000"), None)


def test_vehicle_guard_needs_a_number_after_commas(spark):
    got = _one_col(spark, ["1,000", "1.2.3", ",", "12.50", "unknown"], lf.digits_commas_dots)
    assert got == [Decimal("1000"), None, None, Decimal("12.5"), None]


def test_token_count_of_keywords(spark):
    got = _one_col(spark, ["A - B", "", None, "Sentry"], lambda c: lf.token_count(c, " - "))
    assert got == [2, 0, 0, 1]


def test_stats_empty_list_and_missing_speed(spark):
    # made-up creature rows for the test
    rows = [
        (1, "a", "[]", "[]"),
        (2, "b", '[{"base_stat": 50, "stat": {"name": "hp"}}, {"base_stat": 60, "stat": {"name": "attack"}},'
                 ' {"base_stat": 70, "stat": {"name": "defense"}}]', "[]"),
        (3, "c", "not json", None),
    ]
    df = spark.createDataFrame(rows, "pokemon_id bigint, pokemon_name string, stats string, types string")
    for c in ["height", "weight", "base_experience"]:
        df = df.withColumn(c, F.lit(None).cast("bigint"))
    for c in ["abilities", "moves", "species"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = {r["pokemon_id"]: (r["hp"], r["speed"], r["total"], r["power_class"])
           for r in pokemon.fact_pokemon_stats(pokemon.pokemon_profile(df)).collect()}
    assert got == {1: (None, None, None, "Basic"), 2: (50, 0, 180, "Basic"), 3: (None, None, None, "Basic")}


def test_haversine_km(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    km = df.select(lf.haversine("a", "b", "c", "d", unit="km")).first()[0]
    assert round(km) == 430


def test_url_parts(spark):
    df = spark.createDataFrame([("https://a.example/api/people/1",), ("a.example",), ("http://h//x?q=1",)], "u string")
    got = [(r[0], r[1]) for r in df.select(lf.url_host("u"), lf.url_path("u")).collect()]
    assert got == [("a.example", "api/people/1"), ("a.example", ""), ("h", "/x?q=1")]


def test_ratio_is_null_for_zero_denominator(spark):
    df = spark.createDataFrame([(1, 3), (1, 0), (None, 2)], "n int, d int")
    got = [r[0] for r in df.select(lf.ratio("n", "d", 100, 1)).collect()]
    assert got == [Decimal("33.3"), None, None]


def test_iso_date_and_ten_years_before(spark):
    df = spark.createDataFrame([("2024-02-29",), ("TBA",), ("2015-13-01",)], "s string")
    got = [(str(r[0]) if r[0] else None, str(r[1]) if r[1] else None)
           for r in df.select(lf.iso_date("s").alias("d"), lf.years_before(lf.iso_date("s"), 10)).collect()]
    assert got == [("2024-02-29", "2014-02-28"), (None, None), (None, None)]


def test_text_to_flag(spark):
    assert _one_col(spark, ["true", "T", "1", "True", "no", None], lf.text_to_flag) == [True, True, True, True, False, False]


def test_guards_with_defaults_and_lookups(spark):
    df = spark.createDataFrame([("12",), ("x",), (None,)], "v string")
    got = [r[0] for r in df.select(lf.guarded_number("v", r"\A[0-9]+\z", "int", default=0)).collect()]
    assert got == [12, 0, 0]
    codes = spark.createDataFrame([("a",), ("z",), (None,)], "c string")
    got = [tuple(r) for r in codes.select(lf.lookup("c", {"a": "Alpha"}), lf.lookup("c", {"a": "Alpha"}, "Other")).collect()]
    assert got == [("Alpha", "Alpha"), (None, "Other"), (None, "Other")]
    b = spark.createDataFrame([(5,), (50,), (None,)], "x int")
    bands = [r[0] for r in b.select(lf.bucket("x", [(">=", 40, "High")], "Low", null_label="None")).collect()]
    assert bands == ["Low", "High", "None"]
