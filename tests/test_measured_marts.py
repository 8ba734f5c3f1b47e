"""Marts that rate people, places, craft and cards by measures, on hand-worked rows.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lorehouse.operators.relational import quarter_name, with_quarters
from lorehouse.plans import netrunner, reports, saga_links, saga_marts, scorecards


@pytest.fixture(scope="module")
def films(spark):
    day = lambda year: dt.date(year, 5, 1)
    rows = [(i, f"Film {i}", i, day(2000 + i), "D", "P") for i in range(1, 41)]
    return spark.createDataFrame(rows, "film_id long, title string, episode_id int, release_date date, director string, producer string")


@pytest.fixture(scope="module")
def casts(spark):
    """Person 1 is in ten of 40 films, person 2 in two, person 3 in one (listed twice), person 4 in none."""
    return spark.createDataFrame([(i, 1) for i in range(1, 11)] + [(1, 2), (9, 2), (9, 3), (9, 3)], "film_id long, people_id long")


@pytest.fixture(scope="module")
def people(spark):
    rows = [(1, "Yoda", "male", "5"), (2, "B", "n/a", None), (3, "C", "unknown", "x"), (4, "D", "female", "5")]
    base = spark.createDataFrame(rows, "people_id long, name string, gender string, homeworld string")
    return saga_links.people_enriched(base.select("*", *[F.lit(None).cast("string").alias(c) for c in ("hair_color", "skin_color", "eye_color", "birth_year")],
                                                  F.lit(5).cast("bigint").alias("height"), F.lit(None).cast("bigint").alias("mass"), F.lit(None).alias("created"), F.lit(None).alias("edited")))


def by(frame, key):
    return {row[key]: row for row in frame.collect()}


def test_quarters_leave_unknown_values_out(spark):
    rows = with_quarters(spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6, 7, 8, None]], "size int"), "size")
    found = [(row["size"], row["name"]) for row in rows.withColumn("name", quarter_name("size_quarter", list("abcd"))).collect()]
    assert found == [(1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, "c"), (6, "c"), (7, "d"), (8, "d"), (None, "Unknown")]


def test_people_are_rated_by_their_share_of_films(spark, films, casts, people):
    planets = spark.createDataFrame([(5, "Home")], "planet_id long, name string")
    found = by(saga_marts.dim_sw_characters(people, planets, films, casts), "people_id")
    assert [found[i]["character_importance_tier"] for i in (1, 2, 3, 4)] == ["Lead", "Major", "Single film", "None"]
    assert [found[i]["character_type"] for i in (1, 2, 3, 4)] == ["Living", "Droid", "Unknown", "Living"]
    assert (found[1]["is_force_user"], found[4]["is_force_user"], found[1]["homeworld_name"], found[3]["homeworld_name"]) == (True, False, "Home", None)


def test_roles_and_weights_in_films(films, casts, people):
    labels = saga_marts.character_film_labels(films, people, casts)
    bridge = saga_marts.bridge_sw_characters_films(films, labels)
    found = {(row["character_id"], row["film_id"]): row for row in bridge.collect()}
    assert [found[1, i]["narrative_role"] for i in (1, 2, 10)] == ["Introduction", "Return", "Last appearance"]
    # Film 9 has people with 10, 2, 1 and again 1 films, 3.5 on average.
    assert [found[i, 9]["film_significance"] for i in (1, 2, 3)] == ["Central", "Background", "Background"]
    films_named = films.select("film_id", "episode_id", F.col("title").alias("film_title"), F.lit("x").alias("film_saga"))
    nine = by(reports.characters_per_film(films_named, labels), "film_id")[9]
    assert (nine["character_count"], nine["central_characters"], nine["lead_characters"], nine["unaligned_characters"]) == (3, 1, 1, 3)


def test_species_meet_the_people_of_all_their_films(spark, casts):
    """People far apart in number lie in different bitmaps."""
    more = casts.union(spark.createDataFrame([(1, 900_000), (9, 900_000), (2, 40_000)], casts.schema))
    species = spark.createDataFrame([(1, 7), (9, 7), (9, 7), (2, 8), (33, 9)], "film_id long, species_id long")
    found = {row["species_id"]: row["character_count"] for row in saga_marts.co_appearing_people(species, more).collect()}
    assert found == {7: 4, 8: 2}


def test_recorded_pilots_and_the_films_they_share_with_ships(spark, films, casts, people):
    ships = spark.createDataFrame([(70, "S", "m", "n", "yacht", 5), (71, "T", "m", "n", "barge", 5)], "starship_id long, name string, model string, manufacturer string, starship_class string, cost_in_credits long")
    planets = spark.createDataFrame([(5, "Home")], "planet_id long, name string")
    fleet = spark.createDataFrame([(2, 70), (3, 70), (9, 71), (30, 71)], "film_id long, starship_id long")
    pilots = spark.createDataFrame([(70, 1), (70, 1), (71, 1), (71, 2), (71, 99)], "starship_id long, pilot_id long")
    found = {(r["starship_id"], r["pilot_id"]): r for r in saga_marts.bridge_sw_starships_pilots(ships, people, planets, films, casts, fleet, pilots).collect()}
    assert {key: (r["film_appearance_overlap"], r["is_iconic_pairing"], r["is_signature_ship"], r["story_era"]) for key, r in found.items()} == {
        (70, 1): (2, True, False, "Prequel Trilogy"), (71, 1): (1, False, False, "Sequel Trilogy"), (71, 2): (1, False, True, "Sequel Trilogy")}
    assert (found[71, 1]["pilot_skill"], found[71, 2]["pilot_skill"], found[71, 1]["pilot_film_count"]) == ("Versatile", "Specialised", 10)


def test_planets_by_size_and_settlement(spark, films):
    rows = [(1, 100, 50, 5, " Arid, windy"), (2, 200, None, 5, None), (3, 300, 0, 0, ""), (4, 0, None, None, "x")]
    planets = spark.createDataFrame(rows, "planet_id long, diameter long, population long, surface_water long, climate string").select(
        "*", F.col("climate").alias("terrain"), F.lit("P").alias("name"), *[F.lit(1).alias(c) for c in ("rotation_period", "orbital_period", "gravity")])
    links = spark.createDataFrame([(1, 1), (2, 1)], "film_id long, planet_id long")
    homes = spark.createDataFrame([(1, 8), (1, 9)], "planet_id long, people_id long")
    found = by(saga_marts.dim_sw_planets(planets, films, links, homes), "planet_id")
    assert [found[i]["habitability"] for i in (1, 2, 3, 4)] == ["High", "Medium", "Low", "Low"]
    assert [found[i]["climate_classification"] for i in (1, 2, 3, 4)] == ["arid", "unknown", "unknown", "x"]
    assert (found[1]["character_count"], found[4]["size_classification"], found[3]["size_classification"]) == (2, "Unknown", "Large")


def test_craft_carry_what_their_capacities_say(spark):
    rows = [(1, "5", 90.0, 10.0, "[]"), (2, "unknown", None, 10.0, '["1","2"]'), (3, "7", 1.0, None, None), (4, None, None, None, "x")]
    craft = spark.createDataFrame(rows, "starship_id long, crew string, passengers double, cargo_capacity double, films string").select(
        "*", F.lit("[]").alias("pilots"), *[F.lit(None).cast("double").alias(c) for c in ("cost_in_credits", "length", "max_atmosphering_speed", "hyperdrive_rating", "mglt")],
        *[F.lit("x").alias(c) for c in ("name", "model", "manufacturer", "starship_class")])
    found = by(saga_links.starships_enriched(craft), "starship_id")
    assert [found[i]["ship_purpose"] for i in (1, 2, 3, 4)] == ["Passengers", "Cargo", "Crew", "Unknown"]
    assert [found[i]["film_appearances"] for i in (1, 2, 3, 4)] == [0, 2, 0, 0]


def test_scorecard_places_ships_among_each_other(spark):
    names = ["crew", "passengers", "length", "cargo_capacity", "MGLT", "max_atmosphering_speed", "cost_in_credits"]
    rows = [(i, *[str(i * 10)] * len(names), str(5 - i)) for i in range(1, 5)] + [(5, *["unknown"] * len(names), "0")]
    ships = spark.createDataFrame(rows, ", ".join(["id long", *[f"{name} string" for name in [*names, "hyperdrive_rating"]]])).select(
        "*", *[F.lit("x").alias(c) for c in ("name", "model", "manufacturer", "starship_class")])
    found = by(scorecards.starship_scorecard(ships), "starship_id")
    assert [found[i]["effectiveness_score"] for i in (1, 4, 5)] == [0.0, 100.0, 0.0]
    assert (found[1]["size_class"], found[4]["cost_category"], found[5]["size_class"], found[2]["passengers_per_crew"]) == ("Small", "Most expensive", "Unknown", 1)


def test_cards_and_factions(spark):
    columns = "code string, card_name string, type_code string, faction_code string, pack_code string, cost long, strength long, agenda_points long, advancement_cost long, faction_cost long, text string, keywords string"
    rows = [
        ("01", "A", "ice", "f", "p", 2, 4, None, None, 0, "Gain 1 [credit]", "Sentry - AP"), ("02", "A", "ice", "f", "q", 0, 4, None, None, 1, "", None),
        ("03", "B", "agenda", "f", None, None, None, 2, 4, None, None, ""), ("04", "C", "event", "g", "p", 1, None, None, None, 2, "x", None),
    ]
    cards = spark.createDataFrame(rows, columns).select("*", F.col("code").cast("bigint").alias("card_id"), F.lit("corp").alias("side_code"), *[F.lit(None).cast("bigint").alias(c) for c in ("memory_cost", "trash_cost")])
    packs = spark.createDataFrame([(1, "p", "old", "2015-01-01"), (2, "q", "new", "2020-01-01")], "pack_id long, code string, cycle_code string, release_at string")
    found = by(netrunner.fact_netrunner_cards(cards, packs), "card_code")
    assert [found[i]["cost_efficiency_ratio"] for i in ("01", "02", "03", "04")] == [2.0, None, 0.5, None]
    assert [found[i]["popularity_tier"] for i in ("01", "03")] == ["Reprinted", "Single print"]
    assert [found[i]["rotation_group"] for i in ("01", "02", "03")] == ["Current", "Current", "Unknown"]
    factions = spark.createDataFrame([("f", "F", "corp", "False", "123456"), ("g", "G", "runner", "False", "#abcdef"), ("h", "H", "runner", "True", None)], "code string, name string, side_code string, is_mini string, color string")
    sides = by(netrunner.dim_netrunner_factions(factions, cards, packs), "faction_code")
    assert [(sides[i]["num_cards"], sides[i]["economy_share"], sides[i]["play_style"], sides[i]["color_hex"]) for i in "fgh"] == [
        (3, 33.3, "ice", "#123456"), (1, 0.0, "event", "#abcdef"), (0, None, None, None)]
