"""Report queries behind the dashboards.

Each report reads marts (or staging) and returns a small result.  Top-k
reports end with a total order whose last key is unique, so ``limit`` is
deterministic; Spark plans ``orderBy().limit()`` as a per-partition top-k
followed by a merge of k rows per partition, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import MEASURE, digits
from ..operators.relational import avg_nonzero, top_k


def mean_rounded(c, places: int = 1) -> Column:
    """Exact decimal mean rounded half-up; NULL when no value."""
    return F.round(F.avg(F.col(c).cast(MEASURE)), places).cast(MEASURE)


def characters_by_universe(dim_characters: DataFrame) -> DataFrame:
    return dim_characters.groupBy("universe").agg(F.count(F.lit(1)).alias("character_count"))


def character_name_lengths(dim_characters: DataFrame) -> DataFrame:
    return dim_characters.groupBy("universe", F.length("character_name").alias("name_length")).agg(
        F.count(F.lit(1)).alias("character_count")
    )


def characters_list(dim_characters: DataFrame, k: int = 50) -> DataFrame:
    pairs = dim_characters.select("universe", "character_name").distinct()
    return top_k(pairs, k, F.asc_nulls_last("universe"), F.asc_nulls_last("character_name"))


def _band_stats(obt: DataFrame, band: str, measure: str, label: str) -> DataFrame:
    return obt.groupBy("universe", band).agg(
        F.count(F.lit(1)).alias("entity_count"),
        mean_rounded(measure).alias(f"avg_{label}"),
        F.min(measure).alias(f"min_{label}"),
        F.max(measure).alias(f"max_{label}"),
    )


def obt_height_comparison(obt: DataFrame) -> DataFrame:
    return _band_stats(obt, "height_category", "height_cm", "height_cm")


def obt_weight_comparison(obt: DataFrame) -> DataFrame:
    return _band_stats(obt, "weight_category", "weight_kg", "weight_kg")


def obt_largest_entities(obt: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k(
        obt,
        k,
        F.coalesce("height_cm", F.lit(0)).desc(),
        F.coalesce("weight_kg", F.lit(0)).desc(),
        F.asc("universe"),
        F.asc("entity_id"),
    )
    return ranked.select("universe", "entity_id", "entity_name", "height_cm", "weight_kg")


STAT_MEANS = [
    ("hp", "avg_hp"), ("attack", "avg_attack"), ("defense", "avg_defense"),
    ("special_attack", "avg_special_attack"), ("special_defense", "avg_special_defense"),
    ("speed", "avg_speed"), ("total", "avg_total"),
]


def pokemon_stats_by_type(profile: DataFrame) -> DataFrame:
    """Per primary type: creature count and zero-ignoring stat means."""
    return profile.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("pokemon_count"),
        *[F.round(avg_nonzero(F.col(c).cast(MEASURE)), 1).cast(MEASURE).alias(a) for c, a in STAT_MEANS],
    )


def top_pokemon(profile: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k(profile.filter(F.col("total").isNotNull()), k, F.desc("total"), F.asc("pokemon_id"))
    return ranked.select("pokemon_id", "pokemon_name", "primary_type", "total")


def notable_starships(fact_starships: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k(fact_starships, k, F.desc("film_count"), F.desc_nulls_first("length"), F.asc("starship_id"))
    return ranked.select("starship_id", "starship_name", "film_count", "length")


def starship_classes(fact_starships: DataFrame) -> DataFrame:
    return fact_starships.groupBy("starship_class").agg(
        F.count(F.lit(1)).alias("starship_count"),
        F.avg("length").cast("double").alias("avg_length"),
        F.avg("cost_in_credits").cast("double").alias("avg_cost"),
        F.avg("film_count").cast("double").alias("avg_film_count"),
    )


def _labelled_counts(parts: list[tuple[str, DataFrame]], label: str, count: str) -> DataFrame:
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias(count)).select(F.lit(name).alias(label), count)
        out = one if out is None else out.unionByName(one)
    return out


def craft_type_counts(raw_starships: DataFrame, raw_vehicles: DataFrame) -> DataFrame:
    return _labelled_counts([("Starships", raw_starships), ("Vehicles", raw_vehicles)], "craft_type", "craft_count")


def recent_updates(raw_films: DataFrame, raw_pokemon: DataFrame) -> DataFrame:
    return _labelled_counts([("Films", raw_films), ("Pokemon", raw_pokemon)], "category", "total")


def populated_locations(raw_planets: DataFrame, k: int = 15) -> DataFrame:
    planets = raw_planets.select(
        F.col("id").alias("planet_id"), "name", digits("population", "decimal(38,0)").alias("population")
    ).filter(F.col("population").isNotNull())
    return top_k(planets, k, F.desc("population"), F.asc("planet_id"))


def sw_height_mass(people: DataFrame) -> DataFrame:
    both = people.filter(F.col("height").isNotNull() & F.col("mass").isNotNull())
    return both.select("people_id", "name", "height", "mass").orderBy(F.desc("mass"), F.asc("people_id"))


def ships_per_manufacturer(raw_starships: DataFrame) -> DataFrame:
    return raw_starships.groupBy("manufacturer").agg(F.count(F.lit(1)).alias("starship_count"))


def universe_stats(dim_characters: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Character and location counts per universe; only combinations that occur."""
    both = dim_characters.select("universe", F.lit("Characters").alias("entity_type")).unionByName(
        dim_locations.select("universe", F.lit("Locations").alias("entity_type"))
    )
    return both.groupBy("universe", "entity_type").agg(F.count(F.lit(1)).alias("count"))


def facts_summary(dim_characters: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Character and location counts per universe in long form, zeros kept."""
    both = dim_characters.select("universe", F.lit(True).alias("is_character")).unionByName(
        dim_locations.select("universe", F.lit(False).alias("is_character"))
    )
    wide = both.groupBy("universe").agg(
        F.count_if("is_character").alias("Characters"),
        F.count_if(~F.col("is_character")).alias("Locations"),
    )
    return wide.unpivot(["universe"], ["Characters", "Locations"], "entity_type", "count")


def power_ratings_by_universe(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("universe").agg(
        F.avg("normalized_power_score").alias("avg_power_score"),
        F.count(F.lit(1)).alias("character_count"),
        F.count_if(F.col("has_special_abilities") == "true").alias("with_special_abilities"),
        F.count_if(F.col("has_special_abilities") == "false").alias("without_special_abilities"),
    )


def release_day_spine(films: DataFrame) -> DataFrame:
    """Every day from the first film release up to (not including) the last."""
    from ..operators.relational import day_spine

    bounds = films.agg(F.min("release_date").alias("first_day"), F.max("release_date").alias("last_day"))
    return day_spine(bounds, "first_day", "last_day")


def character_distribution(bridge: DataFrame, creatures: DataFrame) -> DataFrame:
    """Saga appearance rows (person-film rows) and the creature count."""
    saga = bridge.agg(F.count(F.lit(1)).alias("character_count")).select(
        F.lit("Star Wars").alias("universe"), "character_count")
    pk = creatures.agg(F.count(F.lit(1)).alias("character_count")).select(
        F.lit("Pokemon").alias("universe"), "character_count")
    return saga.unionByName(pk)


def characters_per_film(films: DataFrame, bridge: DataFrame) -> DataFrame:
    """Distinct characters per film by significance, by share of all films, and without a known alignment.

    The labels are functions of the (film, character) pair, so the pairs are
    de-duplicated once and counted with plain conditional counts.
    """
    pairs = bridge.select("film_id", "character_id", "film_significance", "character_role", "character_alignment").dropDuplicates(["film_id", "character_id"])
    weight, role = F.col("film_significance"), F.col("character_role")
    counted = {
        "character_count": F.lit(True), "central_characters": weight == "Central", "prominent_characters": weight == "Prominent",
        "background_characters": weight == "Background", "lead_characters": role == "Lead", "unaligned_characters": F.col("character_alignment").isNull(),
    }
    per = pairs.groupBy("film_id").agg(*[F.count_if(wanted).alias(name) for name, wanted in counted.items()])
    out = films.select("film_id", "episode_id", "film_title", "film_saga").join(per, "film_id", "left")
    return out.select("film_id", "episode_id", "film_title", "film_saga", *[F.coalesce(name, F.lit(0)).alias(name) for name in counted])


def obt_universe_distribution(obt: DataFrame) -> DataFrame:
    """Entities per universe, their mean size, and how many have a height, a weight and a name."""
    return obt.groupBy("universe").agg(
        F.count(F.lit(1)).alias("total_entities"),
        mean_rounded("height_cm").alias("avg_height_cm"),
        mean_rounded("weight_kg").alias("avg_weight_kg"),
        F.count("height_cm").alias("entities_with_height_band"),
        F.count("weight_kg").alias("entities_with_weight_band"),
        F.count("entity_name").alias("entities_with_name"),
    )


def sw_films(films: DataFrame) -> DataFrame:
    return films.select("film_id", "episode_id", "film_title", "director", "release_date").orderBy(
        F.asc_nulls_last("episode_id"), "film_id")


def location_details(locations: DataFrame) -> DataFrame:
    return locations.select("location_key", "universe", "location_name", "location_type", "gravity", "climate",
                            "terrain", "population").orderBy("universe", F.asc_nulls_last("location_name"), "location_key")


def locations_by_type(locations: DataFrame) -> DataFrame:
    return locations.filter(F.col("location_type").isNotNull()).groupBy("universe", "location_type").agg(
        F.count(F.lit(1)).alias("location_count"))


def locations_by_universe(locations: DataFrame) -> DataFrame:
    return locations.groupBy("universe").agg(F.count(F.lit(1)).alias("location_count"))


def headline_totals(dim_characters: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Distinct universes, total characters and total locations in one row."""
    stats = universe_stats(dim_characters, dim_locations)
    return stats.agg(
        F.count_distinct("universe").alias("universes"),
        F.sum(F.when(F.col("entity_type") == "Characters", F.col("count")).otherwise(0)).alias("total_characters"),
        F.sum(F.when(F.col("entity_type") == "Locations", F.col("count")).otherwise(0)).alias("total_locations"),
    )


def pokemon_stats_by_ability_rows(rows: DataFrame) -> DataFrame:
    """Per primary type over creature-by-ability rows (creatures weighted by their ability count)."""
    return rows.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("pokemon_count"),
        F.round(F.avg("total_stats")).alias("avg_total_stats"),
        F.min("total_stats").alias("min_total_stats"),
        F.max("total_stats").alias("max_total_stats"),
    )


def sw_planets(locations: DataFrame) -> DataFrame:
    """Saga planets of the location dimension, by name."""
    return locations.filter(F.col("universe") == "star_wars").select(
        "location_key", "location_name", "location_type", "diameter", "rotation_period", "orbital_period", "gravity",
        "population", "climate", "terrain", "surface_water",
    ).orderBy(F.asc_nulls_last("location_name"), "location_key")
