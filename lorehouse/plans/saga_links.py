"""Saga intermediate models: entity enrichment and relationship edges.

Relationships arrive as JSON arrays of id strings on one or both ends.  Edge
models explode them once, carry the parent columns through the explode
instead of re-joining the parent, and keep only edges whose ends exist via
semi joins, which never multiply rows and which adaptive execution can split
when one id (a very popular person or planet) dominates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import MEASURE, classify, json_length, surrogate_key
from ..operators.relational import edges, quarter_name, reconcile_edges, with_quarters
from . import lexicon

# Names for the quarters of a size, shortest first.
SIZES = ["Small", "Medium", "Large", "Very large"]
# Words of a vehicle class that tell where it moves; the first match counts.
GROUNDS = {"Air": "air|hover|space|jet", "Water": "marine|boat|sail|water", "Ground": "wheel|track|drill|leg"}


def _semi(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` exists in ``other``."""
    return df.join(other.select(F.col(other_key).alias(key)), key, "left_semi")


def film_edges(films: DataFrame, array_col: str, target: DataFrame, target_key: str) -> DataFrame:
    """Film to entity edges from one film-side id array; repeats are kept."""
    e = edges(films, "film_id", array_col, target_key)
    e = _semi(e, target_key, target, target_key)
    return e.select("film_id", target_key, surrogate_key("film_id", target_key).alias("pair_key"))


def film_character_edges(films: DataFrame, people: DataFrame) -> DataFrame:
    return film_edges(films, "characters", people, "people_id")


def film_planet_edges(films: DataFrame, planets: DataFrame) -> DataFrame:
    return film_edges(films, "planets", planets, "planet_id")


def film_species_edges(films: DataFrame, species: DataFrame) -> DataFrame:
    return film_edges(films, "species", species, "species_id")


def two_sided_edges(
    films: DataFrame, film_array: str, crafts: DataFrame, craft_key: str, craft_array: str = "films"
) -> DataFrame:
    """Distinct film-craft edges recorded on the film, on the craft, or on both."""
    forward = edges(films, "film_id", film_array, craft_key)
    backward = edges(crafts, craft_key, craft_array, "film_id")
    pairs = reconcile_edges(forward, backward, ["film_id", craft_key])
    pairs = _semi(pairs, "film_id", films, "film_id")
    pairs = _semi(pairs, craft_key, crafts, craft_key)
    return pairs.select("film_id", craft_key, surrogate_key("film_id", craft_key).alias("pair_key"))


def film_starship_edges(films: DataFrame, starships: DataFrame) -> DataFrame:
    return two_sided_edges(films, "starships", starships, "starship_id")


def film_vehicle_edges(films: DataFrame, vehicles: DataFrame) -> DataFrame:
    return two_sided_edges(films, "vehicles", vehicles, "vehicle_id")


def character_species_edges(people: DataFrame, species: DataFrame) -> DataFrame:
    """People linked to species by ``species.people`` plus a few seeded pairs."""
    spark = species.sparkSession
    listed = edges(species, "species_id", "people", "people_id")
    seeded = spark.createDataFrame(lexicon.SEEDED_CHARACTER_SPECIES, "people_id bigint, species_id bigint")
    pairs = listed.unionByName(seeded).distinct()
    pairs = _semi(pairs, "people_id", people, "people_id")
    pairs = _semi(pairs, "species_id", species, "species_id")
    return pairs.select("people_id", "species_id", surrogate_key("people_id", "species_id").alias("pair_key"))


def homeworld_edges(people: DataFrame, planets: DataFrame) -> DataFrame:
    """Each person to the planet named by their text homeworld id."""
    linked = people.select("people_id", F.col("homeworld").try_cast("bigint").alias("planet_id"))
    linked = _semi(linked.filter(F.col("planet_id").isNotNull()), "planet_id", planets, "planet_id")
    return linked.select("people_id", "planet_id", surrogate_key("people_id", "planet_id").alias("pair_key"))


def craft_pilot_edges(crafts: DataFrame, craft_key: str) -> DataFrame:
    """Bare craft-to-pilot edges; pilot ids are not checked against people."""
    return edges(crafts, craft_key, "pilots", "pilot_id").select(craft_key, "pilot_id")


# ---------------------------------------------------------------- entities


def films_enriched(films: DataFrame) -> DataFrame:
    ep = F.col("episode_id")
    return films.select(
        "film_id",
        "title",
        "episode_id",
        "release_date",
        "director",
        "producer",
        json_length("characters").alias("character_count"),
        json_length("planets").alias("planet_count"),
        json_length("starships").alias("starship_count"),
        json_length("vehicles").alias("vehicle_count"),
        json_length("species").alias("species_count"),
        classify(
            [(ep.between(1, 3), "Prequel Trilogy"), (ep.between(4, 6), "Original Trilogy"),
             (ep.between(7, 9), "Sequel Trilogy")],
            "Anthology",
        ).alias("trilogy"),
        classify(
            [(ep.between(1, 3), "Republic Era"), (ep.between(4, 6), "Imperial Era"),
             (ep.between(7, 9), "New Republic Era")],
            "Various",
        ).alias("era"),
    )


def people_enriched(people: DataFrame) -> DataFrame:
    def norm(c):
        return F.lower(F.coalesce(F.col(c), F.lit("unknown")))

    return people.select(
        "people_id",
        "name",
        norm("hair_color").alias("hair_color"),
        norm("skin_color").alias("skin_color"),
        norm("eye_color").alias("eye_color"),
        "birth_year",
        norm("gender").alias("gender"),
        F.col("homeworld").alias("homeworld_id"),
        "height",
        "mass",
        F.coalesce(F.lower("name").isin(lexicon.FORCE_USERS), F.lit(False)).alias("force_sensitive"),
        "created",
        "edited",
    )


def planets_flags(planets: DataFrame) -> DataFrame:
    """Terrain flags; NULL terrain gives NULL flags, as a text match on NULL does."""
    t = F.col("terrain")
    return planets.select(
        "planet_id",
        "name",
        "climate",
        "gravity",
        "terrain",
        "surface_water",
        "rotation_period",
        "orbital_period",
        "diameter",
        "population",
        t.like("%temperate%").alias("is_temperate"),
        (t.like("%forest%") | t.like("%jungle%") | t.like("%grassland%")).alias("has_vegetation"),
        (t.like("%ocean%") | t.like("%lake%") | (F.col("surface_water") == 100)).alias("is_water_world"),
        t.like("%desert%").alias("is_desert_world"),
        t.like("%forest%").alias("is_forest_world"),
        t.like("%ice%").alias("is_ice_world"),
        "created",
        "updated_at",
    )


def payload() -> Column:
    """What a craft mainly carries, by its stated capacities."""
    crew, passengers, cargo = (F.col(name).try_cast("double") for name in ("crew", "passengers", "cargo_capacity"))
    return classify([
        (passengers > crew, "Passengers"), ((cargo > 0) & (F.coalesce(passengers, F.lit(0)) == 0), "Cargo"), (crew > 0, "Crew"),
    ], "Unknown")


def starships_enriched(starships: DataFrame) -> DataFrame:
    """Starships with pilot and film counts; notable ones appear in more films than nine in ten ships do."""
    out = starships.withColumn("film_appearances", json_length("films"))
    usual = out.select(F.percentile_approx("film_appearances", 0.9)).scalar()
    return out.select(
        "starship_id", F.col("name").alias("starship_name"), "model", "manufacturer", "crew", "starship_class", "cost_in_credits", "length",
        "max_atmosphering_speed", "cargo_capacity", "passengers", "hyperdrive_rating", "mglt",
        json_length("pilots").alias("pilot_count"), "film_appearances",
        payload().alias("ship_purpose"),
        (F.col("film_appearances") > usual).alias("is_notable_ship"),
    )


def vehicles_enriched(vehicles: DataFrame) -> DataFrame:
    """Vehicles with what they carry, where they move and how long they are among all vehicles.

    Notable vehicles appear in more films than nine in ten do.
    """
    out = with_quarters(vehicles.withColumn("film_appearances", json_length("films")), "length")
    usual = out.select(F.percentile_approx("film_appearances", 0.9)).scalar()
    return out.select(
        "vehicle_id", F.col("name").alias("vehicle_name"), "model", "manufacturer", "vehicle_class", "cost_in_credits", "length",
        "max_atmosphering_speed", "cargo_capacity", "passengers", "crew",
        payload().alias("vehicle_purpose"),
        quarter_name("length_quarter", SIZES).alias("vehicle_size"),
        classify([(F.lower("vehicle_class").rlike(words), ground) for ground, words in GROUNDS.items()], "Any").alias("terrain_capability"),
        (F.col("film_appearances") > usual).alias("is_notable_vehicle"),
        (F.col("crew") + F.col("passengers")).cast(MEASURE).alias("total_capacity"),
    )


def homeworld_orphans(raw_people: DataFrame, planets: DataFrame) -> DataFrame:
    """People whose homeworld is set but names no planet (non-integer text included)."""
    p = raw_people.filter(F.col("homeworld").isNotNull()).select(
        "id", "homeworld", F.col("homeworld").try_cast("bigint").alias("planet_id")
    )
    return p.join(planets.select("planet_id"), "planet_id", "left_anti").select("id", "homeworld")
