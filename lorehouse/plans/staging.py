"""Staging models: one typed, renamed view per raw table.

Each model keeps its raw table's grain, renames ``id`` to ``<entity>_id`` and
turns dirty measure text into numbers through guards, so a value such as
``unknown``, ``78.2`` or ``1,358`` becomes NULL rather than an error.  JSON
columns pass through as text; the models that need them parse only the
fields they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    decimal_number,
    digits,
    digits_commas_dots,
    ends_in_digit,
    iso_date,
    iso_timestamp,
)


def _col_ci(df: DataFrame, name: str):
    """Resolve a column whatever the case it was landed with."""
    for c in df.columns:
        if c.lower() == name.lower():
            return F.col(f"`{c}`")
    return F.lit(None).cast("string")


def stg_swapi_people(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("people_id"),
        "name",
        digits("height").alias("height"),
        digits("mass").alias("mass"),
        "hair_color",
        "skin_color",
        "eye_color",
        "birth_year",
        "gender",
        "homeworld",
        iso_timestamp("created").alias("created"),
        iso_timestamp("edited").alias("edited"),
    )


def stg_swapi_planets(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("planet_id"),
        "name",
        digits("rotation_period").alias("rotation_period"),
        digits("orbital_period").alias("orbital_period"),
        digits("diameter").alias("diameter"),
        "climate",
        "gravity",
        "terrain",
        digits("surface_water").alias("surface_water"),
        digits("population").alias("population"),
        iso_timestamp("created").alias("created"),
        iso_timestamp("edited").alias("updated_at"),
    )


def stg_swapi_species(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("species_id"),
        "name",
        "classification",
        "designation",
        digits("average_height").alias("average_height"),
        digits("average_lifespan").alias("average_lifespan"),
        "language",
        "homeworld",
        "people",
    )


def stg_swapi_films(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("film_id"),
        "title",
        digits("episode_id", "int").alias("episode_id"),
        "director",
        "producer",
        iso_date("release_date").alias("release_date"),
        "characters",
        "planets",
        "starships",
        "vehicles",
        "species",
    )


def stg_swapi_starships(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("starship_id"),
        "name",
        "model",
        "manufacturer",
        "starship_class",
        "crew",
        ends_in_digit("cost_in_credits").alias("cost_in_credits"),
        ends_in_digit("length", remove=",").alias("length"),
        ends_in_digit("max_atmosphering_speed", strip_trailing="km").alias("max_atmosphering_speed"),
        ends_in_digit("cargo_capacity").alias("cargo_capacity"),
        ends_in_digit("passengers", remove=",").alias("passengers"),
        ends_in_digit("hyperdrive_rating").alias("hyperdrive_rating"),
        ends_in_digit(_col_ci(raw, "MGLT")).alias("mglt"),
        "pilots",
        "films",
    )


def stg_swapi_vehicles(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("vehicle_id"),
        "name",
        "model",
        "manufacturer",
        "vehicle_class",
        digits_commas_dots("cost_in_credits").alias("cost_in_credits"),
        digits_commas_dots("length").alias("length"),
        digits_commas_dots("max_atmosphering_speed").alias("max_atmosphering_speed"),
        digits_commas_dots("cargo_capacity").alias("cargo_capacity"),
        digits_commas_dots("passengers").alias("passengers"),
        digits_commas_dots("crew").alias("crew"),
        "pilots",
        "films",
    )


def stg_pokeapi_pokemon(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("pokemon_id"),
        F.col("name").alias("pokemon_name"),
        digits("height").alias("height"),
        digits("weight").alias("weight"),
        digits("base_experience").alias("base_experience"),
        digits("`order`").alias("pokemon_order"),
        decimal_number("bmi").alias("bmi"),
        "abilities",
        "moves",
        "stats",
        "types",
        "species",
    )


def stg_pokeapi_moves(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("id").alias("move_id"),
        F.col("name").alias("move_name"),
        digits("power").alias("power"),
        digits("pp").alias("pp"),
        digits("accuracy").alias("accuracy"),
        digits("priority").alias("priority"),
        digits("effect_chance").alias("effect_chance"),
        "damage_class",
        "type",
        "generation",
        "effect_entries",
    )


def _renamed(raw: DataFrame, kind: str) -> DataFrame:
    return raw.withColumnsRenamed({"id": f"{kind}_id", "name": f"{kind}_name"})


def stg_pokeapi_abilities(raw: DataFrame) -> DataFrame:
    return _renamed(raw, "ability")


def stg_pokeapi_types(raw: DataFrame) -> DataFrame:
    return _renamed(raw, "type")


def stg_pokeapi_items(raw: DataFrame) -> DataFrame:
    return _renamed(raw, "item").withColumns({"cost": digits("cost"), "fling_power": digits("fling_power")})


# Card measures landed as text and guarded to whole numbers.
CARD_MEASURES = [
    "agenda_points", "position", "quantity", "deck_limit", "minimum_deck_size", "memory_cost",
    "influence_limit", "strength", "base_link", "cost", "trash_cost", "faction_cost", "advancement_cost",
]


def stg_netrunner_cards(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("code").isNotNull()).select(
        F.col("id").alias("card_id"),
        "code",
        F.col("title").alias("card_name"),
        "type_code",
        "faction_code",
        "pack_code",
        "side_code",
        "keywords",
        "text",
        *[digits(c).alias(c) for c in CARD_MEASURES],
    )


def stg_netrunner_packs(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("code").isNotNull()).select(
        F.col("id").alias("pack_id"),
        "code",
        "name",
        "cycle_code",
        digits("position").alias("position"),
        digits("size").alias("size"),
        digits("ffg_id").alias("ffg_id"),
        F.col("date_release").alias("release_at"),
    )


def stg_netrunner_factions(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("code").isNotNull()).select(
        F.col("id").alias("faction_id"),
        "code",
        "name",
        "side_code",
        "is_mini",
        "is_neutral",
        "color",
    )
