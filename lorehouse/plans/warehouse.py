"""The model graph over one folder of raw tables.

``Warehouse`` reads raw tables lazily and builds each model at most once per
instance, so a report that needs a dimension twice shares one plan (Spark
then reuses the exchange instead of recomputing it).  Model methods only
wire inputs to the pure transformations in the domain modules.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import core, creature_marts, lineage, netrunner, pokemon, saga_links, saga_marts, scorecards, staging


def model(fn):
    """Build a model once per warehouse instance."""

    @functools.wraps(fn)
    def wrapper(self):
        name = fn.__name__
        if name not in self._models:
            self._models[name] = fn(self)
        return self._models[name]

    wrapper.is_model = True
    return wrapper


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._models: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def replace(self, name: str, df: DataFrame) -> None:
        """Swap a model for a materialised copy, so dependants read the copy."""
        self._models[name] = df

    @classmethod
    def model_names(cls) -> list[str]:
        """All models, in definition order (which is a valid build order)."""
        return [n for n, v in vars(cls).items() if getattr(v, "is_model", False)]

    # ------------------------------------------------------------ staging

    @model
    def stg_swapi_people(self):
        return staging.stg_swapi_people(self.raw("swapi_people"))

    @model
    def stg_swapi_planets(self):
        return staging.stg_swapi_planets(self.raw("swapi_planets"))

    @model
    def stg_swapi_species(self):
        return staging.stg_swapi_species(self.raw("swapi_species"))

    @model
    def stg_swapi_films(self):
        return staging.stg_swapi_films(self.raw("swapi_films"))

    @model
    def stg_swapi_starships(self):
        return staging.stg_swapi_starships(self.raw("swapi_starships"))

    @model
    def stg_swapi_vehicles(self):
        return staging.stg_swapi_vehicles(self.raw("swapi_vehicles"))

    @model
    def stg_pokeapi_pokemon(self):
        return staging.stg_pokeapi_pokemon(self.raw("pokeapi_pokemon"))

    @model
    def stg_pokeapi_abilities(self):
        return staging.stg_pokeapi_abilities(self.raw("pokeapi_abilities"))

    @model
    def stg_pokeapi_types(self):
        return staging.stg_pokeapi_types(self.raw("pokeapi_types"))

    @model
    def stg_pokeapi_items(self):
        return staging.stg_pokeapi_items(self.raw("pokeapi_items"))

    def stg_pokeapi_moves(self):
        return staging.stg_pokeapi_moves(self.raw("pokeapi_moves"))

    @model
    def stg_netrunner_cards(self):
        return staging.stg_netrunner_cards(self.raw("netrunner_cards"))

    @model
    def stg_netrunner_packs(self):
        return staging.stg_netrunner_packs(self.raw("netrunner_packs"))

    @model
    def stg_netrunner_factions(self):
        return staging.stg_netrunner_factions(self.raw("netrunner_factions"))

    # ------------------------------------------------------- saga entities

    @model
    def films_enriched(self):
        return saga_links.films_enriched(self.stg_swapi_films())

    @model
    def people_enriched(self):
        return saga_links.people_enriched(self.stg_swapi_people())

    @model
    def planets_flags(self):
        return saga_links.planets_flags(self.stg_swapi_planets())

    @model
    def starships_enriched(self):
        return saga_links.starships_enriched(self.stg_swapi_starships())

    @model
    def vehicles_enriched(self):
        return saga_links.vehicles_enriched(self.stg_swapi_vehicles())

    # ---------------------------------------------------------- saga edges

    @model
    def film_character_edges(self):
        return saga_links.film_character_edges(self.stg_swapi_films(), self.stg_swapi_people())

    @model
    def film_planet_edges(self):
        return saga_links.film_planet_edges(self.stg_swapi_films(), self.stg_swapi_planets())

    @model
    def film_species_edges(self):
        return saga_links.film_species_edges(self.stg_swapi_films(), self.stg_swapi_species())

    @model
    def film_starship_edges(self):
        return saga_links.film_starship_edges(self.stg_swapi_films(), self.stg_swapi_starships())

    @model
    def film_vehicle_edges(self):
        return saga_links.film_vehicle_edges(self.stg_swapi_films(), self.stg_swapi_vehicles())

    @model
    def character_species_edges(self):
        return saga_links.character_species_edges(self.stg_swapi_people(), self.stg_swapi_species())

    @model
    def homeworld_edges(self):
        return saga_links.homeworld_edges(self.stg_swapi_people(), self.stg_swapi_planets())

    @model
    def starship_pilot_edges(self):
        return saga_links.craft_pilot_edges(self.stg_swapi_starships(), "starship_id")

    @model
    def vehicle_pilot_edges(self):
        return saga_links.craft_pilot_edges(self.stg_swapi_vehicles(), "vehicle_id")

    # ----------------------------------------------------------- core

    @model
    def dim_characters(self):
        return core.dim_characters(self.stg_swapi_people(), self.stg_pokeapi_pokemon(), self.stg_netrunner_cards())

    @model
    def fact_power_ratings(self):
        # The special-ability flag reads the card's uniqueness text, which
        # staging does not carry, so cards are read with it here.
        cards = self.raw("netrunner_cards").filter(F.col("code").isNotNull()).select(
            "code", "type_code", "uniqueness", F.col("title").alias("card_name")
        )
        return core.fact_power_ratings(self.stg_swapi_people(), self.stg_pokeapi_pokemon(), cards)

    @model
    def dim_locations(self):
        return core.dim_locations(self.stg_swapi_planets())

    @model
    def universe_obt(self):
        return core.universe_obt(self.stg_swapi_people(), self.stg_pokeapi_pokemon())

    # -------------------------------------------------------- creatures

    @model
    def pokemon_profile(self):
        return pokemon.pokemon_profile(self.stg_pokeapi_pokemon())

    @model
    def fact_pokemon(self):
        return pokemon.fact_pokemon(self.pokemon_profile())

    @model
    def fact_pokemon_stats(self):
        return pokemon.fact_pokemon_stats(self.pokemon_profile())

    @model
    def pokemon_ability_rows(self):
        return pokemon.pokemon_ability_rows(self.pokemon_profile())

    @model
    def pokemon_obt(self):
        return creature_marts.pokemon_obt(self.pokemon_profile())

    # ---------------------------------------------------------- saga marts

    @model
    def fact_starships(self):
        return saga_marts.fact_starships(self.stg_swapi_starships(), self.stg_swapi_films(), self.film_starship_edges())

    @model
    def fact_sw_films(self):
        return saga_marts.fact_sw_films(
            self.stg_swapi_films(), self.stg_swapi_people(), self.film_character_edges(),
            self.film_planet_edges(), self.film_species_edges(), self.film_starship_edges(),
            self.film_vehicle_edges(),
        )

    # ------------------------------------------------------------ card game

    @model
    def dim_netrunner_cards(self):
        return netrunner.dim_netrunner_cards(self.stg_netrunner_cards())

    @model
    def fact_netrunner_card_power(self):
        return netrunner.fact_netrunner_card_power(self.stg_netrunner_cards())

    @model
    def dim_netrunner_factions(self):
        return netrunner.dim_netrunner_factions(
            self.stg_netrunner_factions(), self.stg_netrunner_cards(), self.stg_netrunner_packs()
        )

    @model
    def fact_netrunner_cards(self):
        return netrunner.fact_netrunner_cards(self.stg_netrunner_cards(), self.stg_netrunner_packs())

    # ------------------------------------------------------- creature marts

    @model
    def fact_pokemon_matchups(self):
        return creature_marts.fact_pokemon_matchups(self.pokemon_profile(), self.stg_pokeapi_types())

    @model
    def dim_pokemon_types(self):
        return creature_marts.dim_pokemon_types(self.pokemon_profile(), self.stg_pokeapi_types())

    @model
    def dim_pokemon_abilities(self):
        return creature_marts.dim_pokemon_abilities(self.pokemon_profile(), self.stg_pokeapi_abilities())

    @model
    def dim_pokemon_moves(self):
        return creature_marts.dim_pokemon_moves(self.stg_pokeapi_moves(), self.pokemon_profile())

    @model
    def bridge_pokemon_abilities(self):
        return creature_marts.bridge_pokemon_abilities(self.pokemon_profile(), self.stg_pokeapi_abilities())

    @model
    def bridge_pokemon_moves(self):
        return creature_marts.bridge_pokemon_moves(self.pokemon_profile(), self.stg_pokeapi_moves())

    @model
    def stat_percentiles(self):
        return pokemon.stat_percentiles(self.pokemon_profile())

    # ------------------------------------------------------ saga dimensions

    @model
    def dim_sw_characters(self):
        return saga_marts.dim_sw_characters(
            self.people_enriched(), self.stg_swapi_planets(), self.stg_swapi_films(), self.film_character_edges()
        )

    @model
    def dim_sw_films(self):
        crawl = self.raw("swapi_films").select(F.col("id").alias("film_id"), "opening_crawl")
        return saga_marts.dim_sw_films(
            self.stg_swapi_films(), crawl, self.film_character_edges(), self.film_planet_edges(),
            self.film_vehicle_edges(), self.film_starship_edges(), self.film_species_edges(),
        )

    @model
    def dim_sw_planets(self):
        return saga_marts.dim_sw_planets(
            self.stg_swapi_planets(), self.stg_swapi_films(), self.film_planet_edges(), self.homeworld_edges()
        )

    @model
    def dim_sw_species(self):
        return saga_marts.dim_sw_species(
            self.stg_swapi_species(), self.film_species_edges(), self.film_character_edges(), self.raw("swapi_species"),
            self.stg_swapi_films(),
        )

    @model
    def dim_sw_vehicles(self):
        return saga_marts.dim_sw_vehicles(self.vehicles_enriched(), self.stg_swapi_films(), self.film_vehicle_edges())

    @model
    def fact_sw_characters(self):
        return saga_marts.fact_sw_characters(self.stg_swapi_people())

    @model
    def bridge_sw_films_planets(self):
        return saga_marts.bridge_sw_films_planets(self.stg_swapi_films(), self.stg_swapi_planets(), self.film_planet_edges())

    @model
    def character_film_labels(self):
        return saga_marts.character_film_labels(
            self.stg_swapi_films(), self.people_enriched(), self.film_character_edges()
        )

    @model
    def bridge_sw_characters_films(self):
        return saga_marts.bridge_sw_characters_films(self.stg_swapi_films(), self.character_film_labels())

    @model
    def bridge_sw_starships_pilots(self):
        return saga_marts.bridge_sw_starships_pilots(
            self.stg_swapi_starships(), self.people_enriched(), self.stg_swapi_planets(), self.stg_swapi_films(),
            self.film_character_edges(), self.film_starship_edges(), self.starship_pilot_edges(),
        )

    @model
    def star_wars_obt(self):
        return saga_marts.star_wars_obt(
            self.people_enriched(), self.stg_swapi_planets(), self.film_character_edges(), self.stg_swapi_films()
        )

    # ------------------------------------------------------------- others

    @model
    def starship_scorecard(self):
        return scorecards.starship_scorecard(self.raw("swapi_starships"))

    @model
    def lineage_closure(self):
        return lineage.lineage_closure(self.stg_swapi_people(), self.film_character_edges())
