"""Publishing the warehouse and the dashboard sources.

``build_warehouse`` writes every staging, link, dimension, fact, bridge and
wide table in dependency order.  After each table is written, later models
read the written copy, so lineage stays one table deep and shared inputs
are computed once.  ``refresh_report_sources`` recomputes every dashboard
source from the marts and publishes them the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources import publish
from . import reports
from .warehouse import Warehouse

# Published models by level: a model reads models of earlier levels only, so those of one level can be written together.
WAREHOUSE_LEVELS = [
    [
        "stg_swapi_people", "stg_swapi_planets", "stg_swapi_species", "stg_swapi_films", "stg_swapi_starships",
        "stg_swapi_vehicles", "stg_pokeapi_pokemon", "stg_pokeapi_moves", "stg_pokeapi_abilities",
        "stg_pokeapi_types", "stg_pokeapi_items", "stg_netrunner_cards", "stg_netrunner_packs", "stg_netrunner_factions",
    ],
    [
        "films_enriched", "people_enriched", "planets_flags", "starships_enriched", "vehicles_enriched",
        "film_character_edges", "film_planet_edges", "film_species_edges", "film_starship_edges",
        "film_vehicle_edges", "character_species_edges", "homeworld_edges", "starship_pilot_edges",
        "vehicle_pilot_edges", "pokemon_profile", "fact_sw_characters",
        "dim_netrunner_cards", "fact_netrunner_card_power", "dim_netrunner_factions", "fact_netrunner_cards",
        "dim_characters", "dim_locations", "fact_power_ratings", "universe_obt",
    ],
    [
        "dim_sw_characters", "dim_sw_films", "dim_sw_planets", "dim_sw_species", "dim_sw_vehicles",
        "fact_starships", "fact_sw_films", "bridge_sw_films_planets", "bridge_sw_characters_films", "bridge_sw_starships_pilots",
        "fact_pokemon", "fact_pokemon_stats", "fact_pokemon_matchups", "dim_pokemon_types",
        "dim_pokemon_abilities", "dim_pokemon_moves", "bridge_pokemon_abilities", "bridge_pokemon_moves",
        "pokemon_ability_rows", "pokemon_obt", "stat_percentiles", "star_wars_obt",
    ],
]
WAREHOUSE_MODELS = [name for level in WAREHOUSE_LEVELS for name in level]

# Tables written at the same time; small ones alone leave most cores idle.
WRITERS = 4


def _publish(spark: SparkSession, attempt: str, tables: list[tuple[str, Callable[[], DataFrame]]]) -> None:
    """Write tables that don't depend on each other, a few at a time."""

    def write(name: str, build: Callable[[], DataFrame]) -> None:
        build().write.parquet(f"{attempt}/{name}")

    with ThreadPoolExecutor(WRITERS) as pool:
        # Wrapped anew for each table, as every thread needs its own copy of the job properties.
        writes = [pool.submit(inheritable_thread_target(spark)(write), name, build) for name, build in tables]
        for done in writes:
            done.result()


def _summary(spark: SparkSession, attempt: str, names: list[str], label: str) -> DataFrame:
    out = None
    for name in names:
        counted = spark.read.parquet(f"{attempt}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias(label), "rows", F.lit(f"{attempt}/{name}").alias("location"))
        out = counted if out is None else out.unionByName(counted)
    return out


def published_warehouse(spark: SparkSession, root: str, out_folder: str | None = None) -> tuple[Warehouse, str]:
    """The warehouse with every model bound to its written table (built first).

    Returns the bound warehouse and the folder written.
    """
    wh = Warehouse(spark, root)
    folder = out_folder or f"{checkpoint_root(spark)}/lorehouse/warehouse"
    attempt = publish.new_attempt(folder)
    for level in WAREHOUSE_LEVELS:
        _publish(spark, attempt, [(name, getattr(wh, name)) for name in level])
        for name in level:
            wh.replace(name, spark.read.parquet(f"{attempt}/{name}"))
    bound = Warehouse(spark, root)
    for name in WAREHOUSE_MODELS:
        bound.replace(name, spark.read.parquet(f"{attempt}/{name}"))
    return bound, attempt


def build_warehouse(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """Write every model in dependency order; one row per model with its row count and location."""
    _, attempt = published_warehouse(spark, root, out_folder)
    return _summary(spark, attempt, WAREHOUSE_MODELS, "model_name")


def report_sources(wh: Warehouse) -> list[tuple[str, Callable[[], DataFrame]]]:
    """Every dashboard source query, computed from the marts."""
    return [
        ("character_distribution", lambda: reports.character_distribution(wh.bridge_sw_characters_films(), wh.fact_pokemon())),
        ("character_names", lambda: reports.character_name_lengths(wh.dim_characters())),
        ("characters_by_universe", lambda: reports.characters_by_universe(wh.dim_characters())),
        ("characters_list", lambda: reports.characters_list(wh.dim_characters())),
        ("characters_per_film", lambda: reports.characters_per_film(wh.dim_sw_films(), wh.bridge_sw_characters_films())),
        ("facts_summary", lambda: reports.facts_summary(wh.dim_characters(), wh.dim_locations())),
        ("universe_stats", lambda: reports.universe_stats(wh.dim_characters(), wh.dim_locations())),
        ("headline_totals", lambda: reports.headline_totals(wh.dim_characters(), wh.dim_locations())),
        ("location_details", lambda: reports.location_details(wh.dim_locations())),
        ("locations_by_type", lambda: reports.locations_by_type(wh.dim_locations())),
        ("locations_by_universe", lambda: reports.locations_by_universe(wh.dim_locations())),
        ("populated_locations", lambda: reports.populated_locations(wh.raw("swapi_planets"))),
        ("notable_starships", lambda: reports.notable_starships(wh.fact_starships())),
        ("starship_classes", lambda: reports.starship_classes(wh.fact_starships())),
        ("sw_films", lambda: reports.sw_films(wh.dim_sw_films())),
        ("sw_vehicle_types", lambda: reports.craft_type_counts(wh.raw("swapi_starships"), wh.raw("swapi_vehicles"))),
        ("recent_updates", lambda: reports.recent_updates(wh.raw("swapi_films"), wh.raw("pokeapi_pokemon"))),
        ("pokemon_stats", lambda: reports.pokemon_stats_by_type(wh.pokemon_profile())),
        ("top_pokemon", lambda: reports.top_pokemon(wh.pokemon_profile())),
        ("power_ratings", lambda: reports.power_ratings_by_universe(wh.fact_power_ratings())),
        ("obt_height_comparison", lambda: reports.obt_height_comparison(wh.universe_obt())),
        ("obt_weight_comparison", lambda: reports.obt_weight_comparison(wh.universe_obt())),
        ("obt_largest_entities", lambda: reports.obt_largest_entities(wh.universe_obt())),
        ("obt_universe_distribution", lambda: reports.obt_universe_distribution(wh.universe_obt())),
        ("sw_height_mass", lambda: reports.sw_height_mass(wh.stg_swapi_people())),
        ("pokemon_stats_by_type", lambda: reports.pokemon_stats_by_ability_rows(wh.pokemon_ability_rows())),
    ]


def refresh_report_sources(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """Recompute and publish every dashboard source from the published marts; one row per source.

    The marts are read from a warehouse build, which runs first, so each report reads written tables
    instead of recomputing the models it depends on.
    """
    wh, _ = published_warehouse(spark, root)
    sources = report_sources(wh)
    folder = out_folder or f"{checkpoint_root(spark)}/lorehouse/report_sources"
    attempt = publish.new_attempt(folder)
    _publish(spark, attempt, sources)
    return _summary(spark, attempt, [n for n, _ in sources], "report_name")
