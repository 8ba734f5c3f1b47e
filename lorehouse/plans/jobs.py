"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job returns a DataFrame.  Some run steps while it is built: orders,
graph searches and record digests are stored under the checkpoint folder, and
small facts such as field names reach the driver.  Jobs that publish tables
(landing, the warehouse build, CSV export) write under the session's
checkpoint folder and return a summary of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources import landing
from ..sources.landing import read_records
from ..sources.publish import new_attempt
from ..streaming import residents
from . import build, checks, creature_marts, history, landing_jobs, lineage, netrunner, references, reports, saga_links
from .warehouse import Warehouse


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# ------------------------------------------------------------------ staging


def stg_swapi_people(spark: SparkSession, root: str) -> DataFrame:
    """Typed saga people with digit-guarded height and mass."""
    return _wh(spark, root).stg_swapi_people()


def stg_swapi_planets(spark: SparkSession, root: str) -> DataFrame:
    """Typed planets with digit-guarded measures."""
    return _wh(spark, root).stg_swapi_planets()


def stg_swapi_species(spark: SparkSession, root: str) -> DataFrame:
    """Typed species with digit-guarded height and lifespan."""
    return _wh(spark, root).stg_swapi_species()


def stg_swapi_films(spark: SparkSession, root: str) -> DataFrame:
    """Typed films: integer episode, release date, id arrays as text."""
    return _wh(spark, root).stg_swapi_films()


def stg_swapi_starships(spark: SparkSession, root: str) -> DataFrame:
    """Typed starships with ends-in-digit guards and unit stripping."""
    return _wh(spark, root).stg_swapi_starships()


def stg_swapi_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Typed vehicles with digits/commas/dots guards."""
    return _wh(spark, root).stg_swapi_vehicles()


def stg_pokeapi_pokemon(spark: SparkSession, root: str) -> DataFrame:
    """Typed creatures with digit-guarded measures and JSON passed through."""
    return _wh(spark, root).stg_pokeapi_pokemon()


def stg_pokeapi_moves(spark: SparkSession, root: str) -> DataFrame:
    """Typed moves with digit-guarded numbers."""
    return _wh(spark, root).stg_pokeapi_moves()


def stg_pokeapi_abilities(spark: SparkSession, root: str) -> DataFrame:
    """Creature abilities with their JSON passed through."""
    return _wh(spark, root).stg_pokeapi_abilities()


def stg_pokeapi_types(spark: SparkSession, root: str) -> DataFrame:
    """Creature types with their damage relations passed through."""
    return _wh(spark, root).stg_pokeapi_types()


def stg_pokeapi_items(spark: SparkSession, root: str) -> DataFrame:
    """Items with digit-guarded cost and fling power."""
    return _wh(spark, root).stg_pokeapi_items()


def stg_netrunner_cards(spark: SparkSession, root: str) -> DataFrame:
    """Typed cards with thirteen digit-guarded measures."""
    return _wh(spark, root).stg_netrunner_cards()


def stg_netrunner_packs(spark: SparkSession, root: str) -> DataFrame:
    """Typed packs; release date kept as text."""
    return _wh(spark, root).stg_netrunner_packs()


def stg_netrunner_factions(spark: SparkSession, root: str) -> DataFrame:
    """Renamed factions."""
    return _wh(spark, root).stg_netrunner_factions()


# ------------------------------------------------------------ saga links


def films_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Per-film linked-entity counts, trilogy and era."""
    return _wh(spark, root).films_enriched().select(
        "film_id", "episode_id", "character_count", "planet_count", "starship_count",
        "vehicle_count", "species_count", "trilogy", "era",
    )


def people_enriched(spark: SparkSession, root: str) -> DataFrame:
    """People with normalised colours and gender and a force-user flag."""
    return _wh(spark, root).people_enriched()


def planets_flags(spark: SparkSession, root: str) -> DataFrame:
    """Planets with terrain and water flags."""
    return _wh(spark, root).planets_flags()


def starships_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Starships with pilot and film counts, purpose and notable flag."""
    return _wh(spark, root).starships_enriched()


def vehicles_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles with purpose, terrain, notable flag, size band and capacity."""
    return _wh(spark, root).vehicles_enriched()


def film_character_edges(spark: SparkSession, root: str) -> DataFrame:
    """Film-to-person edges from film character arrays."""
    return _wh(spark, root).film_character_edges()


def film_planet_edges(spark: SparkSession, root: str) -> DataFrame:
    """Film-to-planet edges from film planet arrays."""
    return _wh(spark, root).film_planet_edges()


def film_species_edges(spark: SparkSession, root: str) -> DataFrame:
    """Film-to-species edges from film species arrays."""
    return _wh(spark, root).film_species_edges()


def film_starship_edges(spark: SparkSession, root: str) -> DataFrame:
    """Film-to-starship links from either side, reconciled."""
    return _wh(spark, root).film_starship_edges()


def film_vehicle_edges(spark: SparkSession, root: str) -> DataFrame:
    """Film-to-vehicle links from either side, reconciled."""
    return _wh(spark, root).film_vehicle_edges()


def character_species_edges(spark: SparkSession, root: str) -> DataFrame:
    """Person-to-species links from species arrays plus seeded pairs."""
    return _wh(spark, root).character_species_edges()


def homeworld_edges(spark: SparkSession, root: str) -> DataFrame:
    """Person-to-homeworld links through the text planet id."""
    return _wh(spark, root).homeworld_edges()


def homeworld_orphans(spark: SparkSession, root: str) -> DataFrame:
    """People whose homeworld names no planet."""
    wh = _wh(spark, root)
    return saga_links.homeworld_orphans(wh.raw("swapi_people"), wh.stg_swapi_planets())


def starship_pilot_edges(spark: SparkSession, root: str) -> DataFrame:
    """Bare starship-to-pilot edges."""
    return _wh(spark, root).starship_pilot_edges()


def vehicle_pilot_edges(spark: SparkSession, root: str) -> DataFrame:
    """Bare vehicle-to-pilot edges."""
    return _wh(spark, root).vehicle_pilot_edges()


# -------------------------------------------------------------- core marts


def dim_characters(spark: SparkSession, root: str) -> DataFrame:
    """Characters of all three universes under one surrogate key."""
    return _wh(spark, root).dim_characters()


def dim_locations(spark: SparkSession, root: str) -> DataFrame:
    """Saga planets plus six literal places, measures as text."""
    return _wh(spark, root).dim_locations()


def fact_power_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Constant power scores and a special-ability flag per character."""
    return _wh(spark, root).fact_power_ratings()


def universe_obt(spark: SparkSession, root: str) -> DataFrame:
    """Saga people and creatures in common units with size bands."""
    return _wh(spark, root).universe_obt()


# ---------------------------------------------------------------- creatures


def fact_pokemon(spark: SparkSession, root: str) -> DataFrame:
    """Per-creature types, size in metric units, HP, total stats and flags."""
    return _wh(spark, root).fact_pokemon()


def fact_pokemon_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-creature base stats, means and power class."""
    return _wh(spark, root).fact_pokemon_stats()


def pokemon_ability_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each creature with each of its abilities."""
    return _wh(spark, root).pokemon_ability_rows()


# --------------------------------------------------------------- saga marts


def fact_starships(spark: SparkSession, root: str) -> DataFrame:
    """Per-starship whole-number measures, film count and ordered film list."""
    return _wh(spark, root).fact_starships()


def fact_sw_films(spark: SparkSession, root: str) -> DataFrame:
    """Per-film cast make-up, percentages and linked-entity counts."""
    return _wh(spark, root).fact_sw_films()


# ------------------------------------------------------------------ reports


def characters_by_universe(spark: SparkSession, root: str) -> DataFrame:
    """Character count per universe."""
    return reports.characters_by_universe(_wh(spark, root).dim_characters())


def character_name_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of character-name lengths per universe."""
    return reports.character_name_lengths(_wh(spark, root).dim_characters())


def characters_list(spark: SparkSession, root: str) -> DataFrame:
    """First 50 distinct characters by universe and name."""
    return reports.characters_list(_wh(spark, root).dim_characters())


def obt_height_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Height statistics per universe and height band."""
    return reports.obt_height_comparison(_wh(spark, root).universe_obt())


def obt_weight_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Weight statistics per universe and weight band."""
    return reports.obt_weight_comparison(_wh(spark, root).universe_obt())


def obt_largest_entities(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 entities by height, then weight."""
    return reports.obt_largest_entities(_wh(spark, root).universe_obt())


def pokemon_stats_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Creature count and zero-ignoring stat means per primary type."""
    return reports.pokemon_stats_by_type(_wh(spark, root).pokemon_profile())


def top_pokemon(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 creatures by total base stats."""
    return reports.top_pokemon(_wh(spark, root).pokemon_profile())


def notable_starships(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 starships by film count, then length."""
    return reports.notable_starships(_wh(spark, root).fact_starships())


def starship_classes(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean length, cost and film count per starship class."""
    return reports.starship_classes(_wh(spark, root).fact_starships())


def craft_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of starships and vehicles."""
    wh = _wh(spark, root)
    return reports.craft_type_counts(wh.raw("swapi_starships"), wh.raw("swapi_vehicles"))


def recent_updates(spark: SparkSession, root: str) -> DataFrame:
    """Film and creature totals."""
    wh = _wh(spark, root)
    return reports.recent_updates(wh.raw("swapi_films"), wh.raw("pokeapi_pokemon"))


def populated_locations(spark: SparkSession, root: str) -> DataFrame:
    """Top 15 planets by digit-only population."""
    return reports.populated_locations(_wh(spark, root).raw("swapi_planets"))


def sw_height_mass(spark: SparkSession, root: str) -> DataFrame:
    """Saga people with both height and mass, heaviest first."""
    return reports.sw_height_mass(_wh(spark, root).stg_swapi_people())


def ships_per_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    """Starship count per manufacturer text."""
    return reports.ships_per_manufacturer(_wh(spark, root).raw("swapi_starships"))


def facts_summary(spark: SparkSession, root: str) -> DataFrame:
    """Character and location counts per universe in long form with zeros."""
    wh = _wh(spark, root)
    return reports.facts_summary(wh.dim_characters(), wh.dim_locations())


def power_ratings_by_universe(spark: SparkSession, root: str) -> DataFrame:
    """Mean power score and special-ability counts per universe."""
    return reports.power_ratings_by_universe(_wh(spark, root).fact_power_ratings())


# ------------------------------------------------------------------ landing


def latest_record_version(spark: SparkSession, root: str) -> DataFrame:
    """Newest landed copy of each record."""
    return landing_jobs.latest_record_version(read_records(spark, landing_jobs.records_path(root)))


def landing_batch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, keys, copies, bad bodies and late rows per batch and endpoint."""
    return landing_jobs.landing_batch_profile(read_records(spark, landing_jobs.records_path(root)))


def record_url_parts(spark: SparkSession, root: str) -> DataFrame:
    """Host and path of every landed record URL."""
    return landing_jobs.record_url_parts(read_records(spark, landing_jobs.records_path(root)))


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Land all record batches into raw tables; final state in long form."""
    return landing_jobs.load_raw_tables(spark, landing_jobs.records_path(root))


def export_landed_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write each non-empty dataset of each batch as CSV; return what was written."""
    return landing_jobs.export_landed_csv(spark, landing_jobs.records_path(root))


# ------------------------------------------------------------------- checks


def character_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Saga people failing a basic rule, with the first failed rule."""
    return checks.character_quality_check(_wh(spark, root).raw("swapi_people"))


def films_freshness_check(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Pass or warn on whether the newest film is within ten years of ``as_of`` (default today)."""
    day = F.to_date(F.lit(as_of)) if as_of else F.current_date()
    return checks.films_freshness_check(_wh(spark, root).raw("swapi_films"), day)


def move_bounds_check(spark: SparkSession, root: str) -> DataFrame:
    """Moves whose guarded measures break their declared bounds."""
    return checks.move_bounds_check(_wh(spark, root).stg_pokeapi_moves())


def column_fill_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of non-NULL values per raw people column."""
    return checks.column_fill_rates(_wh(spark, root).raw("swapi_people"))


def release_day_spine(spark: SparkSession, root: str) -> DataFrame:
    """One row per day between the first and last film release."""
    return reports.release_day_spine(_wh(spark, root).stg_swapi_films())


def run_data_tests(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Every declared data test over staging and marts, one row per check."""
    wh = _wh(spark, root)
    return checks.run_data_tests(checks.declared_checks(
        wh.stg_swapi_people(), wh.stg_swapi_films(), wh.stg_pokeapi_pokemon(), wh.stg_pokeapi_moves(),
        wh.stg_netrunner_cards(), wh.dim_characters(), wh.universe_obt(),
        character_quality_check(spark, root), films_freshness_check(spark, root, as_of),
    ))


# ---------------------------------------------------------------- card game


def dim_netrunner_cards(spark: SparkSession, root: str) -> DataFrame:
    """Card dimension: staged cards projected and renamed."""
    return _wh(spark, root).dim_netrunner_cards()


def fact_netrunner_card_power(spark: SparkSession, root: str) -> DataFrame:
    """Card power score and tier by card type."""
    return _wh(spark, root).fact_netrunner_card_power()


def dim_netrunner_factions(spark: SparkSession, root: str) -> DataFrame:
    """Faction dimension with card counts, release span, tiers and lookups."""
    return _wh(spark, root).dim_netrunner_factions()


def fact_netrunner_cards(spark: SparkSession, root: str) -> DataFrame:
    """Card fact: keys, efficiencies, popularity, impact, rotation and value."""
    return _wh(spark, root).fact_netrunner_cards()


# ----------------------------------------------------------- creature marts


def fact_pokemon_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Type matchup multipliers for defending types present, with usage share."""
    return _wh(spark, root).fact_pokemon_matchups()


def dim_pokemon_types(spark: SparkSession, root: str) -> DataFrame:
    """Type dimension: usage, effectiveness arrays, colour, categories, ratings, score."""
    return _wh(spark, root).dim_pokemon_types()


def dim_pokemon_abilities(spark: SparkSession, root: str) -> DataFrame:
    """Ability dimension: usage, rarity, effect type, tier, style, generation, stat."""
    return _wh(spark, root).dim_pokemon_abilities()


def dim_pokemon_moves(spark: SparkSession, root: str) -> DataFrame:
    """Move-by-effect-entry dimension with bands, score and rarity."""
    return _wh(spark, root).dim_pokemon_moves()


def bridge_pokemon_abilities(spark: SparkSession, root: str) -> DataFrame:
    """Creature-by-ability bridge with synergy and classification."""
    return _wh(spark, root).bridge_pokemon_abilities()


def bridge_pokemon_moves(spark: SparkSession, root: str) -> DataFrame:
    """Creature-by-move bridge with learn method, same-type bonus and flags."""
    return _wh(spark, root).bridge_pokemon_moves()


def stat_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Creature HP and total-stat percentiles and evolution level bands."""
    return _wh(spark, root).stat_percentiles()


def dim_sw_characters(spark: SparkSession, root: str) -> DataFrame:
    """Character dimension: homeworld, films, importance, alignment, type and force flags."""
    return _wh(spark, root).dim_sw_characters()


def dim_sw_films(spark: SparkSession, root: str) -> DataFrame:
    """Film dimension with linked-entity counts, saga, era and cast bands."""
    return _wh(spark, root).dim_sw_films()


def dim_sw_planets(spark: SparkSession, root: str) -> DataFrame:
    """Planet dimension with films, residents, size, density, climate, terrain and importance."""
    return _wh(spark, root).dim_sw_planets()


def dim_sw_species(spark: SparkSession, root: str) -> DataFrame:
    """Species dimension with films, co-appearing characters and classification bands."""
    return _wh(spark, root).dim_sw_species()


def dim_sw_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle dimension with films, size, purpose, terrain, faction and effectiveness."""
    return _wh(spark, root).dim_sw_vehicles()


def fact_sw_characters(spark: SparkSession, root: str) -> DataFrame:
    """Character fact with attributes, placeholders, affiliation and tier."""
    return _wh(spark, root).fact_sw_characters()


def bridge_sw_films_planets(spark: SparkSession, root: str) -> DataFrame:
    """Film-by-planet bridge with appearance orders, share, significance and scene type."""
    return _wh(spark, root).bridge_sw_films_planets()


def bridge_sw_characters_films(spark: SparkSession, root: str) -> DataFrame:
    """Person-by-film bridge with role, appearance orders, share, narrative role and significance."""
    return _wh(spark, root).bridge_sw_characters_films()


def bridge_sw_starships_pilots(spark: SparkSession, root: str) -> DataFrame:
    """Listed pilot-ship co-appearances with film overlap, skill, experience and era."""
    return _wh(spark, root).bridge_sw_starships_pilots()


def star_wars_obt(spark: SparkSession, root: str) -> DataFrame:
    """Person-by-film wide table with homeworld matched by name."""
    return _wh(spark, root).star_wars_obt()


# -------------------------------------------------------- more reports


def character_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Saga appearance rows and creature count."""
    wh = _wh(spark, root)
    return reports.character_distribution(wh.character_film_labels(), wh.fact_pokemon())


def characters_per_film(spark: SparkSession, root: str) -> DataFrame:
    """Distinct characters per film by significance, role and alignment."""
    wh = _wh(spark, root)
    return reports.characters_per_film(wh.dim_sw_films(), wh.character_film_labels())


def starship_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Starship ratios, clamped effectiveness score and cost and size bands."""
    return _wh(spark, root).starship_scorecard()


def lineage_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every path from planet to resident to film, with distance."""
    return _wh(spark, root).lineage_closure()


def pokemon_obt(spark: SparkSession, root: str) -> DataFrame:
    """Creatures with size, types and stats, one row per ability (the creature wide table)."""
    return _wh(spark, root).pokemon_obt()


def universe_stats(spark: SparkSession, root: str) -> DataFrame:
    """Character and location counts per universe, only where present."""
    wh = _wh(spark, root)
    return reports.universe_stats(wh.dim_characters(), wh.dim_locations())


def headline_totals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct universes, total characters and total locations."""
    wh = _wh(spark, root)
    return reports.headline_totals(wh.dim_characters(), wh.dim_locations())


def obt_universe_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Entity count and mean height and weight per universe."""
    return reports.obt_universe_distribution(_wh(spark, root).universe_obt())


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Publish every model in dependency order; one row per model."""
    return build.build_warehouse(spark, root)


def refresh_report_sources(spark: SparkSession, root: str) -> DataFrame:
    """Recompute and publish every dashboard source; one row per source."""
    return build.refresh_report_sources(spark, root)


def sw_films(spark: SparkSession, root: str) -> DataFrame:
    """Film timeline by episode."""
    return reports.sw_films(_wh(spark, root).dim_sw_films())


def sw_planets(spark: SparkSession, root: str) -> DataFrame:
    """Saga planets of the location dimension, by name."""
    return reports.sw_planets(_wh(spark, root).dim_locations())


def location_details(spark: SparkSession, root: str) -> DataFrame:
    """Sorted listing of all conformed locations."""
    return reports.location_details(_wh(spark, root).dim_locations())


def locations_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Location count per universe and type."""
    return reports.locations_by_type(_wh(spark, root).dim_locations())


def locations_by_universe(spark: SparkSession, root: str) -> DataFrame:
    """Location count per universe."""
    return reports.locations_by_universe(_wh(spark, root).dim_locations())


def pokemon_stats_by_ability_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per primary type over creature-by-ability rows: count and total-stat mean, min and max."""
    return reports.pokemon_stats_by_ability_rows(_wh(spark, root).pokemon_ability_rows())


def landing_losses(spark: SparkSession, root: str) -> DataFrame:
    """Rows dropped at landing per source, endpoint and batch: unparsable bodies and NULL keys."""
    records = read_records(spark, landing_jobs.records_path(root))
    return landing.digest_losses(landing.digest_batches(landing_jobs.parsed_records(records)))


# ------------------------------------------------- history and integrity


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_records(spark, landing_jobs.records_path(root))


def record_history(spark: SparkSession, root: str) -> DataFrame:
    """Each version of each landed record with its period and changed fields."""
    return history.record_history(_landed(spark, root))


def raw_table_wide(spark: SparkSession, root: str, source: str = "swapi", endpoint: str = "people") -> DataFrame:
    """The landed state of one endpoint with a column per field."""
    columns = history.PERSON_FIELDS if (source, endpoint) == ("swapi", "people") else []
    return history.raw_table_wide(_landed(spark, root), source, endpoint, columns)


def reconcile_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Stored raw tables against the state that the landed records lead to."""
    endpoints = {
        "swapi_people": ("swapi", "people"), "swapi_planets": ("swapi", "planets"), "swapi_starships": ("swapi", "starships"),
        "pokeapi_moves": ("pokeapi", "move"), "netrunner_cards": ("netrunner", "cards"),
    }
    wh = _wh(spark, root)
    return history.reconcile_raw_tables(_landed(spark, root), {name: (*at, wh.raw(name)) for name, at in endpoints.items()})


def missing_record_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in the ids that each endpoint has delivered."""
    return history.missing_record_ranges(_landed(spark, root))


def relationship_report(spark: SparkSession, root: str) -> DataFrame:
    """Links, orphans and malformed link lists of every linking column."""
    names = {name for link in references.LINKS for name in (link.table, link.parent)}
    wh = _wh(spark, root)
    return references.relationship_report({name: wh.raw(name) for name in names})


def character_separation(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """How many shared films lie between one person and everyone else."""
    wh = _wh(spark, root)
    return lineage.character_separation(wh.raw("swapi_people"), wh.raw("swapi_films"), start)


def character_influence(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """How central each person is in the network of shared films."""
    wh = _wh(spark, root)
    return lineage.character_influence(wh.raw("swapi_people"), wh.raw("swapi_films"), damping)


def live_residents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Residents per planet after streaming all landed records.

    With the ``folder`` of an earlier run, only records that came since are read.
    """
    folder = folder or new_attempt(f"{checkpoint_root(spark)}/lorehouse/residents")
    # A pattern, as a stream takes a plain path for a folder.
    residents.keep_residents(residents.record_stream(spark, f"{root}/api_records.parque[t]"), folder).awaitTermination()
    return residents.residents(spark, folder)


def graph_audit(spark: SparkSession, root: str) -> DataFrame:
    """Roots, fan-out and fan-in of the planet, person and film graph."""
    wh = _wh(spark, root)
    return lineage.graph_audit(wh.raw("swapi_planets"), wh.raw("swapi_people"), wh.raw("swapi_films"))


def pokemon_type_defenses(spark: SparkSession, root: str) -> DataFrame:
    """Damage multiplier of every attacking type against every creature."""
    wh = _wh(spark, root)
    return creature_marts.pokemon_type_defenses(wh.raw("pokeapi_pokemon"), wh.raw("pokeapi_types"))


def pokemon_ability_effects(spark: SparkSession, root: str) -> DataFrame:
    """English effect texts, generation and number of holders of every ability."""
    wh = _wh(spark, root)
    return creature_marts.pokemon_ability_effects(wh.raw("pokeapi_abilities"), wh.raw("pokeapi_pokemon"))


def card_pool_growth(spark: SparkSession, root: str) -> DataFrame:
    """New and cumulative cards per faction and release date."""
    wh = _wh(spark, root)
    return netrunner.card_pool_growth(wh.raw("netrunner_cards"), wh.raw("netrunner_packs"))


def pokemon_best_moves(spark: SparkSession, root: str) -> DataFrame:
    """The hardest hit of every creature on every type."""
    wh = _wh(spark, root)
    return creature_marts.pokemon_best_moves(wh.raw("pokeapi_pokemon"), wh.raw("pokeapi_moves"), wh.raw("pokeapi_types"))


def landed_schema_history(spark: SparkSession, root: str) -> DataFrame:
    """When each field of the landed documents came and went."""
    return history.landed_schema_history(_landed(spark, root))


def homeworld_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Landed people with their homeworld as it was known at the time."""
    return history.homeworld_as_of(_landed(spark, root))


def raw_changes_since(spark: SparkSession, root: str) -> DataFrame:
    """Values of the raw tables that changed since the middle of 2025."""
    return history.raw_changes_since(_landed(spark, root))


def publish_people(spark: SparkSession, root: str) -> DataFrame:
    """Saga people that pass the quality rules; the others are written to a quarantine table."""
    return history.publish_people(_landed(spark, root))["people"]


def typing_losses(spark: SparkSession, root: str) -> DataFrame:
    """Raw values that become NULL in staging, per typed column."""
    wh = _wh(spark, root)
    renamed = {"pokeapi_pokemon": {"order": "pokemon_order"}, "swapi_starships": {"MGLT": "mglt"}}
    names = ["swapi_people", "swapi_planets", "swapi_species", "swapi_films", "swapi_starships", "swapi_vehicles",
             "pokeapi_pokemon", "pokeapi_moves", "pokeapi_items", "netrunner_cards", "netrunner_packs"]
    # Staging leaves out cards and packs without a code.
    coded = lambda name, rows: rows.filter(F.col("code").isNotNull()) if name.startswith("netrunner") else rows
    return checks.typing_losses({name: (coded(name, wh.raw(name)), getattr(wh, f"stg_{name}")(), renamed.get(name, {})) for name in names})
