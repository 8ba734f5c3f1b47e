"""Plan shape: no Python evaluation, no cartesian products, and keys unique at their grain."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lorehouse.plans import jobs

# Jobs that only read or derive (publishing jobs are covered by their own tests).
READ_ONLY_JOBS = [
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__
    and name not in {"load_raw_tables", "export_landed_csv", "build_warehouse", "refresh_report_sources",
                     "lineage_closure", "read_records"}
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_or_cartesian_steps(spark, root_small, name):
    df = getattr(jobs, name)(spark, root_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plans a {bad}"


# The grain of queries whose rows are unique per key.
KEYS = {
    "stg_swapi_people": ["people_id"], "stg_swapi_planets": ["planet_id"], "stg_swapi_films": ["film_id"],
    "stg_swapi_starships": ["starship_id"], "stg_swapi_vehicles": ["vehicle_id"],
    "stg_pokeapi_pokemon": ["pokemon_id"], "stg_netrunner_cards": ["card_id"],
    "film_starship_edges": ["film_id", "starship_id"], "film_vehicle_edges": ["film_id", "vehicle_id"],
    "character_species_edges": ["people_id", "species_id"], "homeworld_edges": ["people_id"],
    "fact_starships": ["starship_id"], "fact_sw_films": ["film_id"], "fact_pokemon": ["pokemon_id"],
    "fact_pokemon_stats": ["pokemon_id"], "universe_obt": ["universe", "entity_id"],
    "dim_characters": ["universe", "character_source_id"], "fact_netrunner_card_power": ["card_id"],
    "dim_sw_characters": ["people_id"], "dim_sw_films": ["film_id"], "dim_sw_planets": ["planet_id"],
    "dim_sw_species": ["species_id"], "dim_sw_vehicles": ["vehicle_id"], "fact_netrunner_cards": ["card_id"],
    "dim_netrunner_factions": ["faction_code"], "dim_pokemon_types": ["type_name"],
    "dim_pokemon_abilities": ["ability_name"], "fact_pokemon_matchups": ["attacker_type", "defender_type"],
    "latest_record_version": ["source", "endpoint", "record_key"],
    "landing_batch_profile": ["batch_id", "source", "endpoint"],
    "stat_percentiles": ["pokemon_id"], "starship_scorecard": ["starship_id"],
    "move_bounds_check": ["move_id", "rule"], "character_quality_check": ["id"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_rows_are_unique_per_key(spark, root_small, root_odd, name, dataset):
    df = getattr(jobs, name)(spark, root_small if dataset == "small" else root_odd)
    repeated = df.groupBy(*KEYS[name]).count().filter(F.col("count") > 1)
    assert repeated.count() == 0


def test_results_survive_repartitioning(spark, root_small):
    # The same query on inputs split into more partitions gives the same rows.
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = jobs.fact_sw_films(spark, root_small)
        rows_a = sorted(tuple(r) for r in a.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows_b = sorted(tuple(r) for r in jobs.fact_sw_films(spark, root_small).collect())
    assert rows_a == rows_b


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_bridge_appearance_orders_equal_per_entity_windows(spark, root_small, root_odd, dataset):
    from pyspark.sql import Window

    root = root_small if dataset == "small" else root_odd
    wh_films = jobs.stg_swapi_films(spark, root)
    for job, entity in [(jobs.bridge_sw_characters_films, "character_id"), (jobs.bridge_sw_films_planets, "planet_id")]:
        got = job(spark, root).join(wh_films.select("film_id", "release_date"), "film_id")
        chrono = Window.partitionBy(entity).orderBy(F.coalesce("episode_id", F.lit(999)), "film_id")
        release = Window.partitionBy(entity).orderBy(F.asc_nulls_last("release_date"), "film_id")
        check = got.select(
            entity, "film_id", "chronological_appearance_number", "release_order_appearance_number",
            F.rank().over(chrono).alias("c"), F.rank().over(release).alias("r"),
            F.count(F.lit(1)).over(Window.partitionBy(entity, "film_id")).alias("copies"),
        )
        # A film listed twice for an entity takes two consecutive numbers in either order;
        # a film listed once has exactly its rank.
        single = check.filter("copies = 1")
        assert single.count() > 0
        assert single.filter(
            (F.col("chronological_appearance_number") != F.col("c")) | (F.col("release_order_appearance_number") != F.col("r"))
        ).count() == 0
