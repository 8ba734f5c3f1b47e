"""Creature models: per-creature facts, stats and abilities.

All creature facts are projections of one staged row, so they are computed
from a single parsed profile without joins: the JSON columns are parsed once
with only the fields the models read, and array functions pick slots and
stats on the row itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import MEASURE, bucket, classify, json_array, surrogate_key
from ..operators.relational import percent_rank_of

TYPES = "array<struct<slot:int,type:struct<name:string,url:string>>>"
STATS = "array<struct<base_stat:int,stat:struct<name:string>>>"
ABILITIES = "array<struct<ability:struct<name:string,url:string>,is_hidden:boolean,slot:int>>"
SPECIES = "struct<name:string,url:string,is_legendary:boolean,is_mythical:boolean>"

# Stat names as landed, and the column each becomes.
STAT_COLUMNS = [
    ("hp", "hp"),
    ("attack", "attack"),
    ("defense", "defense"),
    ("special-attack", "special_attack"),
    ("special-defense", "special_defense"),
    ("speed", "speed"),
]


def _slot_type(types: Column, slot: int) -> Column:
    return F.get(F.filter(types, lambda t: t["slot"] == slot), 0)["type"]["name"]


def _stat(stats: Column, name: str) -> Column:
    matching = F.filter(stats, lambda s: s["stat"]["name"] == name)
    return F.when(F.size(stats) == 0, F.lit(None).cast("int")).when(
        F.size(matching) > 0, F.get(matching, 0)["base_stat"]
    ).otherwise(F.lit(0))


def pokemon_profile(pokemon: DataFrame) -> DataFrame:
    """One row per creature with the parsed fields every creature fact reads."""
    types = json_array("types", TYPES)
    stats = json_array("stats", STATS)
    species = F.from_json("species", SPECIES)
    parsed = pokemon.select(
        "pokemon_id", "pokemon_name", "height", "weight", "base_experience",
        types.alias("_types"), stats.alias("_stats"), species.alias("_species"),
        "abilities", "types", "stats", "moves",
    )
    base = parsed.select(
        "pokemon_id", "pokemon_name", "height", "weight", "base_experience",
        "abilities", "types", "stats", "moves",
        _slot_type(F.col("_types"), 1).alias("primary_type"),
        _slot_type(F.col("_types"), 2).alias("secondary_type"),
        *[_stat(F.col("_stats"), name).alias(col) for name, col in STAT_COLUMNS],
        F.coalesce(F.col("_species.is_legendary"), F.lit(False)).alias("is_legendary"),
        F.coalesce(F.col("_species.is_mythical"), F.lit(False)).alias("is_mythical"),
        F.col("_species.url").alias("species_url"),
    )
    total = None
    for _, col in STAT_COLUMNS:
        total = F.col(col) if total is None else total + F.col(col)
    return base.withColumn("total", total)


def _mean3(a: str, b: str, c: str) -> Column:
    s = F.col(a).cast(MEASURE) + F.col(b).cast(MEASURE) + F.col(c).cast(MEASURE)
    return F.round(s / 3, 1).cast(MEASURE)


def fact_pokemon_stats(profile: DataFrame) -> DataFrame:
    return profile.select(
        "pokemon_id",
        *[c for _, c in STAT_COLUMNS],
        "total",
        _mean3("hp", "defense", "special_defense").alias("defensive_mean"),
        _mean3("attack", "special_attack", "speed").alias("offensive_mean"),
        bucket("total", [(">=", 580, "Elite"), (">=", 500, "Strong"), (">=", 420, "Average")], "Basic")
        .alias("power_class"),
    )


def fact_pokemon(profile: DataFrame) -> DataFrame:
    return profile.select(
        "pokemon_id",
        "pokemon_name",
        "primary_type",
        "secondary_type",
        (F.col("height").cast(MEASURE) / 10).cast(MEASURE).alias("height_m"),
        (F.col("weight").cast(MEASURE) / 10).cast(MEASURE).alias("weight_kg"),
        "hp",
        F.col("total").alias("total_stats"),
        "is_legendary",
        "is_mythical",
    )


def pokemon_ability_rows(profile: DataFrame) -> DataFrame:
    """Each creature with each of its abilities; a creature without any keeps one row."""
    rows = profile.select(
        "pokemon_id", "pokemon_name", "primary_type", F.col("total").alias("total_stats"),
        F.explode_outer(json_array("abilities", ABILITIES)).alias("_a"),
    )
    return rows.select(
        "pokemon_id", "pokemon_name", "primary_type", "total_stats",
        F.col("_a.ability.name").alias("ability_name"),
        F.col("_a.slot").alias("ability_slot"),
        F.col("_a.is_hidden").alias("is_hidden"),
    )


def _stat_sum(stats_json: str = "stats") -> Column:
    """Sum of every listed base stat; NULL for an empty or missing list."""
    stats = json_array(stats_json, STATS)
    return F.when(F.size(stats) > 0, F.aggregate(stats, F.lit(0), lambda acc, s: acc + F.coalesce(s["base_stat"], F.lit(0))))


def stat_percentiles(profile: DataFrame) -> DataFrame:
    """HP and total-stat percentiles (0-100) and an evolution level band per creature."""
    base = profile.select(
        "pokemon_id", "pokemon_name", "primary_type", "secondary_type", "hp", "is_legendary", "is_mythical",
        _stat_sum().alias("total_base_stats"),
    )
    ranked = percent_rank_of(base, "hp", "_hp_rank")
    ranked = percent_rank_of(ranked, "total_base_stats", "_total_rank", source=base)
    total = F.col("total_base_stats")
    return ranked.select(
        surrogate_key("pokemon_id").alias("pokemon_stat_id"),
        "pokemon_id", "pokemon_name", "primary_type", "secondary_type",
        F.col("hp").alias("base_stat_hp"), "total_base_stats",
        F.round(F.col("_hp_rank") * 100).cast("int").alias("hp_percentile"),
        F.round(F.col("_total_rank") * 100).cast("int").alias("total_stats_percentile"),
        classify([(F.col("is_legendary") | F.col("is_mythical"), 3), (total < 350, 1), (total < 470, 2)], 3)
        .alias("evolution_level"),
        "is_legendary", "is_mythical",
    )
