"""Data tests over staging and marts, and the operational checks.

``declared_checks`` is the project's test suite as data: each table with its
row rules and table rules and their severity.  ``run_data_tests`` evaluates
all of it and reports one row per check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import digits, iso_date
from ..operators import quality as q
from ..operators.quality import RowRule, TableChecks, TableRule

# Labels of the saga character rules, in the order they are tried.
CHARACTER_RULES = ["Missing name", "Missing height", "Empty name", "Invalid mass", "Invalid height"]

# Declared bounds of move measures, as (column, low, high), inclusive.
MOVE_BOUNDS = [("accuracy", 0, 100), ("effect_chance", 0, 100), ("pp", 1, 40), ("power", 0, 250)]


def character_quality_check(raw_people: DataFrame) -> DataFrame:
    """People failing a basic rule, with the first failed rule."""
    name, height, mass = F.col("name"), digits("height"), digits("mass")
    number, label = q.first_failed_rule([
        (name.isNull(), CHARACTER_RULES[0]),
        (height.isNull(), CHARACTER_RULES[1]),
        (F.trim(name) == "", CHARACTER_RULES[2]),
        (mass.isNotNull() & (mass <= 0), CHARACTER_RULES[3]),
        (height.isNotNull() & (height <= 0), CHARACTER_RULES[4]),
    ])
    flagged = raw_people.select("id", number.alias("failed_rule"), label.alias("validation_status"))
    return flagged.filter(F.col("failed_rule").isNotNull())


def films_freshness_check(raw_films: DataFrame, as_of: Column) -> DataFrame:
    """Whether the newest release date is within ten years of ``as_of``."""
    dates = raw_films.select(iso_date("release_date").alias("release_date"))
    checked = q.freshness(dates, "release_date", as_of, years=10)
    return checked.select(
        F.col("latest").alias("latest_release_date"), "comparison_date",
        F.when(F.col("latest") >= F.col("comparison_date"), "pass").otherwise("warn").alias("status"),
    )


def move_bounds_check(moves: DataFrame) -> DataFrame:
    """(move, rule, value) for every guarded move measure outside its declared bounds."""
    long = moves.select("move_id", *[c for c, _, _ in MOVE_BOUNDS]).unpivot(
        ["move_id"], [c for c, _, _ in MOVE_BOUNDS], "rule", "value"
    )
    outside = None
    for c, low, high in MOVE_BOUNDS:
        cond = (F.col("rule") == c) & ((F.col("value") < low) | (F.col("value") > high))
        outside = cond if outside is None else outside | cond
    return long.filter(F.col("value").isNotNull() & outside)


def column_fill_rates(raw: DataFrame) -> DataFrame:
    """Share of non-NULL values per column, from one aggregate pass."""
    cols = raw.columns
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(cols)])
    stacked = counts.select(
        "_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("filled")) for i, c in enumerate(cols)
        ])).alias("r"),
    )
    return stacked.select("r.column_name", F.try_divide("r.filled", "_rows").cast("double").alias("fill_rate"))


def _keyed(name: str, table: DataFrame, key: str, severity: str = "error") -> list[TableRule]:
    return [TableRule(f"unique_{name}_{key}", q.unique(table, key), severity)]


def declared_checks(
    people: DataFrame,
    films: DataFrame,
    pokemon: DataFrame,
    moves: DataFrame,
    cards: DataFrame,
    characters: DataFrame,
    universe: DataFrame,
    quality_failures: DataFrame,
    freshness: DataFrame,
) -> list[TableChecks]:
    c = F.col
    is_agenda = c("type_code") == "agenda"
    is_ice = c("type_code") == "ice"
    return [
        TableChecks("stg_swapi_people", people, [
            RowRule("not_null_people_id", c("people_id").isNull()),
            RowRule("not_null_name", c("name").isNull()),
            RowRule("height_not_negative", c("height") < 0),
        ], _keyed("people", people, "people_id")),
        TableChecks("stg_swapi_films", films, [
            RowRule("not_null_film_id", c("film_id").isNull()),
            RowRule("not_null_title", c("title").isNull()),
            RowRule("not_null_episode_id", c("episode_id").isNull()),
            RowRule("episode_id_in_range", (c("episode_id") < 1) | (c("episode_id") > 9)),
            RowRule("not_null_release_date", c("release_date").isNull()),
        ], _keyed("films", films, "film_id")),
        TableChecks("stg_pokeapi_pokemon", pokemon, [
            RowRule("not_null_pokemon_id", c("pokemon_id").isNull()),
            RowRule("not_null_pokemon_name", c("pokemon_name").isNull()),
            RowRule("height_positive", c("height") <= 0, "warn"),
            RowRule("weight_positive", c("weight") <= 0, "warn"),
        ], _keyed("pokemon", pokemon, "pokemon_id")),
        TableChecks("stg_pokeapi_moves", moves, [
            RowRule("not_null_move_id", c("move_id").isNull()),
            RowRule("not_null_move_name", c("move_name").isNull()),
            RowRule("accuracy_in_range", (c("accuracy") < 0) | (c("accuracy") > 100), "warn"),
            RowRule("effect_chance_in_range", (c("effect_chance") < 0) | (c("effect_chance") > 100), "warn"),
            RowRule("pp_in_range", (c("pp") < 1) | (c("pp") > 40), "warn"),
            RowRule("priority_in_range", (c("priority") < -7) | (c("priority") > 5), "warn"),
            RowRule("power_in_range", (c("power") < 0) | (c("power") > 250), "warn"),
        ], _keyed("moves", moves, "move_id")),
        TableChecks("stg_netrunner_cards", cards, [
            RowRule("not_null_card_id", c("card_id").isNull()),
            RowRule("not_null_card_name", c("card_name").isNull()),
            RowRule("not_null_type_code", c("type_code").isNull()),
            RowRule("not_null_faction_code", c("faction_code").isNull()),
            RowRule("side_code_accepted", ~c("side_code").isin("corp", "runner")),
            RowRule("cost_not_negative", c("cost") < 0, "warn"),
            RowRule("strength_not_negative", c("strength") < 0, "warn"),
            RowRule("advancement_cost_not_negative", c("advancement_cost") < 0),
            RowRule("agenda_points_in_range", (c("agenda_points") < 0) | (c("agenda_points") > 3), "warn"),
            RowRule("agenda_has_points", is_agenda & c("agenda_points").isNull()),
            RowRule("ice_has_strength", is_ice & c("strength").isNull(), "warn"),
            RowRule("no_runner_agenda", is_agenda & (c("side_code") == "runner")),
            RowRule("advancement_and_points_together",
                    c("advancement_cost").isNull() != c("agenda_points").isNull(), "warn"),
        ], _keyed("cards", cards, "card_id")),
        TableChecks("dim_characters", characters, [
            RowRule("not_null_character_key", c("character_key").isNull()),
            RowRule("not_null_universe", c("universe").isNull()),
        ], [TableRule("unique_character_key", q.unique(characters, "character_key"), "warn")]),
        TableChecks("universe_obt", universe, [
            RowRule("not_null_universe", c("universe").isNull()),
            RowRule("not_null_entity_id", c("entity_id").isNull()),
            RowRule("not_null_entity_name", c("entity_name").isNull(), "warn"),
        ]),
        TableChecks("operational", quality_failures, [], [
            TableRule("saga_character_quality", quality_failures, "error"),
            TableRule("saga_films_freshness", freshness.filter(F.col("status") != "pass"), "warn"),
        ]),
    ]


def run_data_tests(suites: list[TableChecks]) -> DataFrame:
    return q.check_report(suites)


def typing_losses(tables: Mapping[str, tuple[DataFrame, DataFrame, Mapping[str, str]]]) -> DataFrame:
    """What typing costs: raw values that become NULL in staging, per column.

    ``tables`` maps a raw table's name to its rows, its staged form and the
    staged names of columns that were renamed.  A typed value always comes
    from a text with a digit in it, so both sides are only counted, in one
    pass each, and never joined.
    """
    report = None
    for name, (raw, staged, renamed) in sorted(tables.items()):
        typed = {field.name for field in staged.schema.fields[1:] if isinstance(field.dataType, (T.IntegralType, T.DecimalType, T.DateType))}
        columns = [column for column in raw.columns if renamed.get(column, column) in typed]
        text = {column: F.col(f"`{column}`") for column in columns}
        given = raw.agg(F.struct(*[F.struct(F.count(c).alias("given"), F.count_if(c.rlike("[0-9]")).alias("measures")).alias(n) for n, c in text.items()]).alias("given"))
        kept = staged.agg(F.struct(*[F.count(renamed.get(n, n)).alias(n) for n in columns]).alias("kept")).scalar()
        rows = given.withColumn("kept", kept).select(F.inline(F.array(*[F.struct(
            F.lit(name).alias("raw_table"), F.lit(n).alias("raw_column"), F.col("given")[n]["given"].alias("given"),
            (F.col("given")[n]["given"] - F.col("kept")[n]).alias("lost"), (F.col("given")[n]["measures"] - F.col("kept")[n]).alias("lost_measures"),
        ) for n in columns])))
        report = rows if report is None else report.unionByName(rows)
    return report
