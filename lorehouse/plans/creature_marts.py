"""Creature marts over types, abilities and moves.

Effectiveness comes from the landed damage relations.  Tiers, styles, rarity
and scores are measured: from the creatures' stats and from how many creatures
share a type, an ability or a move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import classify, json_array, json_path, regex_capture, surrogate_key
from ..functions.json import strict_json
from ..operators.relational import first_per_key
from .pokemon import ABILITIES, STAT_COLUMNS

NAMED = "array<struct<name:string>>"
RELATIONS = ["double_damage_from", "half_damage_from", "no_damage_from"]
ENTRIES = "array<struct<effect:string,language:struct<name:string>>>"
MOVES = (
    "array<struct<move:struct<name:string,type:string>,"
    "version_group_details:array<struct<level_learned_at:int,move_learn_method:struct<name:string>>>>>"
)

# The last catalogue number of each generation but the newest.
LAST_OF_GENERATION = [151, 251, 386, 493, 649, 721, 809, 905]

# Words of an effect text that tell what an ability or move does; the first match counts.
ABILITY_EFFECTS = {
    "Contact": "touch|contact",
    "Protection": "ignore|immun|prevent|protect",
    "Speed": "first|speed|faster",
    "Healing": "heal|restor|recover",
    "Weather": "weather|rain|sun|sand|snow",
    "Damage": "damage|power|strength",
}
MOVE_EFFECTS = {
    "Condition": "paraly|burn|poison|sleep|freez|confus",
    "Stat change": "raise|lower|stage",
    "Healing": "heal|restor|recover|drain",
    "Protection": "protect|shield",
    "Control": "flinch|trap|switch",
}


def _by_words(text: Column, words: dict[str, str], default) -> Column:
    return classify([(F.lower(text).rlike(pattern), label) for label, pattern in words.items()], default)


def _generation(column: str) -> Column:
    return regex_capture(json_path(column, "url"), r"generation/([0-9]+)/").cast("int")


def type_matchups(types: DataFrame) -> DataFrame:
    """Every attacking type against every defending one; the multiplier is 1 where no relation is listed."""
    relations = strict_json("damage_relations", f"struct<{','.join(f'{name}:{NAMED}' for name in RELATIONS)}>")
    known = types.filter(F.col("type_name") != "unknown").select("type_name", relations.alias("relations"))
    names = known.select(F.collect_set("type_name")).scalar()
    pairs = known.withColumn("names", names).select(F.col("type_name").alias("defender_type"), "relations", F.explode("names").alias("attacker_type"))
    double, half, none = (F.array_contains(F.col(f"relations.{name}.name"), F.col("attacker_type")) for name in RELATIONS)
    return pairs.select("attacker_type", "defender_type", classify([(none, 0.0), (half, 0.5), (double, 2.0)], 1.0).alias("effectiveness"))


def type_usage(profile: DataFrame) -> DataFrame:
    """How many creatures have each type first and second."""
    slots = F.array(*(F.struct(F.lit(i).alias("slot"), F.col(name).alias("type_name")) for i, name in enumerate(["primary_type", "secondary_type"], 1)))
    return profile.select(F.inline(slots)).filter(F.col("type_name").isNotNull()).groupBy("type_name").agg(
        F.count_if(F.col("slot") == 1).alias("num_primary"), F.count_if(F.col("slot") == 2).alias("num_secondary"))


def fact_pokemon_matchups(profile: DataFrame, types: DataFrame) -> DataFrame:
    """Damage multipliers against each type that occurs, with the share of creatures they apply to.

    An attack matters much when it is strong against a type more common than
    the average one, and little when it is weak or the type is less common.
    """
    usage = type_usage(profile)
    sums = usage.select(F.struct(F.sum("num_primary").alias("creatures"), F.count("*").alias("types"))).scalar()
    rows = type_matchups(types).join(usage, F.col("defender_type") == F.col("type_name")).withColumn("sums", sums)
    effect, count = F.col("effectiveness"), F.col("num_primary")
    common = count * F.col("sums.types") > F.col("sums.creatures")
    return rows.select(
        surrogate_key("attacker_type", "defender_type").alias("matchup_key"),
        "attacker_type", "defender_type", "effectiveness",
        classify([(effect == 0, "No effect"), (effect < 1, "Not very effective"), (effect > 1, "Super effective")],
                 "Normal effectiveness").alias("effectiveness_category"),
        classify([((effect > 1) & common, "High"), ((effect < 1) | ~common, "Low")], "Medium").alias("strategic_importance"),
        count.alias("defending_pokemon_count"),
        F.round(count * 100 / F.col("sums.creatures"), 1).alias("pct_pokemon_with_type"),
    )


def dim_pokemon_types(profile: DataFrame, types: DataFrame) -> DataFrame:
    """One row per type that occurs in either slot: usage, relations, ratings and a colour for charts.

    The offensive rating is the mean multiplier dealt, the defensive one is 2
    less the mean multiplier taken, so 1 is average for both.  Synergy names
    the types that resist something this type is weak to.
    """
    chart = type_matchups(types)
    dealt = chart.groupBy(F.col("attacker_type").alias("type_name")).agg(
        F.avg("effectiveness").alias("offensive_rating"), F.sort_array(F.collect_set(F.when(F.col("effectiveness") > 1, F.col("defender_type")))).alias("super_effective"))
    against = lambda wanted: F.sort_array(F.collect_set(F.when(wanted, F.col("attacker_type"))))
    effect = F.col("effectiveness")
    taken = chart.groupBy(F.col("defender_type").alias("type_name")).agg(
        (2 - F.avg(effect)).alias("defensive_rating"), against(effect > 1).alias("weaknesses"),
        against((effect > 0) & (effect < 1)).alias("resistances"), against(effect == 0).alias("immunities"))
    weak = chart.filter("effectiveness > 1").select("attacker_type", F.col("defender_type").alias("type_name"))
    synergy = weak.join(chart.filter("effectiveness < 1"), "attacker_type").groupBy("type_name").agg(
        F.sort_array(F.collect_set("defender_type")).alias("defensive_synergy"))
    facts = types.select("type_name", json_path("move_damage_class", "name").alias("damage_category"), _generation("generation").alias("generation_introduced"))
    rows = type_usage(profile)
    for other in (dealt, taken, synergy, facts):
        rows = rows.join(other, "type_name", "left")
    lists = ["weaknesses", "resistances", "immunities", "super_effective", "defensive_synergy"]
    attack, defence = F.col("offensive_rating"), F.col("defensive_rating")
    return rows.select(
        surrogate_key("type_name").alias("type_key"), "type_name", "num_primary", "num_secondary",
        (F.col("num_primary") + F.col("num_secondary")).alias("total_usage"),
        *(F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in lists),
        F.concat(F.lit("#"), F.upper(F.substring(F.md5(F.col("type_name").cast("binary")), 1, 6))).alias("type_color"),
        classify([(attack > defence, "Offensive"), (attack < defence, "Defensive")], "Balanced").alias("type_category"),
        "damage_category", "generation_introduced", "offensive_rating", "defensive_rating",
        (attack + defence).alias("composite_value_score"),
    )


def ability_facts(abilities: DataFrame) -> DataFrame:
    """Generation and English effect text by ability name; the lowest id counts where a name repeats."""
    english = F.filter(json_array("effect_entries", ENTRIES), lambda entry: entry["language"]["name"] == "en")
    rows = abilities.select(F.lower("ability_name").alias("ability_name"), "ability_id", _generation("generation").alias("ability_generation"),
                            F.get(english, 0)["effect"].alias("effect_text"))
    return first_per_key(rows, ["ability_name"], [F.col("ability_id"), F.col("effect_text")]).drop("ability_id")


def dim_pokemon_abilities(profile: DataFrame, abilities: DataFrame) -> DataFrame:
    """One row per ability that a creature has, rated by the creatures that have it.

    Rarity follows the rank by number of creatures, the tier the rank by mean
    total stats.  The style compares the offensive with the defensive stats.
    Ranks run over the abilities, not the creatures.
    """
    stats = [name for _, name in STAT_COLUMNS]
    # A creature that lists an ability twice counts once.
    listed = profile.withColumn("listed", json_array("abilities", ABILITIES)).withColumn("names", F.transform("listed", lambda entry: F.lower(entry["ability"]["name"])))
    first = F.filter("listed", lambda entry, at: F.array_position("names", F.lower(entry["ability"]["name"])) == at + 1)
    entries = listed.select(*stats, "total", F.explode(first).alias("entry")).filter("entry.ability.name IS NOT NULL")
    rated = entries.groupBy(F.lower("entry.ability.name").alias("ability_name")).agg(
        F.count("*").alias("num_pokemon"), F.avg(F.col("entry.is_hidden").cast("int")).alias("hidden_share"),
        F.avg("total").alias("mean_total"), *(F.avg(name).alias(name) for name in stats))
    ranked = rated.select(
        "*", F.row_number().over(Window.orderBy("ability_name")).alias("ability_id"),
        F.percent_rank().over(Window.orderBy("num_pokemon")).alias("usage_rank"),
        F.percent_rank().over(Window.orderBy(F.asc_nulls_first("mean_total"))).alias("strength_rank"))
    offence, defence = F.col("attack") + F.col("special_attack") + F.col("speed"), F.col("hp") + F.col("defense") + F.col("special_defense")
    usage, strength = F.col("usage_rank"), F.col("strength_rank")
    best = F.array_max(F.array(*(F.struct(F.col(name).alias("mean"), F.lit(name).alias("stat")) for name in stats)))
    return ranked.join(ability_facts(abilities), "ability_name", "left").select(
        surrogate_key("ability_name").alias("ability_key"), "ability_id", "ability_name", "num_pokemon",
        _by_words(F.col("effect_text"), ABILITY_EFFECTS, "Other").alias("effect_type"),
        classify([(strength >= 0.9, "S"), (strength >= 0.7, "A"), (strength >= 0.4, "B")], "C").alias("tier"),
        classify([(usage < 0.1, "Very rare"), (usage < 0.3, "Rare"), (usage < 0.7, "Uncommon")], "Common").alias("rarity"),
        "hidden_share",
        classify([(offence > defence * 1.05, "Offensive"), (defence > offence * 1.05, "Defensive")], "Balanced").alias("battle_style"),
        F.col("ability_generation").alias("generation"),
        F.when(F.col("mean_total").isNotNull(), best["stat"]).alias("primary_stat"),
    )


def _learned(profile: DataFrame, *columns: str) -> DataFrame:
    """One row per creature and move entry."""
    entry = F.col("entry")
    details = F.get(entry["version_group_details"], 0)
    return profile.select("pokemon_id", *columns, F.explode(json_array("moves", MOVES)).alias("entry")).select(
        "pokemon_id", *columns, entry["move"]["name"].alias("move_name"), entry["move"]["type"].alias("entry_type"),
        details["move_learn_method"]["name"].alias("learn_method"),
        F.coalesce(details["level_learned_at"], F.lit(0)).alias("level_learned_at"))


def dim_pokemon_moves(moves: DataFrame, profile: DataFrame) -> DataFrame:
    """One row per move and effect entry; a move without entries has no row.

    The score is the mean damage of one use (power by accuracy), in tenths.
    Rarity is the share of creatures that learn the move.
    """
    learners = _learned(profile).select("pokemon_id", "move_name").distinct().groupBy("move_name").agg(F.count("*").alias("learned_by"))
    creatures = profile.select(F.count("*")).scalar()
    power, accuracy, kind = F.col("power"), F.col("accuracy"), F.col("damage_class")
    share = F.try_divide(F.coalesce("learned_by", F.lit(0)), "creatures")
    rows = moves.select(
        "move_id", "move_name", "power", "pp", "accuracy", "priority", "effect_chance",
        json_path("type", "name").alias("move_type"), json_path("damage_class", "name").alias("damage_class"),
        _generation("generation").alias("generation_id"), F.explode(json_array("effect_entries", ENTRIES)).alias("entry"),
    ).join(learners, "move_name", "left").withColumn("creatures", creatures)
    return rows.select(
        surrogate_key("move_id").alias("move_key"), "move_id", "move_name", "move_type", "power", "pp", "accuracy", "priority",
        "damage_class", F.col("entry.effect").alias("effect_text"), "effect_chance", "generation_id",
        classify([(F.coalesce(power, F.lit(0)) == 0, "None"), (power < 50, "Light"), (power < 90, "Medium")], "Heavy").alias("power_category"),
        classify([(accuracy.isNull(), "Never misses"), (accuracy >= 95, "Reliable"), (accuracy >= 80, "Fair")], "Risky").alias("accuracy_category"),
        _by_words(F.col("entry.effect"), MOVE_EFFECTS, F.when(kind == "status", "Other").otherwise("Damage")).alias("effect_category"),
        F.round(F.coalesce(power, F.lit(0)) * F.coalesce(accuracy, F.lit(100)) / 1000, 1).alias("competitive_score"),
        classify([(share == 0, "Unlearned"), (share < 0.001, "Very rare"), (share < 0.01, "Rare"), (share < 0.05, "Uncommon")], "Common").alias("move_rarity"),
    )


def bridge_pokemon_abilities(profile: DataFrame, abilities: DataFrame) -> DataFrame:
    """One row per creature and ability entry.

    Synergy says how much more often the ability goes with the creature's
    first type than chance would have it (1 is chance).
    """
    generation = F.lit(1)
    for last in LAST_OF_GENERATION:
        generation = generation + (F.col("pokemon_id") > last).cast("int")
    rows = profile.select(
        "pokemon_id", "pokemon_name", "primary_type", "secondary_type", "total", "is_legendary", "is_mythical",
        generation.alias("generation_number"), F.explode(json_array("abilities", ABILITIES)).alias("entry"),
    ).select("*", F.col("entry.ability.name").alias("ability_name"), F.col("entry.is_hidden").alias("is_hidden"), F.col("entry.slot").alias("slot_number")).drop("entry")
    # One row per ability and type, however many creatures there are.
    pairs = rows.groupBy("ability_name", "primary_type").agg(F.count("*").alias("both"))
    of = lambda *keys: F.sum("both").over(Window.partitionBy(*keys))
    lift = pairs.select("ability_name", "primary_type", F.round(F.col("both") * of() / of("ability_name") / of("primary_type"), 2).alias("ability_synergy"))
    known = ability_facts(abilities).select(F.col("ability_name").alias("known_name"), "ability_generation")
    joined = rows.join(lift, ["ability_name", "primary_type"], "left").join(known, F.lower("ability_name") == F.col("known_name"), "left")
    own, born = F.col("ability_generation"), F.col("generation_number")
    return joined.select(
        surrogate_key("pokemon_id", "ability_name").alias("pokemon_ability_id"),
        "pokemon_id", "pokemon_name", "ability_name", "is_hidden", "slot_number", "primary_type", "secondary_type",
        "generation_number", "is_legendary", "is_mythical", "ability_synergy",
        F.coalesce((F.col("total") >= 500) & (F.col("ability_synergy") >= 1), F.lit(False)).alias("is_competitively_relevant"),
        classify([(F.col("is_hidden"), "Hidden Ability"), (own == born, "Original Ability"), (own > born, "Later Ability")], "Standard Ability")
        .alias("ability_classification"),
    )


def bridge_pokemon_moves(profile: DataFrame, moves: DataFrame) -> DataFrame:
    """One row per creature and move entry: how it is learned, same-type bonus and flags.

    A signature move is one that no other creature learns.  The move's type
    comes from the move table when the entry does not carry it.
    """
    rows = _learned(profile, "pokemon_name", "primary_type", "secondary_type")
    learners = _learned(profile).groupBy("move_name").agg((F.min("pokemon_id") == F.max("pokemon_id")).alias("is_signature_move"))
    types = moves.select("move_name", json_path("type", "name").alias("catalog_type")).dropna()
    known = learners.join(first_per_key(types, ["move_name"], [F.col("catalog_type")]), "move_name", "left")
    kind, method = F.coalesce("entry_type", "catalog_type"), F.col("learn_method")
    joined = rows.join(known, "move_name", "left").withColumn("move_type", kind).withColumn(
        "has_stab", F.coalesce(F.col("move_type").isin(F.col("primary_type"), F.col("secondary_type")), F.lit(False)))
    return joined.select(
        surrogate_key("pokemon_id", "move_name", "learn_method", "level_learned_at").alias("pokemon_move_id"),
        "pokemon_id", "pokemon_name", "move_name", "move_type", "learn_method", "level_learned_at", "has_stab",
        F.coalesce("is_signature_move", F.lit(False)).alias("is_signature_move"),
        F.coalesce((F.col("level_learned_at") == 1) | (method == "evolution"), F.lit(False)).alias("is_natural_move"),
        F.coalesce(F.initcap(F.translate(method, "-", " ")), F.lit("Other")).alias("learn_method_type"),
        classify([(F.col("is_signature_move"), "Signature"), (F.col("has_stab"), "Same type")], "Standard").alias("move_priority"),
    )


def pokemon_obt(profile: DataFrame) -> DataFrame:
    """The creature wide table: each creature with each of its abilities; one without any keeps one row."""
    return profile.select(
        "pokemon_id", "pokemon_name", "primary_type", "secondary_type", "height", "weight", "base_experience",
        *(name for _, name in STAT_COLUMNS), F.col("total").alias("total_stats"),
        F.explode_outer(json_array("abilities", ABILITIES)).alias("entry"),
    ).select("*", F.col("entry.ability.name").alias("ability_name"), F.col("entry.slot").alias("ability_slot"), F.col("entry.is_hidden").alias("is_hidden")).drop("entry")


def damage_chart(types: DataFrame) -> Column:
    """The whole damage chart as one value: what each type takes by attacking type, and all names.

    A type that occurs twice counts by its lowest id.
    """
    relations = strict_json("damage_relations", "struct<no_damage_from:array<struct<name:string>>,half_damage_from:array<struct<name:string>>,double_damage_from:array<struct<name:string>>>")
    named = types.filter(F.col("name").isNotNull()).groupBy("name").agg(F.min_by(F.struct("damage_relations"), "id")["damage_relations"].alias("damage_relations"))
    lists = [F.coalesce(relations[f"{part}_damage_from"]["name"], F.array().cast("array<string>")).alias(part) for part in ("no", "half", "double")]
    return named.select(F.struct("name", F.struct(*lists)).alias("entry"), "name").agg(
        F.struct(F.map_from_entries(F.collect_list("entry")).alias("taken"), F.collect_list("name").alias("names"))).scalar()


def multiplier(taken: Column, defender: Column, attacker: Column) -> Column:
    """What ``attacker`` does to ``defender``; an attack that several lists name counts as the weakest of them."""
    named_in = lambda part: F.coalesce(F.array_contains(taken[defender][part], attacker), F.lit(False))
    return F.when(named_in("no"), 0.0).when(named_in("half"), 0.5).when(named_in("double"), 2.0).otherwise(1.0)


def pokemon_type_defenses(creatures: DataFrame, types: DataFrame) -> DataFrame:
    """What each attacking type does to each creature, over all of the creature's types.

    The chart of some 20 types is one value; each creature's types are folded
    over it, so the creatures are neither joined nor shuffled.
    """
    own = F.array_distinct(F.filter(json_array("types", "array<struct<type:struct<name:string>>>")["type"]["name"], lambda name: name.isNotNull()))
    rows = creatures.select(F.col("id").alias("pokemon_id"), F.col("name").alias("pokemon_name"), own.alias("own"), damage_chart(types).alias("chart")).filter(F.size("own") > 0)
    attacks = rows.select("pokemon_id", "pokemon_name", "own", "chart.taken", F.explode("chart.names").alias("attacking_type"))
    after = lambda total, name: total * multiplier(F.col("taken"), name, F.col("attacking_type"))
    return attacks.select("pokemon_id", "pokemon_name", "attacking_type", F.aggregate("own", F.lit(1.0), after).alias("multiplier"))


def pokemon_best_moves(creatures: DataFrame, moves: DataFrame, types: DataFrame) -> DataFrame:
    """The move with which each creature hurts each type most; of equals the first by name.

    Of a creature's moves of one type only the strongest matters (and, against
    a type that it can't hurt, the first by name), so moves are reduced to one
    row per creature and type before they meet the chart.
    """
    known = moves.filter(F.col("name").isNotNull()).groupBy("name").agg(F.min_by(F.struct("power", "type"), "id").alias("move"))
    power = F.when(F.col("move.power").rlike(r"\A[0-9]+\z"), F.col("move.power").try_cast("double"))
    damaging = known.select("name", power.alias("power"), strict_json("move.type", "struct<name:string>")["name"].alias("type")).filter("power > 0 AND type IS NOT NULL")
    learned = F.array_distinct(json_array("moves", "array<struct<move:struct<name:string>>>")["move"]["name"])
    rows = creatures.select(F.col("id").alias("pokemon_id"), F.col("name").alias("pokemon_name"), F.explode(learned).alias("name")).join(damaging, "name")
    best = rows.groupBy("pokemon_id", "pokemon_name", "type").agg(
        F.min(F.struct((-F.col("power")).alias("power"), "name")).alias("strongest"), F.min("name").alias("first"))
    listed = best.groupBy("pokemon_id", "pokemon_name").agg(F.collect_list(F.struct("type", "strongest", "first")).alias("attacks"))
    pairs = listed.withColumn("chart", damage_chart(types)).select("pokemon_id", "pokemon_name", "attacks", "chart.taken", F.explode("chart.names").alias("defending_type"))

    def hit(attack: Column) -> Column:
        factor = multiplier(F.col("taken"), F.col("defending_type"), attack["type"])
        return F.struct((attack["strongest"]["power"] * factor).alias("damage"), F.when(factor == 0, attack["first"]).otherwise(attack["strongest"]["name"]).alias("name"))

    hardest = F.array_min(F.transform("attacks", hit))
    return pairs.select("pokemon_id", "pokemon_name", "defending_type", hardest["name"].alias("best_move"), F.abs(hardest["damage"]).alias("damage"))


def pokemon_ability_effects(abilities: DataFrame, creatures: DataFrame) -> DataFrame:
    """What each ability does, in English, and how many creatures can have it."""
    entries = json_array("effect_entries", "array<struct<effect:string,short_effect:string,language:struct<name:string>>>")
    english = F.get(F.filter(entries, lambda entry: entry["language"]["name"] == "en"), 0)
    generation = strict_json("generation", "struct<name:string,url:string>")
    names = F.array_distinct(json_array("abilities", "array<struct<ability:struct<name:string>>>")["ability"]["name"])
    holders = creatures.select(F.explode(names).alias("name")).groupBy("name").agg(F.count("*").alias("pokemon_count"))
    return abilities.join(holders, "name", "left").select(
        F.col("id").alias("ability_id"), F.col("name").alias("ability_name"), generation["name"].alias("generation_name"),
        F.regexp_extract(generation["url"], "([0-9]+)/?$", 1).try_cast("int").alias("generation_number"),
        english["effect"].alias("effect_description"), english["short_effect"].alias("short_description"),
        F.coalesce("pokemon_count", F.lit(0)).alias("pokemon_count"),
    )
