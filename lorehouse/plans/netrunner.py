"""Card-game models: card dimension and facts, card power and factions.

Cards look up their pack by pack code.  Packs are reduced to one row per
code before the join, so a repeated pack code cannot multiply card rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import classify, iso_date, surrogate_key, token_count
from ..operators.relational import first_per_key, quarter_name, with_quarters


def dim_netrunner_cards(cards: DataFrame) -> DataFrame:
    return cards.select(
        "card_id", "code", "card_name", "type_code", "faction_code", "pack_code", "side_code",
        "cost", "strength", "agenda_points",
    )


def fact_netrunner_card_power(cards: DataFrame) -> DataFrame:
    t = F.col("type_code")
    adv, strength, cost = (F.coalesce(F.col(c), F.lit(0)) for c in ("advancement_cost", "strength", "cost"))
    is_agenda, is_rig = t == "agenda", t.isin("ice", "program")
    score = F.when(is_agenda, adv * 2).when(is_rig, strength * 3).otherwise(cost * 2)
    tier = classify(
        [
            (is_agenda & (adv >= 5), "High"), (is_rig & (strength >= 4), "High"), (cost >= 4, "High"),
            (is_agenda & (adv >= 3), "Medium"), (is_rig & (strength >= 2), "Medium"), (cost >= 2, "Medium"),
        ],
        "Low",
    )
    return cards.select("card_id", "code", "type_code", score.cast("bigint").alias("power_score"), tier.alias("power_tier"))


def packs_by_code(packs: DataFrame) -> DataFrame:
    """One pack per code (the lowest pack id), with its release date as a date."""
    slim = packs.filter(F.col("code").isNotNull()).select(
        F.col("code").alias("pack_code"), "pack_id", "cycle_code", iso_date("release_at").alias("release_at")
    )
    return first_per_key(slim, ["pack_code"], [F.col("pack_id")]).drop("pack_id")


def dim_netrunner_factions(factions: DataFrame, cards: DataFrame, packs: DataFrame) -> DataFrame:
    """Faction dimension: card counts by kind, release span, size among the factions, economy share and style.

    Economy cards mention credits.  The style is the card type that the
    faction has most of in comparison with all cards.
    """
    text, kind = F.col("text"), F.col("type_code")
    kinds = {
        "num_cards": F.lit(True), "num_identities": kind == "identity", "num_ice": kind == "ice", "num_icebreakers": (kind == "program") & F.col("keywords").ilike("%icebreaker%"),
        "num_agendas": kind == "agenda", "num_events_operations": kind.isin("event", "operation"), "num_economy_cards": text.ilike("%credit%"),
    }
    # Card ids are unique in the card table, so plain conditional counts are distinct counts.
    counts = cards.join(packs_by_code(packs), "pack_code", "left").groupBy("faction_code").agg(
        *[F.count_if(wanted).alias(name) for name, wanted in kinds.items()],
        F.min("release_at").alias("first_release_date"), F.max("release_at").alias("latest_release_date"))
    whole = cards.groupBy("type_code").agg(F.count("*").alias("everywhere"))
    per_type = cards.groupBy("faction_code", "type_code").agg(F.count("*").alias("here")).join(whole, "type_code")
    styles = per_type.groupBy("faction_code").agg(F.max_by("type_code", F.struct(F.col("here") / F.col("everywhere"), "type_code")).alias("play_style"))
    named = factions.select("code", F.col("name").alias("faction_name"), "side_code", "is_mini", "color").distinct().withColumnRenamed("code", "faction_code")
    out = with_quarters(named.join(counts, "faction_code", "left").fillna(0, list(kinds)), "num_cards").join(styles, "faction_code", "left")
    return out.select(
        surrogate_key("faction_code").alias("faction_key"), "faction_code", "faction_name", "side_code", F.initcap("side_code").alias("side_name"),
        F.col("is_mini").alias("is_mini_faction"), *kinds, "first_release_date", "latest_release_date",
        quarter_name("num_cards_quarter", ["Smallest", "Small", "Large", "Largest"]).alias("faction_tier"),
        F.round(F.try_divide(F.col("num_economy_cards") * 100, "num_cards"), 1).alias("economy_share"), "play_style",
        F.concat(F.lit("#"), F.ltrim(F.col("color"), F.lit("#"))).alias("color_hex"),
    )


def fact_netrunner_cards(cards: DataFrame, packs: DataFrame) -> DataFrame:
    """Card fact: keys, efficiency, text length, keywords, popularity, impact, rotation and value.

    Efficiency is what a card gives (agenda points or strength) for each unit
    of its cost or influence.  Popularity is how often a title was printed.
    Impact and value follow the quarters that the card reaches among all
    cards.  Cycles that began before the middle one are rotated.
    """
    gives = F.coalesce("agenda_points", "strength").cast("double")
    price = F.when(F.col("type_code") == "agenda", F.col("advancement_cost")).otherwise(F.col("cost"))
    released = packs_by_code(packs)
    cycles = released.groupBy("cycle_code").agg(F.min("release_at").alias("cycle_start"))
    middle = cycles.select(F.percentile_approx(F.unix_date("cycle_start"), 0.5)).scalar()
    prints = cards.groupBy("card_name").agg(F.count("*").alias("popularity_score"))
    rated = with_quarters(cards.select(
        "*", F.try_divide(gives, price).alias("cost_efficiency_ratio"), F.try_divide(gives, F.col("faction_cost")).alias("influence_efficiency"),
        F.length("text").alias("text_length"), token_count("keywords", " - ").alias("keyword_count"),
    ), "cost_efficiency_ratio", "influence_efficiency")
    joined = rated.join(prints, "card_name", "left").join(released, "pack_code", "left").join(cycles, "cycle_code", "left")
    value = F.coalesce("cost_efficiency_ratio_quarter", F.lit(1)) + F.coalesce("influence_efficiency_quarter", F.lit(1))
    zero = lambda name, to: F.coalesce(name, F.lit(0)).alias(to)
    return joined.select(
        surrogate_key("code").alias("card_key"), F.col("code").alias("card_code"), "card_id", surrogate_key("faction_code").alias("faction_key"),
        surrogate_key("pack_code").alias("pack_key"), surrogate_key("side_code", "type_code").alias("card_type_key"),
        "card_name", "faction_code", "side_code", "type_code", "pack_code", zero("cost", "cost"), zero("strength", "strength"),
        zero("advancement_cost", "advancement_requirement"), zero("agenda_points", "agenda_points"), zero("memory_cost", "memory_cost"), zero("trash_cost", "trash_cost"),
        "cost_efficiency_ratio", "influence_efficiency", "text_length", "keyword_count", zero("popularity_score", "popularity_score"),
        F.when(F.col("popularity_score") > 1, "Reprinted").otherwise("Single print").alias("popularity_tier"),
        quarter_name("cost_efficiency_ratio_quarter", ["Low", "Moderate", "Considerable", "High"]).alias("deck_impact"), "release_at", "cycle_code",
        classify([(F.unix_date("cycle_start") < middle, "Rotated"), (F.col("cycle_start").isNotNull(), "Current")], "Unknown").alias("rotation_group"),
        value.alias("card_value_index"),
    )


def card_pool_growth(cards: DataFrame, packs: DataFrame) -> DataFrame:
    """New and cumulative cards per faction and release date; cards without a date come last.

    The cards are counted before the running total, which then orders a
    faction's few release dates.
    """
    day = F.when(F.col("date_release").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("date_release").try_cast("date"))
    released = packs.filter(F.col("code").isNotNull()).groupBy(F.col("code").alias("pack_code")).agg(F.min(day).alias("release_date"))
    counts = cards.groupBy("faction_code", "pack_code").agg(F.count("*").alias("cards")).join(released, "pack_code", "left")
    new = counts.groupBy("faction_code", "release_date").agg(F.sum("cards").alias("new_cards"))
    until = Window.partitionBy("faction_code").orderBy(F.col("release_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return new.select("faction_code", "release_date", "new_cards", F.sum("new_cards").over(until).alias("total_cards"))
