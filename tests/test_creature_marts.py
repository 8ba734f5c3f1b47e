"""Creature marts on a few made-up creatures, with results worked out by hand."""

from __future__ import annotations

import json

import pytest

from lorehouse.plans import creature_marts as marts
from lorehouse.plans.pokemon import STAT_COLUMNS, pokemon_profile


def creature(number, types, abilities, moves, stat):
    return (
        number, f"creature-{number}", 10, 20, 30,
        json.dumps([{"ability": {"name": name}, "is_hidden": hidden, "slot": i} for i, (name, hidden) in enumerate(abilities, 1)]),
        json.dumps([{"slot": i, "type": {"name": name}} for i, name in enumerate(types, 1)]),
        json.dumps([{"base_stat": stat, "stat": {"name": name}} for name, _ in STAT_COLUMNS]),
        json.dumps([{"move": {"name": name}, "version_group_details": [{"level_learned_at": 1, "move_learn_method": {"name": "level-up"}}]} for name in moves]),
        None,
    )


@pytest.fixture(scope="module")
def profile(spark):
    rows = [
        creature(1, ["water"], [("swim", False)], ["splash", "wave"], 50),
        creature(2, ["water", "fire"], [("swim", True)], ["splash"], 100),
        creature(400, ["grass"], [("swim", False), ("bloom", False)], ["splash"], 90),
    ]
    return pokemon_profile(spark.createDataFrame(rows, (
        "pokemon_id long, pokemon_name string, height long, weight long, base_experience long, "
        "abilities string, types string, stats string, moves string, species string")))


@pytest.fixture(scope="module")
def types(spark):
    def relations(double, half, none):
        named = lambda names: [{"name": name} for name in names]
        return json.dumps({"double_damage_from": named(double), "half_damage_from": named(half), "no_damage_from": named(none)})

    rows = [("water", relations(["grass"], ["fire", "water"], [])), ("fire", relations(["water"], ["grass"], [])),
            ("grass", relations(["fire"], [], ["water"])), ("unknown", None)]
    return spark.createDataFrame([(*row, json.dumps({"name": "special"}), json.dumps({"url": "/generation/1/"})) for row in rows],
                                 "type_name string, damage_relations string, move_damage_class string, generation string")


@pytest.fixture(scope="module")
def abilities(spark):
    entries = json.dumps([{"effect": "xx", "language": {"name": "fr"}}, {"effect": "Restores strength.", "language": {"name": "en"}}])
    rows = [(1, "swim", json.dumps({"url": "/generation/1/"}), entries), (2, "swim", json.dumps({"url": "/generation/2/"}), None)]
    return spark.createDataFrame(rows, "ability_id long, ability_name string, generation string, effect_entries string")


def test_matchups_cover_every_attacker(profile, types):
    rows = {(r.attacker_type, r.defender_type): r for r in marts.fact_pokemon_matchups(profile, types).collect()}
    assert len(rows) == 9
    assert [rows[a, "grass"].effectiveness for a in ("fire", "water", "grass")] == [2.0, 0.0, 1.0]
    assert rows["grass", "water"].strategic_importance == "High"
    assert rows["fire", "grass"].strategic_importance == "Low"
    assert rows["water", "fire"].defending_pokemon_count == 0


def test_types_in_second_slot_only_have_a_row(profile, types):
    rows = {r.type_name: r for r in marts.dim_pokemon_types(profile, types).collect()}
    assert set(rows) == {"water", "fire", "grass"}
    assert (rows["fire"].num_primary, rows["fire"].num_secondary, rows["fire"].total_usage) == (0, 1, 1)
    assert rows["grass"].weaknesses == ["fire"] and rows["grass"].immunities == ["water"]
    assert rows["grass"].defensive_synergy == ["water"]


def test_least_used_ability_is_the_rarest(profile, abilities):
    rows = {r.ability_name: r for r in marts.dim_pokemon_abilities(profile, abilities).collect()}
    assert rows["bloom"].rarity == "Very rare" and rows["swim"].rarity == "Common"
    assert rows["swim"].num_pokemon == 3 and rows["swim"].effect_type == "Healing" and rows["swim"].generation == 1
    assert rows["bloom"].effect_type == "Other" and rows["bloom"].generation is None


def test_ability_links(profile, abilities):
    rows = {(r.pokemon_id, r.ability_name): r for r in marts.bridge_pokemon_abilities(profile, abilities).collect()}
    assert len(rows) == 4
    assert [rows[k].ability_classification for k in ((1, "swim"), (2, "swim"), (400, "swim"))] == ["Original Ability", "Hidden Ability", "Standard Ability"]
    assert rows[400, "bloom"].generation_number == 4 and rows[400, "bloom"].ability_synergy == 2.0


def test_moves(spark, profile):
    texts = json.dumps([{"effect": "Raises the attack.", "language": {"name": "en"}}])
    moves = spark.createDataFrame(
        [(1, "splash", 40, 10, 50, 0, None, None, json.dumps({"name": "water"}), None, texts), (2, "wave", None, 10, None, 0, None, None, None, None, "[]")],
        "move_id long, move_name string, power long, pp long, accuracy long, priority long, effect_chance long, damage_class string, type string, generation string, effect_entries string")
    known = marts.dim_pokemon_moves(moves, profile).collect()
    assert [(r.move_name, r.competitive_score, r.effect_category, r.move_rarity) for r in known] == [("splash", 2.0, "Stat change", "Common")]
    links = {(r.pokemon_id, r.move_name): r for r in marts.bridge_pokemon_moves(profile, moves).collect()}
    assert [links[k].move_priority for k in ((1, "wave"), (1, "splash"), (400, "splash"))] == ["Signature", "Same type", "Standard"]
    assert links[1, "splash"].learn_method_type == "Level Up"
