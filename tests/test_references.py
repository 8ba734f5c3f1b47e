"""The relationship report and strict JSON on made-up rows with deliberately malformed lists."""

from __future__ import annotations

from pyspark.sql import functions as F

from lorehouse.functions.json import id_array, json_content, json_length, strict_json
from lorehouse.plans.references import Link, relationship_report

STRAY = ['["1","2"]]', '["1"]}', '{"a":1}] junk', '{"a":1}}', '["1"] ["2"]', '["1"', "", " "]


def test_text_after_a_value_makes_it_malformed(spark):
    rows = spark.createDataFrame([(text,) for text in STRAY], "text string")
    found = rows.select(F.size(id_array("text")), json_length("text"), strict_json("text", "map<string,string>").isNull()).collect()
    assert all(tuple(row) == (0, 0, True) for row in found)
    good = spark.createDataFrame([(' ["1", "2"] \n',)], "text string")
    assert good.select(id_array("text")).first()[0] == [1, 2]


def test_equal_content_has_one_spelling(spark):
    texts = ['{"b":[1, 2],"a":"7"}', ' {"a":"7", "b":[1,2]}', '{"a":7,"b":[1,2]}', "[plain", None]
    found = [row[0] for row in spark.createDataFrame([(text,) for text in texts], "text string").select(json_content("text")).collect()]
    assert found == ['{"a":"7","b":[1,2]}', '{"a":"7","b":[1,2]}', '{"a":7,"b":[1,2]}', "[plain", None]


def test_links_orphans_and_malformed_lists(spark):
    ships = spark.createDataFrame(
        [(1, '["1","2","2",null,"x"]', " 1"), (2, "null", "unknown"), (3, '["1"]]', None), (4, None, "9"), (5, "{}", "2")], "id long, crew string, home string")
    people = spark.createDataFrame([(1, '[{"skill":{"name":"fly"}},{"skill":{}},"fly"]'), (2, "[]")], "id long, skills string")
    skills = spark.createDataFrame([("fly",), (None,)], "name string")
    links = [
        Link("ships", "crew", "people", listed=True), Link("ships", "home", "people"), Link("people", "skills", "skills", "name", True, "$.skill.name"),
    ]
    tables = {"ships": ships, "people": people, "skills": skills}
    assert sorted(map(tuple, relationship_report(tables, links).collect())) == [
        ("people", "skills", "skills", 3, 2, 0), ("ships", "crew", "people", 4, 1, 2), ("ships", "home", "people", 4, 2, 0)]
    empty = {name: table.limit(0) for name, table in tables.items()}
    assert [tuple(row)[3:] for row in relationship_report(empty, links).collect()] == [(0, 0, 0)] * 3
