"""Referential integrity: do the links between the raw tables lead anywhere?"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import strict_json


@dataclass(frozen=True)
class Link:
    """A column that names rows of another table.

    ``parent_key`` is the parent's column; ids are compared as numbers, all
    else as text.  ``listed`` columns hold JSON arrays, whose elements carry
    the key themselves or at the path ``within``.
    """

    table: str
    column: str
    parent: str
    parent_key: str = "id"
    listed: bool = False
    within: str | None = None


LINKS = [
    Link("swapi_people", "homeworld", "swapi_planets"),
    Link("swapi_species", "homeworld", "swapi_planets"),
    Link("swapi_species", "people", "swapi_people", listed=True),
    *[Link("swapi_films", column, f"swapi_{parent}", listed=True)
      for column, parent in [("characters", "people"), ("planets", "planets"), ("starships", "starships"), ("vehicles", "vehicles"), ("species", "species")]],
    *[Link(f"swapi_{craft}", column, f"swapi_{parent}", listed=True) for craft in ("starships", "vehicles") for column, parent in [("pilots", "people"), ("films", "films")]],
    Link("netrunner_cards", "pack_code", "netrunner_packs", "code"),
    Link("netrunner_cards", "faction_code", "netrunner_factions", "code"),
    *[Link("pokeapi_pokemon", column, f"pokeapi_{column}", "name", True, f"$.{within}.name")
      for column, within in [("abilities", "ability"), ("moves", "move"), ("types", "type")]],
]


ENTRY = "array<struct<link:int,key:string,malformed:boolean>>"


def as_key(value: Column, key: str) -> Column:
    return value.try_cast("bigint").cast("string") if key == "id" else value


def entries_of(number: int, link: Link) -> Column:
    """One entry for each link that a row holds in the column, or one that says its list is malformed."""
    text = F.col(link.column)

    def entry(value: Column) -> Column:
        value = F.get_json_object(value, link.within) if link.within else value
        return F.struct(F.lit(number).alias("link"), as_key(value, link.parent_key).alias("key"), F.lit(False).alias("malformed"))

    if not link.listed:
        return F.when(text.isNotNull(), F.array(entry(text))).otherwise(F.array().cast(ENTRY))
    elements = strict_json(text, "array<string>")
    broken = F.array(F.struct(F.lit(number).alias("link"), F.lit(None).cast("string").alias("key"), F.lit(True).alias("malformed")))
    found = F.transform(F.filter(elements, lambda element: element.isNotNull()), entry)
    return F.when(elements.isNotNull(), found).when(text.isNotNull() & (F.trim(text) != "null"), broken).otherwise(F.array().cast(ENTRY))


def relationship_report(tables: Mapping[str, DataFrame], links: list[Link] = LINKS) -> DataFrame:
    """Per linking column how many links it holds, how many name no row, and how many lists are malformed.

    The links of all columns and the keys of all parents are stacked as
    (parent, key) and meet in one shuffle.  Copies of a link are added up
    before it, so a parent that everything names costs no more than others.
    """
    children = [
        tables[table].select(F.inline(F.concat(*[entries_of(number, link) for number, link in enumerate(links) if link.table == table])))
        for table in sorted({link.table for link in links})
    ]
    parents = {(link.parent, link.parent_key) for link in links}
    number_of = {parent: number for number, parent in enumerate(sorted(parents))}
    parent_of = F.element_at(F.array(*[F.lit(number_of[link.parent, link.parent_key]) for link in links]), F.col("link") + 1)
    held = reduce(DataFrame.union, children).select(parent_of.alias("parent"), "key", "link", "malformed", F.lit(False).alias("exists"))
    known = [
        tables[parent].select(F.lit(number).alias("parent"), F.col(key).cast("string").alias("key"), F.lit(None).cast("int").alias("link"), F.lit(False).alias("malformed"), F.lit(True).alias("exists"))
        for (parent, key), number in number_of.items()
    ]
    stacked = reduce(DataFrame.union, known, held)
    at = lambda number: F.col("link") == number
    matched = stacked.groupBy("parent", "key").agg(
        (F.bool_or("exists") & F.col("key").isNotNull()).alias("exists"),
        *[F.count_if(at(i) & ~F.col("malformed")).alias(f"links_{i}") for i in range(len(links))],
        *[F.count_if(at(i) & F.col("malformed")).alias(f"malformed_{i}") for i in range(len(links))],
    )
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    sums = matched.agg(F.array(*[
        F.struct(
            F.lit(link.table).alias("child_table"), F.lit(link.column).alias("child_column"), F.lit(link.parent).alias("parent_table"),
            total(f"links_{i}").alias("links"), total(F.when(~F.col("exists"), F.col(f"links_{i}"))).alias("orphans"), total(f"malformed_{i}").alias("malformed"),
        ) for i, link in enumerate(links)
    ]).alias("report"))
    return sums.select(F.inline("report"))
