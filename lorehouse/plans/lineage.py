"""Lineage across saga entities: planet to resident person to film.

The edge table is derived from the landed tables (a person's homeworld id
and a film's character list) and walked with the generic closure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import id_array
from ..operators.graph import audit, closure, distances, influence
from ..sources.publish import materialize


def saga_lineage_edges(people: DataFrame, character_edges: DataFrame) -> DataFrame:
    """(parent, child) node names: ``planet:<id>`` to ``person:<id>`` to ``film:<id>``."""
    homes = people.select(F.col("homeworld").try_cast("bigint").alias("planet_id"), "people_id").filter(
        F.col("planet_id").isNotNull())
    planet_person = homes.select(
        F.concat(F.lit("planet:"), F.col("planet_id").cast("string")).alias("parent"),
        F.concat(F.lit("person:"), F.col("people_id").cast("string")).alias("child"),
    )
    person_film = character_edges.select(
        F.concat(F.lit("person:"), F.col("people_id").cast("string")).alias("parent"),
        F.concat(F.lit("film:"), F.col("film_id").cast("string")).alias("child"),
    )
    return planet_person.unionByName(person_film)


def lineage_closure(people: DataFrame, character_edges: DataFrame) -> DataFrame:
    return closure(saga_lineage_edges(people, character_edges))


def cast_links(films: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct (film, person) pairs of raw films and people that both exist."""
    links = films.select(F.col("id").alias("film_id"), F.explode(id_array("characters")).alias("people_id"))
    return links.join(people.select(F.col("id").alias("people_id")), "people_id", "left_semi").distinct()


def character_separation(people: DataFrame, films: DataFrame, start: int = 1) -> DataFrame:
    """The smallest number of shared films that link each person to ``start``; NULL if none do."""
    links = cast_links(films, people).select(F.col("film_id").alias("group"), F.col("people_id").alias("member"))
    steps = distances(links, start).withColumnRenamed("member", "id")
    return people.join(steps, "id", "left").select(F.col("id").alias("people_id"), "name", F.col("distance").alias("separation"))


def character_influence(people: DataFrame, films: DataFrame, damping: float = 0.85) -> DataFrame:
    """Each person's share of an endless random walk from person to person over shared films."""
    links = cast_links(films, people).select(F.col("film_id").alias("group"), F.col("people_id").alias("member"))
    visits = influence(links, damping).withColumnRenamed("member", "id")
    weights = people.select("id", "name").join(visits, "id", "left").select(
        F.col("id").alias("people_id"), "name", F.coalesce("groups", F.lit(0)).alias("films"), F.coalesce("weight", F.lit(1.0)).alias("weight"))
    weights = materialize(weights, "influence", kind="table")
    total = weights.agg(F.sum("weight")).first()[0]
    return weights.select("people_id", "name", "films", (F.col("weight") / F.lit(total)).alias("influence"))


def graph_audit(planets: DataFrame, people: DataFrame, films: DataFrame) -> DataFrame:
    """Roots, fan-out and fan-in of the graph from planets over residents to films."""
    node = lambda kind, key: F.struct(F.lit(kind).alias("node_type"), F.col(key).cast("bigint").alias("node_id"))
    nodes = None
    for kind, table in (("planet", planets), ("person", people), ("film", films)):
        part = table.select(node(kind, "id").alias("node"))
        nodes = part if nodes is None else nodes.union(part)
    homes = people.select(F.col("homeworld").try_cast("bigint").alias("planet_id"), F.col("id").alias("people_id"))
    homes = homes.join(planets.select(F.col("id").alias("planet_id")), "planet_id", "left_semi").distinct()
    edges = homes.select(node("planet", "planet_id").alias("parent"), node("person", "people_id").alias("child")).union(
        cast_links(films, people).select(node("person", "people_id"), node("film", "film_id")))
    return audit(nodes, edges).select("node.node_type", "node.node_id", "finding", "degree")
