"""Connected components of large graphs by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.storage import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of a node ``a`` to the smallest of ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(least, "a")


def _digest(edges: DataFrame) -> tuple:
    """Tells two sets of edges apart."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, as ``node`` and ``component``.

    ``edges`` has two columns of one ordered type; loops and repeats do no
    harm, and nodes without an edge to another don't occur in the result.
    Each round points the neighbours of every node to the smallest one, first
    larger neighbours, then smaller ones, until nothing moves; chains shorten
    by a factor each time.  A node with very many neighbours is summed on the
    map side and its edges may be split between tasks.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    edges = stored(edges, "links")
    state = _digest(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_smallest(large)
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low").alias("b")))
        after = stored(small.filter("a > b").distinct(), "links")
        edges, before, state = after, state, _digest(after)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
