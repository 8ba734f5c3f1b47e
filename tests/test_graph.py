"""Path closure and graph audits against brute force on a small made-up graph."""

from __future__ import annotations

import pytest

from lorehouse.operators import graph


def _brute_paths(edges):
    nodes = {a for a, _ in edges} | {b for _, b in edges}
    children = {}
    for a, b in edges:
        children.setdefault(a, set()).add(b)
    out = set()

    def walk(start, path):
        out.add((start, path[-1], len(path) - 1, tuple(path)))
        for c in sorted(children.get(path[-1], ())):
            walk(start, path + [c])

    for n in nodes:
        walk(n, [n])
    return out


def test_closure_lists_every_path(spark):
    edges = [("p1", "a"), ("p1", "b"), ("p2", "b"), ("a", "f1"), ("b", "f1"), ("b", "f2"), ("a", "f1")]
    df = spark.createDataFrame(edges, "parent string, child string")
    got = {(r["start_node"], r["end_node"], r["distance"], tuple(r["path"])) for r in graph.closure(df).collect()}
    assert got == _brute_paths(set(edges))


def test_audit_finds_roots_fan_out_and_fan_in(spark):
    edges = [("s", "m1"), ("s", "m2"), ("s", "m3"), ("m1", "x"), ("m2", "x"), ("t", "x"), ("t", "y"), ("t", "z")]
    nodes = spark.createDataFrame([(name,) for name in ["s", "t", "u", "m1", "m2", "m3", "x", "y", "z"]], "node string")
    found = graph.audit(nodes, spark.createDataFrame(edges, "parent string, child string"), leaf_children=3, parents=3)
    assert sorted(map(tuple, found.collect())) == [("s", "root", 0), ("t", "fan_out", 3), ("t", "root", 0), ("u", "root", 0), ("x", "fan_in", 3)]


def test_distances_along_a_chain_and_through_a_large_group(spark):
    """A chain of groups of two ends in a group of thousands, whose pairs are never formed."""
    rows = [(i, i) for i in range(12)] + [(i, i + 1) for i in range(12)] + [(99, i) for i in range(12, 5000)] + [(500, 9000), (500, 9001)]
    found = dict(map(tuple, graph.distances(spark.createDataFrame(rows, "group int, member long"), 0).collect()))
    assert found == {i: min(i, 13) for i in range(5000)}


def test_closure_follows_long_chains_and_refuses_cycles(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(12)], "parent int, child int")
    assert graph.closure(chain).agg({"distance": "max"}).first()[0] == 12
    with pytest.raises(ValueError):
        graph.closure(chain.union(spark.createDataFrame([(12, 0)], chain.schema)))
