"""Walks over acyclic edge tables: path closure and structural audits.

Paths are grown one edge per round with an equi-join on the path's last
node; each round's result is checkpointed to the cluster's shared folder so
lineage stays short however deep the graph is.  The number of rounds is the
graph's depth, not its size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.publish import ensure_checkpoint_dir, materialize


def closure(edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Every path over ``edges`` (parent, child), with distance and node list.

    Distance-0 rows give each node a path to itself.  Every path is
    followed to its end; a path that comes back to a node it holds raises
    ``ValueError``, as it would never end.
    """
    e = edges.select(F.col("parent").cast("string").alias("parent"), F.col("child").cast("string").alias("child"))
    e = e.filter(F.col("parent").isNotNull() & F.col("child").isNotNull()).distinct()
    nodes = e.select(F.col("parent").alias("node")).unionByName(e.select(F.col("child").alias("node"))).distinct()
    frontier = nodes.select(
        F.col("node").alias("start_node"), F.col("node").alias("end_node"),
        F.lit(0).alias("distance"), F.array(F.col("node")).alias("path"),
    )
    if checkpoint:
        ensure_checkpoint_dir(edges.sparkSession)
    rounds = [frontier]
    while True:
        step = frontier.join(e, frontier["end_node"] == e["parent"]).select(
            "start_node", F.col("child").alias("end_node"), (F.col("distance") + 1).alias("distance"),
            F.concat("path", F.array(F.col("child"))).alias("path"), F.array_contains("path", F.col("child")).alias("returns"),
        )
        if checkpoint:
            step = step.checkpoint()
        longest = step.agg(F.bool_or("returns").alias("returns")).first()["returns"]
        if longest is None:
            break
        if longest:
            raise ValueError("the edges form a cycle")
        step = step.drop("returns")
        rounds.append(step)
        frontier = step
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out


def audit(nodes: DataFrame, edges: DataFrame, leaf_children: int = 3, parents: int = 7) -> DataFrame:
    """Nodes without parents, with many childless children, or with many parents.

    ``nodes`` has a column ``node``, ``edges`` distinct ``parent`` and
    ``child`` pairs over the same values.  Returns ``node``, ``finding``
    (``root``, ``fan_out`` or ``fan_in``) and ``degree``, the number of
    parents or childless children behind it.

    Both ends of all edges are counted in one aggregation, which gives each
    node its degrees; childless ones then pass a mark to their parents, and
    the marks are added up in a second one.
    """
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("parent").alias("node"), F.lit(1).alias("children"), F.lit(0).alias("parents")),
        F.struct(F.col("child").alias("node"), F.lit(0).alias("children"), F.lit(1).alias("parents")),
    )))
    degrees = ends.unionByName(nodes.select("node", F.lit(0).alias("children"), F.lit(0).alias("parents"))).groupBy("node").agg(
        F.sum("children").alias("children"), F.sum("parents").alias("parents"))
    leaves = degrees.filter("children = 0").select(F.col("node").alias("child"))
    marks = edges.join(leaves, "child", "left_semi").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("degree"))
    own = degrees.select("node", F.when(F.col("parents") == 0, "root").when(F.col("parents") >= parents, "fan_in").alias("finding"), F.col("parents").alias("degree"))
    wide = marks.filter(F.col("degree") >= leaf_children).select("node", F.lit("fan_out").alias("finding"), "degree")
    return own.filter(F.col("finding").isNotNull()).unionByName(wide)


def distances(members: DataFrame, start: int) -> DataFrame:
    """How many shared groups lie between ``start`` and every other member that can be reached.

    ``members`` has columns ``group`` and ``member``.  The search goes
    outwards in rounds: from the members found last to the groups not visited
    yet, and on to their new members.  Each group is opened once, so no pairs
    of members are formed.  Returns ``member`` and ``distance``.
    """
    members = materialize(members.select("group", "member").distinct(), "members", kind="table")
    newest = members.sparkSession.createDataFrame([(start, 0)], "member long, distance int")
    found, visited, distance = newest, None, 0
    while not newest.isEmpty():
        groups = members.join(newest, "member", "left_semi").select("group").distinct()
        if visited is not None:
            groups = groups.join(visited, "group", "left_anti")
        groups = materialize(groups, "groups", kind="table")
        visited = groups if visited is None else visited.union(groups)
        distance += 1
        reached = members.join(groups, "group", "left_semi").select("member").distinct().join(found, "member", "left_anti")
        newest = materialize(reached.withColumn("distance", F.lit(distance)), "reached", kind="table")
        found = found.union(newest)
    return found


def influence(members: DataFrame, damping: float = 0.85, tolerance: float = 5e-4, rounds_per_table: int = 4) -> DataFrame:
    """How often an endless random walk visits each member, as a multiple of its visits to one without groups.

    ``members`` has columns ``group`` and ``member``.  A step goes, with
    probability ``damping``, to one of the member's groups and on to one of
    its members, and otherwise to anyone.  Returns ``member``, ``groups``
    (how many it is in) and ``weight``, which is off by at most the share
    ``tolerance``.

    Only one value per group passes from round to round, so no pairs of
    members are formed.  Chebyshev steps need some 20 rounds where plain
    repetition needs 80; their number follows from the table's size and
    grows with its logarithm.
    """
    same_member, same_group = Window.partitionBy("member"), Window.partitionBy("group")
    links = members.select("group", "member").distinct()
    links = links.withColumn("groups", F.count("*").over(same_member)).withColumn("size", F.count("*").over(same_group))
    links = materialize(links, "links", kind="table")
    values = links.groupBy("group").agg(F.lit(1.0).alias("value"), F.lit(1.0).alias("before"))
    size = links.agg(F.count("*").alias("links"), F.count_distinct("group").alias("groups")).first()

    spread = damping / (2 - damping)
    gain = (1 + math.sqrt(1 - spread**2)) / spread
    error = 2 * damping / (1 - damping) * math.sqrt(size["links"] * size["groups"])
    step = 1.0
    for number in range(1, math.ceil(math.log(max(1.0, error / tolerance)) / math.log(gain)) + 1):
        if number > 1:
            step = 1 / (1 - spread**2 * step / (2 if number == 2 else 4))
        weighed = links.join(values, "group").withColumn("weight", 1 + damping * F.sum("value").over(same_member))
        visited = weighed.groupBy("group").agg(
            F.sum(F.col("weight") / F.col("groups") / F.col("size")).alias("next"), F.first("value").alias("value"), F.first("before").alias("before"))
        change = 2 / (2 - damping) * (F.col("next") - F.col("value")) + F.col("value") - F.col("before")
        values = visited.select("group", (F.col("before") + step * change).alias("value"), F.col("value").alias("before"))
        if number % rounds_per_table == 0:
            values = materialize(values, "values", kind="table")
    return links.join(values, "group").groupBy("member").agg(F.count("*").alias("groups"), (1 + damping * F.sum("value")).alias("weight"))
