"""Near-duplicate embeddings by sign hashing, exact cosine and connected components."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.components import connected_components
from lorehouse.llm.search import padded, usable
from lorehouse.llm.storage import stored

BUCKET_ROWS = 64
BLOCK_ROWS = 2048


def table_plan(count: int, cosine: float, recall: float = 0.99) -> tuple[int, int]:
    """Hyperplanes per table and number of tables.

    Buckets hold about ``BUCKET_ROWS`` of unrelated vectors at any ``count``;
    there are as many tables as it takes for two vectors at exactly
    ``cosine`` to share a bucket with probability ``recall``.
    """
    planes = min(62, max(1, round(math.log2(max(2, count / BUCKET_ROWS)))))
    together = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - recall) / math.log(1 - together))


def signatures(matrix: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """For each vector and table, on which side of each of the table's random hyperplanes it lies."""
    normals = np.random.default_rng(23).standard_normal((matrix.shape[1], planes * tables))
    sides = (matrix @ normals > 0).reshape(len(matrix), tables, planes)
    return (sides * (1 << np.arange(planes, dtype=np.int64))).sum(2)


def _roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that each position reaches over the given pairs."""
    roots = np.arange(count)
    while True:
        low = np.minimum(roots[left], roots[right])
        after = roots.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        after = after[after]
        if (after == roots).all():
            return roots
        roots = after


def _links_in_block(table: pa.Table, cosine: float) -> pa.Table:
    """Links within one bucket, or between two parts of a large one.

    A pair that shares the bucket of an earlier table was counted there.
    Gives each vector its number of linked copies and one link to the
    smallest vector that the links found here lead to.
    """
    table = table.combine_chunks().sort_by("id")
    at, low, high = (table.column(name)[0].as_py() for name in ("place", "low", "high"))
    vectors = padded(table.column("vector").chunk(0), len(table.column("vector")[0])).astype(float)
    signs = padded(table.column("signs").chunk(0), len(table.column("signs")[0]))
    ids, copies, part = (table.column(name).to_numpy() for name in ("id", "copies", "part"))
    lengths = np.sqrt((vectors**2).sum(1))
    lefts, rights = [], []
    for begin in range(0, len(ids), 512):
        rows = slice(begin, begin + 512)
        close = vectors[rows] @ vectors[begin:].T / (lengths[rows, None] * lengths[begin:]) >= cosine
        left, right = (x + begin for x in np.nonzero(close))
        fresh = left < right
        fresh &= (part[left] != part[right]) if low != high else True
        left, right = left[fresh], right[fresh]
        for earlier in range(at):
            fresh = signs[left, earlier] != signs[right, earlier]
            left, right = left[fresh], right[fresh]
        lefts.append(left)
        rights.append(right)
    left, right = np.concatenate(lefts), np.concatenate(rights)
    links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
    linked = links > 0
    return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[_roots(len(ids), left, right)][linked]})


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """For each vector the number of others within ``cosine`` and its group.

    Returns the key, ``n_links``, ``component_id`` (the smallest key that
    links lead to, its own included) and ``kept`` (it is that key).  Links
    have an exact cosine of at least ``cosine``; a pair at just that cosine
    is found with a probability of 0.99, closer pairs more surely.  Vectors
    that are null, zero, empty or hold null or non-finite components link
    with nothing, and neither do vectors of different length.  Equal vectors
    are compared once.  A bucket above ``BLOCK_ROWS`` is split into parts
    that are compared pair by pair in tasks of their own; pairs are counted
    where they are found and never written out.
    """
    valid = vectors.filter(F.col(key).isNotNull() & usable(F.col(vector)) & F.exists(vector, lambda x: x != 0))
    classes = valid.groupBy(F.col(vector).alias("vector")).agg(F.min(key).alias("id"), F.count("*").alias("copies"))
    planes, tables = table_plan(valid.count(), cosine)

    def sign(batches):
        for batch in batches:
            lists = batch.column(0)
            signs = np.zeros((len(batch), tables), np.int64)
            lengths = np.diff(lists.offsets.to_numpy())
            for length in set(lengths.tolist()):
                rows = np.flatnonzero(lengths == length)
                signs[rows] = signatures(padded(lists.take(pa.array(rows)), length).astype(float), planes, tables)
            column = pa.FixedSizeListArray.from_arrays(signs.ravel(), tables).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], ["vector", "id", "copies", "signs"])

    element = valid.schema[vector].dataType.simpleString()
    id_type = valid.schema[key].dataType.simpleString()
    classes = stored(classes.mapInArrow(sign, f"vector {element}, id {id_type}, copies long, signs array<long>"), "signs")
    placed = classes.select("id", F.size("vector").alias("width"), F.posexplode("signs").alias("place", "bucket"))
    sizes = placed.groupBy("width", "place", "bucket").agg(F.count("*").alias("rows")).filter("rows > 1")
    parts = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    members = (
        classes.select("*", F.size("vector").alias("width"), F.posexplode("signs").alias("place", "bucket"))
        .join(sizes, ["width", "place", "bucket"])
        .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        .withColumn("other", other)
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .drop("other", "rows")
    )
    found = stored(
        members.groupBy("width", "place", "bucket", "low", "high").applyInArrow(lambda table: _links_in_block(table, cosine), f"id {id_type}, links long, root {id_type}"), "found"
    )
    groups = connected_components(found.select("id", "root").filter("id != root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_class = classes.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    by_class = by_class.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    own = vectors.select(F.col(key), F.when(usable(F.col(vector)) & F.exists(vector, lambda x: x != 0), F.col(vector)).alias("own"))
    return own.join(by_class, F.col("own") == F.col("vector"), "left").select(
        key,
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", key).alias("component_id"),
        F.coalesce(F.col("component_id") == F.col(key), F.lit(True)).alias("kept"),
    )
