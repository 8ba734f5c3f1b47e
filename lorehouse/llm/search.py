"""Exact top-k search by inner product over whole-number vectors.

Candidates are indexed in blocks.  A block's postings are split into segments
by the size of their impact (the component's magnitude, in powers of two),
and queries add up the segments from the largest impact down.  What the
segments still to come can add is bounded by the lengths of the two vectors'
remainders, so after each segment every candidate has a lower and an upper
bound.  Scoring stops once few candidates can still be among the best; those
are then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
BLOCK_QUERIES = 2048
AT_ONCE = 128


def impact_segments(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per segment, from the largest impact down, its postings and the length of what follows it."""
    sizes = np.abs(vectors)
    levels = np.frexp(sizes)[1]
    segments, rest = [], vectors.astype(float)
    for level in sorted(set(levels[sizes > 0].tolist()), reverse=True):
        postings = np.where(levels == level, rest, 0)
        rest = rest - postings
        segments.append((postings, np.sqrt((rest**2).sum(1)) * (1 + 1e-9)))
    return segments


def possible_members(queries: np.ndarray, segments: list, count: int, k: int, own: np.ndarray) -> np.ndarray:
    """Which candidates (columns) may be among the ``k`` best of each query (rows).

    ``own`` marks pairs that don't count.  The answer never lacks a true
    member; it is returned as soon as it is small or when no segment is left.
    """
    scores = np.zeros((len(queries), count))
    lengths = np.sqrt((queries**2).sum(1)) * (1 + 1e-9)
    possible = ~own
    for postings, rest in segments:
        scores += queries @ postings.T
        slack = lengths[:, None] * rest + 1e-6
        if count > k:
            low = np.where(own, -np.inf, scores - slack)
            bar = np.partition(low, count - k, axis=1)[:, count - k]
            possible = (scores + slack >= bar[:, None]) & ~own
        if possible.sum() <= 16 * k * len(queries):
            break
    return possible


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and scores of each query's ``k`` best in one block, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    segments, found = impact_segments(vectors), []
    for at in range(0, len(queries), AT_ONCE):
        part, part_ids = queries[at : at + AT_ONCE], query_ids[at : at + AT_ONCE]
        rows, columns = np.nonzero(possible_members(part.astype(float), segments, len(ids), k, part_ids[:, None] == ids))
        exact = np.concatenate([np.zeros(0, np.int64)] + [np.einsum("ij,ij->i", part[rows[i : i + 65536]], vectors[columns[i : i + 65536]]) for i in range(0, len(rows), 65536)])
        by_score = np.lexsort((columns, -exact, rows))
        rows, columns, exact = rows[by_score], columns[by_score], exact[by_score]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        found.append((part_ids[rows[rank < k]], ids[columns[rank < k]], exact[rank < k]))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def padded(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as a matrix, short ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    out = np.zeros((len(vectors), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def usable(vector: Column) -> Column:
    """The vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))), F.lit(False))


def top_k(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", scale: int = 64, k: int = 20) -> DataFrame:
    """Each query's ``k`` nearest other vectors by inner product of the components times ``scale``, rounded down.

    Returns ``query_id``, ``rank`` from 1, the key and ``score``; equal
    scores go to the smaller key.  Rows whose key is null or whose vector is
    null or has null or non-finite components are neither queries nor
    results.  Missing components of shorter vectors count as zero.  Queries
    and candidates meet in pairs of blocks, so a task holds one block of
    each; every pair of blocks gives at most ``k`` rows per query.
    """
    rows = vectors.filter(F.col(key).isNotNull() & usable(F.col(vector))).select(
        F.col(key).alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    total, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = total // BLOCK_ROWS + 1, queries // BLOCK_QUERIES + 1
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.select("id", "vector", F.lit(False).alias("asks"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), spread(query_blocks).alias("query_block"))
    asked = rows.filter("is_query").select("id", "vector", F.lit(True).alias("asks"), spread(blocks).alias("block"), F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("query_block"))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = table.column("vector").chunk(0)
        matrix = padded(lists, int(np.diff(lists.offsets.to_numpy()).max()))
        ids, asks = table.column("id").to_numpy(), table.column("asks").to_numpy()
        if asks.all() or not asks.any():
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        query_ids, found, scores = best_of_block(matrix[asks], ids[asks], matrix[~asks], ids[~asks], k)
        return pa.table({"query_id": query_ids, "id": found, "score": scores})

    found = candidates.union(asked).groupBy("block", "query_block").applyInArrow(search, "query_id long, id long, score long")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
