"""Group vectors around centroids, exactly, in whole numbers.

Every vector's distances to a few pivots are measured once and kept as the
coordinates of a simplex apex.  Distances between two apexes bound the
distance between their vectors from below and, with one apex turned over,
from above.  In each round these bounds leave a vector few centroids, and
only those are compared component by component in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.search import usable
from lorehouse.llm.storage import stored

LARGEST = 1 << 27
AT_ONCE = 4096


class Simplex:
    """Pivots and the base that their mutual distances span."""

    def __init__(self, points: np.ndarray, most: int = 16):
        """Choose up to ``most`` pivots among ``points``, each as far as possible from the span of those before."""
        self.pivots = points[:1].astype(float)
        self.base = np.zeros((0, 0))
        left = points.astype(float)
        for _ in range(most - 1):
            if not len(left):
                break
            heights = self.apexes(self.distances(left))[:, -1]
            best = int(heights.argmax())
            if heights[best] <= 1e-3 * np.sqrt(self.distances(left)[:, 0].max()):
                break
            self.pivots = np.vstack([self.pivots, left[best]])
            arms = self.pivots[1:] - self.pivots[0]
            self.base = np.linalg.cholesky(arms @ arms.T)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to each pivot."""
        return np.stack([((vectors - pivot) ** 2).sum(1) for pivot in self.pivots], 1)

    def apexes(self, squares: np.ndarray) -> np.ndarray:
        """Apex coordinates from squared distances to the pivots; the last one is the height over the base."""
        arms = (self.base**2).sum(1)
        along = (squares[:, :1] + arms - squares[:, 1:]) / 2
        flat = np.linalg.solve(self.base, along.T).T if len(self.base) else along
        height = np.sqrt(np.maximum(squares[:, 0] - (flat**2).sum(1), 0))
        return np.column_stack([flat, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    flat = (apexes[:, None, :-1] - centroid_apexes[None, :, :-1]) ** 2
    flat = flat.sum(2)
    lower = flat + (apexes[:, None, -1] - centroid_apexes[None, :, -1]) ** 2
    upper = flat + (apexes[:, None, -1] + centroid_apexes[None, :, -1]) ** 2
    # Rounding moves a bound by far less than this share of the lengths involved.
    slack = 1e-5 * ((apexes**2).sum(1) + (centroid_apexes**2).sum(1).max()) + 1e-6
    rows, columns = np.nonzero(lower <= (upper.min(1) + slack)[:, None])
    exact = np.concatenate([((vectors[rows[i : i + 65536]] - centroids[columns[i : i + 65536]]) ** 2).sum(1) for i in range(0, len(rows), 65536)])
    order = np.lexsort((columns, exact, rows))
    first = order[np.searchsorted(rows, np.arange(len(vectors)))]
    return columns[first], exact[first]


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    chunk = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return chunk.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def digest(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's components, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def cluster(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 256, count: int = 40, rounds: int = 5, seed: int = 2, pivots: int = 16) -> DataFrame:
    """Assign each vector to one of ``count`` centroids after ``rounds`` rounds of moving them to their vectors' mean.

    Components are multiplied by ``scale`` and rounded down; they are held
    within 2**27 in size so that distances fit 64 bits.  Centroids start as
    the vectors with the smallest SHA-256 of ``seed:key``; a mean is rounded
    down, and a centroid without vectors stays.  Rows whose key is null, or
    whose vector is null, has null or non-finite components or another length
    than ``size``, are left out; a key that occurs twice counts twice.  Fewer
    rows than ``count`` give fewer centroids, and no rows give none.

    Returns the key, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256``.  The driver holds the centroids and
    one row of sums for each, whatever the number of vectors.
    """
    spark = vectors.sparkSession
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    rows = vectors.filter(F.col(key).isNotNull() & (F.size(vector) == size) & usable(F.col(vector))).select(F.col(key).alias("id"), whole.alias("vector"))
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(by_hash, "vector").limit(count).collect()
    names = f"{key} {vectors.schema[key].dataType.simpleString()}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], names)
    centroids = np.array([row["vector"] for row in first], np.int64)
    simplex = Simplex(centroids, pivots)
    dimensions = len(simplex.pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squares = simplex.distances(matrix(batch.column("vector"), size))
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * dimensions, squares.ravel())
            yield pa.record_batch([batch.column("id"), batch.column("vector"), lists], ["id", "vector", "pivot_distances"])

    measured = stored(rows.mapInArrow(measure, f"id {rows.schema['id'].dataType.simpleString()}, vector array<int>, pivot_distances array<double>"), "measured")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        tops = simplex.apexes(simplex.distances(centroids))
        for at in range(0, len(batch), AT_ONCE):
            part = batch.slice(at, AT_ONCE)
            whole = matrix(part.column("vector"), size).astype(np.int64)
            yield at, whole, *nearest(whole, simplex.apexes(matrix(part.column("pivot_distances"), dimensions)), centroids, tops)

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), size + 1), np.int64)
            for batch in batches:
                for _, whole, which, _ in assigned(batch, centroids):
                    order = np.argsort(which, kind="stable")
                    found, starts = np.unique(which[order], return_index=True)
                    total[found, :size] += np.add.reduceat(whole[order], starts)
                    total[:, size] += np.bincount(which, minlength=len(centroids))
            lists = pa.ListArray.from_arrays(np.arange(len(total) + 1, dtype=np.int32) * (size + 1), total.ravel())
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), lists], ["cluster", "total"])

        # One sum per centroid and component, and the number of members behind them.
        parts = measured.mapInArrow(sums, "cluster int, total array<long>").select("cluster", F.posexplode("total").alias("place", "part"))
        total = np.zeros((len(centroids), size + 1), np.int64)
        for row in parts.groupBy("cluster", "place").agg(F.sum("part").alias("total")).collect():
            total[row["cluster"], row["place"]] = row["total"]
        filled = total[:, size] > 0
        moved = centroids.copy()
        moved[filled] = total[filled, :size] // total[filled, size:]
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, which, distance in assigned(batch, centroids):
                yield pa.record_batch([batch.column("id").slice(at, AT_ONCE), pa.array(which.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    found = stored(measured.select("id", "vector", "pivot_distances").mapInArrow(assign, f"id {rows.schema['id'].dataType.simpleString()}, cluster int, distance long"), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    known = None not in inertia.values() and sum(inertia.values()) < 1 << 63
    whole_inertia = sum(inertia.values()) if known else None
    facts = spark.createDataFrame([(i, inertia[i], whole_inertia, digest(centroids[i])) for i in inertia], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
