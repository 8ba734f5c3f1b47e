"""Document quality from text statistics.

Statistics of a text (kinds of characters, word lengths, repetition) go
through random Fourier features, whose inner products approximate a Gaussian
kernel.  A ridge regression on labelled documents is solved from normal
equations that tasks sum over their rows, and isotonic regression turns the
outputs for documents that a model hasn't seen into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lorehouse.llm.sampling import labels_by_key
from lorehouse.llm.search import padded
from lorehouse.llm.storage import stored
from lorehouse.llm.words import words_of

#: Kinds of bytes: 0 lower-case letter, 1 capital, 2 digit, 3 punctuation of prose, 4 other symbol, 5 space, 6 line feed, 7 part of a non-ASCII character.
KIND = np.full(256, 4, np.uint8)
KIND[97:123], KIND[65:91], KIND[48:58], KIND[128:] = 0, 1, 2, 7
KIND[np.frombuffer(b".,;:!?'\"()-", np.uint8)] = 3
KIND[[9, 11, 12, 13, 32]], KIND[10] = 5, 6

STATISTICS = 15
FEATURES = 256
FOLDS = 4


def statistics_of(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; zeros for a null or empty one."""
    out = np.zeros((len(texts), STATISTICS))
    for words in words_of(texts, lower=False):
        size, counts = len(words.first) - 1, words.counts
        lengths = np.diff(words.offsets)
        kinds = KIND[words.data]
        table = np.bincount(np.repeat(np.arange(size) * 8, lengths) + kinds, minlength=size * 8).reshape(size, 8).astype(float)
        table[:, 5] -= 1  # the space that follows each text
        owners, spans = words.owners, (words.ends - words.starts).astype(float)
        several = np.maximum(counts, 1)
        mean = np.bincount(owners, spans, size) / several
        spread = np.sqrt(np.maximum(np.bincount(owners, spans**2, size) / several - mean**2, 0))
        ends_odd = np.bincount(owners, kinds[words.ends - 1] == 4, size) / several
        keys = np.sort((owners.astype(np.uint64) << np.uint64(40)) | (words.hashes() >> np.uint64(24)))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=size)
        rows = slice(words.row, words.row + size)
        out[rows, :8] = table / np.maximum(lengths - 1, 1)[:, None]
        out[rows, 8:] = np.column_stack(
            [np.log1p(counts), np.log1p(mean), np.log1p(spread), ends_odd, distinct / several, np.log1p(distinct) / np.log1p(several), table[:, 6] / several]
        )
    return out


@dataclass
class QualityModel:
    """Standardisation, ridge weights of the Fourier features, and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    inputs: np.ndarray
    outputs: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features(statistics, self.mean, self.scale)

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.inputs, self.outputs), 0, 1)


def fourier_features(statistics: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    random = np.random.default_rng(5)
    directions = random.standard_normal((STATISTICS, FEATURES)) / np.sqrt(STATISTICS)
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    angles = np.clip((statistics - mean) / scale, -8, 8) @ directions + phases
    return np.column_stack([np.ones(len(statistics)), np.sqrt(2 / FEATURES) * np.cos(angles)])


def fit_quality(examples: DataFrame, ridge: float = 1e-3) -> QualityModel | None:
    """Fit on all rows of ``key``, ``statistics`` and ``label``; None if there are none.

    Rows fall into ``FOLDS`` parts by key.  Each part is calibrated with the
    outputs of a model of the other parts, so that every row counts both for
    the weights and for the curve.  Executors sum the tasks' equations; the
    driver receives one matrix per part, never rows.
    """
    columns = [F.col("statistics")[i] for i in range(STATISTICS)]
    moments = examples.agg(F.count("*"), F.avg("label"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if not moments[0]:
        return None
    mean, scale = np.array(moments[2 : 2 + STATISTICS]), np.array(moments[2 + STATISTICS :])
    scale = np.where(scale > 1e-9, scale, 1.0)
    fold = F.pmod(F.xxhash64(F.lit(41), F.col("key").cast("string")), F.lit(FOLDS)).cast("int")
    folded = examples.select("statistics", F.col("label").cast("double").alias("label"), fold.alias("fold"))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features, folds = fourier_features(padded(batch.column(0), STATISTICS), mean, scale), batch.column(2).to_numpy()
            known = np.column_stack([features, batch.column(1).to_numpy()])
            for part in range(FOLDS):
                total[part] += features[folds == part].T @ known[folds == part]
        rows = total.reshape(-1, FEATURES + 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows), dtype=np.int32)), pa.array([row.tobytes() for row in rows], pa.binary())], ["row", "total"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(row) for row in rows.column("total").to_pylist()], axis=0)
        return pa.table({"row": rows.column("row")[:1], "total": pa.array([total.tobytes()], pa.binary())})

    schema = "row int, total binary"
    totals = np.zeros((FOLDS * (FEATURES + 1), FEATURES + 2))
    for row in folded.mapInArrow(equations, schema).groupBy("row").applyInArrow(add, schema).collect():
        totals[row["row"]] = np.frombuffer(row["total"])
    totals = totals.reshape(FOLDS, FEATURES + 1, FEATURES + 2)

    def solve(total: np.ndarray) -> np.ndarray:
        return np.linalg.solve(total[:, :-1] + ridge * max(1.0, total[0, 0]) * np.eye(FEATURES + 1) / FEATURES, total[:, -1])

    every = totals.sum(axis=0)
    model = QualityModel(mean, scale, solve(every), np.array([0.0]), np.array([float(moments[1])]))
    others = np.column_stack([solve(every - part) for part in totals])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = model.features(padded(batch.column(0), STATISTICS)) @ others
            yield pa.RecordBatch.from_arrays([pa.array(outputs[np.arange(len(batch)), batch.column(2).to_numpy()]), batch.column(1)], ["raw", "label"])

    raw = stored(folded.mapInArrow(predict, "raw double, label double"), "calibration")
    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(raw)
    model.inputs, model.outputs = curve.boundaries.toArray(), curve.predictions.toArray()
    return model


def quality_scores(documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> DataFrame:
    """The key and the probability of label 1, as ``score``, of every document.

    ``labels`` holds the key and a label of 0 or 1 for the documents to learn
    from, all of which are used.  A null text counts as empty, and an empty
    text is scored like any other.  Without any labels
    every score is 1; with one kind of label it is that label.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.FixedSizeListArray.from_arrays(statistics_of(batch.column(1)).ravel(), STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), rows.cast(pa.list_(pa.float64()))], ["key", "statistics"])

    kind = documents.schema[key].dataType
    statistics = T.StructField("statistics", T.ArrayType(T.DoubleType()))
    described = stored(documents.select(F.col(key).alias("key"), "text").mapInArrow(describe, T.StructType([T.StructField("key", kind), statistics])), "statistics")
    examples = described.join(labels_by_key(labels, key, label), F.col("key") == F.col("labelled")).select("key", "statistics", "label")
    model = fit_quality(stored(examples, "examples"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.ones(len(batch)) if model is None else model.score(padded(batch.column(1), STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], [key, "score"])

    return described.mapInArrow(score, T.StructType([T.StructField(key, kind), T.StructField("score", T.DoubleType())]))
