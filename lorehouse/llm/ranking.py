"""Rank documents by the words they share with each query, exactly.

Each task indexes its documents shard by shard.  A term's posting list is
divided into blocks of similar documents, and a block keeps the largest weight
that any of its documents gives each term.  What a query could at most score
in a block follows from that summary; a block is skipped only if this bound
is below the query's current last place.  All scores are whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lorehouse.llm.storage import stored
from lorehouse.llm.suffixes import runs
from lorehouse.llm.words import Words, words_of

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: A shard has at most this many documents times terms.
SHARD_CELLS = 16 << 20
QUERIES_AT_ONCE = 2048


def terms_of(texts: pa.Array) -> Iterator[Words]:
    """The terms of ``texts`` (runs of letters, digits and characters beyond ASCII), a few megabytes at a time."""
    for part in words_of(texts):
        inside = np.zeros(len(part.data) + 1, np.int8)
        inside[1:] = IN_TERM[part.data]
        change = np.diff(inside)
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        yield Words(part.row, part.data, part.offsets, starts, ends, np.searchsorted(starts, part.offsets))


@dataclass
class Query:
    """One query's terms, as places in the list of all terms asked for, and their weights.

    ``columns`` tells for each term where all of the query's terms stand in
    the summaries of that term's blocks.
    """

    item: int
    terms: np.ndarray
    weights: np.ndarray
    columns: list[np.ndarray]


def asked_together(terms: list[np.ndarray]) -> dict[int, np.ndarray]:
    """For each term all terms that some query asks for along with it; only these matter in its summaries."""
    pairs = np.unique(np.concatenate([np.stack([np.repeat(part, len(part)), np.tile(part, len(part))], 1) for part in terms]), axis=0)
    found, starts = np.unique(pairs[:, 0], return_index=True)
    return dict(zip(found.tolist(), np.split(pairs[:, 1], starts[1:]), strict=True))


def similar_groups(impacts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A group for each document of a shard: the most similar one of a few evenly spaced documents."""
    chosen = impacts[:: max(1, len(impacts) // 16)] * weights.astype(np.float32)
    chosen /= np.sqrt((chosen**2).sum(1))[:, None] + 1
    return np.concatenate([(impacts[at : at + 512].astype(np.float32) @ chosen.T).argmax(1) for at in range(0, len(impacts), 512)])


class Shard:
    """Documents of one shard with blocked posting lists.

    ``impacts`` has a row for each document and a column for each term;
    ``summarised`` names the terms that a term's summaries cover.
    """

    def __init__(self, impacts: np.ndarray, weights: np.ndarray, summarised: dict[int, np.ndarray]):
        groups = similar_groups(impacts, weights)
        # Documents of a group lie side by side, so each posting list does too.
        self.order = np.argsort(groups, kind="stable")
        groups = groups[self.order]
        self.impacts = np.ascontiguousarray(impacts[self.order])
        by_term = np.ascontiguousarray(self.impacts.T)
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for term, others in summarised.items():
            documents = by_term[term].nonzero()[0]
            if len(documents):
                starts, lengths = runs(groups[documents])
                self.blocks[term] = documents, lengths, np.maximum.reduceat(by_term[others[:, None], documents], starts, axis=1)

    def best(self, query: Query, k: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the ``k`` best, given that scores below ``last`` can't be."""
        known = [(self.blocks[term], columns) for term, columns in zip(query.terms.tolist(), query.columns, strict=True) if term in self.blocks]
        scores = np.full(len(self.impacts), -1, np.int64)
        bounds = [query.weights @ summary[columns] for (_, _, summary), columns in known]

        def score(least: int, below: int) -> None:
            """Score the documents of all blocks whose bound is at least ``least`` and under ``below``."""
            wanted = np.zeros(len(scores), bool)
            for ((documents, lengths, _), _), bound in zip(known, bounds, strict=True):
                if bound.max() >= least:
                    chosen = (bound >= least) & (bound < below)
                    wanted[documents[np.repeat(chosen, lengths)]] = True
            new = (wanted & (scores < 0)).nonzero()[0]
            scores[new] = self.impacts[new[:, None], query.terms] @ query.weights

        highest = max((int(bound.max()) for bound in bounds), default=0)
        # Promising blocks first: what they hold raises the bar for the others.
        bar = max(last, highest * 3 // 4)
        if highest >= last:
            score(bar, highest + 1)
            if (scores > 0).sum() >= k:
                last = max(last, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
            if last < bar:
                score(last, bar)
        found = ((scores > 0) & (scores >= last)).nonzero()[0]
        return self.order[found], scores[found]


def counted(documents: DataFrame, key: str, text: str, hashes: np.ndarray) -> DataFrame:
    """Per document its number of terms, and which of the terms asked for it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in terms_of(batch.column("text")):
                found = part.hashes()
                place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                asked = hashes[place] == found if len(hashes) else np.zeros(len(found), bool)
                pairs, times = np.unique(part.owners[asked] * max(len(hashes), 1) + place[asked], return_counts=True)
                owners, terms = np.divmod(pairs, max(len(hashes), 1))
                offsets = np.searchsorted(owners, np.arange(len(part.counts) + 1)).astype(np.int32)
                yield pa.record_batch([
                    batch.column("id").slice(part.row, len(part.counts)), pa.array(part.counts.astype(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(terms.astype(np.int32))), pa.ListArray.from_arrays(offsets, pa.array(times)),
                ], ["id", "length", "terms", "times"])

    rows = documents.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "id long, length long, terms array<int>, times array<long>")


def search(documents: DataFrame, items: list[tuple[int, list[bytes]]], k: int, key: str, text: str) -> DataFrame:
    """The ``k`` best documents for each of a bounded list of queries, given as ids and distinct terms."""
    spark = documents.sparkSession
    words = sorted({term for _, terms in items for term in terms})
    one = pa.array([" ".join(["", *[word.decode() for word in words]])])
    hashes = next(iter(terms_of(one))).hashes()
    order = np.argsort(hashes)
    hashes, place = hashes[order], dict(zip([words[i] for i in order.tolist()], range(len(words)), strict=True))
    index = stored(counted(documents, key, text, hashes), "term-counts")
    total, length = index.filter("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(words), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * held + 1))) for held in holding.tolist()], np.int64)
    if not total or not words:
        return spark.createDataFrame([], "item long, id long, score long")
    places = [np.array(sorted(place[term] for term in terms), np.int64) for _, terms in items]
    together = asked_together(places)
    queries = [Query(item, mine, weights[mine], [np.searchsorted(together[term], mine) for term in mine.tolist()]) for (item, _), mine in zip(items, places, strict=True)]
    shard_size = min(4096, SHARD_CELLS // max(len(words), 1) + 1)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            for at in range(0, len(batch), shard_size):
                part = batch.slice(at, shard_size)
                ids, lengths = part.column("id").to_numpy(), part.column("length").to_numpy()
                lists = part.column("terms")
                owners = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                # Whole-number arithmetic of Python: the product of a length and all documents may pass 64 bits.
                spread = np.array([10 + 90 * n * total // length for n in lengths.tolist()], np.int64)
                times = part.column("times").flatten().to_numpy()
                impacts = np.zeros((len(part), len(words)), np.int32)
                impacts[owners, lists.flatten().to_numpy()] = 1_000_000_000 * times // (1000 * times + 8 * spread[owners])
                shard = Shard(impacts, weights, together)
                for number, query in enumerate(queries):
                    known_ids, known_scores = best[number]
                    found, scores = shard.best(query, k, int(known_scores[-1]) if len(known_scores) == k else 1)
                    both_ids, both = np.concatenate([known_ids, ids[found]]), np.concatenate([known_scores, scores])
                    keep = np.lexsort((both_ids, -both))[:k]
                    best[number] = both_ids[keep], both[keep]
        for query, (ids, scores) in zip(queries, best, strict=True):
            yield pa.record_batch([pa.array([query.item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item", "id", "score"])

    return index.filter("size(terms) > 0").mapInArrow(rank, "item long, id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each query.

    A term is a run of letters, digits and characters beyond ASCII; A to Z
    count as lower case.  Rare terms weigh more, and repeats within a
    document count less and less, the less so the longer the document is.
    Returns the query's key, ``rank`` from 1, the document's key and
    ``score``; equal scores go to the smaller key.  Only scores above 0
    count, so null or blank texts and unshared terms give no rows.  Rows with
    a null key are left out; queries that share a key are one query over all
    their terms; a document key that occurs twice may take two ranks.

    Documents are counted once for every 2048 queries, and a task holds up to
    4096 documents by the terms of those queries.
    """
    lowered = F.translate(query_text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = queries.filter(F.col(query_key).isNotNull()).select(F.col(query_key).cast("long").alias("item"), F.explode(F.regexp_extract_all(lowered, F.lit(f"({TERM})"), F.lit(1))).alias("term")).distinct()
    groups = asked.select("item").distinct().count() // QUERIES_AT_ONCE + 1
    found = None
    for group in range(groups):
        mine = asked.filter(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).groupBy("item").agg(F.collect_list("term").alias("terms"))
        items = [(row["item"], [term.encode() for term in row["terms"]]) for row in mine.collect()]
        part = search(documents, items, k, key, text)
        found = part if found is None else found.union(part)
    best = W.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(F.col("item").alias(query_key), "rank", F.col("id").alias(key), "score")
