"""Text probability under a bigram model kept in a log-frequency Bloom filter.

Counts of word pairs are rounded down to powers of two, and a pair of level
``l`` is entered once for each level up to ``l``.  Asking for one level after
another until one is missing gives the count back, never too low and rarely
too high.  The filter has a fixed largest size and goes to every worker; it
holds the most frequent pairs.  The counts of all others are joined, as are
those of rare words, so the model grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lorehouse.llm.storage import stored
from lorehouse.llm.words import Words, hash_of, mix, words_of

#: No word holds these characters, so their hashes stand for the edges of a text.
END, START = np.uint64(hash_of(b"\n")), np.uint64(hash_of(b"\r"))
SHARDS, PROBES, BITS_PER_ENTRY = 256, 5, 12


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, of what precedes each, and where each text begins."""
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END)
    tokens[np.arange(len(words.starts)) + words.owners] = words.hashes()
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = START
    return tokens, before, first


def pair_hash(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(waiting: list) -> Iterator[pa.RecordBatch]:
        for order, grams in enumerate(zip(*waiting, strict=True), 1):
            found, counts = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), order, np.int8)), pa.array(found.view(np.int64)), pa.array(counts)], ["size", "gram", "n"])

    waiting, held = [], 0
    for batch in batches:
        for words in words_of(batch.column(0)):
            tokens, before, _ = tokens_of(words)
            waiting.append((tokens, pair_hash(before, tokens)))
            held += len(tokens)
            if held > 4_000_000:
                yield from rows(waiting)
                waiting, held = [], 0
    if waiting:
        yield from rows(waiting)


@dataclass
class CountFilter:
    """Bits of a sharded Bloom filter; an n-gram's shard is the last byte of its hash."""

    bits: np.ndarray  # one row of bytes per shard
    least: int  # the lowest level of the n-grams that were entered

    @staticmethod
    def place(grams: np.ndarray, level: int, probe: int, width: int) -> np.ndarray:
        """The bit, within a shard of ``width`` bits, that stands for a level of each n-gram."""
        value = mix(grams + np.uint64(PROBES * level + probe))
        return ((value >> np.uint64(32)) * np.uint64(width)) >> np.uint64(32)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The level of each n-gram; 0 for one that was never entered."""
        found, alive, level = np.zeros(len(grams), np.int64), np.arange(len(grams)), 1
        shards = (grams & np.uint64(SHARDS - 1)).astype(np.int64)
        while len(alive):
            # Most absent n-grams fail an early probe and are not looked at again.
            for probe in range(PROBES):
                place = self.place(grams[alive], level, probe, self.bits.shape[1] * 8)
                held = self.bits[shards[alive], (place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)
                alive = alive[held & 1 > 0]
            found[alive] = level
            level += 1
        return np.where(found < self.least, 0, found)


def build_filter(grams: DataFrame, most_bytes: int) -> CountFilter:
    """Enter n-grams by their counts ``n``.

    Where all of them would overfill ``most_bytes``, those below the filter's
    ``least`` level stay out and have to be looked up in ``grams``.
    """
    level = F.length(F.bin("n"))
    sizes = grams.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).collect()
    entries = lambda least: sum(row["level"] * row["rows"] for row in sizes if row["level"] >= least)
    least = 1
    while entries(least) * BITS_PER_ENTRY > most_bytes * 8:
        least += 1
    width = entries(least) * BITS_PER_ENTRY // SHARDS // 8 * 8 + 64
    kept = grams.filter(level >= least).select("gram", level.alias("level"), F.col("gram").bitwiseAND(F.lit(SHARDS - 1)).alias("shard"))

    def enter(table: pa.Table) -> pa.Table:
        hashes, levels = table.column("gram").to_numpy().view(np.uint64), table.column("level").to_numpy()
        bits = np.zeros(width, bool)
        for current in range(1, int(levels.max()) + 1):
            held = hashes[levels >= current]
            for probe in range(PROBES):
                bits[CountFilter.place(held, current, probe, width).astype(np.int64)] = True
        return pa.table({"shard": table.column("shard")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    out = np.zeros((SHARDS, width // 8), np.uint8)
    for row in kept.groupBy("shard").applyInArrow(enter, "shard long, bits binary").toLocalIterator():
        out[row["shard"]] = np.frombuffer(row["bits"], np.uint8)
    return CountFilter(out, least)


def text_scores(
    documents: DataFrame, training: DataFrame, key: str = "doc_id", filter_bytes: int = 1 << 26, common_words: int = 1 << 18, weight: float = 30.0
) -> DataFrame:
    """The log10 probability of every text, learned from the texts of ``training``.

    Returns the key, ``n_tokens`` (words and one end), ``n_known`` (those seen
    in training), ``train_tokens``, ``base_score`` (single words with one
    added to each count) and ``score``.  The model draws a word's share after
    the word before it towards its overall share, which counts as ``weight``
    observations.  A null text is empty and consists of its end.  With
    nothing to learn from, all counts are zero.

    Word counts are exact: those of the ``common_words`` most frequent words
    go to every worker, the others are joined.  Pair counts come from a
    filter of up to ``filter_bytes``, rounded; those of pairs that it has no
    room for are joined and exact.
    """
    spark = documents.sparkSession
    counted = training.select("text").mapInArrow(_counted, "size byte, gram long, n long").groupBy("size", "gram").agg(F.sum("n").alias("n"))
    grams = stored(counted, "grams")
    singles = grams.filter("size = 1").select(F.col("gram").alias("word"), F.col("n").alias("seen"))
    pairs = grams.filter("size = 2").select("gram", "n")
    total, distinct = singles.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    common = singles.orderBy(F.desc("seen"), "word").limit(common_words).toArrow()
    order = np.argsort(common.column("word").to_numpy().view(np.uint64))
    frequent = build_filter(pairs, filter_bytes)
    shared = spark.sparkContext.broadcast(
        (frequent, np.append(common.column("word").to_numpy().view(np.uint64)[order], np.uint64(0)), np.append(common.column("seen").to_numpy()[order], 0))
    )
    floor, whole = float(total + distinct + 1), frequent.least == 1

    # With c(w) and c(v, w) for counts, the chance of w after v is
    #   (c(v, w) + weight * (c(w) + 1) / floor) / (c(v) + weight).
    # Every word but the end comes before another one, and texts begin as often as they end.  So the logarithms add up to
    # one term for each word and, where c(v, w) > 0, one for the pair: log(1 + c(v, w) * floor / weight / (c(w) + 1)).
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, words_known, times = shared.value
        for batch in batches:
            for words in words_of(batch.column(2)):
                tokens, before, first = tokens_of(words)
                size = len(first) - 1
                owners = np.repeat(np.arange(size), np.diff(first))
                kinds, place = np.unique(tokens, return_inverse=True)
                at = np.searchsorted(words_known[:-1], kinds)
                own = np.where(words_known[at] == kinds, times[at], 0)[place]
                context = np.empty_like(own)
                context[1:] = own[:-1]
                context[first[:-1]] = own[first[1:] - 1]
                grams = pair_hash(before, tokens)
                level = counts.levels(grams)
                lowest = np.where(level > 0, 2.0 ** (level - 1), 0.0)
                # Counts of a level are 1.4 times its lowest one on average, but no pair is more frequent than its words.
                pair = np.where((level > 1) & (context > 0), np.minimum(lowest * 1.4, context), lowest)
                rare, missing = own == 0, (level == 0) & (not whole)
                base = np.where(rare, 0.0, np.log10((own + 1) / floor))
                full = np.where(rare, 0.0, base + np.log10(weight / (own + weight)) + np.log10(1 + np.minimum(pair, own) * floor / weight / (own + 1)))
                rows = batch.column(0).slice(words.row, size)
                spread, zeros, nothing = pa.array(mix(rows.to_numpy().view(np.uint64)).view(np.int64)), pa.array(np.zeros(size, np.int64)), pa.array(np.zeros(size))
                summary = [np.diff(first), np.bincount(owners, ~rare, size).astype(np.int64), np.bincount(owners, base, size), np.bincount(owners, full, size)]
                yield pa.RecordBatch.from_arrays([rows, batch.column(1).slice(words.row, size), pa.nulls(size, pa.int64()), spread, zeros, zeros, nothing, *map(pa.array, summary)], names)
                asked = np.flatnonzero(rare | missing)
                asked = asked[np.lexsort((grams[asked], owners[asked]))]
                new = np.flatnonzero(np.append(True, (np.diff(owners[asked]) != 0) | (grams[asked][1:] != grams[asked][:-1]))[: len(asked)])
                repeats, asked = np.diff(np.append(new, len(asked))), asked[new]
                zeros, nothing = pa.array(np.zeros(len(asked), np.int64)), pa.array(np.zeros(len(asked)))
                columns = [pa.array(tokens[asked].view(np.int64), mask=~rare[asked]), pa.array(grams[asked].view(np.int64)), pa.array(repeats), pa.array(own[asked]), pa.array(pair[asked], mask=missing[asked])]
                yield pa.RecordBatch.from_arrays([rows.take(pa.array(owners[asked])), pa.nulls(len(asked), batch.column(1).type), *columns, zeros, zeros, nothing, nothing], names)

    kind = documents.schema[key].dataType
    names = ["row", "key", "word", "gram", "repeats", "own", "pair", "n_tokens", "n_known", "base_score", "score"]
    schema = T.StructType([T.StructField(name, kind if name == "key" else T.DoubleType() if name == "pair" or name.endswith("score") else T.LongType()) for name in names])
    scored = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), "text").mapInArrow(score, schema), "scored")

    seen, repeats = F.coalesce("seen", F.lit(0)), F.col("repeats")
    base = repeats * F.log10((seen + 1) / F.lit(floor))
    rare = scored.filter("word is not null").join(singles, "word", "left").withColumns(
        {"own": seen, "n_known": F.when(seen > 0, repeats).otherwise(0), "base_score": base, "score": base + repeats * F.log10(F.lit(weight) / (seen + weight))}
    )
    looked_up = scored.filter("word is null").select(names).union(rare.select(names))
    if not whole:
        others = pairs.filter(F.length(F.bin("n")) < frequent.least)
        looked_up = looked_up.join(others, "gram", "left").withColumn("pair", F.coalesce("pair", "n"))
    # Where the word is common and the pair in the filter, the summary holds the pair's term already.
    gain = repeats * F.log10(1 + F.least(F.coalesce("pair", F.lit(0.0)), "own") * floor / weight / (F.col("own") + 1))
    return (
        looked_up.groupBy("row")
        .agg(
            F.max("key").alias(key),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            F.sum("base_score").alias("base_score"),
            F.sum(F.col("score") + gain).alias("score"),
        )
        .drop("row")
    )
