"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority over the hashes of a text's word
shingles.  Fingerprints that differ in few bits are found with the pigeonring
principle: cut both into segments on a ring, and from some segment on, the
differences summed over the next 1, 2, 3, ... segments never exceed their
share of the allowed distance.  The first segments of such a chain have a
share below one bit, so they are equal and serve as the join key; the rest of
the chain is checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lorehouse.llm.components import connected_components
from lorehouse.llm.storage import stored
from lorehouse.llm.words import IS_SPACE, words_of

SEGMENTS = 16
CROWD = 64
#: Hashes whose bits are counted at once, and bytes of text that are hashed at once.
HASHES_AT_ONCE, BYTES_AT_ONCE = 1 << 14, 1 << 19


def fingerprints_of(texts: pa.Array, shingle: int = 3, seed: int = 42) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text; zero for a text without words."""
    prints = np.zeros(len(texts), np.uint64)
    for words in words_of(texts, most_bytes=BYTES_AT_ONCE):
        space = IS_SPACE[words.data]
        keep = ~space
        keep[words.ends] = True
        places = np.cumsum(keep) - 1
        joined = np.where(space, np.uint8(32), words.data)[keep].tobytes()
        counts = words.counts
        whole = np.minimum(counts, shingle)
        heads = np.where(counts > 0, counts - whole + 1, 0)
        firsts = np.repeat(words.first[:-1] - np.cumsum(heads) + heads, heads) + np.arange(heads.sum())
        lasts = firsts + np.repeat(whole, heads) - 1
        begins, ends = places[words.starts[firsts]].tolist(), places[words.ends[lasts]].tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[b:e], seed) for b, e in zip(begins, ends, strict=True)], ">u8")
        owners, ones = np.repeat(np.arange(len(heads)), heads), np.zeros((len(heads), 64), np.int64)
        for begin in range(0, len(hashes), HASHES_AT_ONCE):
            part = owners[begin : begin + HASHES_AT_ONCE]
            edges = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            bits = np.unpackbits(hashes[begin : begin + HASHES_AT_ONCE].view(np.uint8)).reshape(-1, 64)
            ones[part[edges]] += np.add.reduceat(bits, edges, axis=0, dtype=np.int64)
        majority = np.packbits(2 * ones > heads[:, None], axis=1)
        prints[words.row : words.row + len(heads)] = majority.view(">u8").ravel()
    return prints


def fingerprints(documents: DataFrame, key: str = "doc_id", shingle: int = 3, seed: int = 42) -> DataFrame:
    """The key and the fingerprint, as a signed long, of each document."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprints_of(batch.column(1), shingle, seed)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["key", "print"])

    kind = documents.schema[key].dataType
    schema = T.StructType([T.StructField("key", kind), T.StructField("print", T.LongType())])
    return documents.select(F.col(key).alias("key"), "text").mapInArrow(fingerprint, schema)


def _within(difference: Column, bits: int) -> Column:
    """The chain from the first segment on stays within its budgets, and so does the whole."""
    width = 64 // SEGMENTS
    budgets = [length * bits // SEGMENTS for length in range(1, SEGMENTS + 1)] + [64]
    checks = [F.bit_count(F.shiftrightunsigned(difference, 64 - (i + 1) * width)) <= budgets[i] for i in range(SEGMENTS) if budgets[i] < budgets[i + 1]]
    kept = checks[0]
    for check in checks[1:]:
        kept = kept & check
    return kept


def close_prints(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints differing in at most ``bits`` bits.

    ``prints`` has one column, ``print``.  Where many fingerprints share the
    start of a chain and up to two bits may differ, they are not compared in
    pairs: two of them are close exactly if changing at most one bit of each
    can make them equal, so all that share such a variant link to the
    smallest one among them.
    """
    width = 64 // SEGMENTS
    equal = SEGMENTS if not bits else (SEGMENTS - 1) // bits
    turned = [
        F.struct(F.lit(i).alias("start"), (F.shiftleft("print", i * width).bitwiseOR(F.shiftrightunsigned("print", 64 - i * width)) if i else F.col("print")).alias("ring"))
        for i in range(SEGMENTS)
    ]
    chains = prints.distinct().select("print", F.inline(F.array(*turned))).withColumn("chain", F.shiftrightunsigned("ring", 64 - equal * width))
    crowds = chains.groupBy("start", "chain").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    chains = stored(chains.join(crowds, ["start", "chain"]), "chains")
    few = chains if bits != 2 else chains.filter(F.col("crowd") <= CROWD)
    left, right = few.select("start", "chain", "ring", F.col("print").alias("a")), few.select("start", "chain", F.col("ring").alias("other"), F.col("print").alias("b"))
    links = left.join(right, ["start", "chain"]).filter((F.col("a") > F.col("b")) & _within(F.col("ring").bitwiseXOR(F.col("other")), bits)).select("a", "b")
    if bits == 2:
        changes = F.array(F.lit(0).cast("long"), *(F.lit(1 << i) .cast("long") for i in range(64 - equal * width)))
        variants = chains.filter(F.col("crowd") > CROWD).select("start", "print", "ring", F.explode(changes).alias("change"))
        variants = variants.select("start", F.col("ring").bitwiseXOR(F.col("change")).alias("variant"), "print")
        lowest = variants.groupBy("start", "variant").agg(F.min("print").alias("b"), F.count("*").alias("n")).filter("n > 1")
        links = links.union(variants.join(lowest, ["start", "variant"]).filter("print > b").select(F.col("print").alias("a"), "b"))
    return links


def near_duplicates(documents: DataFrame, key: str = "doc_id", shingle: int = 3, bits: int = 2) -> DataFrame:
    """The key, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of each document.

    Documents link when their fingerprints differ in at most ``bits`` bits;
    the component id is the smallest key that can be reached by links.  Null,
    empty and blank texts have fingerprint zero and link like any other.
    Documents with equal fingerprints are one node of the graph.
    """
    prints = stored(fingerprints(documents, key, shingle), "prints")
    lowest = prints.groupBy("print").agg(F.min("key").alias("low"))
    parts = connected_components(close_prints(lowest.select("print"), bits))
    groups = lowest.join(parts, F.col("print") == F.col("node"), "left").select("print", "low", F.coalesce("component", "print").alias("part"))
    smallest = groups.groupBy("part").agg(F.min("low").alias("component_id"))
    found = groups.join(smallest, "part").select("print", "component_id")
    return prints.join(found, "print").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each(documents: DataFrame, key: str = "doc_id", shingle: int = 3, bits: int = 2) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller key."""
    kept = near_duplicates(documents, key, shingle, bits).filter(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("kept_key"))
    return documents.join(kept, F.col(key).eqNullSafe(F.col("kept_key")), "left_semi")
