"""Cut passages out of documents that an earlier document also holds.

A passage counts from ``length`` bytes on, so the question is which strings of
that length also start in a document with a smaller key.  Each such string
has an anchor: the least hash of its short substrings.  Equal strings have
equal anchors, so only strings whose anchor occurs in two documents can
repeat.  Those are dealt out by anchor, and each shard sorts the suffixes of
its strings to find equal ones.

Documents travel in packed chunks of about two megabytes, and a chunk sends an
anchor once however many of its documents hold it.  Documents whose whole text
an earlier one has are found by digest first and take no part in the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lorehouse.llm.storage import stored
from lorehouse.llm.suffixes import common_prefixes, runs, suffix_array
from lorehouse.llm.words import Words, words_of

CHUNK_BYTES = 2 << 20
SHARD_BYTES = 4 << 20
#: Strings that start side by side and share an anchor stay together, up to this many.
TOGETHER = 60
#: An anchor in more chunks than this has its strings dealt out one by one.
CROWDED = 1 << 17
#: Hashes are worked out for this many places at a time, which stay in the processor's cache.
STRETCH = 1 << 15
NO_KEY = np.iinfo(np.int64).max


def packed(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Documents in compressed chunks, numbered, with each document's place in order and digest."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            starts, counts = runs(np.cumsum(sizes.astype(np.int64)) // CHUNK_BYTES)
            for start, count in zip(starts.tolist(), counts.tolist(), strict=True):
                part, sink = batch.slice(start, count), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(part)
                digests = pa.array([blake2b(text.as_buffer() or b"", digest_size=16).digest() for text in part.column("text")], pa.binary())
                listed = pa.StructArray.from_arrays([pc.fill_null(part.column("id"), NO_KEY), digests], ["document", "digest"])
                yield pa.record_batch([
                    pa.array([int(sizes[start : start + count].sum())], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                    pa.ListArray.from_arrays(np.array([0, count], np.int32), listed),
                ], ["bytes", "content", "digests"])

    chunks = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(pack, "bytes long, content binary, digests array<struct<document: long, digest: binary>>")
    return stored(chunks.withColumn("chunk", F.monotonically_increasing_id()), "chunks")


def unpacked(content: pa.Scalar) -> tuple[np.ndarray, pa.Array, Words]:
    """Order of a chunk's documents, their keys, and their bytes."""
    table = pa.ipc.open_stream(content.as_buffer()).read_all().combine_chunks()
    keys = table.column("id").combine_chunks()
    texts = table.column("text").combine_chunks()
    return pc.fill_null(keys, NO_KEY).to_numpy(zero_copy_only=False), keys, next(words_of(texts, lower=False, most_bytes=1 << 62))


def least_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes the least hash of its substrings of two fifths of that length."""
    short = length * 2 // 5
    wanted = length - short + 1
    if len(data) < length:
        return np.zeros(0, np.uint64)
    # The eight bytes from each place on, read as one number.
    eights = np.ndarray(len(data) - 7, np.uint64, np.ascontiguousarray(data), strides=(1,))
    places = [*range(0, short - 8, 8), short - 8]
    out = np.empty(len(data) - length + 1, np.uint64)
    for at in range(0, len(out), STRETCH):
        size = min(STRETCH, len(out) - at) + wanted - 1
        mixed = np.zeros(size, np.uint64)
        for number, place in enumerate(places):
            mixed += eights[at + place : at + place + size]
            mixed *= np.uint64(0x9E3779B97F4A7C15 + 2 * number)
            mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        span = 1
        while 2 * span <= wanted:
            mixed, span = np.minimum(mixed[:-span], mixed[span:]), 2 * span
        if span < wanted:
            mixed = np.minimum(mixed[: span - wanted], mixed[wanted - span :])
        out[at : at + len(mixed)] = mixed
    return out


def anchored(part: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups of strings that start side by side in one document and share an anchor.

    Returns the anchors, where the groups start, how many strings they hold
    and the place of their document in the chunk.
    """
    least = least_hashes(part.data, length)
    starts = np.union1d((least[1:] != least[:-1]).nonzero()[0] + 1, part.offsets[:-1][part.offsets[:-1] < len(least)])
    owner = np.searchsorted(part.offsets, starts, "right") - 1
    counts = np.minimum(np.append(starts[1:], len(least)), part.offsets[owner + 1] - length) - starts
    times = np.maximum(-(-counts // TOGETHER), 0)
    step = (np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)) * TOGETHER
    starts, owner, counts = np.repeat(starts, times), np.repeat(owner, times), np.minimum(np.repeat(counts, times) - step, TOGETHER)
    return least[starts].view(np.int64), starts + step, counts, owner


def slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Stretches of ``data`` as an array of byte strings."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    taken = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(taken))])


def least_by(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The least value of each group, groups being numbered from 0."""
    order = np.argsort(groups, kind="stable")
    return np.minimum.reduceat(values[order], runs(groups[order])[0]) if len(groups) else values


def repeated_starts(bodies: pa.Array, documents: np.ndarray, length: int) -> np.ndarray:
    """For each byte of ``bodies``, whether the string of ``length`` that starts there also starts in a body of a smaller document."""
    sizes = pc.binary_length(bodies).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes + 1)
    text = np.ones(int(ends[-1]) + 1, np.uint16)
    kept = np.ones(len(text), bool)
    kept[ends - 1] = kept[-1] = False
    offsets = np.frombuffer(bodies.buffers()[1], np.int64)[bodies.offset :]
    text[kept] = np.frombuffer(bodies.buffers()[2], np.uint8)[offsets[0] : offsets[len(bodies)]].astype(np.uint16) + 2
    text[-1] = 0
    order = suffix_array(text)
    shared = common_prefixes(text, order, 1)[order]
    owner = np.append(np.repeat(documents, sizes + 1), NO_KEY)
    starts = np.flatnonzero(np.append(True, shared[1:] < length))
    first = np.repeat(np.minimum.reduceat(owner[order], starts), np.diff(starts, append=len(order)))
    out = np.zeros(len(text), bool)
    out[order] = first < owner[order]
    return out[kept]


def compared(table: pa.Table, length: int) -> pa.Table:
    """Which strings of one shard also start in a smaller document, as bits of each row's ``windows`` strings."""
    table = table.combine_chunks()
    windows, documents = table.column("windows").to_numpy(), table.column("document").to_numpy()
    every = (np.int64(1) << windows.astype(np.int64)) - 1
    open_rows = np.flatnonzero(table.column("body").is_valid().to_numpy())
    if len(open_rows):
        column = table.column("body").combine_chunks().take(pa.array(open_rows)).cast(pa.large_binary()).dictionary_encode()
        body, bodies = column.indices.to_numpy(), column.dictionary
        first = least_by(body, documents[open_rows])
        example = np.zeros(len(bodies), np.int64)
        example[body] = open_rows
        bits = np.zeros(len(bodies), np.int64)
        _, anchors = np.unique(table.column("anchor").to_numpy()[example], return_inverse=True)
        unsure = np.flatnonzero(np.bincount(anchors)[anchors] > 1)
        if len(unsure):
            some = bodies.take(pa.array(unsure))
            sizes = pc.binary_length(some).to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            count = windows[example[unsure]].astype(np.int64)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            found = repeated_starts(some, first[unsure], length)[np.repeat(starts, count) + place]
            bits[unsure] = np.add.reduceat(found.astype(np.int64) << place, np.cumsum(count) - count)
        every[open_rows] = np.where(documents[open_rows] > first[body], every[open_rows], bits[body])
    told = every != 0
    return pa.table({"chunk": table.column("chunk").to_numpy()[told], "start": table.column("start").to_numpy()[told], "bits": every[told]})


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Each document without the bytes of passages that also start in a document with a smaller key.

    Texts are taken as UTF-8 bytes and compared as they came; passages have
    ``length`` bytes (20 at least) or more and never cross documents.  Returns the key,
    ``n_bytes``, ``n_removed``, ``n_spans`` (separate cuts) and ``kept``, the
    remaining bytes, which may begin or end within a character.  Null texts
    are empty.  Documents with equal keys keep what they share with each
    other; a null key counts as the greatest.  Other columns aren't returned.
    """
    if length < 20:
        raise ValueError("passages need 20 bytes or more")
    chunks = packed(documents, key, text)
    total = chunks.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    shards = total // SHARD_BYTES + 1

    # Small data with much work on it: as many tasks as shards, which Spark would else merge by their size.
    dealt = lambda rows, by: rows.repartition(shards, by).groupBy(by)
    texts = dealt(chunks.select("chunk", "content"), "chunk")
    listed = chunks.select("chunk", F.posexplode("digests").alias("place", "at")).select("chunk", "place", "at.document", "at.digest")
    firsts = listed.groupBy("digest").agg(F.min("document").alias("first"), F.count("*").alias("holders")).filter("holders > 1").drop("holders")
    copies = stored(listed.join(firsts, "digest").filter("document > first").select("chunk", "place"), "copies")

    def anchors(chunk: pa.Table, copies: pa.Table) -> pa.Table:
        number, content = chunk.column("chunk")[0], chunk.column("content")[0]
        found, _, _, owner = anchored(unpacked(content)[2], length)
        new = ~np.isin(owner, copies.column("place").to_numpy())
        found, owner = found[new], owner[new]
        order = np.argsort(found, kind="stable")
        starts, counts = runs(found[order])
        several = owner[order][starts] != owner[order][starts + counts - 1]
        return pa.table({"anchor": found[order][starts], "several": several, "chunk": pa.repeat(number, len(starts))})

    same = W.partitionBy("anchor")
    shared = (
        texts.cogroup(dealt(copies, "chunk")).applyInArrow(anchors, "anchor long, several boolean, chunk long")
        .select("chunk", "anchor", F.count("*").over(same).alias("holders"), F.bool_or("several").over(same).alias("several"))
        .filter("holders > 1 or several").select("chunk", "anchor", (F.col("holders") > CROWDED).alias("crowded"))
    )

    def candidates(chunk: pa.Table, known: pa.Table) -> pa.Table:
        if not len(chunk) or not len(known):
            return pa.table({name: pa.array([], kind) for name, kind in fields.items()})
        keys, _, part = unpacked(chunk.column("content")[0])
        found, starts, windows, owner = anchored(part, length)
        order = np.argsort(known.column("anchor").to_numpy())
        names, crowded = known.column("anchor").to_numpy()[order], known.column("crowded").to_numpy()[order]
        place = np.minimum(np.searchsorted(names, found), len(names) - 1)
        kept = names[place] == found
        found, starts, windows, owner, crowded = found[kept], starts[kept], windows[kept], owner[kept], crowded[place][kept]
        if crowded.any():
            times = np.where(crowded, windows, 1)
            step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            found, starts, windows, owner, crowded = (np.repeat(values, times) for values in (found, starts, windows, owner, crowded))
            starts, windows = starts + step, np.where(crowded, 1, windows)
            found = np.where(crowded, part.hashes(starts, starts + length).view(np.int64), found)
        bodies = slices(part.data, starts, windows + length - 1)
        body = bodies.dictionary_encode().indices.to_numpy()
        settled = keys[owner] > least_by(body, keys[owner])[body]
        number = chunk.column("chunk")[0].as_py()
        return pa.table({
            "shard": np.where(settled, number + starts, found) % shards, "chunk": np.full(len(found), number), "start": starts, "windows": windows,
            "anchor": found, "document": keys[owner], "body": pc.if_else(pa.array(settled), pa.scalar(None, pa.large_binary()), bodies).cast(pa.binary()),
        })

    fields = {"shard": pa.int64(), "chunk": pa.int64(), "start": pa.int64(), "windows": pa.int64(), "anchor": pa.int64(), "document": pa.int64(), "body": pa.binary()}
    strings = texts.cogroup(dealt(shared, "chunk")).applyInArrow(candidates, "shard long, chunk long, start long, windows long, anchor long, document long, body binary")
    told = dealt(strings, "shard").applyInArrow(lambda table: compared(table, length), "chunk long, start long, bits long")

    def cut(chunk: pa.Table, told: pa.Table) -> pa.Table:
        _, keys, part = unpacked(chunk.column("content")[0])
        starts, bits = told.column("start").to_numpy(), told.column("bits").to_numpy()
        whole = -1 - starts[starts < 0]
        rows, steps = (bits[:, None] >> np.arange(TOGETHER) & 1).nonzero()
        at = starts[rows] + steps
        change = np.bincount(at, minlength=len(part.data) + 1) - np.bincount(at + length, minlength=len(part.data) + 1)
        removed = np.cumsum(change[:-1]) > 0
        for place in whole[np.diff(part.offsets)[whole] > length].tolist():
            removed[part.offsets[place] : part.offsets[place + 1] - 1] = True
        gone = np.concatenate([[0], np.cumsum(removed)])
        spans = np.concatenate([[0], np.cumsum(removed & ~np.concatenate([[False], removed[:-1]]))])
        sizes, cuts = np.diff(part.offsets) - 1, np.diff(gone[part.offsets])
        kept = ~removed
        kept[part.offsets[1:] - 1] = False
        left = slices(part.data[kept], np.cumsum(sizes - cuts) - (sizes - cuts), sizes - cuts)
        return pa.table({"id": keys, "n_bytes": sizes, "n_removed": cuts, "n_spans": np.diff(spans[part.offsets]), "kept": left.cast(pa.binary())})

    # A copy's place goes along as a negative start.
    told = told.union(copies.select("chunk", (-1 - F.col("place")).cast("long"), F.lit(0).cast("long")))
    out = texts.cogroup(dealt(told, "chunk")).applyInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", key)
