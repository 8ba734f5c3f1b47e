"""Encode texts as SentencePiece ids of an existing vocabulary, and decode them.

Texts are cut wherever no piece of the vocabulary spans the cut, and each
distinct part is segmented once: its substrings are joined to the piece
table, the matches are grouped by part into a lattice, and a fold keeps the
best path to each position (Viterbi).  The segmentation with the highest sum
of piece scores wins, ties going to the longer last piece.  A part of over
``LONGEST_PART`` bytes, which no natural text has, is segmented in stretches
of that length.  Any SentencePiece
decoder for the vocabulary turns the ids back into the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lorehouse.llm.storage import stored
from lorehouse.llm.words import Words

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
PART_ROWS = 40_000
LONGEST_PART = 400
#: Costs are counted in ten-thousandths of a score.
UNIT, COST_BITS = 10_000, 40


@dataclass
class Vocabulary:
    """Pieces with a plain space for the space symbol, their scores, and the ids of single bytes."""

    pieces: list[str]
    scores: list[float]
    plain: list[int]
    byte_ids: list[int]
    unknown: int

    @staticmethod
    def load(model_file: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        if max(map(model.get_score, every)) > 0:
            raise ValueError("piece scores above zero are not supported")
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)}
        by_byte = {model.id_to_piece(i): i for i in every if model.is_byte(i)}
        byte_ids = [by_byte.get(f"<0x{value:02X}>", model.unk_id()) for value in range(256)]
        pieces = [model.id_to_piece(i).replace(SPACE, " ") for i in every]
        if max(map(len, pieces)) > 30:
            special |= {i for i in every if len(pieces[i]) > 30}
        return Vocabulary(pieces, [model.get_score(i) for i in every], [i for i in every if i not in special], byte_ids, model.unk_id())

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.pieces[i], cost) for i, cost in zip(self.plain, self.costs(), strict=True)], "piece string, cost long")

    def costs(self) -> list[int]:
        return [min((1 << COST_BITS - 1) - 1, round(-self.scores[i] * UNIT)) for i in self.plain]

    def trace(self, part: str, best: list[int], known: dict[str, int]) -> list[int]:
        """The ids along the best path through a part, as ``segment`` gives it."""
        ids, end = [], len(part)
        while end:
            begin = end - 31 + (best[end] & 31)
            own = known.get(part[begin:end])
            ids += [own] if own is not None else [self.byte_ids[value] for value in reversed(part[begin:end].encode())]
            end = begin
        return ids[::-1]

    def joined(self) -> np.ndarray:
        """For each two bytes whether some piece holds one after the other, or one character may."""
        out = np.zeros((256, 256), bool)
        out[:, 0x80:0xC0] = True
        for i in self.plain:
            data = np.frombuffer(self.pieces[i].encode(), np.uint8)
            out[data[:-1], data[1:]] = True
        return out.ravel()

    def bytes_of(self) -> list[bytes]:
        """What each id stands for in a text."""
        out = [b""] * len(self.pieces)
        for i in self.plain:
            out[i] = self.pieces[i].encode()
        for value, i in enumerate(self.byte_ids):
            if i != self.unknown:
                out[i] = bytes([value])
        out[self.unknown] = " ⁇ ".encode()
        return out


def parts_of(texts: pa.Array, joined: np.ndarray, most_bytes: int = 1 << 19) -> Iterator[Words]:
    """The parts of consecutive texts, each text preceded by a space; null and empty texts have none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths + 1) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)] if len(texts) else []
    for begin, end in zip(cuts, cuts[1:], strict=False):
        spaces = pa.array(np.where(lengths[begin:end] > 0, " ", ""), pa.large_string())
        plain = pc.replace_substring(texts.slice(begin, end - begin), SPACE, " ")
        part = pc.binary_join_element_wise(spaces, plain, pa.scalar("", pa.large_string()))
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~joined[(data[:-1].astype(np.int32) << 8) | data[1:]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        for i in np.flatnonzero(np.diff(edges) > LONGEST_PART).tolist():
            for place in range(edges[i] + LONGEST_PART, edges[i + 1], LONGEST_PART):
                while data[place] & 0xC0 == 0x80:
                    place -= 1
                cut[place] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        yield Words(begin, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def segment(parts: DataFrame, vocabulary: Vocabulary, key: str = "part") -> DataFrame:
    """The best segmentation, ``best``, of the distinct non-empty strings in ``part``, by ``key``.

    A short ``key`` that tells the parts apart spares the lattice from
    carrying the text on every edge.

    ``best`` has a number for each position from 0: the cost of the best path
    to it (its score, negated and in ten-thousandths) and in the last five
    bits, counted down from 31, the length of the path's last piece.  One
    number per edge and position keeps the fold cheap, and of two numbers the
    smaller one is the better path.  A character that no piece begins with
    costs more than any piece.  A part may have up to 511 characters.
    """
    longest = max(len(vocabulary.pieces[i]) for i in vocabulary.plain)
    unknown = max(vocabulary.costs()) + round(UNKNOWN_PENALTY * UNIT)
    ends = parts.select(F.col(key).alias("key"), "part", F.explode(F.sequence(F.lit(1), F.length("part"))).alias("end"))
    pieces = ends.select("key", "part", "end", F.explode(F.sequence(F.lit(1), F.least("end", F.lit(longest)))).alias("size"))
    pieces = pieces.select("key", "end", "size", F.substring("part", F.col("end") - F.col("size") + 1, F.col("size")).alias("piece"))
    # The vocabulary file bounds the piece table, so it can go to every task.
    edges = pieces.join(F.broadcast(vocabulary.table(parts.sparkSession)), "piece", "left").filter(F.col("cost").isNotNull() | (F.col("size") == 1))
    # End and start of an edge take nine bits each, then come its cost and length as in ``best``.
    span = F.col("end").cast("long") * 512 + F.col("end") - F.col("size")
    edge = F.shiftleft(span, COST_BITS + 5) + F.coalesce("cost", F.lit(unknown)) * 32 + 31 - F.col("size")
    lattice = edges.select("key", edge.alias("edge")).groupBy("key").agg(F.sort_array(F.collect_list("edge")).alias("edges"))

    def extend(best: Column, edge: Column) -> Column:
        end = F.shiftright(edge, COST_BITS + 14).cast("int")
        start = F.shiftright(edge, COST_BITS + 5).bitwiseAND(F.lit(511)).cast("int")
        path = F.get(best, start).bitwiseAND(F.lit(-32)) + edge.bitwiseAND(F.lit((1 << COST_BITS + 5) - 1))
        # Beyond the last position there is no path yet; an edge that improves nothing leaves the list as it is.
        return F.when(F.get(best, end) <= path, best).otherwise(F.concat(F.slice(best, F.lit(1), end), F.array(path)))

    return lattice.select(F.col("key").alias(key), F.aggregate("edges", F.array(F.lit(0).cast("long")), extend).alias("best"))


class Codes:
    """Segmentations by hash of the part, as flat arrays."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray):
        order = np.argsort(hashes)
        begins = np.cumsum(sizes) - sizes
        # Every worker holds these, so the numbers take no more bytes than they need.
        slim = lambda values, most: np.append(values[order], 0).astype(np.min_scalar_type(int(most)))
        self.hashes, self.ids = np.append(hashes[order], np.uint64(0)), ids
        self.sizes, self.begins = slim(sizes, sizes.max(initial=0)), slim(begins.astype(np.int64), len(ids))

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(self.hashes[:-1], hashes)
        return place, self.hashes[place] == hashes


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(1)
        sizes = np.diff(lists.offsets.to_numpy()).astype(np.uint32)
        columns = [batch.column(0).to_numpy(), sizes, lists.flatten().to_numpy().astype(np.uint32)]
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in columns], ["hashes", "sizes", "ids"])


def part_codes(parts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``hash``, ``n`` and ``ids`` of the distinct parts."""

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {vocabulary.pieces[i]: i for i in vocabulary.plain}
        for batch in batches:
            ids = [vocabulary.trace(part, best, known) for part, best in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ids, pa.list_(pa.int32()))], ["hash", "n", "ids"])

    dealt = parts.repartition(parts.count() // PART_ROWS + 1, "hash")
    best = segment(dealt.select("hash", "part"), vocabulary, "hash").join(dealt, "hash")
    return best.select("hash", "n", "part", "best").mapInArrow(trace, "hash long, n long, ids array<int>")


def distinct_parts(documents: DataFrame, joined: np.ndarray) -> DataFrame:
    """Each distinct part with its hash and the number of its occurrences."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in parts_of(batch.column(0), joined):
                found, first, counts = np.unique(words.hashes(), return_index=True, return_counts=True)
                data = words.data.tobytes()
                texts = [data[b:e] for b, e in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), pa.array(found.view(np.int64)), pa.array(counts)], ["part", "hash", "n"])

    found = documents.select("text").mapInArrow(parts, "part string, hash long, n long")
    return found.groupBy("part").agg(F.first("hash").alias("hash"), F.sum("n").alias("n"))


def encode(documents: DataFrame, vocabulary: Vocabulary, text: str = "text", shared_parts: int = 6_000_000) -> DataFrame:
    """The documents with their piece ids in ``piece_ids``.

    A null text has null ids and an empty one none.  The ``shared_parts`` most
    frequent parts' ids go to every worker (some 25 bytes each); ids of other
    parts are joined to the documents that hold them.
    """
    spark = documents.sparkSession
    joined = vocabulary.joined()
    parts = stored(distinct_parts(documents.select(F.col(text).alias("text")), joined), "parts")
    count = parts.count()
    codes = stored(part_codes(parts, vocabulary), "codes")
    frequent = codes
    if count > shared_parts:
        steps = codes.groupBy(F.length(F.bin("n")).alias("level")).count().orderBy(F.desc("level")).collect()
        kept = np.cumsum([row["count"] for row in steps]) <= shared_parts
        least = min((row["level"] for row, keep in zip(steps, kept, strict=True) if keep), default=64)
        frequent = codes.filter(F.length(F.bin("n")) >= least)
    packs = frequent.select("hash", "ids").mapInArrow(_packed, "hashes binary, sizes binary, ids binary").toArrow()
    flat = lambda name, kind: np.frombuffer(b"".join(packs.column(name).to_pylist()), kind)
    small = np.uint16 if len(vocabulary.pieces) < 1 << 16 else np.uint32
    shared = spark.sparkContext.broadcast(Codes(flat("hashes", np.uint64), flat("sizes", np.uint32), flat("ids", np.uint32).astype(small)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shared.value
        for batch in batches:
            for words in parts_of(batch.column(at), joined):
                size = len(words.first) - 1
                kinds, place = np.unique(words.hashes(), return_inverse=True)
                found, known = codes.look_up(kinds)
                sizes = np.where(known, codes.sizes[found], 1).astype(np.int64)[place]
                ends = np.cumsum(sizes)
                spots = np.repeat(codes.begins[found].astype(np.int64)[place] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
                ids = codes.ids[np.minimum(spots, len(codes.ids) - 1)].astype(np.int32) if len(codes.ids) else np.zeros(len(spots), np.int32)
                missing = np.flatnonzero(~known[place])
                ids[ends[missing] - 1] = -1
                offsets = pa.array(np.append(0, ends)[words.first].astype(np.int32))
                rows = batch.slice(words.row, size)
                gaps = pa.ListArray.from_arrays(pa.array(np.searchsorted(missing, words.first).astype(np.int32)), pa.array(kinds[place[missing]].view(np.int64)))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(offsets, pa.array(ids)), gaps], names)

    at = documents.columns.index(text)
    names = [*documents.columns, "piece_ids", "gaps"]
    integers = T.StructField("piece_ids", T.ArrayType(T.IntegerType()))
    encoded = documents.mapInArrow(look_up, T.StructType([*documents.schema.fields, integers, T.StructField("gaps", T.ArrayType(T.LongType()))]))
    if count > shared_parts:
        encoded = _without_gaps(encoded, codes)
    return encoded.withColumn("piece_ids", F.when(F.col(text).isNotNull(), F.col("piece_ids"))).drop("gaps")


def _without_gaps(encoded: DataFrame, codes: DataFrame) -> DataFrame:
    """Fill in the ids of parts that were not at hand, marked by -1 and named by hash in ``gaps``."""
    numbered = encoded.withColumn("row", F.monotonically_increasing_id())
    open_rows = numbered.filter(F.size("gaps") > 0)
    wanted = open_rows.select("row", F.posexplode("gaps").alias("place", "hash")).join(codes.select("hash", "ids"), "hash")
    fillings = wanted.groupBy(F.col("row").alias("filled")).agg(F.sort_array(F.collect_list(F.struct("place", "ids"))).alias("fillings"))

    names = encoded.columns

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = []
            for ids, fillings in zip(batch.column("piece_ids").to_pylist(), batch.column("fillings").to_pylist(), strict=True):
                coming = iter(fillings)
                full.append([i for known in ids for i in ([known] if known >= 0 else next(coming)["ids"])])
            columns = [batch.column(name) if name != "piece_ids" else pa.array(full, pa.list_(pa.int32())) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    filled = open_rows.join(fillings, F.col("row") == F.col("filled")).drop("row", "filled").mapInArrow(fill, encoded.schema)
    return encoded.filter(F.size("gaps") == 0).union(filled)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for; null for null ids. Bytes that are no valid text become U+FFFD."""
    pieces = vocabulary.bytes_of()
    sizes = np.array([len(piece) for piece in pieces])
    begins, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(pieces), np.uint8)
    names = encoded.columns
    at = names.index(ids)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 128):
                part = batch.slice(begin, 128)
                lists = part.column(at)
                edges = lists.offsets.to_numpy()
                known = lists.values.to_numpy()[edges[0] : edges[-1]]
                widths = sizes[known]
                ends = np.append(0, np.cumsum(widths))
                data = flat[np.repeat(begins[known] - ends[:-1], widths) + np.arange(ends[-1])].tobytes()
                places = ends[edges - edges[0]].tolist()
                spans = zip(places, places[1:], pc.is_valid(lists).to_pylist(), strict=False)
                texts = [data[b:e].decode(errors="replace").removeprefix(" ") if there else None for b, e, there in spans]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*names, text])

    return encoded.mapInArrow(spell, T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())]))
