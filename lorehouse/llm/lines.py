"""Remove lines that occur, exactly or almost, earlier in the corpus.

Two lines within ``t`` edits share at least one of the ``t + 1`` segments of
the shorter one, at nearly the same place.  So a line is listed under the
segments it would have at its own length and under the substrings that could
be a segment of a slightly shorter line.

Longer lines may also differ in whole words, more of them the longer they
are.  Such lines share ``RUN`` words in a row, and so the least hash among the
shingles of these words, under which both are listed.  Lines of so many words
that ``t`` edits leave ``RUN`` of them in a row are listed under these only.

The lists hold eight bytes for each entry.  Lines that share an entry are told
apart by their number of words and a sketch of these; only the texts of the
pairs left are fetched and compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lorehouse.llm.storage import stored
from lorehouse.llm.words import STEP, STEP_BACK, mix, powers

LENGTH_PER_EDIT = 10
#: Of the table of wanted lines: the most bits in a shard, bits for each line, and how many of them are set.
SHARD_BITS, BITS_PER_HASH, PROBES = 1 << 20, 16, 3
#: Words in a row that near copies share, and how many of them make a shingle.
RUN, SHINGLE = 10, 5
#: Entries are dealt to 2 ** BUCKET_BITS groups.
BUCKET_BITS = 10
WORD = re.compile(r"[^\x00-\x20]+")

_CODES = np.random.default_rng(11).integers(1, 1 << 63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Lines:
    """The lines of some texts as code points, with hashes of any part of them."""

    def __init__(self, texts: list[str]):
        self.text = "\n".join(texts)
        points = np.frombuffer((self.text + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        self.ends = np.flatnonzero(points == 10)
        self.starts = np.append(0, self.ends[:-1] + 1)
        self.lengths = self.ends - self.starts
        counts = np.array([text.count("\n") + 1 for text in texts])
        self.owners = np.repeat(np.arange(len(texts)), counts)
        self.numbers = np.arange(len(self.ends)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.blank = np.maximum.reduceat(points, self.starts) <= 32
        self.sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(_CODES[points & 0xFFFF] * powers(STEP, len(points)), out=self.sums[1:])
        self.back = powers(STEP_BACK, len(points) + 1)
        self.points = points

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * self.back[starts])

    def whole(self) -> np.ndarray:
        return self.hashes(self.starts, self.lengths)

    def entries(self, chosen: np.ndarray, edits: int) -> Iterator[np.ndarray]:
        """For the lines at ``chosen``, the keys that stand for their segments."""
        starts, lengths = self.starts[chosen], self.lengths[chosen]
        for shorter in range(edits + 1):
            length = lengths - shorter
            short, longer = np.divmod(length, edits + 1)
            for part in range(edits + 1):
                # The last ``longer`` segments have one character more.
                extra = np.maximum(0, part - (edits + 1 - longer))
                size = short + (part >= edits + 1 - longer)
                low = max(-part, shorter - (edits - part))
                high = min(part, shorter + (edits - part))
                for shift in range(low, high + 1):
                    tag = np.uint64((edits + 1) * 2 + part) + length.astype(np.uint64) * np.uint64(64)
                    place = np.clip(part * short + extra + shift, 0, lengths - size)
                    yield mix(self.hashes(starts + place, size) + tag * np.uint64(0xD6E8FEB86659FD93))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and the number of the first word of each line, with the number of words at the end."""
        change = np.diff(np.append(False, self.points > 32).astype(np.int8))
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        return self.hashes(starts, ends - starts), np.searchsorted(starts, np.append(self.starts, len(self.points)))

    def shared_runs(self, chosen: np.ndarray, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``chosen`` and keys: for every ``RUN`` words in a row of these lines, the least hash of a shingle."""
        if len(words) < RUN:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        shingles = np.zeros(len(words) - SHINGLE + 1, np.uint64)
        for i in range(SHINGLE):
            shingles = shingles * np.uint64(STEP) + words[i : i + len(shingles)]
        shingles = mix(shingles)
        count = len(words) - RUN + 1
        least = shingles[:count].copy()
        for i in range(1, RUN - SHINGLE + 1):
            np.minimum(least, shingles[i : i + count], out=least)
        place = np.full(len(self.ends), -1)
        place[chosen] = np.arange(len(chosen))
        line = np.repeat(np.arange(len(self.ends)), np.diff(first))
        keep = np.flatnonzero((line[:count] == line[RUN - 1 :]) & (place[line[:count]] >= 0))
        owner, least = place[line[keep]], least[keep]
        new = np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]))[: len(keep)]
        return owner[new], least[new]

    def sketches(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """128 parities of the counts of words in each line, in two halves; a word more or less changes one."""
        place, halves = words >> np.uint64(57), []
        for half in (0, 1):
            bits = np.where(place >> np.uint64(6) == half, np.uint64(1) << (place & np.uint64(63)), np.uint64(0))
            total = np.append(np.uint64(0), np.bitwise_xor.accumulate(bits)) if len(bits) else np.zeros(1, np.uint64)
            halves.append(total[first[1:]] ^ total[first[:-1]])
        return halves[0], halves[1]


def slices(rows, size: int) -> Iterator:
    """An Arrow array or batch, ``size`` rows at a time, so that few rows at once become Python objects."""
    for begin in range(0, len(rows), size):
        yield rows.slice(begin, size)


def lines_of(texts: pa.Array, most: int = 500_000) -> Iterator[tuple[int, Lines]]:
    """Lines of consecutive texts, about half a million characters at a time, with the number of the first text."""
    begin, waiting, held = 0, [], 0
    for i, text in enumerate(text for part in slices(texts, 100) for text in part.to_pylist()):
        waiting.append(text or "")
        held += len(waiting[-1]) + 1
        if held > most:
            yield begin, Lines(waiting)
            begin, waiting, held = i + 1, [], 0
    if waiting:
        yield begin, Lines(waiting)


def within_edits(left: list[str], right: list[str], most: int) -> np.ndarray:
    """Whether each pair of strings is at most ``most`` (up to 30) insertions, deletions or replacements apart.

    All pairs advance one column at a time.  A 64-bit word per pair holds the
    vertical differences of the cells around the diagonal; cells further away
    can't lie on a path of so few edits.
    """
    pairs = [(a, b) if len(a) >= len(b) else (b, a) for a, b in zip(left, right, strict=True)]
    out = np.zeros(len(pairs), bool)
    order = sorted(range(len(pairs)), key=lambda i: len(pairs[i][0]))
    while order:
        longest = len(pairs[order[-1]][0])
        take = max(1, 1_000_000 // (longest + 64))
        chosen, order = order[-take:], order[:-take]
        rows, columns = np.array([len(pairs[i][0]) for i in chosen]), np.array([len(pairs[i][1]) for i in chosen])
        long, short = np.zeros((len(chosen), longest + 128), np.uint32), np.ones((len(chosen), longest + 1), np.uint32)
        for row, i in enumerate(chosen):
            a, b = (np.frombuffer(x.encode("utf-32-le", "surrogatepass"), np.uint32) for x in pairs[i])
            long[row, 63 - most : 63 - most + len(a)], short[row, : len(b)] = a + 2, b + 2
        one = np.uint64(1)
        up, down = np.full(len(chosen), (0xFFFFFFFFFFFFFFFF << (63 - most)) & 0xFFFFFFFFFFFFFFFF, np.uint64), np.zeros(len(chosen), np.uint64)
        distance = np.full(len(chosen), most)
        for column in range(int(columns.max(initial=0))):
            same = np.packbits(long[:, column : column + 64] == short[:, column, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
            zero = (((same & up) + up) ^ up) | same | down
            right_up, right_down = down | ~(zero | up), zero & up
            beyond = column - (rows - most)
            bit = np.where(beyond < 0, 0, 62 - beyond).astype(np.uint64) & np.uint64(63)
            step = np.where(beyond < 0, 1 - (zero >> np.uint64(63)).astype(int), ((right_up >> bit) & one).astype(int) - ((right_down >> bit) & one).astype(int))
            distance += np.where(column < columns, step, 0)
            up, down = right_down | ~((zero >> one) | right_up), (zero >> one) & right_up
        out[chosen] = (distance <= most) & (rows - columns <= most)
    return out


def within_words(left: str, right: str) -> bool:
    """Whether few enough words were inserted, deleted or replaced: one for each ``RUN`` words of the longer line after the first ``RUN``."""
    a, b = WORD.findall(left), WORD.findall(right)
    most = max(len(a), len(b)) // RUN - 1
    if most < 1 or abs(len(a) - len(b)) > most:
        return False
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    # Bits of ``up`` and ``down`` are the vertical differences of one column of the distance table.
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = every, 0, len(a)
    for word in b:
        same = places.get(word, 0)
        zero = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | (every & ~(zero | up)), zero & up
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 | 1, right_down << 1
        up, down = (right_down | ~(zero | right_up)) & every, zero & right_up & every
    return distance <= most


def _places(hashes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The places that stand for each hash in a shard of ``bits`` bits, a power of two."""
    place, step = hashes >> np.uint64(8), (hashes >> np.uint64(36)) | np.uint64(1)
    for i in range(PROBES):
        yield ((place + np.uint64(i) * step) & np.uint64(bits - 1)).astype(np.int64)


def bit_table(hashes: DataFrame, count: int) -> np.ndarray:
    """A table of bits, in 256 shards, in which ``held`` finds each ``hash`` and few others.

    It has room for ``count`` hashes, up to 32 MB; beyond that, more others are found.
    """
    width = min(SHARD_BITS, 1 << max(6, (count * BITS_PER_HASH // 256).bit_length()))

    def fill(table: pa.Table) -> pa.Table:
        bits = np.zeros(width, bool)
        for place in _places(table.column("hash").to_numpy().view(np.uint64), width):
            bits[place] = True
        return pa.table({"shard": table.column("shard")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    out = np.zeros((256, width // 8), np.uint8)
    sharded = hashes.select("hash", F.col("hash").bitwiseAND(F.lit(255)).alias("shard")).distinct()
    for row in sharded.groupBy("shard").applyInArrow(fill, "shard long, bits binary").toLocalIterator():
        out[row["shard"]] = np.frombuffer(row["bits"], np.uint8)
    return out


def held(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    shard, found = (hashes & np.uint64(255)).astype(np.int64), np.ones(len(hashes), bool)
    for place in _places(hashes, table.shape[1] * 8):
        found &= (table[shard, place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
    return found


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def shared_entries(texts: DataFrame, edits: int) -> DataFrame:
    """Each ``entry`` under which different lines are listed, with the lower half of the hash of every such ``line``.

    Lines shorter than ``LENGTH_PER_EDIT`` characters per edit are left out.
    """
    # From so many words on, a line within ``edits`` edits of another has ``RUN`` words in a row with it.
    many = (RUN - 1) * (edits + 1) + 2 * edits + 1

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, lines in lines_of(batch.column(0)):
                hashes, chosen = np.unique(lines.whole(), return_index=True)
                long = (lines.lengths[chosen] >= LENGTH_PER_EDIT * edits) & ~lines.blank[chosen]
                hashes, chosen = hashes[long], chosen[long]
                words, first = lines.words()
                few = np.diff(first)[chosen] < many + edits
                owners, keys = lines.shared_runs(chosen, words, first)
                found = [(keys, hashes[owners])] + [(keys, hashes[few]) for keys in lines.entries(chosen[few], edits)]
                keys, owners = (np.concatenate(part) for part in zip(*found, strict=True))
                # The upper bits of a key choose the bucket, the next 32 stand before the line.
                packed = (keys >> np.uint64(32 - BUCKET_BITS) << np.uint64(32)) | (owners & np.uint64(0xFFFFFFFF))
                buckets = (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int16)
                order = np.argsort(buckets, kind="stable")
                ends = np.cumsum(np.bincount(buckets, minlength=1 << BUCKET_BITS))
                offsets = np.append(0, ends * 8).astype(np.int32)
                lists = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(packed[order])])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(ends), dtype=np.int32)), lists], ["bucket", "listed"]).filter(pa.array(np.diff(offsets) > 0))

    def find_shared(table: pa.Table) -> pa.Table:
        listed = np.unique(np.frombuffer(b"".join(table.column("listed").to_pylist()), np.uint64))
        keys = listed >> np.uint64(32)
        same = keys[1:] == keys[:-1]
        shared = np.append(same, False) | np.append(False, same)
        entries = keys[shared] | np.uint64(table.column("bucket")[0].as_py() << 32)
        return pa.table({"entry": _signed(entries), "line": _signed(listed[shared] & np.uint64(0xFFFFFFFF))})

    return texts.mapInArrow(list_entries, "bucket int, listed binary").groupBy("bucket").applyInArrow(find_shared, "entry long, line long")


def may_be_near(left: pa.Array, right: pa.Array, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of lines, whether their lengths and word counts allow ``edits`` edits, and few enough changed words.

    Words are counted in 256 groups, once for each different line.
    """
    both = pa.concat_arrays([left, right]).dictionary_encode()
    places = both.indices.to_numpy()
    counts, lengths = [np.zeros((0, 256), np.int32)], [np.zeros(0, np.int64)]
    for _, lines in lines_of(both.dictionary):
        words, first = lines.words()
        owners = np.repeat(np.arange(len(lines.ends)), np.diff(first))
        groups = owners * 256 + (words >> np.uint64(56)).astype(np.int64)
        counts.append(np.bincount(groups, minlength=256 * len(lines.ends)).reshape(-1, 256).astype(np.int32))
        lengths.append(lines.lengths)
    counts, lengths = np.concatenate(counts), np.concatenate(lengths)
    a, b, sizes = places[: len(left)], places[len(left) :], counts.sum(axis=1)
    differing = np.array([np.abs(counts[i] - counts[j]).sum() for i, j in zip(a, b, strict=True)], np.int64)
    most = np.maximum(sizes[a], sizes[b]) // RUN - 1
    return (np.abs(lengths[a] - lengths[b]) <= edits) & (differing <= 3 * edits), (most > 0) & (differing <= 2 * most)


def near_earlier_lines(documents: DataFrame, firsts: DataFrame, edits: int) -> DataFrame:
    """The ``hash`` of every line that is within ``edits`` edits or few changed words of a different, earlier one.

    ``firsts`` has the ``hash`` of every line, where it occurs ``first``, its
    number of words as ``size`` and its sketch as ``even`` and ``odd``.
    """
    texts = documents.select("text")
    shared = stored(shared_entries(texts, edits), "shared")
    lower = F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))
    suspects = firsts.withColumn("line", lower).join(shared.select("line").distinct(), "line", "left_semi")
    # Numbers in the order of the lines take less room than their places.
    numbered = suspects.sort("first").select("line", F.monotonically_increasing_id().alias("place"), "hash", "size", "even", "odd")
    members = stored(shared.join(numbered, "line").drop("line"), "members")

    def alike(one: str, other: str) -> Column:
        """Whether the later line ``one`` may be near ``other``; an edit changes up to three words, a changed word two."""
        size, size_of_other = F.col(f"{one}.size"), F.col(f"{other}.size")
        most = F.floor(F.greatest(size, size_of_other) / RUN) - 1
        differing = sum(F.bit_count(F.col(f"{one}.{half}").bitwiseXOR(F.col(f"{other}.{half}"))) for half in ("even", "odd"))
        near = (F.abs(size - size_of_other) <= F.greatest(most, F.lit(edits))) & (differing <= F.greatest(2 * most, F.lit(3 * edits)))
        return (F.col(f"{one}.entry") == F.col(f"{other}.entry")) & (F.col(f"{one}.place") > F.col(f"{other}.place")) & near

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, 2000)):
            by_edits, by_words = may_be_near(batch.column(1), batch.column(2), edits)
            batch = batch.filter(pa.array(by_edits | by_words))
            by_edits, by_words = by_edits[by_edits | by_words], by_words[by_edits | by_words]
            left, right = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            close, maybe = np.zeros(len(left), bool), np.flatnonzero(by_edits)
            close[maybe] = within_edits([left[i] for i in maybe], [right[i] for i in maybe], edits)
            for i in np.flatnonzero(by_words & ~close):
                close[i] = within_words(left[i], right[i])
            yield batch.select([0]).filter(pa.array(close))

    def near(later: DataFrame, earlier: DataFrame) -> DataFrame:
        """Hashes of the lines of ``later`` that are near one of ``earlier`` listed under the same entry."""
        joined = later.alias("later").join(earlier.alias("earlier"), alike("later", "earlier"))
        pairs = stored(joined.select(F.col("later.hash").alias("a"), F.col("earlier.hash").alias("b")).distinct(), "pairs")
        hashes = pairs.select(F.explode(F.array("a", "b")).alias("hash"))
        wanted = documents.sparkSession.sparkContext.broadcast(bit_table(hashes, 2 * pairs.count()))

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, lines in lines_of(batch.column(0)):
                    hashes, chosen = np.unique(lines.whole(), return_index=True)
                    found = held(wanted.value, hashes)
                    spans = zip(lines.starts[chosen[found]].tolist(), lines.ends[chosen[found]].tolist(), strict=True)
                    yield pa.RecordBatch.from_arrays([_signed(hashes[found]), pa.array([lines.text[b:e] for b, e in spans], pa.string())], ["hash", "line"])

        found = stored(texts.mapInArrow(fetch, "hash long, line string").groupBy("hash").agg(F.first("line").alias("line")), "lines")
        texts_a, texts_b = (found.select(F.col("hash").alias(name), F.col("line").alias(f"line_{name}")) for name in "ab")
        compared = pairs.join(texts_a, "a").join(texts_b, "b").select("a", "line_a", "line_b").mapInArrow(verify, "hash long")
        return stored(compared.distinct(), "near")

    # Most lines of a large group are near the earliest one; only the others are compared with every earlier line.
    heads = members.groupBy("entry").agg(F.min(F.struct("place", "hash", "size", "even", "odd")).alias("head")).select("entry", "head.*")
    near_heads = near(members, heads)
    return near_heads.union(near(members.join(near_heads, "hash", "left_anti"), members))


def repeated_lines(documents: DataFrame, key: str = "doc_id", edits: int = 2) -> DataFrame:
    """The key and ``numbers`` (from 0) of the lines that occur earlier, for documents that have any.

    Lines are ordered by key and number.  A line goes if an equal line, or
    one within ``edits`` edits, occurs before it; blank lines never go.
    Lines of 20 words may also differ in one word, and in one more for every
    further 10 words.
    Lines shorter than ``LENGTH_PER_EDIT`` characters per edit must be equal.
    Documents with a null key take no part.
    """
    kind = documents.schema[key].dataType

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, lines in lines_of(batch.column(1)):
                seen = np.flatnonzero(~lines.blank)
                words, first = lines.words()
                even, odd = lines.sketches(words, first)
                keys = batch.column(0).take(pa.array(begin + lines.owners[seen]))
                numbers, sizes = (pa.array(values[seen].astype(np.int32)) for values in (lines.numbers, np.diff(first)))
                yield pa.RecordBatch.from_arrays([_signed(lines.whole()[seen]), keys, numbers, sizes, _signed(even[seen]), _signed(odd[seen])], schema.names)

    columns = {"hash": T.LongType(), "key": kind, "number": T.IntegerType(), "size": T.IntegerType(), "even": T.LongType(), "odd": T.LongType()}
    schema = T.StructType([T.StructField(name, column) for name, column in columns.items()])
    placed = documents.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), "text")
    places = stored(placed.mapInArrow(number, schema), "places")
    firsts = places.groupBy("hash").agg(F.min(F.struct("key", "number")).alias("first"), F.count("*").alias("times"), *[F.min(name).alias(name) for name in ("size", "even", "odd")])
    if edits:
        firsts = stored(firsts, "firsts")
        later = near_earlier_lines(placed, firsts, edits)
        firsts = firsts.join(later.withColumn("late", F.lit(True)), "hash", "left")
    else:
        firsts = firsts.withColumn("late", F.lit(None).cast("boolean"))
    doubtful = firsts.filter((F.col("times") > 1) | F.col("late")).select("hash", "first", "late")
    gone = places.select("hash", "key", "number").join(doubtful, "hash").filter(F.col("late") | (F.struct("key", "number") != F.col("first")))
    return gone.groupBy("key").agg(F.collect_list("number").alias("numbers")).withColumnRenamed("key", key)


def without_repeated_lines(documents: DataFrame, key: str = "doc_id", edits: int = 2) -> DataFrame:
    """The documents, with their columns, without the lines named by ``repeated_lines``.

    A document all of whose lines occurred before keeps an empty text; null
    texts stay null.  Rows that share a key are told apart by their texts;
    rows equal in both are treated alike.
    """
    names = documents.columns
    # Named after no column of the documents.
    row, numbers_of = (max(names, key=len) + suffix for suffix in ("_row", "_gone"))
    keyed = documents.withColumn(row, F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("key"), F.xxhash64("text").alias("text"))))
    gone = repeated_lines(keyed.select(row, "text"), row, edits).withColumnRenamed("numbers", numbers_of)
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, 500)):
            texts = batch.column(at).to_pylist()
            for row, numbers in enumerate(batch.column(len(names)).to_pylist()):
                if numbers:
                    left_out = set(numbers)
                    texts[row] = "\n".join(line for i, line in enumerate(texts[row].split("\n")) if i not in left_out)
            columns = list(batch.columns[: len(names)])
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return keyed.join(gone, row, "left").select(*names, numbers_of).mapInArrow(cut, documents.schema)
