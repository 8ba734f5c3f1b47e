"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Texts come as Arrow arrays, as
Spark hands them to a task; nothing here makes a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACE_BYTES, np.uint8))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

STEP = 0x9E3779B97F4A7C15 | 1
STEP_BACK = pow(STEP, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {STEP: np.ones(1, np.uint64), STEP_BACK: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64, kept between calls up to 16 million."""
    known = _powers[base]
    if len(known) < count:
        known = np.full(max(count, 1 << 20), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if count <= 1 << 24:
            _powers[base] = known
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts.

    ``data`` holds the bytes, each text followed by one space; text ``i``
    spans ``offsets[i]:offsets[i + 1]`` and its words are
    ``first[i]:first[i + 1]``, word ``k`` being ``data[starts[k]:ends[k]]``.
    """

    row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def prefix_sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODES[self.data] * powers(STEP, len(self.data)), out=sums[1:])
        return sums

    def hashes(self, starts=None, ends=None, sums=None) -> np.ndarray:
        """64-bit hashes of byte ranges (of the words, by default), equal for equal bytes."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        sums = self.prefix_sums() if sums is None else sums
        return mix((sums[ends] - sums[starts]) * powers(STEP_BACK, len(self.data) + 1)[starts])


def hash_of(word: bytes) -> int:
    """The hash that ``Words.hashes`` gives one byte string."""
    data = np.frombuffer(word, np.uint8)
    total = (_CODES[data] * powers(STEP, len(data))).sum(dtype=np.uint64)
    return int(mix(np.array([total], np.uint64))[0])


def words_of(texts: pa.Array, lower: bool = True, most_bytes: int = 2 << 20) -> Iterator[Words]:
    """The words of ``texts``, a few megabytes at a time; whole texts stay together. Nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths + 1) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)] if len(texts) else []
    for begin, end in zip(cuts, cuts[1:], strict=False):
        part = pc.binary_join_element_wise(texts.slice(begin, end - begin), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        if lower:
            data = LOWER[data]
        inside = np.zeros(len(data) + 1, np.int8)
        inside[1:] = ~IS_SPACE[data]
        change = np.diff(inside)
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        yield Words(begin, data, offsets, starts, ends, np.searchsorted(starts, offsets))
