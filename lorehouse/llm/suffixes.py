"""Suffix arrays by induced sorting, and the prefixes that neighbouring suffixes share.

A suffix is either smaller or larger than the one after it.  The leftmost of
each stretch of smaller ones are sorted first, by their substrings and, where
those repeat, by a suffix array of the substrings' names.  Their order then
places all larger suffixes, and those place the smaller ones.  Both steps go
through the buckets of first characters from one end to the other and place
many suffixes at a time.
"""

from __future__ import annotations

import numpy as np


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches of equal values."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    changes = (values[1:] != values[:-1]).nonzero()[0]
    starts, lengths = np.zeros(len(changes) + 1, np.int64), np.empty(len(changes) + 1, np.int64)
    starts[1:] = changes + 1
    lengths[:-1] = starts[1:]
    lengths[-1] = len(values)
    lengths -= starts
    return starts, lengths


def place(text: np.ndarray, wanted: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort the ``wanted`` suffixes, each of which follows from the suffix after it.

    ``seeds`` are the other suffixes that this takes, sorted; they come after
    the wanted ones of their first character.
    """
    size = int(text.max()) + 1
    counts, others = np.bincount(text[wanted], minlength=size), np.bincount(text[seeds], minlength=size)
    free = np.cumsum(counts + others) - counts - others
    full = free + counts
    out = np.empty(int((counts + others).sum()), np.int32)
    starts, lengths = runs(text[seeds])
    out[full[text[seeds]] + np.arange(len(seeds)) - np.repeat(starts, lengths)] = seeds
    done = bucket = 0
    while done < len(out):
        step = 64
        while bucket < size:
            open_ones = (free[bucket : bucket + step] != full[bucket : bucket + step]).nonzero()[0]
            if len(open_ones):
                bucket += int(open_ones[0])
                break
            bucket, step = min(bucket + step, size), step * 2
        ready = int(free[bucket]) if bucket < size else len(out)
        before = out[done:ready] - 1
        done = ready
        before = before[before >= 0]
        before = before[wanted[before]]
        if len(before):
            first = text[before]
            order = first.argsort(kind="stable")
            before, first = before[order], first[order]
            starts, lengths = runs(first)
            buckets = first[starts]
            out[np.arange(len(before)) + np.repeat(free[buckets] - starts, lengths)] = before
            free[buckets] += lengths
    return out[wanted[out]]


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the sorted leftmost-smaller ones."""
    larger = place(text, ~smaller, leftmost)
    wanted = smaller.copy()
    wanted[-1] = False
    last = int(text.max())
    rest = place((last - text).astype(text.dtype), wanted, larger[::-1])[::-1] if wanted.any() else larger[:0]
    both = np.concatenate([larger, rest])
    return np.concatenate([[len(text) - 1], both[np.argsort(text[both], kind="stable")]])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order; its last character must be 0 and occur nowhere else."""
    count = len(text)
    if count < 3:
        return np.arange(count)[::-1]
    change = np.where(text[1:] != text[:-1], np.arange(count - 1), count)
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = np.append(text[change] < text[change + 1], True)
    is_leftmost = np.append(False, smaller[1:] & ~smaller[:-1])
    leftmost = np.flatnonzero(is_leftmost)
    order = induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    order = order[is_leftmost[order]]
    number = np.zeros(count, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    lengths = np.diff(leftmost, append=count)[number[order]]
    differs = lengths[1:] != lengths[:-1]
    equal, at = np.flatnonzero(~differs), 0
    while len(equal):
        same = text[order[equal] + at] == text[order[equal + 1] + at]
        differs[equal[~same]] = True
        equal, at = equal[same], at + 1
        equal = equal[lengths[equal] >= at]
    names = np.append(0, np.cumsum(differs))
    if names[-1] + 1 < len(leftmost):
        # Small numbers sort faster.
        reduced = np.empty(len(leftmost), np.uint16 if names[-1] < 1 << 16 else np.int32)
        reduced[number[order]] = names
        order = leftmost[suffix_array(reduced)]
    return induce(text, smaller, order)


def common_prefixes(text: np.ndarray, order: np.ndarray, stop: int) -> np.ndarray:
    """How many characters each suffix shares with the one before it in ``order``, up to a ``stop`` character.

    Lengths are worked out in the order of the text, where each is at least
    the one before it less one, and just that where both suffixes follow the
    same character; only elsewhere are characters compared.
    """
    before = np.full(len(text), -1, np.int32)
    before[order[1:]] = order[:-1]
    new = np.ones(len(text), bool)
    new[1:] = (before[1:] <= 0) | (text[:-1] != text[before[1:] - 1]) | (text[:-1] <= stop)
    lengths = np.zeros(len(text), np.int64)
    equal = np.flatnonzero(new & (before >= 0))
    at = 0
    while len(equal):
        left = text[equal + at]
        equal = equal[(left == text[before[equal] + at]) & (left > stop)]
        at += 1
        lengths[equal] = at
    known = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    return np.maximum(lengths[known] - (np.arange(len(text)) - known), 0)
