"""The example index against a full scan of made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from lorehouse.llm import toxicity


def _vectors(dice, count, width):
    """Sparse unit vectors, some of them copies of others, as a dense table."""
    table = dice.random((count, width)) * (dice.random((count, width)) < 0.1)
    table[dice.random(count) < 0.3] = table[count // 2]
    table[np.arange(count), dice.integers(0, width, count)] += 0.5
    table[count // 3 : count // 3 + 40] = table[0]
    return table / np.linalg.norm(table, axis=1)[:, None]


@pytest.mark.parametrize(("examples", "k"), [(900, 16), (257, 3), (5, 16), (0, 4)])
def test_nearest_equals_a_full_scan(examples, k):
    dice = np.random.default_rng(4)
    known = _vectors(dice, max(examples, 1), 60)[:examples]
    asked = np.concatenate([known[:50], _vectors(dice, 150, 60), np.zeros((2, 60))])
    rows, terms = np.nonzero(known)
    index = toxicity.BlockMaxIndex(np.searchsorted(rows, np.arange(examples), side="right"), terms, known[rows, terms], 60)
    owners, columns = np.nonzero(asked)
    documents, found, cosines = index.nearest(owners, columns, asked[owners, columns], len(asked), k)
    for i, scores in enumerate(asked @ known.T):
        mine = documents == i
        expected = np.sort(scores[scores > 0])[::-1][:k]
        assert np.allclose(cosines[mine], expected, atol=1e-12)
        assert np.allclose(scores[found[mine]], expected, atol=1e-12) and len(set(found[mine].tolist())) == len(expected)
    copies = found[documents == 0] if examples > 300 else []
    assert list(copies) == sorted(copies), "equal examples come in their own order"
