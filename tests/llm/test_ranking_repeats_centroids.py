"""Ranked search, removal of repeated passages and centroids against brute force.

Texts and vectors are made up for these tests, odd rows included.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lorehouse.llm import centroids, ranking, repeats
from lorehouse.llm.suffixes import common_prefixes, suffix_array

WORDS = "harbour slate wanders below quiet evening until nine herons bring new ropes ashore".split()
TEXT = "doc_id long, text string, id string, chunk string, rank string"


def sentence(dice: random.Random, count: int) -> str:
    return " ".join(dice.choice(WORDS) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(3)
    shared = sentence(dice, 14)
    texts = [sentence(dice, dice.randrange(2, 40)) for _ in range(60)]
    texts = [f"{text} {shared}\n{text[:70]}" if i % 3 == 0 else text for i, text in enumerate(texts)]
    return [*texts, None, "", " \n", texts[0], texts[0], texts[3].replace("e", "E", 1), "Ünïcode ﷺ 😀 " * 9, "ï" * 60, "a" * 5000, "a" * 49, "a" * 49, "Slate-slate 9x"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in enumerate(texts)], TEXT)


def test_suffix_arrays_and_common_prefixes():
    dice = np.random.default_rng(1)
    for _ in range(150):
        text = np.append(dice.integers(1, int(dice.integers(2, 6)), int(dice.integers(1, 60))), 0)
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        shared = common_prefixes(text, order, 0)
        for before, after in zip(order[:-1].tolist(), order[1:].tolist(), strict=True):
            length = 0
            while text[before + length] == text[after + length] > 0:
                length += 1
            assert shared[after] == length


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 0])
def test_repeats_equal_brute_force(spark, documents, texts, crowded, monkeypatch):
    """Also with every string dealt out by itself, as for very common passages."""
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 2000)
    first: dict[bytes, int] = {}
    expected = {}
    for key, text in enumerate(texts):
        whole = (text or "").encode()
        gone = bytearray(len(whole))
        for at in range(len(whole) - 49):
            if first.setdefault(whole[at : at + 50], key) < key:
                gone[at : at + 50] = b"\1" * 50
        left = bytes(byte for byte, cut in zip(whole, gone, strict=True) if not cut)
        expected[key] = (len(whole), sum(gone), len(re.findall(b"\1+", bytes(gone))), left)
    found = repeats.without_repeats(documents.repartition(3)).collect()
    assert {row["doc_id"]: (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) for row in found} == expected
    assert sum(row["n_removed"] for row in found) > 1000


def test_repeats_of_equal_and_null_keys(spark):
    """Equal keys keep what they share; a null key gives way to any other."""
    text = "x" * 20 + sentence(random.Random(8), 12)
    rows = spark.createDataFrame([(1, text), (1, text + "!"), (None, text), (2, text)], "doc_id long, text string")
    found = repeats.without_repeats(rows).collect()
    assert sorted((row["doc_id"] or 9, row["n_removed"]) for row in found) == [(1, 0), (1, 0), (2, len(text)), (9, len(text))]


def test_ranking_equals_brute_force(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(ranking, "SHARD_CELLS", 100)
    queries = [(1, "Slate evening"), (2, sentence(random.Random(9), 9)), (3, None), (4, "unheard"), (5, "9x ﷺ herons"), (6, ""), (None, "slate")]
    terms = [Counter(re.findall(ranking.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for text in texts]
    lengths = [sum(found.values()) for found in terms]
    total, length = sum(1 for n in lengths if n), sum(lengths)
    expected = []
    for item, query in queries:
        scores = []
        for key, found in enumerate(terms):
            score = 0
            for term in set(re.findall(ranking.TERM, (query or "").lower())) & set(found):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in other for other in terms) + 1)))
                score += weight * (10**9 * found[term] // (1000 * found[term] + 8 * (10 + 90 * lengths[key] * total // length)))
            scores += [(-score, key)] if score > 0 and item else []
        expected += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:10], 1)]
    found = ranking.rank_documents(documents, spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_centroids_equal_brute_force(spark):
    dice = np.random.default_rng(4)
    vectors = [(i, (dice.standard_normal(8) / 3 + i % 5).astype(float).tolist()) for i in range(300)]
    vectors += [(300, vectors[0][1]), (301, vectors[0][1]), (302, [0.0] * 8)]
    odd = [(900, None), (901, [1.0] * 7), (902, [None] + [1.0] * 7), (903, [float("inf")] * 8), (None, [1.0] * 8)]
    whole = {i: np.array([math.floor(256 * x) for x in vector]) for i, vector in vectors}
    places = np.array([whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:12]])
    points = np.array(list(whole.values()))
    for _ in range(5):
        nearest = ((points[:, None] - places) ** 2).sum(2).argmin(1)
        for number in set(nearest.tolist()):
            places[number] = points[nearest == number].sum(0) // (nearest == number).sum()
    distances = ((points[:, None] - places) ** 2).sum(2)
    nearest = distances.argmin(1)
    rows = spark.createDataFrame([(i, v, 1, "x") for i, v in vectors + odd], "vec_id long, embedding array<double>, cluster int, distance string")
    found = {row["vec_id"]: row for row in centroids.cluster(rows, size=8, count=12, pivots=5).collect()}
    assert found.keys() == whole.keys()
    for place, key in enumerate(whole):
        row, mine = found[key], nearest[place]
        assert (row["cluster"], row["distance"]) == (mine, distances[place, mine])
        assert row["cluster_inertia"] == distances[nearest == mine, mine].sum() and row["inertia"] == distances.min(1).sum()
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, places[mine].tolist())).encode()).hexdigest()


def test_empty_tables_give_no_rows(spark):
    documents, queries = spark.createDataFrame([], TEXT), spark.createDataFrame([(1, "slate")], "item_id long, text string")
    assert ranking.rank_documents(documents, queries).count() == 0
    assert ranking.rank_documents(spark.createDataFrame([(1, "slate")], "doc_id long, text string"), queries.limit(0)).count() == 0
    assert repeats.without_repeats(documents).count() == 0
    assert centroids.cluster(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
