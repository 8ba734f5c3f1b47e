"""Operators for training data against brute force on small made-up rows.

The texts, labels and vectors are invented for these tests, odd rows (nulls,
blanks, repeats, a clashing extra column) included.
"""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from lorehouse.llm import language, lines, mixture, ngrams, pieces, quality, search, simhash, toxicity, vectors
from lorehouse.llm.components import connected_components

WORDS = "river stone walks under bright morning while seven foxes carry old letters home".split()
TEXT = "doc_id long, text string, source string, key string"


def sentence(dice: random.Random, count: int) -> str:
    return " ".join(dice.choice(WORDS) for _ in range(count))


@pytest.fixture(scope="module")
def documents(spark):
    dice = random.Random(5)
    texts = [sentence(dice, dice.randrange(5, 60)) + "\n" + sentence(dice, 12) for _ in range(60)]
    texts += [None, "", " \n\t", texts[0], texts[0], texts[1].replace("river", "rivers", 1), "Ünïcode ﷺ 😀", "word " * 30_000]
    return spark.createDataFrame([(i, text, ["a", "b", None][i % 3], "x") for i, text in enumerate(texts)], TEXT)


def groups_of(links, nodes):
    """The smallest node that each node reaches."""
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups_of(links, {x for link in links for x in link})


def test_top_k_equals_brute_force(spark):
    random_numbers = np.random.default_rng(1)
    rows = [(i, random_numbers.standard_normal(8).round(1).tolist()) for i in range(90)]
    rows += [(90, None), (91, [1.0, None] + [0.0] * 6), (92, [float("nan")] * 8), (93, rows[0][1])]
    found = search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).collect()
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if i < 90 or i == 93}
    for query in range(0, 90, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)[:5]
        assert [(-row["score"], row["vec_id"]) for row in sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])] == scores
    assert len(found) == 25


def test_simhash_groups_equal_brute_force(spark, documents):
    found = {row["doc_id"]: row for row in simhash.near_duplicates(documents).collect()}
    prints = {}
    for row in documents.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"] or ""))
        parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
        prints[row["doc_id"]] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert {i: row["fingerprint"] for i, row in found.items()} == {i: f"{value:016x}" for i, value in prints.items()}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: row["component_id"] for i, row in found.items()} == groups_of(links, prints)


def most_memory(work) -> float:
    """The most megabytes that Python and numpy held at once during ``work``, beyond what a first run leaves behind."""
    work()
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_fingerprints_of_many_texts_take_little_memory():
    dice = random.Random(8)
    texts = pa.array([sentence(dice, 300) for _ in range(1500)])
    assert most_memory(lambda: simhash.fingerprints_of(texts)) < 60


def test_parts_of_many_texts_take_little_memory():
    dice = random.Random(9)
    texts, joined = pa.array([sentence(dice, 300) for _ in range(1500)]), np.ones((256, 256), bool)
    joined[:, 32] = False
    assert most_memory(lambda: [len(words.starts) for words in pieces.parts_of(texts, joined.ravel())]) < 10


def test_shared_piece_ids_take_few_bytes_and_are_found_by_hash():
    hashes, sizes, ids = np.array([9, 3, 5], np.uint64), np.array([2, 1, 3], np.uint32), np.arange(6, dtype=np.uint16)
    codes = pieces.Codes(hashes, sizes, ids)
    place, known = codes.look_up(np.array([5, 9, 4], np.uint64))
    assert known.tolist() == [True, True, False]
    assert [codes.ids[codes.begins[i] :][: codes.sizes[i]].tolist() for i in place[:2]] == [[3, 4, 5], [0, 1]]
    assert codes.sizes.itemsize + codes.begins.itemsize < 8


def test_crowded_fingerprints_link_without_pairs(spark):
    dice = random.Random(2)
    values = {(0x0123456789ABCDEF ^ sum(1 << b for b in dice.sample(range(20), dice.randrange(5)))) for _ in range(400)}
    found = simhash.close_prints(spark.createDataFrame([(v,) for v in values], "print long")).collect()
    links = [(a, b) for a in values for b in values if (a ^ b).bit_count() <= 2]
    assert groups_of([(row["a"], row["b"]) for row in found], values) == groups_of(links, values)


def test_near_vectors_equal_brute_force(spark):
    random_numbers = np.random.default_rng(3)
    base = random_numbers.standard_normal((30, 16))
    every = np.concatenate([base, base[:10] + random_numbers.normal(0, 0.1, (10, 16)), base[:5], np.zeros((1, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(every)] + [(99, None)]
    found = {row["vec_id"]: row for row in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    lengths = np.maximum(np.sqrt((every**2).sum(1)), 1e-12)
    close = (every @ every.T) / lengths[:, None] / lengths >= 0.9
    np.fill_diagonal(close, False)
    assert [found[i]["n_links"] for i in range(len(every))] == close.sum(1).tolist()
    roots = groups_of(list(zip(*map(np.ndarray.tolist, np.nonzero(close)), strict=True)), range(len(every)))
    assert all(found[i]["component_id"] == root and found[i]["kept"] == (root == i) for i, root in roots.items())
    assert found[99]["component_id"] == 99 and found[99]["n_links"] == 0


def test_mix_meets_each_target_to_the_word(documents):
    plan = mixture.mix_plan(documents).toPandas()
    by_source = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    assert (by_source["taken"] == np.floor(by_source["target"])).all()
    assert by_source["target"].sum() == pytest.approx(plan["size"].sum())
    assert (by_source["target"] <= 3 * by_source["size"] + 1e-6).all() and (plan["taken"] <= 3 * plan["size"]).all()
    mixed = mixture.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert mixed.agg(F.sum(mixture.word_count(F.col("text")))).first()[0] == plan["taken"].sum()


def test_base_scores_use_exact_counts(documents):
    training = documents.filter("doc_id % 7 != 2")
    found = {row["doc_id"]: row for row in ngrams.text_scores(documents, training, common_words=4).collect()}
    tokens = {row["doc_id"]: re.findall(r"[^\x20\x09-\x0D]+", (row["text"] or "").lower()) + ["\n"] for row in documents.collect()}
    counts: dict[str, int] = {}
    for i, words in tokens.items():
        for word in words if i % 7 != 2 else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts.get(word, 0) + 1) / (total + len(counts) + 1)) for word in words)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["n_tokens"] == len(words)
        assert found[i]["n_known"] == sum(word in counts for word in words) and found[i]["score"] <= 0


@pytest.mark.parametrize("common_words", [4, 1000])
def test_pairs_outside_the_filter_keep_their_counts(documents, common_words):
    training = documents.filter("doc_id % 7 != 2")
    found = {row["doc_id"]: row["score"] for row in ngrams.text_scores(documents, training, filter_bytes=0, common_words=common_words).collect()}
    tokens = {row["doc_id"]: ["\r"] + re.findall(r"[^\x20\x09-\x0D]+", (row["text"] or "").lower()) + ["\n"] for row in documents.collect()}
    learned = [words for i, words in tokens.items() if i % 7 != 2]
    single, pairs = Counter(word for words in learned for word in words), Counter(pair for words in learned for pair in zip(words, words[1:], strict=False))
    floor = sum(single.values()) - len(learned) + len(single)
    for i, words in tokens.items():
        chances = [(pairs[a, b] + 30 * (single[b] + 1) / floor) / (single[a] + 30) for a, b in zip(words, words[1:], strict=False)]
        assert found[i] == pytest.approx(sum(map(math.log10, chances)))


def test_a_pair_seen_once_counts(spark):
    schema = "doc_id long, text string"
    training, asked = [(1, "amber birds climb")], [(2, "dusk birds climb"), (3, "dusk climb birds")]
    scores = {row["doc_id"]: row["score"] for row in ngrams.text_scores(spark.createDataFrame(asked, schema), spark.createDataFrame(training, schema)).collect()}
    assert scores[2] > scores[3] + 0.01


def test_edit_distance_equals_the_plain_recurrence():
    dice = random.Random(4)
    left = ["".join(dice.choice("ab") for _ in range(dice.randrange(12, 40))) for _ in range(300)]
    right = ["".join(c for c in text if dice.random() > 0.05) + dice.choice(["", "a"]) for text in left]

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    assert lines.within_edits(left, right, 2).tolist() == [distance(a, b) <= 2 for a, b in zip(left, right, strict=True)]


def test_repeated_and_almost_repeated_lines_go(spark):
    line = "a made-up line that is long enough to match"
    rows = [(1, f"{line}\n\nfirst", 0), (2, f"{line}!\nsecond", 0), (3, line, 0), (4, None, 0), (5, "first\nfirsT", 0), (6, "", 0)]
    found = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, hash int")).collect()
    assert {row["doc_id"]: row["text"] for row in found} == {1: rows[0][1], 2: "second", 3: "", 4: None, 5: "firsT", 6: ""}


def test_longer_lines_may_differ_in_more_words(spark):
    dice = random.Random(9)
    texts = []
    for count, changes in [(19, 1), (20, 1), (20, 2), (33, 2), (33, 3), (700, 69), (700, 70)]:
        words = [f"word{dice.randrange(10**6)}" for _ in range(count)]
        other = list(words)
        for i in range(changes):
            other[(i + 1) * count // (changes + 1)] = f"replacement{i}"
        texts += [" ".join(words), " ".join(other)]
    found = lines.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(row["doc_id"] for row in found if not row["text"]) == [3, 7, 11]


def test_near_lines_equal_brute_force(spark):
    dice = random.Random(12)
    texts = []
    for count in [4, 9, 18, 19, 20, 29, 30, 31, 32, 33, 34, 35, 36, 45] * 3:
        line = " ".join("".join(dice.choice("abcdefgh") for _ in range(dice.randrange(2, 8))) for _ in range(count))
        texts.append(line)
        for changes in (1, 2, 3):
            other = list(line)
            for _ in range(changes):
                other[dice.randrange(len(other))] = dice.choice(["", "x", " ", "y ", "zz"])
            texts.append("".join(other))
    dice.shuffle(texts)
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if abs(len(texts[i]) - len(texts[j])) < 40]
    close = lines.within_edits([texts[i] for i, _ in pairs], [texts[j] for _, j in pairs], 2)
    late = {i for (i, j), near in zip(pairs, close, strict=True) if len(texts[i]) >= 20 <= len(texts[j]) and (near or lines.within_words(texts[i], texts[j]))}
    found = lines.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row["doc_id"] for row in found if not row["text"]} == late


def test_lines_that_only_share_a_passage_are_not_compared():
    dice = random.Random(13)
    made_up = lambda count: [f"word{dice.randrange(10**6)}" for _ in range(count)]
    passage, rest = made_up(30), made_up(270)
    left = pa.array([" ".join(passage + rest)] * 3)
    right = pa.array([" ".join(words) for words in (passage + made_up(270), passage + rest[:-20] + made_up(20), passage + rest[:-1] + [rest[-1] + "s"])])
    by_edits, by_words = lines.may_be_near(left, right, 2)
    assert by_edits.tolist() == [False, False, True] and by_words.tolist() == [False, True, True]


def test_lines_of_many_texts_take_little_memory():
    dice = random.Random(14)
    texts = pa.array([sentence(dice, 300) for _ in range(1500)])
    assert most_memory(lambda: sum(len(part.whole()) for _, part in lines.lines_of(texts))) < 40


def test_table_of_wanted_lines_is_as_large_as_they_need(spark):
    wanted = np.random.default_rng(3).integers(-(1 << 63), 1 << 63, 3000)
    table = lines.bit_table(spark.createDataFrame([(int(x),) for x in wanted] * 2, "hash long"), 6000)
    others = np.random.default_rng(4).integers(0, 1 << 63, 100_000).astype(np.uint64)
    assert table.nbytes < 50_000
    assert lines.held(table, wanted.view(np.uint64)).all() and lines.held(table, others).mean() < 0.01


def test_word_distance_equals_the_plain_recurrence():
    dice = random.Random(10)
    for _ in range(300):
        a = [dice.choice("abcdef") for _ in range(dice.randrange(20, 60))]
        b = [dice.choice("abcdef") if dice.random() < 0.05 else word for word in a if dice.random() > 0.04]
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert lines.within_words(" ".join(a), " ".join(b)) == (row[-1] <= max(len(a), len(b)) // 10 - 1)


def test_pieces_decode_to_the_text_and_score_best(documents):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "piece_bpe_32k.model")
    vocabulary = pieces.Vocabulary.load(path)
    found = pieces.decode(pieces.encode(documents, vocabulary, shared_parts=5), vocabulary).collect()
    assert all(row["decoded"] == row["text"] for row in found)
    with open(path, "rb") as file:
        # The same pieces and scores, with the model type set to best total score.
        best = sentencepiece.SentencePieceProcessor(model_proto=file.read() + b"\x12\x02\x18\x01")
    cost = lambda ids: sum(vocabulary.scores[i] for i in ids)
    assert all(cost(row["piece_ids"]) >= cost(best.encode(row["text"])) for row in found if row["text"] and len(row["text"]) < 1000)


def test_classifiers_separate_held_out_documents(spark):
    dice = random.Random(6)
    rows = []
    for i in range(600):
        bad, toxic = i % 4 == 0, i % 5 == 0
        words = sentence(dice, 40).split()
        words = [word + "%%#" for word in words] if bad else words
        rows.append((i, " ".join(words + ["grubnard"] * toxic), int(not bad), int(toxic)))
    rows += [(600, None, None, None), (601, "", None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    known = frame.filter("doc_id % 3 != 0")
    for score, label in ((quality.quality_scores(frame, known), "quality"), (toxicity.toxicity_scores(frame, known), "toxic")):
        joined = score.join(frame, "doc_id").collect()
        assert len(joined) == len(rows) and all(0 <= row["score"] <= 1 for row in joined)
        assert all((row["score"] >= 0.5) == row[label] for row in joined if row[label] is not None)
    assert {row["score"] for row in quality.quality_scores(frame, known.limit(0)).collect()} == {1.0}


def test_quality_learns_from_every_label(spark, monkeypatch):
    seen = []
    fit = quality.fit_quality
    monkeypatch.setattr(quality, "fit_quality", lambda examples: seen.append(examples.count()) or fit(examples))
    frame = spark.range(210_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "%# 7$ ^^").otherwise("seven foxes").alias("text"), (F.col("id") % 3 != 0).cast("int").alias("quality"))
    scores = quality.quality_scores(frame, frame).join(frame, "doc_id")
    assert scores.filter(F.abs(F.col("score") - F.col("quality")) > 0.01).isEmpty()
    assert seen == [210_000]


def test_quality_learns_from_few_labels_whatever_their_keys(spark):
    frame = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "%# 7$ ^^").otherwise("seven foxes").alias("text"), (F.col("id") % 2).cast("int").alias("quality"))
    alike = F.pmod(F.xxhash64(F.lit(41), F.col("doc_id").cast("string")), F.lit(1 << 30)) < (1 << 28)
    for known in (frame.filter(alike), frame.filter(~alike)):
        scores = quality.quality_scores(frame, known).join(frame, "doc_id").collect()
        assert len(scores) == 400 and all((row["score"] >= 0.5) == row["quality"] for row in scores)


def test_words_of_code_switched_text_get_their_language(spark):
    dice = random.Random(8)
    other = "fluss geht unter hellem morgen wenn sieben füchse briefe tragen".split()
    rows = [(i, " ".join(dice.choice(other if i % 2 else WORDS) for _ in range(30)), "de" if i % 2 else "en") for i in range(80)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "seven foxes carry stone"), (2, "sieben füchse tragen"), (3, None), (4, "12 %"), (5, "")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.document_languages(asked, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    mixed = next(language.words_of(language.pa.array(["river stone walks home fluss geht unter morgen"])))
    assert [model.languages[i] for i in model.words(mixed).argmax(1)] == ["en"] * 4 + ["de"] * 4


def test_empty_tables_give_empty_results(spark):
    texts = spark.createDataFrame([], "doc_id long, text string, source string, lang string, quality int, toxic int")
    numbers = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [mixture.mix_plan(texts), simhash.near_duplicates(texts), lines.without_repeated_lines(texts), ngrams.text_scores(texts, texts)]
    results += [quality.quality_scores(texts, texts), toxicity.toxicity_scores(texts, texts), language.document_languages(texts, language.fit_languages(texts))]
    results += [search.top_k(numbers, F.lit(True)), vectors.near_vectors(numbers)]
    assert [result.count() for result in results] == [0] * len(results)


def test_rows_that_share_a_key_lose_only_their_own_lines(spark):
    rows = [(0, "bbb", 1), (1, "aaa\nbbb", 2), (1, "ccc\nddd", 3), (None, "aaa", 4)]
    found = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, gone_numbers int"), edits=0)
    assert found.columns == ["doc_id", "text", "gone_numbers"]
    assert sorted((row["gone_numbers"], row["text"]) for row in found.collect()) == [(1, "bbb"), (2, "aaa"), (3, "ccc\nddd"), (4, "aaa")]
