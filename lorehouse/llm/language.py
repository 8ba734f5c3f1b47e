"""Language of every word in code-switched text, by a linear-chain conditional random field.

A word's features are its byte pairs and triples (those that touch the white
space around it are its prefix and suffix) and the word itself.  Transition
weights between the languages of neighbouring words are learned with them.
Forward-backward gives each word's probabilities; a document's language is
the one with the largest share of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lorehouse.llm.sampling import chosen
from lorehouse.llm.words import IS_SPACE, Words, words_of

PAIRS, TRIPLES, LEXICON = 1 << 16, 1 << 17, 1 << 17
#: Weights travel to the executors that average them in this many parts.
WEIGHT_PARTS = 32
LETTER = np.zeros(256, bool)
LETTER[97:123] = LETTER[65:91] = LETTER[128:] = True
UNKNOWN = "und"


def features_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pair, triple and lexicon numbers, and where each word's pairs and triples begin."""
    text = np.full(len(words.data) + 3, 32, np.int32)
    text[1:-2] = np.where(IS_SPACE[words.data], 32, words.data)
    pairs = (text[:-2] << 8) | text[1:-1]
    triples = PAIRS + ((pairs * 40503 + text[2:] * 30011) & (TRIPLES - 1))
    lexicon = PAIRS + TRIPLES + (words.hashes() & np.uint64(LEXICON - 1)).astype(np.int64)
    return pairs, triples, lexicon, words.starts


def emissions(weights: np.ndarray, features: tuple) -> np.ndarray:
    """The weight of each language (columns) for each word (rows)."""
    pairs, triples, lexicon, begins = features
    if not len(begins):
        return np.zeros((0, weights.shape[1]))
    return np.add.reduceat(weights.take(pairs, 0) + weights.take(triples, 0), begins, axis=0) + weights.take(lexicon, 0)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's language, and expected transitions.

    Text ``i`` is the words ``first[i]:first[i + 1]``.  All texts are walked
    at once, the longest first, so a step handles every text that still has
    a word.
    """
    local = np.exp(scores - scores.max(1, keepdims=True)).astype(float) + 1e-12
    step = np.exp(transitions - transitions.max())
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    heads, lengths = first[:-1][order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    ahead, back = np.empty_like(local), np.ones_like(local)
    state = None
    for t, count in enumerate(alive):
        at = heads[:count] + t
        state = local[at] if state is None else (state[:count] @ step) * local[at]
        state /= state.sum(1, keepdims=True)
        ahead[at] = state
    expected = np.zeros_like(step)
    for t in range(len(alive) - 2, -1, -1):
        following = heads[: alive[t + 1]] + t + 1
        coming = local[following] * back[following]
        expected_here = ahead[following - 1]
        value = coming @ step.T
        norm = (expected_here * value).sum(1, keepdims=True)
        expected += (expected_here / norm).T @ coming * step
        back[following - 1] = value / value.sum(1, keepdims=True)
    chances = ahead * back
    return chances / np.maximum(chances.sum(1, keepdims=True), 1e-300), expected


def train(texts: pa.Array, labels: np.ndarray, languages: int, rounds: int = 8, rate: float = 0.4, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Weights learned by adaptive gradient steps on one task's share of the sample.

    Documents are in one language each, so code-switched chains are made of
    them: their words are cut into spans, and the spans are shuffled.
    """
    random = np.random.default_rng(seed)
    size = PAIRS + TRIPLES + LEXICON
    weights, transitions = np.zeros((size, languages), np.float32), np.zeros((languages, languages))
    seen, seen_steps = np.full((size, languages), 1e-2, np.float32), np.full((languages, languages), 1e-2)
    parts = [(features_of(words), labels[words.row + words.owners], np.diff(np.append(words.starts, len(words.data) + 1))) for words in words_of(texts, most_bytes=1 << 19) if len(words.starts)]
    for _ in range(rounds):
        for features, gold, widths in parts:
            cuts = np.cumsum(random.integers(3, 60, len(gold) // 3 + 1))
            spans = np.split(np.arange(len(gold)), cuts[cuts < len(gold)])
            order = np.concatenate([spans[i] for i in random.permutation(len(spans))])
            first = np.append(np.arange(0, len(order), 64), len(order))
            chances, expected = forward_backward(emissions(weights, features)[order], transitions, first)
            wanted = gold[order]
            joined = np.ones(len(order) - 1, bool)
            joined[first[1:-1] - 1] = False
            observed = np.bincount((wanted[:-1] * languages + wanted[1:])[joined], minlength=languages**2).reshape(languages, languages)
            slope = np.empty_like(chances)
            slope[order] = np.eye(languages)[wanted] - chances
            pairs, triples, lexicon, begins = features
            by_byte = np.zeros((len(pairs), languages))
            by_byte[begins[0] :] = np.repeat(slope, widths, axis=0)[: len(pairs) - begins[0]]
            change = np.empty_like(weights)
            for language in range(languages):
                total = np.bincount(pairs, by_byte[:, language], size) + np.bincount(triples, by_byte[:, language], size)
                change[:, language] = total + np.bincount(lexicon, slope[:, language], size)
            change /= len(gold)
            seen += change**2
            weights += rate * change / np.sqrt(seen)
            steps = (observed - expected) / len(gold)
            seen_steps += steps**2
            transitions += rate * steps / np.sqrt(seen_steps)
    return weights, transitions


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def words(self, words: Words) -> np.ndarray:
        """Each word's probability of each language."""
        return forward_backward(emissions(self.weights, features_of(words)), self.transitions, words.first)[0]

    def texts(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The main language and its share of the letters of each text."""
        names, shares = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for words in words_of(texts):
            if not len(words.starts):
                continue
            letters = np.add.reduceat(LETTER[words.data].astype(float), words.starts)
            weighted = self.words(words) * letters[:, None]
            size = len(words.first) - 1
            totals = np.column_stack([np.bincount(words.owners, column, size) for column in weighted.T])
            sums = totals.sum(1)
            best = totals.argmax(1)
            for i in np.flatnonzero(sums > 0):
                ascii_letters = (words.data[words.offsets[i] : words.offsets[i + 1]] - np.uint8(97) < 26).any()
                if ascii_letters or any(map(str.isalpha, texts[words.row + int(i)].as_py())):
                    names[words.row + i], shares[words.row + i] = self.languages[best[i]], totals[i, best[i]] / sums[i]
        return names.tolist(), np.clip(shares, 0, 1)


def fit_languages(examples: DataFrame, key: str = "doc_id", sample_rows: int = 3000, tasks: int = 4) -> LanguageModel | None:
    """Learn from documents with ``text`` and ``lang``; None if there are none.

    About ``sample_rows`` documents are used, as many of each language where
    there are enough.  Each task trains on its share; the weights are averaged.
    """
    known = examples.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {row.lang: row.n for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    languages = sorted(counts)
    number, share = F.lit(None).cast("int"), F.lit(0.0)
    for i, language in enumerate(languages):
        number = F.when(F.col("lang") == language, i).otherwise(number)
        share = F.when(F.col("lang") == language, min(1.0, sample_rows / len(languages) / counts[language])).otherwise(share)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, names)
        if len(table):
            weights, transitions = train(table.column("text").combine_chunks(), table.column("number").to_numpy(), len(languages))
            parts = [transitions.astype(np.float32), *np.array_split(weights, WEIGHT_PARTS)]
            yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array([part.tobytes() for part in parts], pa.binary())], ["part", "weights"])

    def mean(table: pa.Table) -> pa.Table:
        total = np.zeros(len(table.column("weights")[0].as_buffer()) // 4)
        for value in table.column("weights"):
            total += np.frombuffer(value.as_buffer(), np.float32)
        return pa.table({"part": table.column("part")[:1], "weights": pa.array([(total / len(table)).astype(np.float32).tobytes()], pa.binary())})

    sample = known.filter(chosen(key, share)).select("text", number.alias("number"))
    names = pa.schema([("text", pa.string()), ("number", pa.int32())])
    learned = sample.repartition(tasks, F.xxhash64("text")).mapInArrow(learn, "part int, weights binary")
    # Averaged on the executors, so that the driver gets one set of weights however many tasks there are.
    found = {row.part: np.frombuffer(row.weights, np.float32) for row in learned.groupBy("part").applyInArrow(mean, "part int, weights binary").collect()}
    if not found:
        return None
    weights = np.concatenate([found[part] for part in range(1, WEIGHT_PARTS + 1)]).reshape(-1, len(languages))
    transitions = found[0].astype(float).reshape(len(languages), -1)
    return LanguageModel(languages, weights, transitions)


def document_languages(documents: DataFrame, model: LanguageModel | None, key: str = "doc_id") -> DataFrame:
    """The key, ``lang_pred`` and ``score`` (share of the letters in that language) of each document.

    A text that is null or has no letter is ``und`` with score 0, as is
    every text when there was nothing to learn from.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares = model.texts(batch.column(1)) if model else ([UNKNOWN] * len(batch), np.zeros(len(batch)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(shares)], [key, "lang_pred", "score"])

    kind = documents.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return documents.select(key, "text").mapInArrow(predict, schema)
