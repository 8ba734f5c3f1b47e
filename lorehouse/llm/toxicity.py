"""Toxicity by the nearest labelled examples.

Documents are TF-IDF vectors over the terms (words and beginnings of words) that
labelled toxic documents hold more often than others do.  Each document is
compared with the labelled examples by exact cosine through an inverted index
whose blocks of similar examples have known largest weights: a block is scored
only for the documents of which it could hold one of the nearest.
The nearest examples vote, weighted by closeness, and are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lorehouse.llm.sampling import chosen, labels_by_key
from lorehouse.llm.storage import stored
from lorehouse.llm.words import Words, words_of

BEGINNINGS = (4, 5, 6, 7, 8)
#: Examples in a block, documents scored together, and documents of one task.
BLOCK, TOGETHER, ROWS_PER_TASK = 256, 1024, 10_000
#: How far a cosine in single precision may be off.
ROUNDING = 1e-5


def terms_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of its beginnings, with the text that each belongs to."""
    sums, owners, lengths = words.prefix_sums(), words.owners, words.ends - words.starts
    terms, texts = [words.hashes(sums=sums)], [owners]
    for size in BEGINNINGS:
        longer = lengths > size
        begins = words.starts[longer]
        terms.append(words.hashes(begins, begins + size, sums))
        texts.append(owners[longer])
    return np.concatenate(terms), np.concatenate(texts)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for words in words_of(batch.column("text")):
            terms, owners = terms_of(words)
            order = np.lexsort((owners, terms))
            terms, owners = terms[order], owners[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (owners[1:] != owners[:-1])
            found, place, documents = np.unique(terms[new], return_inverse=True, return_counts=True)
            toxic = np.bincount(place, labels[words.row + owners[new]], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(documents), pa.array(toxic)], ["term", "documents", "toxic"])


def toxic_terms(examples: DataFrame, most: int = 1 << 14, evidence: float = 12.0) -> np.ndarray:
    """Sorted hashes of the terms that toxic examples hold more often than chance allows.

    ``evidence`` is the least log-likelihood ratio between a term's own share
    of toxic documents and the share among all examples; at most ``most``
    terms, those with the highest, are kept.
    """
    total, share = examples.agg(F.count("*"), F.avg("label")).first()
    if not total or not 0 < share < 1:
        return np.zeros(0, np.uint64)
    counts = examples.select("text", "label").mapInArrow(_term_counts, "term long, documents long, toxic long").groupBy("term")
    clean = F.col("documents") - F.col("toxic")
    part = lambda count, expected: F.when(count > 0, count * F.log(count / (F.col("documents") * expected))).otherwise(0.0)
    found = counts.agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")).filter(F.col("toxic") > F.col("documents") * share)
    found = found.withColumn("evidence", part(F.col("toxic"), share) + part(clean, 1 - share)).filter(F.col("evidence") >= evidence)
    rows = found.orderBy(F.desc("evidence"), "term").limit(most).select("term").toArrow()
    return np.sort(rows.column("term").to_numpy().view(np.uint64))


class BlockMaxIndex:
    """Unit vectors of examples in blocks of similar ones, with each term's largest weight per block.

    ``ends`` says where each example's ``terms`` and ``weights`` end.  Equal
    vectors are held once.
    """

    def __init__(self, ends: np.ndarray, terms: np.ndarray, weights: np.ndarray, width: int):
        begins = np.append(0, ends)[:-1]
        same: dict[bytes, list[int]] = {}
        for i, (begin, end) in enumerate(zip(begins.tolist(), ends.tolist(), strict=True)):
            same.setdefault(terms[begin:end].tobytes() + weights[begin:end].tobytes(), []).append(i)
        firsts = np.array([members[0] for members in same.values()], np.int64)
        order = np.argsort(_closest_pivots(begins[firsts], ends[firsts], terms, weights, width), kind="stable")
        members = list(same.values())
        self.members = [np.array(members[i]) for i in order]
        self.width, sizes = width, (ends - begins)[firsts[order]]
        self.begins = np.append(0, np.cumsum(sizes))
        spots = _ranges(begins[firsts[order]], sizes)
        self.terms, self.weights = terms[spots].astype(np.int32), weights[spots]
        self.highest = np.zeros((-(-len(order) // BLOCK), width), np.float32)
        np.maximum.at(self.highest, (np.repeat(np.arange(len(order)) // BLOCK, sizes), self.terms), self.weights.astype(np.float32))

    def nearest(self, owners: np.ndarray, terms: np.ndarray, weights: np.ndarray, count: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For ``count`` documents, the ``k`` examples with the highest cosine above zero, ties to the earlier one.

        Returns documents, examples and cosines, ordered by document and rank.
        A block is scored for the documents whose bound reaches their ``k``-th
        best so far.  Scores in single precision choose the candidates, with a
        margin for rounding; double precision ranks them.
        """
        vectors = np.zeros((self.width, count))
        vectors[terms, owners] = weights
        bounds = self.highest @ vectors.astype(np.float32)
        best = np.zeros((count, k), np.float32)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        for block in np.argsort(-bounds.sum(axis=1), kind="stable"):
            needing = np.flatnonzero((bounds[block] > 0) & (bounds[block] >= best[:, 0] - ROUNDING))
            if not len(needing):
                continue
            first, last = block * BLOCK, min((block + 1) * BLOCK, len(self.members))
            part = slice(self.begins[first], self.begins[last])
            used, column = np.unique(self.terms[part], return_inverse=True)
            examples = np.zeros((last - first, len(used)), np.float32)
            examples[np.repeat(np.arange(last - first), np.diff(self.begins[first : last + 1])), column] = self.weights[part]
            held = vectors[used].astype(np.float32)
            # Copying out a few documents is worth it only where most can be skipped.
            few = 2 * len(needing) < count
            scores = (examples @ (held[:, needing] if few else held)).T
            scores = scores if few else scores[needing]
            better = (scores > best[needing, :1]).any(axis=1)
            merged = np.concatenate([best[needing[better]], scores[better]], axis=1)
            best[needing[better]] = np.sort(np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:], axis=1)
            row, example = np.nonzero((scores > 0) & (scores >= best[needing, :1] - ROUNDING))
            found.append((needing[row], first + example, scores[row, example]))
        documents, examples, rough = (np.concatenate(parts) for parts in zip(*found, strict=True))
        likely = rough >= best[documents, 0] - ROUNDING
        documents, examples = documents[likely], examples[likely]
        sizes = np.diff(self.begins)[examples]
        spots = _ranges(self.begins[examples], sizes)
        products = self.weights[spots] * vectors[self.terms[spots], np.repeat(documents, sizes)]
        cosines = np.add.reduceat(products, np.cumsum(sizes) - sizes) if len(sizes) else np.zeros(0)
        copies = [self.members[i][:k] for i in examples.tolist()]
        repeats = np.array([len(c) for c in copies], np.int64)
        documents, cosines = np.repeat(documents, repeats), np.repeat(cosines, repeats)
        examples = np.concatenate([np.zeros(0, np.int64), *copies])
        order = np.lexsort((examples, -cosines, documents))
        order = order[_ranks(documents[order]) < k]
        return documents[order], examples[order], cosines[order]


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, ``sizes`` of them."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _ranks(groups: np.ndarray) -> np.ndarray:
    """Each row's place, from 0, within its run of equal values."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _closest_pivots(begins: np.ndarray, ends: np.ndarray, terms: np.ndarray, weights: np.ndarray, width: int, pivots: int = 256) -> np.ndarray:
    """For each vector, the most similar one of some evenly spaced ones."""

    def dense(chosen: np.ndarray) -> np.ndarray:
        sizes = ends[chosen] - begins[chosen]
        spots = _ranges(begins[chosen], sizes)
        out = np.zeros((len(chosen), width), np.float32)
        out[np.repeat(np.arange(len(chosen)), sizes), terms[spots]] = weights[spots]
        return out

    every = np.arange(len(begins))
    points = dense(every[:: max(1, len(every) // pivots)]).T
    return np.concatenate([np.zeros(0, np.int64), *((dense(every[i : i + 512]) @ points).argmax(axis=1) for i in range(0, len(every), 512))])


def _weights(owners: np.ndarray, terms: np.ndarray, counts: np.ndarray, rarity: np.ndarray, count: int) -> np.ndarray:
    """TF-IDF weights, scaled so that each owner's vector has length one."""
    weights = (1 + np.log(counts)) * rarity[terms]
    return weights / np.sqrt(np.bincount(owners, weights**2, count))[owners]


def _entries(terms: pa.ListArray, counts: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, term and count of every list entry."""
    return np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy(zero_copy_only=False)), terms.flatten().to_numpy(), counts.flatten().to_numpy()


def toxicity_scores(documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", sample_rows: int = 40_000, k: int = 15) -> DataFrame:
    """The key, ``score`` and evidence of every document.

    ``score`` estimates the probability of label 1: the share of toxic ones
    among the ``k`` nearest examples, weighted by cosine and drawn towards
    the overall share where they are far.  ``evidence`` lists these examples
    (key, cosine, label).  ``labels`` holds the documents to learn from, of
    which about ``sample_rows`` are used.  A text without any toxic term,
    null and empty ones too, gets the share of toxic ones among examples
    like it and no evidence.  Without labels of both kinds, every score is
    that label, or 0.
    """
    known = labels_by_key(labels, key, label)
    known = known.filter(chosen("labelled", min(1.0, sample_rows / max(1, known.count()))))
    # The sample has a bounded size; sending it to every task spares the texts a shuffle.
    known = F.broadcast(stored(known, "sample"))
    examples = documents.select(F.col(key).alias("key"), "text").join(known, F.col("key") == F.col("labelled")).select("key", "text", "label")
    vocabulary = toxic_terms(examples)
    marks = np.zeros(1 << 20, bool)
    marks[vocabulary >> np.uint64(44)] = True

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                size = len(words.first) - 1
                terms, owners = terms_of(words)
                likely = np.flatnonzero(marks[terms >> np.uint64(44)])
                place = np.searchsorted(vocabulary, terms[likely])
                real = np.append(vocabulary, np.uint64(0))[place] == terms[likely]
                pairs, counts = np.unique(owners[likely[real]] * len(vocabulary) + place[real], return_counts=True)
                owner, term = np.divmod(pairs, max(1, len(vocabulary)))
                offsets = pa.array(np.searchsorted(owner, np.arange(size + 1)), pa.int32())
                columns = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (term, counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.row, size), *columns], ["key", "terms", "counts"])

    kind = documents.schema[key].dataType
    integers = T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField("key", kind), T.StructField("terms", integers), T.StructField("counts", integers)])
    found = stored(documents.select(F.col(key).alias("key"), "text").mapInArrow(find, schema), "terms")
    total = found.count()
    holding = np.zeros(len(vocabulary))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            documents += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(vocabulary))
        held = np.flatnonzero(documents)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(documents[held])], ["term", "documents"])

    counted = found.select("terms").mapInArrow(count_terms, "term long, documents long")
    for row in counted.groupBy("term").agg(F.sum("documents").alias("documents")).toLocalIterator():
        holding[row["term"]] = row["documents"]
    rarity = np.log((1 + total) / (1 + holding)) + 1e-3
    labelled = found.join(known, F.col("key") == F.col("labelled"))
    without = labelled.filter(F.size("terms") == 0).agg(F.avg("label")).first()[0]
    base = labelled.agg(F.avg("label")).first()[0] or 0.0
    table = labelled.filter(F.size("terms") > 0).select("key", "terms", "counts", "label").orderBy("key").toArrow().combine_chunks()
    ids, marked = pa.concat_arrays(table.column("key").chunks or [pa.array([], table.schema.field("key").type)]), table.column("label").to_numpy()
    lists = [pa.concat_arrays(table.column(name).chunks or [pa.array([], table.schema.field(name).type)]) for name in ("terms", "counts")]
    owners, terms, counts = _entries(*lists)
    index = BlockMaxIndex(np.searchsorted(owners, np.arange(len(ids)), side="right"), terms, _weights(owners, terms, counts, rarity, len(ids)), len(vocabulary))
    neutral = base if without is None else without

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, TOGETHER) for whole in batches for i in range(0, whole.num_rows, TOGETHER)):
            size, own = batch.num_rows, batch.column(0)
            owners, terms, counts = _entries(batch.column(1), batch.column(2))
            documents, examples, near = index.nearest(owners, terms, _weights(owners, terms, counts, rarity, size), size, k + 1)
            others = pc.fill_null(pc.not_equal(ids.take(pa.array(examples)), own.take(pa.array(documents))), True).to_numpy(zero_copy_only=False)
            documents, examples, near = documents[others], examples[others], near[others]
            nearest = _ranks(documents) < k
            documents, examples, near = documents[nearest], examples[nearest], near[nearest]
            scores = (np.bincount(documents, near * marked[examples], size) + base) / (np.bincount(documents, near, size) + 1)
            scores[np.bincount(owners, minlength=size) == 0] = neutral
            shown = pa.StructArray.from_arrays([ids.take(pa.array(examples)), pa.array(near), pa.array(marked[examples].astype(np.int32))], fields=[pa.field(*field) for field in fields])
            evidence = pa.ListArray.from_arrays(pa.array(np.searchsorted(documents, np.arange(size + 1)), pa.int32()), shown)
            yield pa.RecordBatch.from_arrays([own, pa.array(scores, pa.float64()), evidence], [key, "score", "evidence"])

    fields = [("key", table.schema.field("key").type), ("cosine", pa.float64()), ("label", pa.int32())]
    example = T.StructType([T.StructField("key", kind), T.StructField("cosine", T.DoubleType()), T.StructField("label", T.IntegerType())])
    # The stored terms are small but take long to score, so they are spread by rows instead of bytes.
    return found.repartition(1 + total // ROWS_PER_TASK).mapInArrow(vote, T.StructType([T.StructField(key, kind), T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(example))]))
