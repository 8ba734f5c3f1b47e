"""The operators over whole stored tables, each as a function of the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.llm import centroids, language, lines, mixture, ngrams, pieces, quality, ranking, repeats, search, simhash, toxicity, vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """Splits documents by key, the same way for every table."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def vocabulary(folder: str | None = None, name: str = "piece_bpe_32k.model") -> pieces.Vocabulary:
    """The piece vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return pieces.Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def top_k_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return search.top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document and the text they decode to."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    known = vocabulary()
    return pieces.decode(pieces.encode(documents, known).drop("text"), known).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    labels = _table(spark, root, "labels").filter(_remainder(4) != 2)
    scores = quality.quality_scores(_table(spark, root, "documents"), labels)
    return scores.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out."""
    documents = _table(spark, root, "documents")
    model = language.fit_languages(documents.filter(_remainder(5) != 0))
    return language.document_languages(documents, model).select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of the others; a seventh is held out."""
    documents = _table(spark, root, "documents")
    scores = ngrams.text_scores(documents, documents.filter(_remainder(7) != 2))
    return scores.select("doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixture.mix_plan(_table(spark, root, "documents")).drop("source")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document with its nearest examples; a quarter of the labels is held out."""
    labels = _table(spark, root, "labels").filter(_remainder(4) != 2)
    scores = toxicity.toxicity_scores(_table(spark, root, "documents"), labels)
    return scores.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Number of near duplicates and group of every embedding."""
    return vectors.near_vectors(_table(spark, root, "embeddings"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that occur earlier, and how many those were."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    count = lambda text: F.coalesce(F.regexp_count(text, F.lit("\n")) + 1, F.lit(0))
    cut = lines.without_repeated_lines(documents.withColumn("n_lines", count(F.col("text"))))
    return cut.select("doc_id", "n_lines", "text")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best documents for every benchmark item, to find where its text has leaked."""
    return ranking.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    cut = repeats.without_repeats(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding and how tight it is."""
    return centroids.cluster(_table(spark, root, "embeddings"))
