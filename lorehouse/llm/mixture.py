"""Mix sources to target weights, to the word.

Every document gets a hash-random key.  Within a source the documents are
laid end to end in key order, which a prefix sum of their sizes gives, and
the source's target is cut off that line: whole epochs first, then the
beginning of one more.  The line is summed in two steps, ranges of keys first
and rows within a range second, so that no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lorehouse.llm.storage import stored
from lorehouse.llm.words import WORD_PATTERN

RANGE_ROWS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The target of each source, given ``source`` and ``source_size``.

    Sources take the weights in turn, in code-point order with null last,
    and share the sum of all sizes by weight.  No source is given more than
    ``most`` times its size; what it cannot take goes to the others by
    weight.  With sources in order of limit per weight, the level (words per
    weight) that the sources from one on would get if those before it were
    full rises up to the true level and falls after it, so the highest is
    right.  Only one row per source is handled.
    """
    in_turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    by_limit = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, W.unboundedFollowing))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (in_turn % len(weights) + 1).cast("int")).cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", (F.sum("source_size").over(W.partitionBy()) - full) / open_weight)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(W.partitionBy())))
        .select("source", "source_size", "target")
    )


def _laid_out(rows: DataFrame, weights: tuple[int, ...], most: float, seed: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows of ``source``, ``size`` and ``tie``."""
    ranges = rows.count() // RANGE_ROWS + 1
    placed = (
        rows.withColumn("group", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("spot", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "tie", "size"), 11))
        .withColumn("range", F.floor(F.col("spot") * F.lit(ranges / 2.0**53)))
    )
    sums = stored(placed.groupBy("group", "range").agg(F.sum("size").alias("range_size"), F.first("source").alias("source")), "ranges")
    sizes = sums.groupBy("group").agg(F.sum("range_size").alias("source_size"), F.first("source").alias("source"))
    targets = source_targets(sizes, weights, most).select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("group"), "source_size", "target")
    begins = (
        sums.withColumn("begin", F.sum("range_size").over(W.partitionBy("group").orderBy("range")) - F.col("range_size"))
        .join(targets, "group")
        .select("group", "range", "begin", "source_size", "target")
    )
    so_far = W.partitionBy("group", "range").orderBy("spot", "tie", "size").rowsBetween(W.unboundedPreceding, 0)
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - F.col("begin") - F.col("before")
    return (
        placed.withColumn("before", F.sum("size").over(so_far) - F.col("size"))
        .join(begins, ["group", "range"])
        .withColumn("taken", (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))).cast("long"))
    )


def mix_plan(documents: DataFrame, key: str = "doc_id", weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0, seed: int = 17) -> DataFrame:
    """How many words of every document the mix takes.

    Returns the key, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``taken``.  The taken words of a source add up to its
    target, rounded down, so at most one document per source is cut within.
    A null text has size 0 and gives nothing; a null source is a source of
    its own; rows that repeat a key count each for itself.  The same rows
    give the same plan again, whatever their order.
    """
    rows = documents.select(F.col(key).alias("key"), "source", word_count(F.col("text")).alias("size"), F.col(key).cast("string").alias("tie"))
    return _laid_out(rows, weights, most, seed).select(F.col("key").alias(key), "source", "size", "source_size", "target", "taken")


def first_words(text: Column, count: Column) -> Column:
    """The text up to its ``count``-th word, white space between them as it stands."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD_PATTERN), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), "")


def mix_documents(documents: DataFrame, key: str = "doc_id", weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed documents, with the columns of ``documents``.

    A document taken more than once occurs as many times; the one at which a
    source's target ends comes with its first words only.
    """
    rows = documents.select(
        F.struct(*documents.columns).alias("document"), "source", word_count(F.col("text")).alias("size"), F.col(key).cast("string").alias("tie")
    )
    rest = F.col("taken") % F.col("size")
    copies = F.array_repeat(F.col("size"), F.floor(F.col("taken") / F.col("size")).cast("int"))
    text = F.col("document.text")
    return (
        _laid_out(rows, weights, most, seed)
        .filter("taken > 0")
        .withColumn("words", F.explode(F.when(rest > 0, F.array_append(copies, rest)).otherwise(copies)))
        .withColumn("text", F.when(F.col("words") < F.col("size"), first_words(text, F.col("words"))).otherwise(text))
        .select(*(F.col("text") if name == "text" else F.col("document")[name].alias(name) for name in documents.columns))
    )
