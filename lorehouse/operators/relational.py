"""Schema-agnostic relational operators built from DataFrame primitives.

Each operator names no table or domain.  They are shaped for large inputs:
aggregations combine map-side before the shuffle, joins to lookups are
semi/anti joins or left joins that Catalyst may broadcast when runtime
statistics show a small side, and anything that would collect a whole group
(an ordered string list, a rank) is bounded by the group's natural size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import id_array
from ..functions._col import as_col


# ------------------------------------------------------------------ edges


def edges(df: DataFrame, id_col: str, array_col: str, target: str, carry: Sequence[str] = ()) -> DataFrame:
    """Explode a JSON id array into (id, target) rows; repeats are kept.

    Parent columns listed in ``carry`` ride along, which avoids re-joining
    the parent after the explode.
    """
    return df.select(id_col, *carry, F.explode(id_array(array_col)).alias(target))


def reconcile_edges(forward: DataFrame, backward: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct union of one relationship recorded from both sides."""
    return forward.select(*cols).unionByName(backward.select(*cols)).distinct()


def co_occurrence(
    a: DataFrame, b: DataFrame, via: str, a_key: str, b_key: str, pairs: DataFrame | None = None
) -> DataFrame:
    """Distinct (a_key, b_key) pairs sharing a ``via`` parent.

    When ``pairs`` limits the result, both sides are semi-joined to it first
    so the many-to-many join only sees candidates that can survive.
    """
    if pairs is not None:
        a = a.join(pairs.select(a_key).distinct(), a_key, "left_semi")
        b = b.join(pairs.select(b_key).distinct(), b_key, "left_semi")
    out = a.select(via, a_key).distinct().join(b.select(via, b_key).distinct(), via).select(a_key, b_key).distinct()
    if pairs is not None:
        out = out.join(pairs.select(a_key, b_key), [a_key, b_key], "left_semi")
    return out


# ------------------------------------------------------------------ joins


def enrich(base: DataFrame, other: DataFrame, on, fill: dict | None = None) -> DataFrame:
    """Left join a lookup or pre-aggregate and fill defaults for missing matches."""
    out = base.join(other, on, "left")
    for c, v in (fill or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def keep_present(df: DataFrame, other: DataFrame, on) -> DataFrame:
    return df.join(other, on, "left_semi")


def orphans(child: DataFrame, parent: DataFrame, on) -> DataFrame:
    return child.join(parent, on, "left_anti")


def with_total(df: DataFrame, total: DataFrame, name: str) -> DataFrame:
    """Attach a one-row aggregate as a scalar subquery (no join, no broadcast)."""
    return df.withColumn(name, total.scalar())


# ------------------------------------------------------------ aggregation


def ordered_concat(value: str, sep: str, order_by: str) -> Column:
    """Ordered string aggregate (``listagg ... WITHIN GROUP``) over column names.

    NULL values are skipped and duplicates kept.  ``order_by`` is SQL such as
    ``"episode_id ASC NULLS LAST, film_id"``; it must state NULL placement and
    end in a unique key so the result is deterministic.  The list is bounded
    by the group's natural size (the films of one entity, say).
    """
    quoted = sep.replace("'", "\\'")
    return F.expr(f"listagg({value}, '{quoted}') WITHIN GROUP (ORDER BY {order_by})")


def count_distinct_if(c, cond: Column) -> Column:
    return F.count_distinct(F.when(cond, as_col(c)))


def avg_nonzero(c) -> Column:
    """Mean ignoring zeros and NULLs; 0 when nothing is left."""
    col = as_col(c)
    return F.coalesce(F.avg(F.nullif(col, F.lit(0))), F.lit(0))


def pivot_values(df: DataFrame, key: Sequence[str] | str, name: str, value: str, names: Iterable[str],
                 default=0, alias=None) -> DataFrame:
    """Name/value rows to one column per listed name; a missing name gives ``default``.

    One conditional aggregate per name, so the map-side partial aggregate
    keeps the shuffle at one row per key and partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    alias = alias or (lambda n: n)
    aggs = [
        F.coalesce(F.max(F.when(F.col(name) == n, F.col(value))), F.lit(default)).alias(alias(n))
        for n in names
    ]
    return df.groupBy(*keys).agg(*aggs)


def pivot(df: DataFrame, keys: Sequence[str], c: str, values: Sequence, agg: str = "sum", then_value=1,
          else_value=0, prefix: str = "", suffix: str = "") -> DataFrame:
    """General pivot with one conditional aggregate per listed value."""
    fn = getattr(F, agg)
    return df.groupBy(*keys).agg(*[
        fn(F.when(F.col(c) == v, F.lit(then_value)).otherwise(F.lit(else_value))).alias(f"{prefix}{v}{suffix}")
        for v in values
    ])


def unpivot(df: DataFrame, keep: Sequence[str], remove: Sequence[str], cast_to: str = "string",
            name: str = "field_name", value: str = "value") -> DataFrame:
    """Columns to rows; NULL values stay (unlike SQL ``UNPIVOT``)."""
    casted = df.select(*keep, *[F.col(c).cast(cast_to).alias(c) for c in remove])
    return casted.unpivot(list(keep), list(remove), name, value)


def column_values(df: DataFrame, c: str, limit: int | None = None) -> DataFrame:
    """Distinct values with their counts, most frequent first, ties by value."""
    out = df.groupBy(c).count().orderBy(F.desc("count"), F.asc_nulls_last(c))
    return out.limit(limit) if limit else out


def distinct(df: DataFrame) -> DataFrame:
    return df.distinct()


# ------------------------------------------------------------ reshaping


def conform_union(frames: Sequence[DataFrame], schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Union different entities under one column list, casting each column."""
    out = None
    for f in frames:
        sel = f.select(*[F.col(n).cast(t).alias(n) for n, t in schema])
        out = sel if out is None else out.unionByName(sel)
    return out


def union_relations(frames: dict[str, DataFrame], source_col: str = "_source") -> DataFrame:
    """Union over the superset of columns, tagging each row with its source."""
    out = None
    for name, f in frames.items():
        tagged = f.withColumn(source_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b)


# -------------------------------------------------------------- windows


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The best row per key, chosen by ``order`` (which must end in a tiebreak).

    Implemented as a ``min_by`` aggregate over a struct of the row rather than
    a ranking window: the partial aggregate keeps one row per key and task
    before the shuffle, so a key with millions of copies costs one row.
    ``order`` holds plain columns (not ``asc``/``desc`` sort orders).
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o for o in order])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), ordering).alias("_row"))
    return picked.select(*keys, "_row.*")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o for o in order])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), ordering).alias("_row"))
    return picked.select(*keys, "_row.*")


def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                descending: bool = False) -> DataFrame:
    """The best row per key: the first by ``order_by`` (plain columns, compared together),
    or the last when ``descending``.  End ``order_by`` in a unique column for a
    deterministic pick.
    """
    pick = last_per_key if descending else first_per_key
    return pick(df, partition_by, order_by)


def appearance_order(df: DataFrame, entity: str, *order: Column) -> Column:
    """Position of the row within its entity under ``order``."""
    return F.row_number().over(Window.partitionBy(entity).orderBy(*order))


def partition_count(*keys: str) -> Column:
    return F.count(F.lit(1)).over(Window.partitionBy(*keys))


def percent_rank_of(df: DataFrame, c: str, name: str = "percent_rank", nulls_last: bool = True,
                    source: DataFrame | None = None) -> DataFrame:
    """Global ``PERCENT_RANK`` ascending, without a single-partition window over all rows.

    Rows are counted per distinct value; cumulative counts come from a
    window over the distinct values only (a few hundred stat values, say,
    however many rows), and the rank is joined back.  The rank is
    ``(rows ordered before) / (n - 1)``, 0 for a single row.  ``source`` may
    name a cheaper DataFrame with the same rows to count from.
    """
    source = df if source is None else source
    counts = source.groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
    order = F.asc_nulls_last(c) if nulls_last else F.asc_nulls_first(c)
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    below = counts.select(F.col(c).alias("_value"), F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_below"))
    total = source.select(F.count(F.lit(1))).scalar()
    ranked = below.select(
        "_value", F.when(total > 1, F.col("_below") / (total - 1)).otherwise(F.lit(0.0)).alias(name)
    )
    return df.join(ranked, df[c].eqNullSafe(ranked["_value"]), "left").drop("_value")


def sequential_id(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """A 1-based row number over a total order, for small aggregated inputs only.

    Used for ids of dimension rows that are themselves aggregates (one row
    per type or ability), where the single ordered partition is bounded by
    the number of distinct members.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """``ORDER BY ... LIMIT k``; Spark plans it as a per-partition top-k then a merge."""
    return df.orderBy(*order).limit(k)


# --------------------------------------------------------------- series


def series(spark, n: int) -> DataFrame:
    """Integers 1..n as ``generated_number``, generated in parallel."""
    return spark.range(1, n + 1).select(F.col("id").alias("generated_number"))


def day_spine(bounds: DataFrame, start: str, end: str, name: str = "day") -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end``, for each bounds row.

    The spine's length is the span of the dates, not the size of the data.
    """
    ok = bounds.filter(F.col(end) > F.col(start))
    return ok.select(
        F.explode(F.sequence(F.col(start), F.date_sub(F.col(end), 1), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


# ------------------------------------------------------------- helpers


def star(df: DataFrame, exclude: Sequence[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns except ``exclude``, renamed with a prefix and suffix."""
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}") for c in df.columns if c not in exclude])


def blank_to_null(df: DataFrame) -> DataFrame:
    """Empty strings become NULL in every string column."""
    return df.select(*[
        F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string"
        else F.col(f"`{f.name}`") for f in df.schema.fields
    ])


def join_on_cast(left: DataFrame, right: DataFrame, left_key: str, right_key: str, cast_to: str = "bigint",
                 how: str = "inner") -> DataFrame:
    """Equi join across a text key and a typed key; text that does not cast matches nothing."""
    return left.join(right, F.col(left_key).try_cast(cast_to) == right[right_key], how)


def denormalize(base: DataFrame, joins: Sequence[tuple[DataFrame, object]]) -> DataFrame:
    """A chain of left joins (fanning out through bridges), rows of ``base`` always kept."""
    out = base
    for other, on in joins:
        out = out.join(other, on, "left")
    return out


def full_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "full")


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).distinct()


def sort_by_rank(df: DataFrame, c: str, order: Sequence, *then: Column) -> DataFrame:
    """Sort by a custom order of listed values (others last), then by ``then``."""
    rank = None
    for i, v in enumerate(order):
        rank = F.when(F.col(c) == v, F.lit(i)) if rank is None else rank.when(F.col(c) == v, F.lit(i))
    rank = rank.otherwise(F.lit(len(order))) if rank is not None else F.lit(0)
    return df.orderBy(rank, *then)


def summarize(df: DataFrame, keys: Sequence, aggs: Sequence[Column]) -> DataFrame:
    """Grouped (or, without keys, global) aggregates."""
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


# ------------------------------------------------------- spread ranking


def ordered_position(dim: DataFrame, key: str, *order: Column, name: str = "position") -> DataFrame:
    """(key, position): a number per row of a dimension that increases with ``order``.

    The dimension is sorted with range partitioning (spread over many tasks)
    and numbered within the sorted partitions, so positions follow the
    global order without a single-partition window.  Positions are not
    consecutive; only their order matters.
    """
    return dim.orderBy(*order).select(key, F.monotonically_increasing_id().alias(name))


def spread_row_numbers(df: DataFrame, entity: str, orders: Sequence[tuple[str, str]],
                       count_name: str | None = None, buckets: int = 64,
                       sample: DataFrame | None = None, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Row numbers within ``entity`` for several orders at once, safe for a hot entity.

    ``orders`` lists (position column, output name).  Each position is cut
    into ``buckets`` ranges at approximate quantiles (of ``sample`` when
    given, such as the dimension the positions come from, else of ``df``).
    One aggregation counts rows per (entity, order, range); running totals
    over those few counts give each range's offset; rows are numbered within
    (entity, range) only, so a hot entity is spread over all ranges.  Rows
    with equal positions are ordered by the ``tiebreak`` columns.  The range
    bounds are checkpointed, because approximate quantiles can differ from one
    run to the next and counts and numbering must use the same ranges.  So are
    the counts: the input is read twice (counts and numbering) whatever the
    number of orders.  Optionally adds the entity's row count as ``count_name``.
    """
    from ..sources.publish import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    fractions = [i / buckets for i in range(1, buckets)]
    source = sample if sample is not None else df
    bounds = source.select(*[
        F.percentile_approx(F.col(pos), fractions, 10000).alias(f"_b{i}") for i, (pos, _) in enumerate(orders)
    ]).checkpoint()
    cut = df
    for i, (pos, _) in enumerate(orders):
        # Index of the range holding the position: its place among the sorted bounds.
        merged = F.sort_array(F.array_union(bounds.select(f"_b{i}").scalar(), F.array(F.col(pos))))
        cut = cut.withColumn(f"_range{i}", F.array_position(merged, F.col(pos)) - 1)
    per_order = cut.select(entity, F.explode(F.array(*[
        F.struct(F.lit(i).alias("_order"), F.col(f"_range{i}").alias("_range")) for i in range(len(orders))
    ])).alias("_o")).select(entity, "_o._order", "_o._range")
    counts = per_order.groupBy(entity, "_order", "_range").agg(F.count(F.lit(1)).alias("_n"))
    # A few rows per entity, which the offsets of every order read.
    counts = counts.checkpoint()
    before = Window.partitionBy(entity, "_order").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(entity).alias("_entity"), "_order", F.col("_range").alias("_o_range"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(entity, "_order")).alias("_total"),
    )
    out = cut
    for i, (pos, name) in enumerate(orders):
        w = Window.partitionBy(entity, f"_range{i}").orderBy(F.col(pos), *[F.col(c) for c in tiebreak])
        mine = offsets.filter(F.col("_order") == i).drop("_order")
        # NULL entities form a group of their own, as in a window, so the join is NULL-safe.
        on = F.col(entity).eqNullSafe(F.col("_entity")) & (F.col(f"_range{i}") == F.col("_o_range"))
        out = out.withColumn("_local", F.row_number().over(w)).join(mine, on)
        out = out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        if i == 0 and count_name:
            out = out.withColumn(count_name, F.col("_total"))
        out = out.drop("_entity", "_o_range", "_offset", "_total", "_local")
    return out.drop(*[f"_range{i}" for i in range(len(orders))])


def spread_row_number(df: DataFrame, entity: str, position: str, name: str = "row_number",
                      count_name: str | None = None, buckets: int = 64,
                      sample: DataFrame | None = None, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Row number within ``entity`` by ``position``; see ``spread_row_numbers``."""
    return spread_row_numbers(df, entity, [(position, name)], count_name, buckets, sample, tiebreak)


def order_code(*parts: tuple[Column, int, int]) -> Column:
    """An exact ``decimal(38,0)`` whose order equals the order of several integer keys.

    Each part is (column, low, high) with low <= value <= high; the parts are
    packed most significant first, so comparing codes compares the keys
    lexicographically.  The packed ranges must fit in 38 digits.
    """
    def big(n: int) -> Column:
        return F.lit(str(n)).cast("decimal(38,0)")

    code = big(0)
    for col, low, high in parts:
        code = (code * big(high - low + 1) + (col.cast("decimal(38,0)") - big(low))).cast("decimal(38,0)")
    return code


def spread_neighbour(df: DataFrame, columns: Sequence[str], order: Sequence[str], group_by: Sequence[str] = (),
                     name: str = "neighbour", after: bool = False) -> DataFrame:
    """Add the ``columns`` of the row before (or after) as a struct, safe for one huge group.

    The rows are dealt out in ranges of ``group_by`` and ``order`` and compared
    within their range; each range hands its last row of a group (or its first)
    to the next one.  What is handed on is one row per range and group.  The
    ranges are stored, as sampling them again could cut elsewhere.
    """
    from ..sources.publish import materialize

    ranged = df.repartitionByRange(*group_by, *order) if group_by or order else df
    ranged = materialize(ranged.withColumn("_range", F.spark_partition_id()), "ranges", kind="table")
    near, edge = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    row, place = F.struct(*columns), F.struct(*order)
    within = Window.partitionBy("_range", *group_by).orderBy(*order)
    across = Window.partitionBy(*group_by).orderBy("_range")
    edges = ranged.groupBy("_range", *group_by).agg(edge(row, place).alias("_edge"))
    handed = edges.select(F.col("_range").alias("_to"), *[F.col(c).alias(f"_to_{c}") for c in group_by], near("_edge").over(across).alias("_handed"))
    same = F.col("_range") == F.col("_to")
    for c in group_by:
        same = same & F.col(c).eqNullSafe(F.col(f"_to_{c}"))
    joined = ranged.withColumn("_near", near(row).over(within)).join(handed.filter(F.col("_handed").isNotNull()), same, "left")
    return joined.select(*df.columns, F.coalesce("_near", "_handed").alias(name))


def with_quarters(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``<column>_quarter``: which quarter of all values the row's value lies in, 1 (lowest) to 4.

    The bounds are approximate quartiles from one pass over the table; a NULL
    has no quarter.
    """
    bounds = df.select(F.struct(*[F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(c) for c in columns])).scalar()
    out = df.withColumn("_bounds", bounds)
    for c in columns:
        above = [(F.col(c) > F.col(f"_bounds.{c}")[i]).cast("int") for i in range(3)]
        out = out.withColumn(f"{c}_quarter", 1 + above[0] + above[1] + above[2])
    return out.drop("_bounds")


def quarter_name(c: str, names: Sequence[str]) -> Column:
    """A name for the quarter in column ``c``, lowest first; ``Unknown`` without one."""
    named = [F.when(F.col(c) == i, name) for i, name in enumerate(names, 1)]
    return F.coalesce(*named, F.lit("Unknown"))
