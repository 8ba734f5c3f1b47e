"""Data-quality checks.

Each check returns the rows that violate it (an empty result passes).  A
predicate that evaluates to NULL passes, as in SQL ``WHERE``.  ``check_report``
runs many checks at once: row-level predicates on one table are fused into a
single aggregate pass, so a table is scanned once however many column rules
it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .relational import spread_neighbour


def not_null(df: DataFrame, c: str) -> DataFrame:
    return df.filter(F.col(c).isNull())


def unique(df: DataFrame, c: str) -> DataFrame:
    """Repeated non-NULL values with their counts."""
    return df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n_records")).filter("n_records > 1")


def unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records")).filter("n_records > 1")


def accepted_values(df: DataFrame, c: str, values: Sequence) -> DataFrame:
    allowed = [v for v in values if v is not None]
    return df.filter(~F.col(c).isin(allowed))


def not_accepted_values(df: DataFrame, c: str, values: Sequence) -> DataFrame:
    return df.filter(F.col(c).isin([v for v in values if v is not None])).select(c).distinct()


def accepted_range(df: DataFrame, c: str, low=None, high=None, inclusive: bool = True) -> DataFrame:
    col = F.col(c)
    bad = F.lit(False)
    if low is not None:
        bad = bad | ((col < low) if inclusive else (col <= low))
    if high is not None:
        bad = bad | ((col > high) if inclusive else (col >= high))
    return df.filter(bad)


def expression_is_true(df: DataFrame, expr: Column | str) -> DataFrame:
    cond = F.expr(expr) if isinstance(expr, str) else expr
    return df.filter(~cond)


def not_empty_string(df: DataFrame, c: str, trim: bool = True) -> DataFrame:
    col = F.trim(F.col(c)) if trim else F.col(c)
    return df.filter(col == "")


def at_least_one(df: DataFrame, c: str, group_by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*group_by).agg(F.count(c).alias("filled")).filter("filled = 0")


def not_constant(df: DataFrame, c: str, group_by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*group_by).agg(F.count_distinct(c).alias("values")).filter("values = 1")


def not_null_proportion(df: DataFrame, c: str, at_least: float = 0.0, at_most: float = 1.0,
                        group_by: Sequence[str] = ()) -> DataFrame:
    rates = df.groupBy(*group_by).agg(F.try_divide(F.count(c), F.count(F.lit(1))).alias("not_null_proportion"))
    return rates.filter((F.col("not_null_proportion") < at_least) | (F.col("not_null_proportion") > at_most))


def relationships(child: DataFrame, c: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Non-NULL child keys with no parent row."""
    keys = child.filter(F.col(c).isNotNull())
    return keys.join(parent.select(F.col(field_name).alias(c)).distinct(), c, "left_anti")


def equality(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows in one table and not the other (as multisets of distinct rows), tagged by side."""
    cols = list(columns or a.columns)
    left = a.select(*cols).subtract(b.select(*cols)).withColumn("which_diff", F.lit("a_minus_b"))
    right = b.select(*cols).subtract(a.select(*cols)).withColumn("which_diff", F.lit("b_minus_a"))
    return left.unionByName(right)


def _counts(df: DataFrame, group_by: Sequence[str], name: str) -> DataFrame:
    if group_by:
        return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name)).withColumn("_all", F.lit(1))


def equal_rowcount(a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose row counts differ; a group on one side only counts 0 on the other."""
    keys = list(group_by) or ["_all"]
    joined = _counts(a, group_by, "count_a").join(_counts(b, group_by, "count_b"), keys, "full")
    joined = joined.fillna(0, ["count_a", "count_b"])
    return joined.filter(F.col("count_a") != F.col("count_b"))


def fewer_rows_than(a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    keys = list(group_by) or ["_all"]
    joined = _counts(a, group_by, "count_a").join(_counts(b, group_by, "count_b"), keys, "full")
    joined = joined.fillna(0, ["count_a", "count_b"])
    return joined.filter(F.col("count_a") >= F.col("count_b"))


def cardinality_equality(a: DataFrame, c: str, b: DataFrame, field_name: str) -> DataFrame:
    fa = a.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    fb = b.groupBy(F.col(field_name).alias("value")).agg(F.count(F.lit(1)).alias("num_rows"))
    return fa.subtract(fb).unionByName(fb.subtract(fa))


def changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str], value: str, buckets: int = 1 << 14) -> DataFrame:
    """Rows of two versions of a table whose ``value`` differs, as ``keys``, ``old_value`` and ``new_value``.

    Each version is first reduced to a count and an order-independent digest
    per bucket of keys.  Only buckets that differ are compared row by row, so
    mostly equal versions cost little more than reading them.  Keys mustn't
    be null or repeat; a missing row has a null value.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))

    def digests(rows: DataFrame, side: str) -> DataFrame:
        # A null among the hashed values would leave the hash as it is.
        row = F.xxhash64(*keys, F.coalesce(value, F.lit("")), F.col(value).isNull())
        return rows.groupBy(bucket.alias("bucket")).agg(F.struct(F.count("*"), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).alias(side))

    differing = digests(old, "a").join(digests(new, "b"), "bucket", "full").filter(~F.col("a").eqNullSafe(F.col("b"))).select("bucket")
    here = lambda rows, name: rows.withColumn("bucket", bucket).join(differing, "bucket", "left_semi").select(*keys, F.col(value).alias(name))
    both = here(old, "old_value").join(here(new, "new_value"), list(keys), "full")
    return both.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def sequential_values(df: DataFrame, c: str, step: int = 1, group_by: Sequence[str] = ()) -> DataFrame:
    """Rows whose value is not the previous value plus ``step`` (per group, in value order)."""
    near = spread_neighbour(df, [c], [c], group_by, "_before")
    return near.withColumn("previous_value", F.col("_before")[c]).drop("_before").filter(
        F.col("previous_value").isNotNull() & (F.col(c) != F.col("previous_value") + step)
    )


def mutually_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by: Sequence[str] = (),
                              gaps: str = "allowed") -> DataFrame:
    """Ranges that overlap the next one, are inverted, or break the gap policy; NULL bounds fail."""
    near = spread_neighbour(df, [lower], [lower, upper], partition_by, "_after", after=True)
    marked = near.withColumn("next_lower", F.col("_after")[lower]).drop("_after")
    bad = F.col(lower).isNull() | F.col(upper).isNull() | (F.col(lower) > F.col(upper))
    bad = bad | (F.col("next_lower").isNotNull() & (F.col(upper) > F.col("next_lower")))
    if gaps == "not_allowed":
        bad = bad | (F.col("next_lower").isNotNull() & (F.col(upper) != F.col("next_lower")))
    return marked.filter(bad)


def freshness(df: DataFrame, c: str, as_of: Column, years: int = 10) -> DataFrame:
    """One row: the latest value, the cutoff ``years`` before ``as_of`` and pass/warn."""
    latest = df.agg(F.max(c).alias("latest"))
    cutoff = F.add_months(as_of, -12 * years)
    return latest.select(
        F.col("latest"), cutoff.alias("comparison_date"),
        F.when(F.col("latest") >= cutoff, "pass").otherwise("warn").alias("status"),
    )


def first_failed_rule(rules: Sequence[tuple[Column, str]]) -> tuple[Column, Column]:
    """(rule number, label) of the first failing rule, NULL when all pass."""
    number = None
    label = None
    for i, (failing, text) in enumerate(rules, start=1):
        cond = F.coalesce(failing, F.lit(False))
        number = F.when(cond, F.lit(i)) if number is None else number.when(cond, F.lit(i))
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
    return number, label


# ------------------------------------------------------------------ reports


@dataclass
class RowRule:
    """A rule every row must meet; ``failing`` is true on a violating row."""

    name: str
    failing: Column
    severity: str = "error"


@dataclass
class TableRule:
    """A rule whose violations are computed as a DataFrame (uniqueness, orphans)."""

    name: str
    violations: DataFrame
    severity: str = "error"


@dataclass
class TableChecks:
    model: str
    table: DataFrame
    rows: list[RowRule] = field(default_factory=list)
    tables: list[TableRule] = field(default_factory=list)


def check_report(suites: Sequence[TableChecks]) -> DataFrame:
    """One row per check: model, check, severity, failures and status.

    Row rules of one table run as one aggregate; status is ``pass`` without
    failures, else the rule's severity (``warn`` or ``error``).
    """
    parts = []
    for suite in suites:
        if suite.rows:
            counts = suite.table.agg(*[
                F.count_if(F.coalesce(r.failing, F.lit(False))).alias(f"c{i}") for i, r in enumerate(suite.rows)
            ])
            stacked = counts.select(F.explode(F.array(*[
                F.struct(F.lit(r.name).alias("check_name"), F.lit(r.severity).alias("severity"),
                         F.col(f"c{i}").alias("failures"))
                for i, r in enumerate(suite.rows)
            ])).alias("r")).select("r.*")
            parts.append(stacked.withColumn("model_name", F.lit(suite.model)))
        for t in suite.tables:
            n = t.violations.agg(F.count(F.lit(1)).alias("failures"))
            parts.append(n.select(
                F.lit(t.name).alias("check_name"), F.lit(t.severity).alias("severity"), "failures",
                F.lit(suite.model).alias("model_name"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "model_name", "check_name", "severity", F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")).alias("status"),
    )
