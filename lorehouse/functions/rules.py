"""Rule-based classification as chained ``CASE`` expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._col import as_col


def classify(rules: list[tuple[Column, object]], default=None) -> Column:
    """First matching (condition, value) rule wins; ``default`` otherwise."""
    out = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    if out is None:
        return F.lit(default)
    d = default if isinstance(default, Column) else F.lit(default)
    return out.otherwise(d)


def bucket(c, bands: list[tuple[str, float, object]], default=None, null_label=None) -> Column:
    """Threshold bands given as (operator, bound, label), tested in order."""
    col = as_col(c)
    ops = {
        ">": lambda b: col > b,
        ">=": lambda b: col >= b,
        "<": lambda b: col < b,
        "<=": lambda b: col <= b,
    }
    rules = []
    if null_label is not None:
        rules.append((col.isNull(), null_label))
    rules.extend((ops[op](F.lit(bound)), label) for op, bound, label in bands)
    return classify(rules, default)


def lookup(c, mapping: dict, default=None) -> Column:
    """Code to value through a literal map; ``default`` for unknown codes."""
    if not mapping:
        return F.lit(default)
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    found = F.try_element_at(F.create_map(*pairs), as_col(c))
    return found if default is None else F.coalesce(found, F.lit(default))
