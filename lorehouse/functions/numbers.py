"""Guarded conversions of dirty text to numbers, and NULL-safe arithmetic.

Landed measures are text that may hold ``unknown``, ``n/a``, decimals,
thousands separators, ranges or units.  Each guard decides by a regular
expression whether the text is usable and only then casts with ``try_cast``,
so a value the guard admits but the cast rejects becomes NULL instead of an
error.  All guards are plain column expressions and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._col import as_col

# Measures that carry fractions use this decimal type everywhere, so that the
# models and their checks agree on precision and rounding.
MEASURE = "decimal(24,6)"

DIGITS = r"\A[0-9]+\z"
DECIMAL_BODY = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
DECIMAL_TEXT = r"\A" + DECIMAL_BODY + r"\z"
ENDS_IN_DIGIT = r"[0-9]\z"
DIGITS_COMMAS_DOTS = r"\A[0-9,.]+\z"


def guarded_number(
    c,
    pattern: str,
    cast_to: str = "bigint",
    remove: str | None = None,
    strip_trailing: str | None = None,
    default=None,
) -> Column:
    """Cast text to a number when it matches ``pattern``, else ``default``.

    ``remove`` deletes every occurrence of a substring (such as a thousands
    separator) and ``strip_trailing`` trims a trailing character set (such as
    the units ``km``) before the test and the cast.
    """
    col = as_col(c)
    if remove:
        col = F.replace(col, F.lit(remove), F.lit(""))
    if strip_trailing:
        col = F.rtrim(col, F.lit(strip_trailing))
    value = F.when(col.rlike(pattern), col.try_cast(cast_to))
    if default is not None:
        value = F.coalesce(value, F.lit(default).cast(cast_to))
    return value


def digits(c, cast_to: str = "bigint") -> Column:
    """The value when the text is ASCII digits only (no blanks, signs or separators)."""
    return guarded_number(c, DIGITS, cast_to)


def decimal_number(c, cast_to: str = MEASURE) -> Column:
    """The value when the text is a plain decimal number, else NULL."""
    return guarded_number(c, DECIMAL_TEXT, cast_to)


def ends_in_digit(c, remove: str | None = None, strip_trailing: str | None = None) -> Column:
    """Decimal when the (cleaned) text ends in a digit and parses as a number."""
    col = as_col(c)
    if remove:
        col = F.replace(col, F.lit(remove), F.lit(""))
    if strip_trailing:
        col = F.rtrim(col, F.lit(strip_trailing))
    return F.when(col.rlike(ENDS_IN_DIGIT) & col.rlike(r"\A\s*" + DECIMAL_BODY + r"\z"),
                  col.try_cast(MEASURE))


def digits_commas_dots(c) -> Column:
    """Decimal when the text holds only digits, commas and dots; commas are dropped."""
    col = as_col(c)
    cleaned = F.replace(col, F.lit(","), F.lit(""))
    return F.when(col.rlike(DIGITS_COMMAS_DOTS) & cleaned.rlike(DECIMAL_TEXT), cleaned.try_cast(MEASURE))


def whole_or_null(c) -> Column:
    """Keep a decimal only when it is a whole number."""
    col = as_col(c)
    return F.when(col == F.floor(col), col)


def ratio(numerator, denominator, scale: float = 1, digits: int | None = None, default=None) -> Column:
    """``scale * n / d`` on decimals, NULL (or ``default``) for a zero or NULL denominator."""
    n = as_col(numerator).cast("decimal(38,12)")
    d = as_col(denominator).cast("decimal(38,12)")
    value = F.try_divide(n * F.lit(scale), d)
    value = F.when(d != 0, value)
    if digits is not None:
        value = F.round(value, digits)
    value = value.cast(MEASURE)
    if default is not None:
        value = F.coalesce(value, F.lit(default).cast(MEASURE))
    return value


def safe_add(*cols) -> Column:
    """Sum that reads NULL as 0."""
    out = None
    for c in cols:
        term = F.coalesce(as_col(c), F.lit(0))
        out = term if out is None else out + term
    return out


def safe_subtract(first, *rest) -> Column:
    """Difference that reads NULL as 0."""
    out = F.coalesce(as_col(first), F.lit(0))
    for c in rest:
        out = out - F.coalesce(as_col(c), F.lit(0))
    return out


def weighted_score(terms: list[tuple[object, float]], low=None, high=None) -> Column:
    """Linear score of (column, weight) terms with NULL as 0, optionally clamped."""
    score = None
    for c, weight in terms:
        term = F.coalesce(as_col(c), F.lit(0)) * F.lit(weight)
        score = term if score is None else score + term
    if low is not None:
        score = F.greatest(score, F.lit(low))
    if high is not None:
        score = F.least(score, F.lit(high))
    return score


def width_bucket(c, low: float, high: float, buckets: int) -> Column:
    """Equal-width bin number; values at or above ``high`` go to ``buckets + 1``."""
    return F.width_bucket(as_col(c), F.lit(low), F.lit(high), F.lit(buckets))


def extract_digits(c, mode: str = "leading") -> Column:
    """Leading digits (``leading``) or all digits (``all``) of a text, as bigint."""
    col = as_col(c)
    if mode == "leading":
        text = F.regexp_extract(col, r"\A([0-9]+)", 1)
    else:
        text = F.regexp_replace(col, r"[^0-9]", "")
    return F.nullif(text, F.lit("")).try_cast("bigint")


def humanize(c, digits: int = 1) -> Column:
    """Scale to thousands (K), millions (M) or billions (B) and format."""
    v = as_col(c).cast("double")
    a = F.abs(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(a >= 1e9, F.concat(F.format_number(v / 1e9, digits), F.lit("B")))
        .when(a >= 1e6, F.concat(F.format_number(v / 1e6, digits), F.lit("M")))
        .when(a >= 1e3, F.concat(F.format_number(v / 1e3, digits), F.lit("K")))
        .otherwise(F.format_number(v, digits))
    )


def haversine(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance on a sphere of radius 3961 miles (times 1.60934 for km)."""
    radius = 3961.0 * (1.60934 if unit == "km" else 1.0)
    la1, lo1, la2, lo2 = (F.radians(as_col(x)) for x in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))
