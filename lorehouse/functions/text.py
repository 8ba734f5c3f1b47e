"""Text helpers: flags, token counts, regular-expression captures and URL parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._col import as_col

# Texts read as true by text_to_flag; anything else (NULL included) is false.
TRUE_TEXTS = ["true", "t", "1"]


def text_to_flag(c) -> Column:
    return F.coalesce(F.lower(F.trim(as_col(c))).isin(TRUE_TEXTS), F.lit(False))


def token_count(c, sep: str) -> Column:
    """Number of ``sep``-separated tokens; NULL or empty text gives 0."""
    col = as_col(c)
    return F.when(col.isNull() | (col == ""), F.lit(0)).otherwise(F.size(F.split(col, sep, -1)))


def regex_capture(c, pattern: str, group: int = 1) -> Column:
    """The captured group, NULL (not ``''``) when the pattern does not match."""
    return F.nullif(F.regexp_extract(as_col(c), pattern, group), F.lit(""))


def in_list(c, values, fold_case: bool = False) -> Column:
    """Membership flag that is false, not NULL, for a NULL value."""
    col = as_col(c)
    if fold_case:
        col = F.lower(col)
        values = [v.lower() for v in values]
    return F.coalesce(col.isin(list(values)), F.lit(False))


def like_any(c, patterns, ignore_case: bool = False) -> Column:
    col = as_col(c)
    out = None
    for p in patterns:
        t = col.ilike(p) if ignore_case else col.like(p)
        out = t if out is None else (out | t)
    return out


def url_host(c) -> Column:
    """Text after an optional ``http://``/``https://`` up to the first ``/``."""
    rest = F.regexp_replace(as_col(c), r"\Ahttps?://", "")
    return F.split_part(rest, F.lit("/"), F.lit(1))


def url_path(c) -> Column:
    """Everything after the host's ``/``, without a leading slash; ``''`` when none."""
    rest = F.regexp_replace(as_col(c), r"\Ahttps?://", "")
    slash = F.instr(rest, "/")
    return (
        F.when(rest.isNull(), F.lit(None).cast("string"))
        .when(slash > 0, F.substr(rest, slash + 1))
        .otherwise(F.lit(""))
    )


def url_parameter(c, name: str) -> Column:
    """Value of a query-string parameter, NULL when absent."""
    return regex_capture(c, r"[?&]" + name + r"=([^&#]*)")


def optional_match(c, pattern: str, group: int = 1) -> Column:
    """A regex capture that is NULL when nothing matches (a lateral optional match)."""
    return regex_capture(c, pattern, group)
