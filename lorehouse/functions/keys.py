"""Surrogate keys.

A key is the lower-case hex MD5 of its parts rendered as text and joined by
``-``.  A NULL part is written as a fixed sentinel first, because
``concat_ws`` would otherwise skip it and two different tuples could share a
key.  Parts should be integers or strings: decimals render with padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._col import as_col

# Text that stands for a NULL part, kept equal to the established key format.
NULL_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts) -> Column:
    rendered = [F.coalesce(as_col(p).cast("string"), F.lit(NULL_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *rendered))


def hashed_id(c) -> Column:
    """A stable integer id for a non-numeric key: first 15 hex digits of MD5, mod 10^9."""
    hex15 = F.substring(F.md5(as_col(c).cast("string")), 1, 15)
    return F.pmod(F.conv(hex15, 16, 10).cast("bigint"), F.lit(1_000_000_000)).cast("bigint")
