"""Dates and timestamps from ISO text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._col import as_col


def iso_date(c) -> Column:
    """A date when the text is a valid ``YYYY-MM-DD`` date, else NULL."""
    col = as_col(c)
    return F.when(col.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(col, "yyyy-MM-dd"))


def iso_timestamp(c) -> Column:
    """An instant from ISO-8601 text such as ``2015-05-25T11:39:27.980Z``; NULL if unparsable."""
    return as_col(c).try_cast("timestamp")


def years_before(c, years: int) -> Column:
    """Same month and day ``years`` earlier; 29 February becomes 28 February."""
    return F.add_months(as_col(c), -12 * years)


def with_audit(df, name: str = "loaded_at", at=None):
    """Add a load timestamp column: ``at`` (a literal, for reproducible runs) or the current time."""
    value = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(name, value)
