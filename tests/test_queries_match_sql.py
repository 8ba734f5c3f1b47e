"""Every query with an SQL statement of its result matches it on two data sets.

The statements (``lorehouse/plans/*.sql``) are written independently of the
Spark code, over the raw tables only.  ``odd`` holds nulls, repeated rows,
repeated keys and malformed text.
"""

from __future__ import annotations

import pytest

from lorehouse.plans import jobs
from lorehouse.plans.expected import expected_names, expected_sql

from .compare import assert_same, duck_connection

# Checks that find nothing on the generated tables; their planted-violation
# tests live beside the checks' unit tests.
MAY_BE_EMPTY = {"move_bounds_check"}


@pytest.mark.parametrize("name", expected_names())
@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_query_matches_sql(spark, root_small, root_odd, name, dataset):
    root = root_small if dataset == "small" else root_odd
    job = getattr(jobs, name)
    con = duck_connection(root)
    rows = assert_same(job(spark, root), con, expected_sql(name))
    if dataset == "small" and name not in MAY_BE_EMPTY:
        assert rows > 0, "a query that returns nothing proves nothing"
