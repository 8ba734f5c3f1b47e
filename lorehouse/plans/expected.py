"""Independent SQL statements of what some queries return.

Each ``<query>.sql`` file beside the models states a query's result in plain
SQL over the raw tables (registered as views under their table names).  The
tests run them on DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def expected_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
