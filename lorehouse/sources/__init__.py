"""Sources and sinks: raw table reads, API record landing, upserts and CSV export."""

from .tables import read_table, table_path

__all__ = ["read_table", "table_path"]
