"""Typed scans of the stored tables, the change feed, and table writers."""

from casework.sources.tables import load_tables, read_table

__all__ = ["load_tables", "read_table"]
