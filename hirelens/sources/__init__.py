"""Readers for the posting tables, CSV landing, and output sinks."""

from hirelens.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
