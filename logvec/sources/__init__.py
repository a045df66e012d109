"""Readers for the raw tables and landing folders the jobs start from."""

from logvec.sources.tables import read_table, stream_table, table_path

__all__ = ["read_table", "stream_table", "table_path"]
