"""Readers and writers: declared-schema table scans, CSV and Parquet sinks,
partitioned publishing, the snapshot archive, versioned served tables and the
paged portal reader."""

from civiclens.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
