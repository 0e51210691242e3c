"""Declared schemas, raw table loading, notice file readers and versioned table storage."""

from marginwatch.sources.tables import read_table, RawTables
from marginwatch.sources.store import TableStore

__all__ = ["read_table", "RawTables", "TableStore"]
