"""Readers and writers for the programme's tables and results."""

from loyalty_lens.sources.tables import read_table, RAW_TABLES

__all__ = [
    "RAW_TABLES",
    "read_table",
]
