"""Declared schemas, readers and writers for the raw and derived tables."""

from churnlens.sources.schemas import RAW_KEYS, RAW_SCHEMAS, RAW_TABLES, raw_schema
from churnlens.sources.tables import RawTables, read_raw_table, read_raw_tables, read_table
from churnlens.sources.sinks import table_exists, write_table

__all__ = [
    "RAW_KEYS",
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "RawTables",
    "raw_schema",
    "read_raw_table",
    "read_raw_tables",
    "read_table",
    "table_exists",
    "write_table",
]
