"""Readers and writers: raw tables, stored job tables and CSV folders."""

from pavelab.sources.tables import RAW_SCHEMAS, RawTables, load_raw_tables, read_raw
from pavelab.sources.storage import read_stored, storage_root, write_stored

__all__ = [
    "RAW_SCHEMAS",
    "RawTables",
    "load_raw_tables",
    "read_raw",
    "read_stored",
    "storage_root",
    "write_stored",
]
