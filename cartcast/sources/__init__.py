"""Readers, writers and catalog registration for the raw tables and derived datasets."""

from cartcast.sources.sinks import read_dataset, read_submission, write_dataset, write_submission
from cartcast.sources.tables import (
    RawTables,
    load_raw_tables,
    publish_views,
    read_raw_table,
    read_table,
    register_external_tables,
    table_path,
)

__all__ = [
    "RawTables",
    "load_raw_tables",
    "publish_views",
    "read_dataset",
    "read_raw_table",
    "read_submission",
    "read_table",
    "register_external_tables",
    "table_path",
    "write_dataset",
    "write_submission",
]
