"""Readers of the input tables and writers of result tables."""

from panelflow.sources.sinks import output_root, publish_tables, write_partition, write_table
from panelflow.sources.tables import SCHEMAS, MissingColumnError, Tables, conform, read_table

__all__ = [
    "SCHEMAS",
    "MissingColumnError",
    "Tables",
    "conform",
    "output_root",
    "publish_tables",
    "read_table",
    "write_partition",
    "write_table",
]
