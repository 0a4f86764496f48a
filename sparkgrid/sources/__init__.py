"""Readers and writers: the parquet tables, the sensor CSV layouts, matrix cells,
adjacency lists and rank states as text."""

from sparkgrid.sources.tables import (
    POLLUTION,
    TRAFFIC,
    Feed,
    read_table,
    table_path,
)

__all__ = ["POLLUTION", "TRAFFIC", "Feed", "read_table", "table_path"]
