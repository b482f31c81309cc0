"""Readers with declared schemas, text-line parsing and result sinks."""

from ugraph.sources.tables import (
    read_csv_with_header,
    read_edges_csv,
    read_edges_text,
    read_table,
    triangles_from_rows,
)
from ugraph.sources.sinks import publish_table, write_edges_csv, write_triangles

__all__ = [
    "publish_table",
    "read_csv_with_header",
    "read_edges_csv",
    "read_edges_text",
    "read_table",
    "triangles_from_rows",
    "write_edges_csv",
    "write_triangles",
]
