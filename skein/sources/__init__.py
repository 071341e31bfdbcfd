"""Readers and writers for raw inputs and saved results."""

from skein.sources.sinks import json_scalar, keyed_json_line, write_keyed_json, write_text
from skein.sources.text import (
    ITEM_TITLE_SCHEMA,
    PEOPLE_SCHEMA,
    RATINGS_TEXT_SCHEMA,
    parse_adjacency,
    parse_vertex_names,
    read_adjacency,
    read_delimited,
    read_item_titles,
    read_keyed_json,
    read_lines,
    read_ratings,
    read_vertex_names,
)

__all__ = [
    "ITEM_TITLE_SCHEMA",
    "PEOPLE_SCHEMA",
    "RATINGS_TEXT_SCHEMA",
    "json_scalar",
    "keyed_json_line",
    "parse_adjacency",
    "parse_vertex_names",
    "read_adjacency",
    "read_delimited",
    "read_item_titles",
    "read_keyed_json",
    "read_lines",
    "read_ratings",
    "read_vertex_names",
    "write_keyed_json",
    "write_text",
]
