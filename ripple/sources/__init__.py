"""Readers for the keyed inputs, with fixed schemas, for tables and streams."""

from ripple.sources.tables import (
    AGES_SCHEMA,
    COLORS_SCHEMA,
    LINES_SCHEMA,
    READINGS_SCHEMA,
    WEIGHTS_SCHEMA,
    distinct_deliveries,
    read_table,
    stream_table,
)

__all__ = [
    "AGES_SCHEMA",
    "COLORS_SCHEMA",
    "LINES_SCHEMA",
    "READINGS_SCHEMA",
    "WEIGHTS_SCHEMA",
    "distinct_deliveries",
    "read_table",
    "stream_table",
]
