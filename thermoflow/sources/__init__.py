"""Readers for typed readings, raw topic messages and text lines."""

from thermoflow.sources.lines import (
    COORDINATES,
    csv_readings,
    parse_messages,
    parse_readings,
    quarantined_messages,
    register_csv_table,
)
from thermoflow.sources.tables import read_table

__all__ = [
    "COORDINATES",
    "csv_readings",
    "parse_messages",
    "parse_readings",
    "quarantined_messages",
    "read_table",
    "register_csv_table",
]
