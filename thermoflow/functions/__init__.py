"""Column expressions shared by sources, operators and sinks."""

from thermoflow.functions.text import (
    csv_fields,
    decode_utf8,
    java_double_text,
    parse_decimal,
    parse_long,
    split_fields,
    strip_controls,
)

__all__ = [
    "csv_fields",
    "split_fields",
    "decode_utf8",
    "java_double_text",
    "parse_decimal",
    "parse_long",
    "strip_controls",
]
