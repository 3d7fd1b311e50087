"""Text handling for reading lines: decoding, trimming, strict number parsing, number text.

Everything here is a Column expression, so it runs inside whole-stage code generation
and never in a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters from U+0000 to U+0020 at either end: what the JVM's String.trim removes.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# An optionally signed run of ASCII digits, nothing else.
_LONG_TEXT = r"^[+-]?[0-9]+\z"

# A decimal number with optional sign, fraction and exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Binary message value as text; null when the bytes are not valid UTF-8."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def strip_controls(text: Column | str) -> Column:
    """Remove characters up to U+0020 at both ends (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(_col(text), _EDGE_CONTROLS, "")


def parse_long(text: Column | str) -> Column:
    """The text as a bigint when it is a signed run of digits fitting 64 bits, else null."""
    t = _col(text)
    return F.when(t.rlike(_LONG_TEXT), t.try_cast("bigint"))


def parse_decimal(text: Column | str) -> Column:
    """The text as a double when it is a decimal number, NaN or Infinity (signed), else null."""
    t = _col(text)
    return (
        F.when(t.rlike(r"^[+-]?NaN\z"), F.lit(float("nan")))
        .when(t.rlike(r"^\+?Infinity\z"), F.lit(float("inf")))
        .when(t == "-Infinity", F.lit(float("-inf")))
        .when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))
    )


def split_fields(text: Column | str) -> Column:
    """Comma-separated fields with trailing empty fields dropped, as the JVM's split does."""
    t = _col(text)
    # Dropping the trailing commas first gives the same fields as dropping empty ones.
    return F.split(F.regexp_replace(t, r",+\z", ""), ",", -1)


# One CSV field: wholly enclosed in double quotes (a doubled quote inside), or no comma.
# Possessive repeats keep the matcher from nesting once per character of a long field.
_CSV_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_CSV_FIELD = rf"({_CSV_QUOTED}|[^,]*+)"
_CSV_THREE = rf"^{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}\z"


def csv_fields(text: Column | str) -> Column:
    """The three fields of a three-field CSV record, unquoted; null unless exactly three.

    Returns ``array<string>``. A field wholly enclosed in double quotes loses the quotes
    and each doubled quote inside stands for one; other fields are taken as written.
    """
    t = _col(text)
    fields = [F.regexp_extract(t, _CSV_THREE, i) for i in (1, 2, 3)]
    unquoted = [
        F.when(
            f.rlike(rf"^{_CSV_QUOTED}\z"),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f)
        for f in fields
    ]
    return F.when(t.rlike(_CSV_THREE), F.array(*unquoted))


def java_double_text(value: Column | str) -> Column:
    """A double as the JVM writes it: shortest round-trip digits, plain with at least
    one fractional digit when 1e-3 <= |x| < 1e7, otherwise ``mantissa E exponent``
    (``1.0E7``, ``1.5E-4``); ``NaN``, ``Infinity`` and ``-Infinity`` spelled out.

    Spark's own cast already writes this form except for magnitudes in [1e-4, 1e-3),
    which it writes plainly, and for large ones where it may write more digits than needed
    (``8.409999999999999E21``); both are rewritten here.
    """
    v = _col(value)
    text = v.cast("string")
    small_plain = text.rlike(r"^-?0\.000[0-9]*[1-9]")
    parts = r"^(-?)0\.(0*)([1-9])([0-9]*)\z"
    sign = F.regexp_extract(text, parts, 1)
    zeros = F.regexp_extract(text, parts, 2)
    lead = F.regexp_extract(text, parts, 3)
    rest = F.regexp_extract(text, parts, 4)
    scientific = F.concat(
        sign,
        lead,
        F.lit("."),
        F.when(rest == "", F.lit("0")).otherwise(rest),
        F.lit("E-"),
        (F.length(zeros) + 1).cast("string"),
    )
    return F.when(small_plain, scientific).when(text.rlike(r"^-?[0-9]\.[0-9]{14,}E"), _shortest(v, text)).otherwise(text)


def _shortest(value: Column, text: Column) -> Column:
    """Exponent form with the fewest of 15, 16 or all digits that convert back to the value."""

    def with_digits(n: int) -> Column:
        written = F.format_string(f"%.{n - 1}E", value)
        return F.regexp_replace(F.regexp_replace(written, r"(\.[0-9]+?)0*E", "$1E"), r"E\+?(-?)0*([0-9]+)\z", "E$1$2")

    return F.coalesce(*[F.when(with_digits(n).cast("double") == value, with_digits(n)) for n in (15, 16)], text)
