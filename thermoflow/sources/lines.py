"""Parse raw readings, ``id,epoch_seconds,temperature``, from topic messages or text lines.

Two line formats exist. The *split* format cuts on every comma and drops trailing empty
fields, as a JVM ``String.split`` does; later fields are ignored. The *CSV* format takes
exactly three fields and honours double quotes. Both keep the id exactly as written
(spaces, tabs, quotes, case and the empty id) unless trimming is asked for, accept an
epoch only as a signed run of digits fitting 64 bits, and accept a temperature only as a
decimal number, NaN or Infinity. Bad lines never fail a job unless strict mode is on;
they go to a quarantine with their message coordinates and raw bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType
from pyspark.sql import functions as F

from thermoflow.functions.text import (
    csv_fields,
    decode_utf8,
    parse_decimal,
    parse_long,
    split_fields,
    strip_controls,
)

COORDINATES = ["topic", "partition", "offset"]
READING_COLUMNS = ["id", "epoch_s", "temperature"]


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """``columns`` of the rows meeting ``condition``, as a zero-or-one-row ``inline``.

    A plain filter on a parsed column would be pushed below the projections that compute
    it, with the whole parse inlined into the filter and evaluated a second time; keeping
    the choice inside the projection parses every message once.
    """
    struct_type = df.select(*columns).schema
    empty = F.array().cast(ArrayType(struct_type))
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns))).otherwise(empty)))


def _finish(staged: DataFrame, text: Column, enough: Column, id_col: Column, epoch: Column, temp: Column) -> DataFrame:
    """Add ``id, epoch_s, temperature, reject_reason`` from already-projected parts.

    The parts are computed in earlier projections, so every output column reads them
    instead of repeating the parse inside its condition. A message parses exactly when
    both numbers convert (a missing field or bad text leaves them null).
    """
    staged = staged.select("*", id_col.alias("__id"), epoch.alias("__epoch"), temp.alias("__temp"))
    ok = F.col("__epoch").isNotNull() & F.col("__temp").isNotNull() & enough
    reason = (
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("__raw_null"), F.lit("null_value"))
        .when(text.isNull(), F.lit("invalid_utf8"))
        .when(~enough, F.lit("too_few_fields"))
        .when(F.col("__epoch").isNull(), F.lit("bad_epoch"))
        .otherwise(F.lit("bad_temperature"))
    )
    out = staged.select(
        "*",
        reason.alias("reject_reason"),
        F.when(ok, F.col("__id")).alias("id"),
        F.when(ok, F.col("__epoch")).alias("epoch_s"),
        F.when(ok, F.col("__temp")).alias("temperature"),
    )
    return out.drop(*[c for c in out.columns if c.startswith("__")])


def parse_messages(messages: DataFrame, value: str = "value", trimmed: bool = False) -> DataFrame:
    """Every message with ``id``, ``epoch_s``, ``temperature`` and ``reject_reason`` added.

    ``reject_reason`` is null for a message that parses. Untrimmed, the id is field 1 as
    written and only the temperature is stripped of characters up to U+0020 (as the JVM's
    number parser does); trimmed, every field is stripped first.
    """
    raw = F.col(value)
    text = decode_utf8(raw) if dict(messages.dtypes)[value] == "binary" else raw
    staged = messages.select("*", raw.isNull().alias("__raw_null"), text.alias("__text"))
    staged = staged.select("*", split_fields(F.col("__text")).alias("__fields"))
    field = [F.get(F.col("__fields"), i) for i in range(3)]
    if trimmed:
        field[0], field[1] = strip_controls(field[0]), strip_controls(field[1])
    staged = staged.select("*", strip_controls(field[2]).alias("__temp_text"))
    enough = F.coalesce(F.size("__fields") >= 3, F.lit(False))
    return _finish(
        staged, F.col("__text"), enough, field[0], parse_long(field[1]), parse_decimal(F.col("__temp_text"))
    )


def parse_readings(
    messages: DataFrame,
    trimmed: bool = False,
    strict: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """Parsed readings with their message coordinates: one row per message that parses.

    ``keep`` lists further message columns to carry (for instance ``timestamp`` for
    arrival order). In ``strict`` mode the first message that does not parse fails the job.
    """
    keep = keep or []
    parsed = parse_messages(messages, trimmed=trimmed)
    if strict:
        failure = F.raise_error(F.concat(F.lit("unparsable reading message: "), F.col("reject_reason")))
        parsed = parsed.where(F.when(F.col("reject_reason").isNotNull(), failure).isNull())
    return rows_where(parsed, F.col("reject_reason").isNull(), [*COORDINATES, *READING_COLUMNS, *keep])


def quarantined_messages(messages: DataFrame, trimmed: bool = False) -> DataFrame:
    """Messages the parser rejects: coordinates, raw value bytes unchanged, and a reason."""
    parsed = parse_messages(messages, trimmed=trimmed)
    parsed = parsed.withColumnRenamed("reject_reason", "reason")
    return rows_where(parsed, F.col("reason").isNotNull(), [*COORDINATES, "value", "reason"])


def csv_readings(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines read as three-field CSV records with the fixed schema
    ``id string, epoch_s bigint, temperature double``; the schema is never inferred.

    Adds ``reject_reason``, null for accepted lines. Numbers must be written without
    spaces; quoted fields are unquoted before conversion.
    """
    raw = F.col(value)
    text = decode_utf8(raw) if dict(lines.dtypes)[value] == "binary" else raw
    staged = lines.select("*", raw.isNull().alias("__raw_null"), text.alias("__text"))
    staged = staged.select("*", csv_fields(F.col("__text")).alias("__fields"))
    f = F.col("__fields")
    staged = staged.select("*", F.get(f, 2).alias("__temp_text"))
    parsed = _finish(
        staged, F.col("__text"), f.isNotNull(), F.get(f, 0), parse_long(F.get(f, 1)), parse_decimal(F.col("__temp_text"))
    )
    return parsed.withColumn(
        "reject_reason",
        F.when(F.col("reject_reason") == "too_few_fields", F.lit("not_three_fields")).otherwise(F.col("reject_reason")),
    )


class CsvTable:
    """A typed reading table parsed from CSV lines and registered as a temporary view."""

    def __init__(self, parsed: DataFrame, view: str, extra: list[str]):
        self.view = view
        self.rows = rows_where(parsed, F.col("reject_reason").isNull(), [*extra, *READING_COLUMNS])
        self.rejected = rows_where(parsed, F.col("reject_reason").isNotNull(), parsed.columns)
        self.rows.createOrReplaceTempView(view)

    def rejected_count(self) -> int:
        """Number of lines that did not become rows (an action)."""
        return self.rejected.count()


def register_csv_table(lines: DataFrame, view: str, keep: list[str] | None = None) -> CsvTable:
    """Parse CSV lines into the typed reading table and register it under ``view``."""
    return CsvTable(csv_readings(lines), view, keep or [])
