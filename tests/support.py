"""Helpers shared by the tests: the data folder, DuckDB views and result comparison."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "sensor_readings", "reading_lines", "sensor_temps", "roster_entries", "roster_edits", "cache_log", "int_arrays",
]


def data_folder(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        delta = v - EPOCH
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if isinstance(v, Decimal):
        return float(v)
    return v


EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def compare_rows(spark_rows: list, spark_cols: list[str], oracle_rows: list, oracle_cols: list[str]) -> str | None:
    """None when both hold the same multiset of rows (floats to 1e-9), else a description."""
    if list(spark_cols) != list(oracle_cols):
        return f"columns differ: {spark_cols} vs {oracle_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: _sort_key(_rounded(r)))
    b = sorted((tuple(_norm(v) for v in r) for r in oracle_rows), key=lambda r: _sort_key(_rounded(r)))
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y):
            return f"first difference: {x} vs {y}"
    return None


def collect_rows(df) -> list:
    """Rows of a DataFrame with timestamps as epoch microseconds (any year)."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampNTZType, TimestampType

    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType | TimestampNTZType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols).collect()


def compare_with_sql(df, con: duckdb.DuckDBPyConnection, sql: str) -> str | None:
    """Compare a Spark DataFrame with a DuckDB query over the same tables."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return compare_rows(collect_rows(df), df.columns, res.fetchall(), cols)
