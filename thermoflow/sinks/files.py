"""CSV and Parquet file sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Keep spaces and tabs at field edges, quote empty strings so they stay distinct from nulls.
CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    "escape": '"',
}


def append_csv(df: DataFrame, folder: str) -> None:
    """Append the rows as header-less CSV files in ``folder``."""
    df.write.mode("append").options(**CSV_OPTIONS).csv(folder)


# Reading back: only an unquoted empty field is null; ``""`` is the empty string. The
# null marker is set to a control character no reading text consists of, which stops
# the reader from also turning the quoted empty string into null.
READ_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "escape": '"',
}


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a folder written by ``append_csv`` back with a fixed schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(folder)


def write_table(df: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write a result table as Parquet."""
    df.write.mode(mode).parquet(folder)
