"""Batch and streaming readers for the Parquet tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

READINGS = "sensor_readings"
MESSAGES = "reading_lines"
STORED_TEMPS = "sensor_temps"
ROSTER = "roster_entries"
ROSTER_EDITS = "roster_edits"
CACHE_LOG = "cache_log"
INT_ARRAYS = "int_arrays"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file, or a folder of them, as a stream with the schema taken from the files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if path.endswith(".parquet"):
        # A file source streams a folder; a one-name glob selects the single file in it.
        path = os.path.join(os.path.dirname(path), "{" + os.path.basename(path) + "}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_text_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per line of a text file or folder, in a ``value`` string column."""
    return spark.readStream.text(path) if stream else spark.read.text(path)


def read_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None,
    stream: bool = True,
) -> DataFrame:
    """A Kafka topic with Spark's fixed message schema (key, value, topic, partition,
    offset, timestamp, timestampType); needs Spark's Kafka connector. Security settings
    go in ``options`` as ``kafka.*`` keys."""
    reader = spark.readStream if stream else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .options(**(options or {}))
        .load()
    )
