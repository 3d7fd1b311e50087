"""Message payloads for topics and the Kafka writer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.text import java_double_text

CSV_MESSAGE_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": '""'}
CSV_READ_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000"}
READING_SCHEMA = "id string, epoch_s bigint, temperature double"


def csv_message(id_col: str = "id", epoch_col: str = "epoch_s", temp_col: str = "temperature") -> Column:
    """One CSV record ``id,epoch,temperature``; nulls are empty fields, empty ids ``""``."""
    return F.to_csv(F.struct(id_col, epoch_col, temp_col), CSV_MESSAGE_OPTIONS)


def read_csv_message(value: Column) -> Column:
    """The reading a ``csv_message`` holds, as ``struct<id, epoch_s, temperature>``."""
    return F.from_csv(value, READING_SCHEMA, CSV_READ_OPTIONS)


def relay_line(id_col: str = "id", epoch_col: str = "epoch_s", temp_col: str = "temperature") -> Column:
    """``(id,epoch,temperature)`` as the JVM prints a tuple of the three values."""
    return F.concat(
        F.lit("("), F.col(id_col), F.lit(","), F.col(epoch_col).cast("string"), F.lit(","),
        java_double_text(temp_col), F.lit(")"),
    )


def publish(df: DataFrame, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Write ``value`` (and ``key`` if present) to a Kafka topic; needs Spark's Kafka connector."""
    (
        df.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .options(**(options or {}))
        .save()
    )


def publish_stream(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, options: dict[str, str] | None = None):
    """Start a streaming write of ``value`` to a Kafka topic (at-least-once)."""
    return (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .options(**(options or {}))
        .start()
    )
