"""Key-value hash sink: one hash field per key, overwritten with its latest value."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.text import java_double_text


def latest_per_key(readings: DataFrame, order: Column, key: str = "id", value: str = "temperature") -> DataFrame:
    """``field, value``: each key's value from its last arrival, as the JVM prints a double."""
    latest = readings.groupBy(key).agg(F.max_by(value, order).alias("__v"))
    return latest.select(F.col(key).alias("field"), java_double_text("__v").alias("value"))


def write_hash(entries: DataFrame, name: str, client_factory: Callable[[], object], batch: int = 1000) -> None:
    """``HSET name field value`` for every row, pipelined per partition.

    ``client_factory`` builds a client with ``pipeline()`` returning an object with
    ``hset(name, field, value)`` and ``execute()`` (the shape of the common Redis clients).
    Writing absolute values makes a retried partition harmless.
    """

    def write(rows):
        client = client_factory()
        pipe = client.pipeline()
        pending = 0
        for row in rows:
            pipe.hset(name, row["field"], row["value"])
            pending += 1
            if pending >= batch:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()

    entries.select("field", "value").foreachPartition(write)
