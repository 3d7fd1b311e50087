"""Batch forms of keyed state: a value per key, a list per key and event-time timers.

The streaming forms are in ``thermoflow.streaming.processors``; these give the same rows
for a whole table at once and run on ``keyed_scan`` instead of one task per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators.frames import arrival_order
from thermoflow.operators.keyed_order import HOT_KEY_ROWS, KeyedOrder, Running, keyed_scan
from thermoflow.operators.lateness import with_watermark_by_seq
from thermoflow.session import materialize


def number_readings(readings: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``id, n, seq``: each reading's 1-based position among its sensor's arrivals."""
    return number_readings_with(readings, [], hot_rows).select("id", "n", "seq")


def number_readings_with(readings: DataFrame, extra: list[str], hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``id, seq, *extra, n`` with ``n`` the reading's position among its sensor's arrivals."""
    return keyed_scan(readings.select("id", "seq", *extra), arrival_order(hot_rows), rn="n")


def last_temperatures(readings: DataFrame, n: int = 5) -> DataFrame:
    """``id, last_temps, last_seq``: the temperatures of each sensor's last ``n`` arrivals,
    oldest first, nulls and NaN kept."""
    # Spark drops all but the last n rows of each task before the shuffle, so hot sensors need no split.
    newest_first = Window.partitionBy("id").orderBy(F.desc("seq"))
    tail = readings.select("id", "seq", "temperature", F.row_number().over(newest_first).alias("back")).where(F.col("back") <= n)
    g = tail.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("back"), F.col("temperature"))), asc=False).alias("__l"),
        F.max("seq").alias("last_seq"),
    )
    return g.select("id", F.transform("__l", lambda x: x["temperature"]).alias("last_temps"), "last_seq")


def timer_flushes(
    readings: DataFrame, delay_s: int = 3, timeout_s: int = 60, hot_rows: int = HOT_KEY_ROWS,
    ko: KeyedOrder | None = None, bucket: int | None = None,
) -> DataFrame:
    """Per sensor, counts flushed by an event-time timer ``timeout_s`` after the latest
    event time, when the global watermark passes it (and at the end of input).

    Returns ``id, flush_no, cnt, last_epoch``. A timer pending before a reading fires when
    the watermark before that reading has reached it. Because earlier flushes only happen
    once the watermark passed their own latest time, "the latest event time since the last
    flush" can be replaced by the sensor's latest event time so far: both are past the
    watermark or neither is. That makes every flush point a comparison of two running
    values, so no per-key loop is needed.
    """
    timed = readings.where(F.col("epoch_s").isNotNull()).select("id", "seq", "epoch_s")
    # The watermark feeds two scans; writing it once keeps it from being computed per branch.
    marked = materialize(with_watermark_by_seq(timed, delay_s, **({"bucket": bucket} if bucket else {})))
    ko = ko or arrival_order(hot_rows)
    s = keyed_scan(
        marked, ko, rn=None, keep_chunk=True,
        running=[Running("__latest", "max", F.col("epoch_s"), "before")],
    )
    flush = F.col("__latest").isNotNull() & (F.col("__latest") + F.lit(timeout_s) <= F.col("wm"))
    s = s.withColumn("__flush", flush.cast("long"))
    # Copies of one arrival are processed back to back; only the first can flush where a
    # later one does not, so ordering copies by flag (descending) restores that sequence.
    copies_first = KeyedOrder(ko.keys, [ko.order[0], F.desc("__flush")], ko.chunk, ko.hot_rows)
    s = keyed_scan(s, copies_first, rn=None, chunked=True, running=[Running("__segment", "sum", F.col("__flush"))])
    return s.groupBy("id", (F.col("__segment") + 1).alias("flush_no")).agg(
        F.count(F.lit(1)).alias("cnt"), F.max("epoch_s").alias("last_epoch")
    )
