"""Sessions: bursts of readings per sensor separated by more than a gap of silence.

Readings exactly one gap apart share a session; a session ends at its last reading plus
the gap. Spark's ``session_window`` groups by the sensor alone in batch queries, so a hot
sensor would be merged in one task. Here a hot sensor's time line is cut into chunks:
each chunk finds its own session starts (its first row compares with the latest time of
earlier chunks, taken from a small per-chunk table), sessions are aggregated per chunk,
and pieces that continue across a chunk boundary are stitched by their start in a table
with one row per session piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators.keyed_order import CHUNK, HOT_KEY_ROWS, KeyedOrder, assign_chunks

CHUNK_SECONDS = 3600


def sessions(
    df: DataFrame,
    time_col: str,
    gap_seconds: int,
    value_col: str = "temperature",
    key: str = "id",
    chunk_seconds: int = CHUNK_SECONDS,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """``key, session_start, session_end, cnt, sum_temp`` per session of ``time_col``."""
    gap = gap_seconds * 1_000_000
    t = df.where(F.col(time_col).isNotNull()).withColumn("__t", F.unix_micros(time_col))
    ko = KeyedOrder([key], ["__t"], F.floor(F.col("__t") / F.lit(chunk_seconds * 1_000_000)).cast("long"), hot_rows)
    d = assign_chunks(t, ko)
    kc = ko.chunk_keys

    before = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    latest = d.groupBy(*kc).agg(F.max("__t").alias("__cmax"))
    latest = latest.select(*kc, F.max("__cmax").over(before).alias("__pmax"))
    j = d.join(latest, kc)

    w = Window.partitionBy(*kc).orderBy("__t")
    prev = F.coalesce(F.lag("__t").over(w), F.col("__pmax"))
    j = j.withColumn("__new", prev.isNull() | (F.col("__t") - prev > F.lit(gap)))
    j = j.withColumn(
        "__ls", F.max(F.when(F.col("__new"), F.col("__t"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    pieces = j.groupBy(*kc, "__ls").agg(
        F.max("__t").alias("__last"),
        F.count(F.lit(1)).alias("__n"),
        F.sum(value_col).alias("__s"),
    )
    stitch = Window.partitionBy(key).orderBy(CHUNK, F.asc_nulls_first("__ls")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    pieces = pieces.withColumn("__start", F.coalesce("__ls", F.last("__ls", ignorenulls=True).over(stitch)))
    s = pieces.groupBy(key, "__start").agg(
        F.max("__last").alias("__last"), F.sum("__n").alias("cnt"), F.sum("__s").alias("sum_temp")
    )
    return s.select(
        key,
        F.timestamp_micros("__start").alias("session_start"),
        F.timestamp_micros(F.col("__last") + F.lit(gap)).alias("session_end"),
        "cnt",
        "sum_temp",
    )


def event_sessions(readings: DataFrame, gap_seconds: int = 600, **kw) -> DataFrame:
    """Event-time sessions per sensor."""
    timed = readings.where(F.col("epoch_s").isNotNull()).withColumn("ts", F.timestamp_seconds("epoch_s"))
    return sessions(timed, "ts", gap_seconds, **kw)


def arrival_sessions(readings: DataFrame, gap_seconds: int = 600, clock: str = "arrival_ts", **kw) -> DataFrame:
    """Processing-time sessions per sensor, on the supplied arrival stamp."""
    return sessions(readings, clock, gap_seconds, **kw)


def pauses(readings: DataFrame, min_gap_seconds: int = 600, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Silences per sensor: consecutive readings in event-time order more than
    ``min_gap_seconds`` apart. Returns ``id, pause_start, pause_end, pause_s`` (the two
    readings' times and the gap in seconds)."""
    from thermoflow.operators.keyed_order import keyed_scan, time_chunk

    timed = readings.where(F.col("epoch_s").isNotNull()).select("id", "epoch_s", "seq")
    ko = KeyedOrder(["id"], ["epoch_s", "seq"], time_chunk("epoch_s", CHUNK_SECONDS), hot_rows)
    s = keyed_scan(timed, ko, rn=None, lag_cols=["epoch_s"], depth=1)
    gap = F.col("epoch_s") - F.col("epoch_s__lag1")
    return s.where(gap > F.lit(min_gap_seconds)).select(
        "id",
        F.timestamp_seconds("epoch_s__lag1").alias("pause_start"),
        F.timestamp_seconds("epoch_s").alias("pause_end"),
        gap.alias("pause_s"),
    )
