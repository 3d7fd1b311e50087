"""OVER frames per sensor: moving row frames, running totals and trailing time ranges.

Every frame ends at the current row. Rows are numbered per sensor in their order
(``rn``). Event-time order is ``(epoch_s, seq)``; arrival order is ``seq`` (arrival
stamps never decrease with ``seq``). All of it runs on ``keyed_scan``, so a hot sensor
is split across tasks instead of landing in one window partition.

Aggregates: ``cnt`` counts rows in the frame; ``sum_temp`` and ``avg_temp`` skip nulls,
are null when the frame has no temperature and NaN when it holds a NaN; ``min_temp``
skips nulls and ranks NaN above every number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators.keyed_order import (
    CHUNK,
    HOT_KEY_ROWS,
    KeyedOrder,
    Running,
    assign_chunks,
    combine,
    keyed_scan,
    time_chunk,
    value_chunk,
)

EVENT_CHUNK_SECONDS = 60
SEQ_CHUNK = 1 << 20


def event_order(hot_rows: int = HOT_KEY_ROWS, epoch_col: str = "epoch_s", seq_col: str = "seq") -> KeyedOrder:
    return KeyedOrder(["id"], [epoch_col, seq_col], time_chunk(epoch_col, EVENT_CHUNK_SECONDS), hot_rows)


def arrival_order(hot_rows: int = HOT_KEY_ROWS, seq_col: str = "seq") -> KeyedOrder:
    return KeyedOrder(["id"], [seq_col], value_chunk(seq_col, SEQ_CHUNK), hot_rows)


def frame_stats(values: list[Column], present: list[Column]) -> dict[str, Column]:
    """Count, sum, min and mean over a short frame given as columns, oldest first."""
    kept = [F.when(p, v) for v, p in zip(values, present)]
    n_rows = sum((p.cast("long") for p in present), F.lit(0))
    n_temps = sum(((p & v.isNotNull()).cast("long") for v, p in zip(values, present)), F.lit(0))
    total = F.lit(0.0)
    for k in kept:
        total = total + F.coalesce(k, F.lit(0.0))
    total = F.when(n_temps > 0, total)
    return {
        "cnt": n_rows,
        "sum_temp": total,
        "min_temp": F.least(*kept) if len(kept) > 1 else kept[0],
        "avg_temp": total / n_temps,
    }


def rows_frame(df: DataFrame, ko: KeyedOrder, preceding: int, temperature: str = "temperature") -> DataFrame:
    """Each row with ``rn`` and stats over itself and up to ``preceding`` earlier rows."""
    s = keyed_scan(df, ko, lag_cols=[temperature], depth=preceding)
    values = [F.col(f"{temperature}__lag{k}") for k in range(preceding, 0, -1)] + [F.col(temperature)]
    present = [F.col("rn") > F.lit(k) for k in range(preceding, 0, -1)] + [F.lit(True)]
    stats = frame_stats(values, present)
    return s.select("*", *[c.alias(n) for n, c in stats.items()])


def running_frame(df: DataFrame, ko: KeyedOrder, peer_col: str | None = None, temperature: str = "temperature") -> DataFrame:
    """Each row with ``rn`` and running stats from the key's first row; with ``peer_col``,
    rows tying on it share one frame (a RANGE frame)."""
    frame = "peers" if peer_col else "rows"
    specs = [
        Running("cnt", "count", F.lit(1), frame, peer_col),
        Running("sum_temp", "sum", F.col(temperature), frame, peer_col),
        Running("min_temp", "min", F.col(temperature), frame, peer_col),
    ]
    return keyed_scan(df, ko, running=specs)


def trailing_range_frame(
    df: DataFrame,
    ko: KeyedOrder,
    time_col: str,
    range_units: int,
    chunk_units: int,
    temperature: str = "temperature",
) -> DataFrame:
    """Each row with ``rn`` and stats over rows of its key whose ``time_col`` lies in
    ``[t - range_units, t]``, both ends included (ties at ``t`` included whichever side).

    Hot keys are chunked by ``time_col`` ranges of ``chunk_units`` (at least
    ``range_units``); rows within ``range_units`` of the next chunk are also sent there as
    read-only halo rows, so each chunk sees its whole trailing range.

    Time is cut into blocks as long as the range. A frame is then the end of one block and
    the beginning of the next, both running aggregates, so the work per row does not depend
    on how many rows a frame holds. ``time_col`` must be integral.
    """
    if chunk_units < range_units:
        raise ValueError("chunk_units must be at least range_units")
    tk = KeyedOrder(ko.keys, ko.order, F.floor(F.col(time_col) / F.lit(chunk_units)).cast("long"), ko.hot_rows)
    keys = list(ko.keys)
    d = assign_chunks(df, tk)
    next_start = (F.col(CHUNK) + 1) * F.lit(chunk_units)
    halo = F.col("__hot") & (F.col(time_col) >= next_start - F.lit(range_units))
    d = d.withColumn(
        "__target",
        F.explode(F.when(halo, F.array(F.col(CHUNK), F.col(CHUNK) + 1)).otherwise(F.array(F.col(CHUNK)))),
    ).withColumn("__own", F.col("__target") == F.col(CHUNK))

    own_counts = d.where("__own").groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("__cn"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = own_counts.select(
        *keys, F.col(CHUNK).alias("__target"), F.coalesce(F.sum("__cn").over(before), F.lit(0)).alias("__off")
    )
    j = d.join(offsets, [*keys, "__target"], "left")

    part = Window.partitionBy(*keys, "__target")
    upto = part.orderBy(*ko.order).rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("rn", F.coalesce(F.col("__off"), F.lit(0)) + F.sum(F.col("__own").cast("long")).over(upto))

    # Each row counts in its own block and, until it leaves the range, in the next one.
    length = F.lit(max(range_units, 1))
    start = F.col(time_col) - F.pmod(F.col(time_col), length)
    j = j.withColumn("__early", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "*",
        F.when(F.col("__early"), start + length).otherwise(start).alias("__block"),
        F.when(F.col("__early"), F.col(time_col) + F.lit(range_units)).otherwise(F.col(time_col)).alias("__until"),
    )
    block = Window.partitionBy(*keys, "__target", "__block")
    since = block.orderBy(F.desc("__until")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    till = block.orderBy("__until").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stats = {"cnt": ("count", F.count, F.lit(1)), "sum_temp": ("sum", F.sum, F.col(temperature)), "min_temp": ("min", F.min, F.col(temperature))}
    j = j.select(
        "*",
        *[agg(F.when(F.col("__early"), v)).over(since).alias(f"__e_{n}") for n, (_, agg, v) in stats.items()],
        *[agg(F.when(~F.col("__early"), v)).over(till).alias(f"__l_{n}") for n, (_, agg, v) in stats.items()],
    ).where(F.col("__own") & ~F.col("__early"))
    j = j.select("*", *[combine(kind, F.col(f"__e_{n}"), F.col(f"__l_{n}")).alias(n) for n, (kind, _, _) in stats.items()])
    return j.drop(*[c for c in j.columns if c.startswith("__")])


def event_rows(readings: DataFrame) -> DataFrame:
    """Readings with an event time, ``ts`` added."""
    return readings.where(F.col("epoch_s").isNotNull()).withColumn("ts", F.timestamp_seconds("epoch_s"))


def moving_avg(readings: DataFrame, preceding: int = 2, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Count and mean of each reading and up to ``preceding`` earlier ones, event-time order."""
    f = rows_frame(event_rows(readings), event_order(hot_rows), preceding)
    return f.select("id", "rn", "seq", "ts", "cnt", "avg_temp")


def bounded_rows_event(readings: DataFrame, preceding: int = 10, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    f = rows_frame(event_rows(readings), event_order(hot_rows), preceding)
    return f.select("id", "rn", "seq", "ts", "cnt", "sum_temp", "min_temp")


def bounded_rows_arrival(readings: DataFrame, preceding: int = 10, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    f = rows_frame(readings, arrival_order(hot_rows), preceding)
    return f.select("id", "rn", "seq", "cnt", "sum_temp", "min_temp")


def unbounded_rows_event(readings: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    f = running_frame(event_rows(readings), event_order(hot_rows))
    return f.select("id", "rn", "seq", "ts", "cnt", "sum_temp", "min_temp")


def unbounded_rows_arrival(readings: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    f = running_frame(readings, arrival_order(hot_rows))
    return f.select("id", "rn", "seq", "cnt", "sum_temp", "min_temp")


def unbounded_range_event(readings: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    f = running_frame(event_rows(readings), event_order(hot_rows), peer_col="epoch_s")
    return f.select("id", "rn", "seq", "ts", "cnt", "sum_temp", "min_temp")


def unbounded_range_arrival(readings: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    timed = readings.withColumn("__at", F.unix_micros("arrival_ts"))
    ko = KeyedOrder(["id"], ["__at", "seq"], F.floor(F.col("__at") / F.lit(60_000_000)).cast("long"), hot_rows)
    f = running_frame(timed, ko, peer_col="__at")
    return f.select("id", "rn", "seq", "arrival_ts", "cnt", "sum_temp", "min_temp")


def bounded_range_event(readings: DataFrame, seconds: int = 60, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    f = trailing_range_frame(event_rows(readings), event_order(hot_rows), "epoch_s", seconds, max(seconds, 600))
    return f.select("id", "rn", "seq", "ts", "cnt", "sum_temp", "min_temp")


def bounded_range_arrival(readings: DataFrame, seconds: int = 60, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    timed = readings.withColumn("__at", F.unix_micros("arrival_ts"))
    ko = KeyedOrder(["id"], ["__at", "seq"], F.lit(0), hot_rows)
    us = seconds * 1_000_000
    f = trailing_range_frame(timed, ko, "__at", us, max(us, 600_000_000))
    return f.select("id", "rn", "seq", "arrival_ts", "cnt", "sum_temp", "min_temp")
