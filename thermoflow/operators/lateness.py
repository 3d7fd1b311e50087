"""Bounded-out-of-orderness watermarks, lateness classes and the late-data side output.

The watermark before an arrival is the highest event time among all earlier arrivals,
over every sensor, minus a delay. That is a prefix maximum over the whole input in
arrival order; ``prefix_before`` computes it from per-bucket maxima so that no task
holds more than one bucket of arrivals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators.keyed_order import combine, micros_chunk, prefix_before, value_chunk

SEQ_BUCKET = 1 << 16
ARRIVAL_BUCKET_SECONDS = 60
ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def with_watermark_by_seq(
    df: DataFrame, delay_s: int, out: str = "wm", time_col: str = "epoch_s", seq_col: str = "seq",
    bucket: int = SEQ_BUCKET,
) -> DataFrame:
    """Add the watermark before each arrival, arrivals ordered by ``seq``.

    Rows sharing a ``seq`` are one arrival and do not see each other. Null event times
    get a watermark but do not move it; the first arrival's watermark is null.
    """
    hi = prefix_before(df, "__hi", F.col(time_col), value_chunk(seq_col, bucket), [seq_col], peer_col=seq_col)
    return hi.withColumn(out, F.col("__hi") - F.lit(delay_s)).drop("__hi")


def with_watermark_by_arrival(
    df: DataFrame, delay_s: int, order: Sequence[str], arrival_ts: str, out: str = "wm",
    time_col: str = "epoch_s", bucket_seconds: int = ARRIVAL_BUCKET_SECONDS,
) -> DataFrame:
    """Add the watermark before each row, rows ordered by ``order`` (arrival time first)."""
    hi = prefix_before(df, "__hi", F.col(time_col), micros_chunk(arrival_ts, bucket_seconds), list(order))
    return hi.withColumn(out, F.col("__hi") - F.lit(delay_s)).drop("__hi")


#: First and last epoch second of the years 1 to 9999 (UTC), which every sink can write as a date.
FIRST_EPOCH, LAST_EPOCH = -62_135_596_800, 253_402_300_799


def in_calendar(epoch: Column | str, window_s: int = 1) -> Column:
    """Whether the epoch-aligned window of ``window_s`` seconds that holds ``epoch`` starts and ends
    in the years 1 to 9999. A device may send any 64-bit number, often milliseconds; such a
    value must not move the watermark. With a window of one second only ``epoch`` itself counts."""
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    if window_s == 1:
        return e.between(FIRST_EPOCH, LAST_EPOCH)
    first = FIRST_EPOCH + -FIRST_EPOCH % window_s
    return e.between(first, LAST_EPOCH - LAST_EPOCH % window_s - 1)


def window_end_epoch(epoch: Column | str, size_s: int) -> Column:
    """End, in epoch seconds, of the epoch-aligned window ``[start, start + size)`` holding ``epoch``."""
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    return e - F.pmod(e, F.lit(size_s)) + F.lit(size_s)


def lateness_class(wm: Column, window_end: Column, lateness_s: int) -> Column:
    """``on_time`` before the watermark passes the window end, ``late`` within the allowed
    lateness after it, ``too_late`` once the window has expired."""
    return (
        F.when(wm.isNull() | (wm < window_end), F.lit(ON_TIME))
        .when(wm < window_end + F.lit(lateness_s), F.lit(LATE))
        .otherwise(F.lit(TOO_LATE))
    )


def classify_arrivals(df: DataFrame, delay_s: int = 3, window_s: int = 10, lateness_s: int = 60) -> DataFrame:
    """Readings with non-null event time, one row per arrival, with ``wm``, ``window_end``
    (epoch seconds) and ``class``."""
    arrivals = df.where(F.col("epoch_s").isNotNull()).dropDuplicates(["seq"])
    marked = with_watermark_by_seq(arrivals, delay_s)
    end = window_end_epoch("epoch_s", window_s)
    return marked.withColumn("window_end_s", end).withColumn(
        "class", lateness_class(F.col("wm"), F.col("window_end_s"), lateness_s)
    )


def watermarks(readings: DataFrame, delay_s: int = 3) -> DataFrame:
    """``seq, epoch_s, wm_before`` for every arrival (rows sharing a seq are one arrival)."""
    arrivals = readings.select("seq", "epoch_s").dropDuplicates(["seq"])
    return with_watermark_by_seq(arrivals, delay_s, out="wm_before").select("seq", "epoch_s", "wm_before")


def lateness_classes(readings: DataFrame, delay_s: int = 3, window_s: int = 10, lateness_s: int = 60) -> DataFrame:
    """``seq, id, epoch_s, window_end, wm, class`` for every arrival with an event time."""
    c = classify_arrivals(readings, delay_s, window_s, lateness_s)
    return c.select(
        "seq", "id", "epoch_s", F.timestamp_seconds("window_end_s").alias("window_end"), "wm", "class"
    )


def late_side_output(readings: DataFrame, delay_s: int = 3, window_s: int = 10, lateness_s: int = 60) -> DataFrame:
    """Arrivals whose window has expired, tagged ``too_late``: they reach no window result."""
    c = classify_arrivals(readings, delay_s, window_s, lateness_s)
    return c.where(F.col("class") == TOO_LATE).select(
        "seq", "id", "epoch_s", "temperature", "arrival_ts", F.lit(TOO_LATE).alias("tag")
    )


def drop_behind_watermark(df: DataFrame, delay_s: int, order: str = "seq") -> DataFrame:
    """Readings with an event time that is not behind the watermark before their arrival."""
    timed = df.where(F.col("epoch_s").isNotNull())
    marked = with_watermark_by_seq(timed, delay_s, seq_col=order)
    return marked.where(F.col("wm").isNull() | (F.col("epoch_s") >= F.col("wm"))).drop("wm")


def window_firings(
    marked: DataFrame,
    order: Sequence[str],
    window_s: int = 10,
    lateness_s: int = 60,
    value: str = "temperature",
) -> DataFrame:
    """Every firing of every window under allowed lateness, from rows carrying ``wm``.

    A window first fires with all its on-time rows (when the watermark reaches its end,
    or at the end of input). Each late row is added and fires the window again at once,
    covering everything added so far; too-late rows are left out. Returns ``id,
    window_start, window_end, firing, cnt, n, sum_temp, avg_temp, max_temp, out_epoch``
    where ``out_epoch`` is the single row's time, or the last-added row's time plus one.
    """
    end = window_end_epoch("epoch_s", window_s)
    rows = marked.withColumn("__end", end).withColumn("__class", lateness_class(F.col("wm"), end, lateness_s))
    key = ["id", "__end"]
    v = F.col(value)
    first = rows.where(F.col("__class") == ON_TIME).groupBy(*key).agg(
        F.count(F.lit(1)).alias("__c0"),
        F.count(v).alias("__n0"),
        F.sum(v).alias("__s0"),
        F.max(v).alias("__m0"),
        F.max_by("epoch_s", F.struct(*order)).alias("__e0"),
    )
    late = rows.where(F.col("__class") == LATE)
    w = Window.partitionBy(*key).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    late = late.select(
        *key,
        "epoch_s",
        F.row_number().over(w).alias("__j"),
        F.count(F.lit(1)).over(upto).alias("__c1"),
        F.count(v).over(upto).alias("__n1"),
        F.sum(v).over(upto).alias("__s1"),
        F.max(v).over(upto).alias("__m1"),
    )
    refire = late.join(first, key, "left")
    had_first = F.col("__c0").isNotNull().cast("int")
    cnt = F.coalesce("__c0", F.lit(0)) + F.col("__c1")
    refire = refire.select(
        *key,
        (F.col("__j").cast("int") + had_first).alias("firing"),
        cnt.alias("cnt"),
        (F.coalesce("__n0", F.lit(0)) + F.col("__n1")).alias("n"),
        combine("sum", F.col("__s0"), F.col("__s1")).alias("sum_temp"),
        F.greatest("__m0", "__m1").alias("max_temp"),
        F.when(cnt == 1, F.col("epoch_s")).otherwise(F.col("epoch_s") + 1).alias("out_epoch"),
    )
    fire_one = first.select(
        *key,
        F.lit(1).alias("firing"),
        F.col("__c0").alias("cnt"),
        F.col("__n0").alias("n"),
        F.col("__s0").alias("sum_temp"),
        F.col("__m0").alias("max_temp"),
        F.when(F.col("__c0") == 1, F.col("__e0")).otherwise(F.col("__e0") + 1).alias("out_epoch"),
    )
    fired = fire_one.unionByName(refire)
    return fired.select(
        "id",
        F.timestamp_seconds(F.col("__end") - F.lit(window_s)).alias("window_start"),
        F.timestamp_seconds("__end").alias("window_end"),
        "firing",
        "cnt",
        "n",
        "sum_temp",
        (F.col("sum_temp") / F.col("n")).alias("avg_temp"),
        "max_temp",
        "out_epoch",
    )
