"""Group windows over event or arrival time: tumbling, sliding, daily and chained windows.

All windows are half-open ``[start, end)`` and aligned to 1970-01-01 00:00 UTC. Grouping
is on ``(id, window)``, so aggregation is partial before the shuffle and a hot sensor is
spread over as many groups as it has windows. Temperatures follow Spark's aggregate rules,
which are the ones wanted here: nulls are skipped, a sum or mean with a NaN is NaN, NaN
ranks above every number in ``max``, and an aggregate of no values is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "id"


def event_time(df: DataFrame, epoch_col: str = "epoch_s", out: str = "ts") -> DataFrame:
    """Rows with an event time, ``ts`` = epoch seconds as a timestamp."""
    return df.where(F.col(epoch_col).isNotNull()).withColumn(out, F.timestamp_seconds(epoch_col))


def _windowed(df: DataFrame, time_col: str, size: str, slide: str | None, aggs: list[Column], key: str = KEY) -> DataFrame:
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    g = df.groupBy(key, w.alias("w")).agg(*aggs)
    rest = [c for c in g.columns if c not in (key, "w")]
    return g.select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *rest)


def count_sum(temperature: str = "temperature") -> list[Column]:
    return [F.count(F.lit(1)).alias("cnt"), F.sum(temperature).alias("sum_temp")]


def tumble_counts(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Readings per sensor per event-time tumbling window."""
    return _windowed(event_time(readings), "ts", size, None, [F.count(F.lit(1)).alias("cnt")])


def tumble_arrivals(readings: DataFrame, size: str = "10 minutes", clock: str = "arrival_ts") -> DataFrame:
    """Count and temperature sum per sensor per tumbling window of arrival time."""
    return _windowed(readings, clock, size, None, count_sum())


def slide_event(readings: DataFrame, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Count and temperature sum per sensor per sliding event-time window."""
    return _windowed(event_time(readings), "ts", size, slide, count_sum())


def slide_arrivals(readings: DataFrame, size: str = "10 minutes", slide: str = "5 minutes", clock: str = "arrival_ts") -> DataFrame:
    """Count and temperature sum per sensor per sliding arrival-time window."""
    return _windowed(readings, clock, size, slide, count_sum())


def window_max_reduce(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Maximum temperature per sensor and window, with the pairwise reducer's output time.

    A reducer that keeps the larger temperature and stamps ``later time + 1`` leaves a
    one-reading window unchanged and otherwise ends on the last arrival's time plus one.
    """
    aggs = [
        F.count(F.lit(1)).alias("cnt"),
        F.max("temperature").alias("max_temp"),
        F.max_by("epoch_s", "seq").alias("__last_epoch"),
    ]
    g = _windowed(event_time(readings), "ts", size, None, aggs)
    out_epoch = F.col("__last_epoch") + F.when(F.col("cnt") > 1, F.lit(1)).otherwise(F.lit(0))
    return g.select("id", "window_start", "window_end", "cnt", "max_temp", out_epoch.alias("out_epoch"))


def window_avg(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Mean temperature per sensor and window from a mergeable (sum, count) accumulator.

    Spark plans ``avg`` as a partial sum and count per partition and a final merge, so
    the result does not depend on how rows are split across partitions or batches.
    """
    aggs = [F.count("temperature").alias("n"), F.avg("temperature").alias("avg_temp")]
    return _windowed(event_time(readings), "ts", size, None, aggs)


def daily_summary(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day of event time: readings, highest and mean temperature."""
    timed = readings.where(F.col("epoch_s").isNotNull())
    day = F.timestamp_seconds(F.col("epoch_s") - F.pmod(F.col("epoch_s"), F.lit(86400)))
    return timed.groupBy("id", day.alias("day_start")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.max("temperature").alias("max_temp"),
        F.avg("temperature").alias("avg_temp"),
    )


def window_chain(readings: DataFrame, inner: str = "10 seconds", outer: str = "1 hour") -> DataFrame:
    """Roll inner-window maxima up into outer windows by the inner window's time attribute.

    The time attribute of ``[start, end)`` is the last instant inside it (``window_time``,
    end minus one microsecond), so an inner window always lands in the outer window that
    contains it.
    """
    timed = event_time(readings)
    inner_w = timed.groupBy("id", F.window("ts", inner).alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("max_temp")
    )
    rolled = inner_w.withColumn("rowtime", F.window_time("w")).groupBy(
        "id", F.window("rowtime", outer).alias("h")
    ).agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("readings").alias("readings"),
        F.max("max_temp").alias("max_temp"),
    )
    return rolled.select(
        "id", F.col("h.start").alias("hour_start"), F.col("h.end").alias("hour_end"),
        "windows", "readings", "max_temp",
    )
