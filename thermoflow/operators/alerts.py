"""Keyed alerts over consecutive arrivals: sudden jumps and sustained rises.

Both compare a reading with the sensor's previous arrival, so both run on ``keyed_scan``
lags (hot sensors split across tasks). Comparisons guard NaN explicitly: Spark orders NaN
above every number, while these alerts treat any comparison with NaN as false.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.keyed_order import KeyedOrder, Running, keyed_scan

def _not_nan(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.isnan(c)
    return cond


def jump_alerts(df: DataFrame, ko: KeyedOrder, threshold: float = 10.0, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Rows whose temperature differs from the key's previous row by more than ``threshold``.

    Rows with a null temperature are skipped and do not become anyone's previous row. A row stored
    twice differs by nothing from its copy, so it alerts once at most. Returns ``*keep, id, prev_temp, temp``.
    """
    readings = df.where(F.col("temperature").isNotNull())
    s = keyed_scan(readings, ko, rn=None, lag_cols=["temperature"], depth=1)
    prev, cur = F.col("temperature__lag1"), F.col("temperature")
    diff = F.abs(cur - prev)
    alert = prev.isNotNull() & ~F.isnan(diff) & (diff > F.lit(threshold))
    return s.where(alert).select(*keep, "id", prev.alias("prev_temp"), cur.alias("temp"))


def rise_alerts(
    df: DataFrame,
    ko: KeyedOrder,
    clock: str,
    interval_s: int = 10,
    horizon: Column | None = None,
    initial: float = 0.0,
) -> DataFrame:
    """Timer alerts for temperatures that rose and then saw no fall for ``interval_s``.

    Per key, ``last`` starts at ``initial``. For a reading ``x`` arriving at ``a``: a pending
    timer due at or before ``a`` fires first; then ``x > last`` with no timer pending sets
    one for ``a + interval``; ``x < last`` cancels a pending timer; equal values and NaN
    comparisons do nothing. Timers due after ``horizon`` (default: the latest arrival) never
    fire. Returns ``id, fired_at, message``.

    Only rises and falls matter. Falls cut a key's arrivals into runs that start with no
    timer pending; inside a run a timer set at ``a`` fires at ``a + interval`` unless the
    run ends earlier, and the next timer starts at the first rise at or after it. Each run
    is folded with ``aggregate`` over the sorted times of its rises; a run holds only the
    strict rises between two falls, which a bounded temperature range keeps short.
    """
    gap = interval_s * 1_000_000
    readings = df.where(F.col("temperature").isNotNull())
    s = keyed_scan(readings, ko, rn=None, lag_cols=["temperature"], depth=1)
    prev = F.coalesce(F.col("temperature__lag1"), F.lit(initial))
    cur = F.col("temperature")
    rise = _not_nan(cur, prev) & (cur > prev)
    fall = _not_nan(cur, prev) & (cur < prev)
    events = s.where(rise | fall).select(
        *ko.keys, *ko.order, F.struct(*ko.order).alias("__ord"), F.unix_micros(clock).alias("__a"),
        fall.alias("__fall"),
    )

    # A run is named by the arrival position of the fall that opened it (null before any).
    marked = keyed_scan(
        events,
        ko,
        rn=None,
        running=[Running("__run", "max", F.when(F.col("__fall"), F.col("__ord")), "before")],
    )
    # The fall that ends a run belongs to it, so one grouping gives both its rises and its end.
    runs = marked.groupBy(*ko.keys, "__run").agg(
        F.array_sort(F.collect_list(F.when(~F.col("__fall"), F.col("__a")))).alias("__rises"),
        F.min(F.when(F.col("__fall"), F.col("__a"))).alias("__end"),
    )
    # The horizon is one value for the whole input: a scalar subquery, planned once.
    h = df.select(F.max(F.unix_micros(clock))).scalar() if horizon is None else F.unix_micros(horizon)
    runs = runs.withColumn("__h", h)
    h = F.col("__h")
    end = F.coalesce(F.col("__end"), h)

    start = F.struct(F.lit(None).cast("long").alias("due"), F.array().cast("array<long>").alias("fired"))

    def step(acc: Column, a: Column) -> Column:
        new = acc["due"].isNull() | (a >= acc["due"])
        fired = F.when(acc["due"].isNull(), acc["fired"]).otherwise(F.concat(acc["fired"], F.array(acc["due"])))
        return F.when(new, F.struct((a + F.lit(gap)).alias("due"), fired.alias("fired"))).otherwise(acc)

    def finish(acc: Column) -> Column:
        last = acc["due"].isNotNull() & (acc["due"] <= end) & (acc["due"] <= h)
        return F.when(last, F.concat(acc["fired"], F.array(acc["due"]))).otherwise(acc["fired"])

    fired = runs.select(*ko.keys, F.explode(F.aggregate("__rises", start, step, finish)).alias("__due"))
    return fired.select(
        *ko.keys,
        F.timestamp_micros("__due").alias("fired_at"),
        F.format_string(
            "sensor %s: temperature kept rising for %d s", F.col(ko.keys[0]), F.lit(interval_s)
        ).alias("message"),
    )


def spikes(df: DataFrame, ko: KeyedOrder, threshold: float = 10.0) -> DataFrame:
    """Single-reading spikes: a reading more than ``threshold`` above both its previous and
    next arrival of the same key, or below both. Rows sharing a ``seq`` are one arrival,
    null temperatures are skipped, and NaN never compares. Returns ``seq, id, prev_temp, temp, next_temp``.

    The reading after a spike sees it as its first lag and the one before as its second,
    so one forward scan with two lags finds every spike without looking ahead.
    """
    readings = df.where(F.col("temperature").isNotNull()).dropDuplicates(["seq"])
    s = keyed_scan(readings, ko, rn=None, lag_cols=["temperature", "seq"], depth=2)
    before, mid, after = F.col("temperature__lag2"), F.col("temperature__lag1"), F.col("temperature")
    limit = F.lit(threshold)
    up = (mid - before > limit) & (mid - after > limit)
    down = (before - mid > limit) & (after - mid > limit)
    hit = before.isNotNull() & _not_nan(before, mid, after) & (up | down)
    return s.where(hit).select(
        F.col("seq__lag1").alias("seq"), "id", before.alias("prev_temp"), mid.alias("temp"), after.alias("next_temp")
    )
