"""Per-key ordered computations that stay parallel when one key holds a large share of rows.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, so a sensor
with a third of all readings would make one task do a third of the job. Here a key with
at least ``hot_rows`` rows is split into ordered *chunks* (by time or sequence ranges);
every other key is one chunk. Work inside a chunk uses ordinary window functions; what
crosses a chunk boundary travels through a small per-chunk summary table:

* the row offset (rows in earlier chunks), for 1-based row numbers;
* exclusive prefix aggregates (count, sum, min, max) of earlier chunks, for running totals;
* the last ``depth`` rows of earlier chunks, for lags and bounded row frames.

The one large shuffle is on ``(key, chunk)``, the same count of rows a plain per-key window
moves, but spread evenly. The hot-key list is broadcast: at most ``rows / hot_rows`` keys
can qualify, which bounds its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOT_KEY_ROWS = 1 << 24
# Session setting that replaces the default threshold, for tuning a deployment.
HOT_KEY_SETTING = "thermoflow.hotKeyRows"
CHUNK = "__chunk"
#: Buckets whose prefixes are taken in one task.
BUCKETS_TOGETHER = 4096

_CHUNK_AGG = {
    "count": lambda e: F.count(e),
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
}
_PREFIX_AGG = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class KeyedOrder:
    """Rows grouped by ``keys`` and totally ordered by ``order`` inside a key.

    ``chunk`` is a bigint expression that never decreases along ``order`` within a key
    and is never null on the rows given (filter rows without an order value first); it
    is used for hot keys only. Rows that tie on ``order`` must be interchangeable.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column
    hot_rows: int = HOT_KEY_ROWS

    @property
    def chunk_keys(self) -> list[str]:
        return [*self.keys, CHUNK]


@dataclass(frozen=True)
class Running:
    """A running aggregate: ``kind`` is count, sum, min or max of ``expr``.

    ``frame`` is ``rows`` (up to the current row), ``before`` (rows strictly before it)
    or ``peers`` (up to the current row and every row tying with it on ``peer_col``).
    Nulls are skipped; NaN propagates through sum and ranks above all numbers in min/max.
    """

    out: str
    kind: str
    expr: Column
    frame: str = "rows"
    peer_col: str | None = None


def time_chunk(col: str, seconds: int) -> Column:
    """Chunk of an epoch-seconds column: ranges of ``seconds``."""
    return F.floor(F.col(col) / F.lit(seconds)).cast("long")


def micros_chunk(col: str, seconds: int) -> Column:
    """Chunk of a timestamp column: ranges of ``seconds``."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(seconds * 1_000_000)).cast("long")


def value_chunk(col: str, width: int) -> Column:
    """Chunk of an integral column: ranges of ``width`` values."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def assign_chunks(df: DataFrame, ko: KeyedOrder) -> DataFrame:
    """Add ``__chunk`` (the chunk expression for hot keys, 0 for every other key) and ``__hot``."""
    threshold = ko.hot_rows
    if threshold == HOT_KEY_ROWS:
        threshold = int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    counts = df.groupBy(*ko.keys).agg(F.count(F.lit(1)).alias("__key_rows"))
    hot = counts.where(F.col("__key_rows") >= threshold).select(*ko.keys, F.lit(True).alias("__hot"))
    return (
        df.join(F.broadcast(hot), list(ko.keys), "left")
        .withColumn("__hot", F.coalesce(F.col("__hot"), F.lit(False)))
        .withColumn(CHUNK, F.when(F.col("__hot"), ko.chunk).otherwise(F.lit(0)).cast("long"))
    )


def combine(kind: str, prefix: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(prefix, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return F.when(prefix.isNull(), local).when(local.isNull(), prefix).otherwise(prefix + local)
    if kind == "min":
        return F.least(prefix, local)
    return F.greatest(prefix, local)


def keyed_scan(
    df: DataFrame,
    ko: KeyedOrder,
    *,
    rn: str | None = "rn",
    lag_cols: Sequence[str] = (),
    depth: int = 0,
    running: Sequence[Running] = (),
    chunked: bool = False,
    keep_chunk: bool = False,
) -> DataFrame:
    """Row numbers, lags and running aggregates per key, in key order, split across chunks.

    Adds ``rn`` (1-based position within the key), ``{c}__lag{k}`` for each of ``lag_cols``
    and ``k`` in 1..``depth`` (null when the row has fewer than ``k`` predecessors), and
    one column per ``Running`` spec. ``chunked`` means ``df`` already carries ``__chunk``.
    """
    keys = list(ko.keys)
    kc = ko.chunk_keys
    d = df if chunked else assign_chunks(df, ko)

    if rn or running:
        summary_aggs = [F.count(F.lit(1)).alias("__cn")]
        summary_aggs += [_CHUNK_AGG[r.kind](r.expr).alias(f"__s{i}") for i, r in enumerate(running)]
        summary = d.groupBy(*kc).agg(*summary_aggs)
        before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        summary = summary.select(
            *kc,
            F.coalesce(F.sum("__cn").over(before), F.lit(0)).alias("__off"),
            *[_PREFIX_AGG[r.kind](f"__s{i}").over(before).alias(f"__p{i}") for i, r in enumerate(running)],
        )
        joined = d.join(summary, kc)
    else:
        joined = d

    w = Window.partitionBy(*kc).orderBy(*ko.order)
    added = [F.row_number().over(w).alias("__rl")]
    for c in lag_cols:
        added += [F.lag(c, k).over(w).alias(f"__in_{c}__{k}") for k in range(1, depth + 1)]
    for i, r in enumerate(running):
        if r.frame == "peers":
            wr = Window.partitionBy(*kc).orderBy(r.peer_col).rangeBetween(Window.unboundedPreceding, 0)
        elif r.frame == "before":
            wr = w.rowsBetween(Window.unboundedPreceding, -1)
        else:
            wr = w.rowsBetween(Window.unboundedPreceding, 0)
        added.append(_CHUNK_AGG[r.kind](r.expr).over(wr).alias(f"__l{i}"))
    j = joined.select("*", *added)

    if lag_cols and depth:
        # Only hot keys have more than one chunk, so only their rows can be carried; the
        # filter sits below this branch's shuffle, which therefore moves hot rows only.
        hot_rows = joined.where(F.col("__hot")).select(
            "*",
            F.row_number().over(w).alias("__rl"),
            F.count(F.lit(1)).over(Window.partitionBy(*kc)).alias("__cn"),
        )
        tail = (
            hot_rows.where(F.col("__rl") > F.col("__cn") - depth)
            .groupBy(*kc)
            .agg(F.array_sort(F.collect_list(F.struct("__rl", *lag_cols))).alias("__tail"))
        )
        earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(-depth, -1)
        flat = F.flatten(F.collect_list("__tail").over(earlier))
        carry = tail.select(
            *kc, F.slice(flat, F.greatest(F.size(flat) - depth + 1, F.lit(1)), depth).alias("__carry")
        )
        j = j.join(carry, kc, "left")
        for c in lag_cols:
            for k in range(1, depth + 1):
                from_carry = F.try_element_at(F.col("__carry"), F.col("__rl") - k - 1).getField(c)
                j = j.withColumn(
                    f"{c}__lag{k}",
                    F.when(F.col("__rl") > k, F.col(f"__in_{c}__{k}")).otherwise(from_carry),
                )
    for i, r in enumerate(running):
        j = j.withColumn(r.out, combine(r.kind, F.col(f"__p{i}"), F.col(f"__l{i}")))
    if rn:
        j = j.withColumn(rn, F.col("__off") + F.col("__rl"))
    keep = {r.out for r in running} | ({CHUNK, "__hot"} if keep_chunk else set()) | ({rn} if rn else set())
    internal = [c for c in j.columns if c.startswith("__") and c not in keep and c not in df.columns]
    return j.drop(*internal)


def prefix_before(
    df: DataFrame,
    out: str,
    value: Column,
    bucket: Column,
    order: Sequence[str],
    peer_col: str | None = None,
    kind: str = "max",
) -> DataFrame:
    """Global exclusive prefix aggregate in ``order``, over all keys, without one big task.

    ``bucket`` is a bigint that never decreases along ``order``. Each bucket's aggregate
    goes into a small table, whose prefix is taken in two levels: over ranges of
    ``BUCKETS_TOGETHER`` buckets and inside each range. Inside a bucket an ordinary
    window adds the rows before. With ``peer_col``, rows tying on it (one arrival) are not
    before each other.
    """
    agg = _CHUNK_AGG[kind]
    d = df.withColumn("__b", bucket)
    summary = d.groupBy("__b").agg(agg(value).alias("__bv"))
    earlier = Window.orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("__r").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    merge = _PREFIX_AGG[kind]
    summary = summary.withColumn("__r", F.floor(F.col("__b") / F.lit(BUCKETS_TOGETHER)))
    ranges = summary.groupBy("__r").agg(merge("__bv").alias("__rv")).select("__r", merge("__rv").over(earlier).alias("__rp"))
    summary = summary.join(ranges, summary["__r"].eqNullSafe(ranges["__r"])).drop(ranges["__r"]).select(
        "__b", combine(kind, F.col("__rp"), merge("__bv").over(within)).alias("__bp"))
    j = d.join(summary, "__b")
    if peer_col:
        w = Window.partitionBy("__b").orderBy(peer_col).rangeBetween(Window.unboundedPreceding, -1)
    else:
        w = Window.partitionBy("__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = agg(value).over(w)
    return j.withColumn(out, combine(kind, F.col("__bp"), local)).drop("__b", "__bp")
