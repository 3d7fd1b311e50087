"""Sorting, reversing and positional lookups on tables, and LRU cache contents.

Stable sorting is Spark's range-partitioned sort on the value plus the arrival sequence.
Positions come from per-partition row counts of that sorted result (a table with one row
per partition), so no step ever numbers rows in a single task.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators.keyed_order import HOT_KEY_ROWS, KeyedOrder, keyed_scan, value_chunk
from thermoflow.session import materialize
from thermoflow.functions.shipping import ship_by_value

ship_by_value(__name__)

POS_CHUNK = 1 << 16


def sort_by_temperature(readings: DataFrame) -> DataFrame:
    """Every reading with ``pos``, its 1-based place in ascending temperature order.

    -0.0 equals 0.0, NaN follows every number, nulls come last, and equal temperatures
    keep arrival (``seq``) order. Returns ``pos, seq, id, temperature``.
    """
    key = F.when(F.col("temperature") == 0.0, F.lit(0.0)).otherwise(F.col("temperature"))
    ordered = readings.select("seq", "id", "temperature").orderBy(F.asc_nulls_last(key), F.asc("seq"))
    return with_positions(ordered).select("pos", "seq", "id", "temperature")


def with_positions(ordered: DataFrame, out: str = "pos") -> DataFrame:
    """Add 1-based positions to a sorted DataFrame without moving it to one partition.

    The sorted rows are written once to the shared checkpoint folder, which fixes their
    partitions; row ids within a written partition follow the sort, and a partition's
    offset is the row count of the partitions before it, from a table with one row per
    partition. (Counting on the unwritten plan would let the counting branch sample its
    own range bounds and coalesce its own partitions.)
    """
    ordered = materialize(ordered)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid")
    )
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a single-partition window over a table the partition count bounds.
    offsets = sizes.select(
        "__pid",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__off"),
    )
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "__pid")
        .withColumn(out, F.col("__off") + local + F.lit(1))
        .drop("__pid", "__mid", "__off")
    )


def sort_arrays(arrays: DataFrame, col: str = "vals", out: str = "sorted") -> DataFrame:
    """Each array sorted ascending inside its row, duplicates kept, null elements last."""
    return arrays.select("array_id", F.array_sort(col).alias(out))


def reverse_lists(entries: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every roster list in reverse order: ``rev_pos`` 1 is the row with the highest ``pos``."""
    ko = KeyedOrder(["list_id"], [F.desc("pos")], -value_chunk("pos", POS_CHUNK), hot_rows)
    r = keyed_scan(entries, ko, rn="rev_pos")
    return r.select("list_id", "rev_pos", "pos", "hero_id", "hero_name")


def nth_from_end(entries: DataFrame, n: int = 3) -> DataFrame:
    """The row of each list with exactly ``n - 1`` rows after it; shorter lists give none.

    Spark keeps only the last ``n`` rows of each list per task before the shuffle.
    """
    if n < 1:
        raise ValueError("n counts from 1")
    back = F.row_number().over(Window.partitionBy("list_id").orderBy(F.desc("pos")))
    last = entries.withColumn("__back", back).where(F.col("__back") <= n)
    return last.where(F.col("__back") == n).select("list_id", "pos", "hero_id", "hero_name")


LRU_SCHEMA = "cache_id long, cache_key int, cache_value int, recency int"


def lru_contents(log: DataFrame, capacity: int = 16) -> DataFrame:
    """Contents of each least-recently-used cache after replaying its access log in ``seq``
    order: ``cache_id, cache_key, cache_value, recency`` (1 = most recent).

    A put stores and refreshes its key and evicts the least recent key beyond
    ``capacity``; a get refreshes a held key and is ignored otherwise. Whether a get hits
    depends on every access before it, so a cache's log is replayed in order by one task,
    which streams the sorted rows and holds only the ``capacity`` entries of one cache.
    """

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: OrderedDict[int, int | None] = OrderedDict()
        current = None

        def contents() -> pd.DataFrame:
            held = list(cache.items())[::-1]
            return pd.DataFrame({
                "cache_id": pd.Series([current] * len(held), dtype="int64"),
                "cache_key": pd.Series([k for k, _ in held], dtype="int32"),
                "cache_value": pd.Series([v for _, v in held], dtype="Int32"),
                "recency": pd.Series(range(1, len(held) + 1), dtype="int32"),
            })

        for log in batches:
            values = log["cache_value"].astype("Int32")
            for cache_id, op, key, value in zip(log["cache_id"].tolist(), log["op"].tolist(), log["cache_key"].tolist(), values):
                if cache_id != current:
                    if cache:
                        yield contents()
                    current, cache = cache_id, OrderedDict()
                if op == "put":
                    cache[key] = value
                    cache.move_to_end(key)
                    if len(cache) > capacity:
                        cache.popitem(last=False)
                elif key in cache:
                    cache.move_to_end(key)
        if cache:
            yield contents()

    ordered = log.select("cache_id", "seq", "op", "cache_key", "cache_value").repartition("cache_id").sortWithinPartitions("cache_id", "seq")
    return ordered.mapInPandas(replay, LRU_SCHEMA)
