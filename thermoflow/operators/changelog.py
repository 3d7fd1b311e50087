"""Changelogs of a running count per sensor: append, retract and upsert forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.operators.frames import arrival_order
from thermoflow.operators.keyed_order import HOT_KEY_ROWS, keyed_scan
from thermoflow.operators.lateness import with_watermark_by_seq
from thermoflow.operators.windows import tumble_counts

UPSERT, DELETE = "upsert", "delete"


def count_changes(numbered: DataFrame, n: str) -> DataFrame:
    """The messages of readings numbered per sensor: the k-th retracts ``(id, k - 1)`` and adds ``(id, k)``."""
    k = F.col(n)
    added = F.struct(k.alias("cnt"), F.lit(True).alias("is_add"))
    messages = F.when(k > 1, F.array(F.struct((k - 1).alias("cnt"), F.lit(False).alias("is_add")), added)).otherwise(F.array(added))
    return numbered.select("id", "seq", F.inline(messages)).select("id", "cnt", "is_add", "seq")


def retract_changelog(readings: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The retract stream of a running count per sensor in arrival order.

    The k-th reading of a sensor retracts ``(id, k - 1)`` and adds ``(id, k)``; the first
    only adds. Returns ``id, cnt, is_add, seq``; ``is_add`` false marks a retraction.
    """
    return count_changes(keyed_scan(readings.select("id", "seq"), arrival_order(hot_rows), rn="k"), "k")


def current_totals(changelog: DataFrame, value: str) -> DataFrame:
    """How many keys now have each value, from a retract changelog alone: additions less retractions.

    Works on a table and, in update or complete mode, on a stream.
    """
    change = F.when(F.col("is_add"), 1).otherwise(-1)
    return changelog.groupBy(value).agg(F.sum(change).alias("cnt"))


def counts(readings: DataFrame) -> DataFrame:
    """Readings per sensor: the materialised state of the count changelog."""
    return readings.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))


def upsert_messages(batch_counts: DataFrame) -> DataFrame:
    """One keyed upsert message per changed count: ``id, cnt, op``."""
    return batch_counts.select("id", "cnt", F.lit(UPSERT).alias("op"))


def apply_upserts(state: DataFrame | None, messages: DataFrame, key: str = "id") -> DataFrame:
    """Materialise upsert messages into keyed state: the message replaces the row with its
    key, a delete removes it. Applying the same messages again changes nothing."""
    latest = messages.where(F.col("op") == UPSERT).drop("op")
    deleted = messages.where(F.col("op") == DELETE).select(key)
    if state is None:
        return latest
    kept = state.join(messages.select(key), key, "left_anti")
    return kept.unionByName(latest).join(deleted, key, "left_anti")


def append_window_counts(readings: DataFrame, delay_s: int = 1, size_s: int = 10) -> DataFrame:
    """Tumbling counts emitted once per window, as an append-only stream would.

    A reading whose window end is at or behind the watermark before its arrival belongs
    to a window already emitted, so it is dropped; every other reading counts.
    """
    timed = readings.where(F.col("epoch_s").isNotNull())
    marked = with_watermark_by_seq(timed, delay_s)
    end = F.col("epoch_s") - F.pmod("epoch_s", F.lit(size_s)) + F.lit(size_s)
    kept = marked.where(F.col("wm").isNull() | (end > F.col("wm")))
    return tumble_counts(kept, f"{size_s} seconds")
