"""Projections, filters, time attributes, view chains and tagged side outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def with_event_time(readings: DataFrame) -> DataFrame:
    """The event-time table ``seq, id, ts, temp``; readings without an event time are left out."""
    timed = readings.where(F.col("epoch_s").isNotNull())
    return timed.select("seq", "id", F.timestamp_seconds("epoch_s").alias("ts"), F.col("temperature").alias("temp"))


def with_processing_time(readings: DataFrame, clock: str | None = "arrival_ts") -> DataFrame:
    """The processing-time table ``seq, id, temp, ts, pt``.

    ``pt`` is the supplied arrival stamp. Without one (``clock=None``) it is the wall clock,
    which Spark evaluates once per query or micro-batch.
    """
    pt = F.col(clock) if clock else F.current_timestamp()
    return readings.select(
        "seq", "id", F.col("temperature").alias("temp"), F.col("epoch_s").alias("ts"), pt.alias("pt")
    )


def project_columns(readings: DataFrame) -> DataFrame:
    """``(id, temperature)`` of every reading, then ``id`` of that result."""
    first = readings.select("id", "temperature")
    return first.select("id")


def filter_equals(readings: DataFrame, sensor: str = "tx000001") -> DataFrame:
    """Event-time readings of one sensor, compared exactly: ``seq, id, temp``."""
    timed = readings.where(F.col("epoch_s").isNotNull())
    return timed.where(F.col("id") == F.lit(sensor)).select("seq", "id", F.col("temperature").alias("temp"))


def sql_view_chain(spark: SparkSession, readings: DataFrame, source: str = "readings", middle: str = "reading_times") -> DataFrame:
    """Query a view in SQL, register the result as a second view and query that."""
    readings.createOrReplaceTempView(source)
    first = spark.sql(f"SELECT id, epoch_s, temperature FROM {source}")
    first.createOrReplaceTempView(middle)
    return spark.sql(f"SELECT id, epoch_s FROM {middle}")


MAIN, HIGH, INVALID = "main", "high", "invalid"


def tag_by_threshold(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Each reading tagged for exactly one output: ``invalid`` (null or NaN temperature),
    ``high`` (above ``threshold``, infinity included) or ``main``."""
    t = F.col("temperature")
    tag = F.when(t.isNull() | F.isnan(t), F.lit(INVALID)).when(t > F.lit(threshold), F.lit(HIGH)).otherwise(F.lit(MAIN))
    return readings.select("seq", "id", "temperature", tag.alias("tag"))


def without_redeliveries(readings: DataFrame, delay_s: int = 7200) -> DataFrame:
    """Readings that are no resend: none of the same id, event time and temperature arrived
    at most ``delay_s`` before. Rows sharing a ``seq`` are one arrival; a reading without
    event time always stays; NaN equals NaN and null equals null."""
    arrivals = readings.dropDuplicates(["seq"])
    # A reading without event time is compared with itself only.
    alone = F.when(F.col("epoch_s").isNull(), F.col("seq"))
    same = Window.partitionBy("id", "epoch_s", "temperature", alone).orderBy("arrival_ts", "seq")
    before = arrivals.withColumn("__before", F.lag("arrival_ts").over(same))
    resent = F.col("arrival_ts") <= F.col("__before") + F.make_dt_interval(secs=F.lit(delay_s))
    return before.where(~F.coalesce(resent, F.lit(False))).drop("__before")
