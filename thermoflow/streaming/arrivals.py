"""Arrivals of a stream, numbered and stamped with the exact watermark before each of them.

Spark moves a stream's watermark once per micro-batch, so what counts as late depends on how
the input was cut. Here a first query numbers all arrivals and notes for each the highest
event time before it, over all keys: inside a micro-batch by a prefix maximum, across
micro-batches by a figure carried along. Later queries read its folder as a stream and decide
by these stamps, so any cut of the input, and any restart, gives the same rows. Spark's own
watermark only tells them when a key that has gone quiet can move on; it never runs ahead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoflow.operators.keyed_order import micros_chunk, prefix_before, value_chunk
from thermoflow.operators.lateness import ARRIVAL_BUCKET_SECONDS, LAST_EPOCH, SEQ_BUCKET
from thermoflow.streaming.storage import folder_exists, publish, version_path, versions

#: Stands for "no watermark yet"; below every watermark.
NO_WATERMARK = -(2**62)
MESSAGE_ORDER = ("timestamp", "partition", "offset", "topic")


def number_arrivals(
    rows: DataFrame, folder: str, checkpoint: str, order: Sequence[str] = ("seq",), time_col: str = "epoch_s",
    available_now: bool = False,
) -> StreamingQuery:
    """Write a stream's rows to ``folder`` with ``arrival`` (from 0) and ``top_epoch``, the highest event time before.

    ``order`` is the arrival order: a sequence number, or for messages ``MESSAGE_ORDER``. Micro-batches
    must come in that order; rows inside one may lie in any. Copies of a row in one micro-batch are not before each other. Each micro-batch appears in the folder at once, when
    it is whole, by renaming its folder; one that a restart replays is not written twice.
    """
    bucket = value_chunk(order[0], SEQ_BUCKET) if len(order) == 1 else micros_chunk(order[0], ARRIVAL_BUCKET_SECONDS)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, final = batch.sparkSession, f"{folder}/rows/batch={batch_id}"
        if folder_exists(spark, final):
            return
        earlier = [v for v in versions(spark, f"{folder}/progress") if v < batch_id]
        done = spark.read.parquet(version_path(f"{folder}/progress", earlier[-1])).first() if earlier else None
        count, top = (done.arrivals, done.top_epoch) if done else (0, None)
        batch = batch.persist()
        try:
            seen = prefix_before(batch, "top_epoch", F.col(time_col), bucket, order, order[0] if len(order) == 1 else None)
            numbered = prefix_before(seen, "arrival", F.lit(1), bucket, order, kind="count")
            stamped = numbered.withColumn("arrival", F.col("arrival") + F.lit(count)).withColumn(
                "top_epoch", F.greatest("top_epoch", F.lit(top).cast("long")))
            stamped.write.mode("overwrite").parquet(f"{folder}/_staged/batch={batch_id}")
            batch.agg(
                (F.count("*") + count).alias("arrivals"), F.greatest(F.max(time_col), F.lit(top).cast("long")).alias("top_epoch")
            ).write.mode("overwrite").parquet(version_path(f"{folder}/progress", batch_id))
        finally:
            batch.unpersist()
        publish(spark, f"{folder}/_staged/batch={batch_id}", final)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_arrivals(spark: SparkSession, folder: str, batches_per_trigger: int | None = None) -> DataFrame:
    """The numbered arrivals of ``folder`` as a stream; at least one micro-batch must be there."""
    path = f"{folder}/rows/*"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if batches_per_trigger:
        reader = reader.option("maxFilesPerTrigger", batches_per_trigger)
    return reader.parquet(path)


def await_arrivals(numbering: StreamingQuery, spark: SparkSession, folder: str) -> DataFrame | None:
    """The stream of :func:`read_arrivals` once the numbering query has written its first micro-batch; None if it ends without any."""
    while not folder_exists(spark, f"{folder}/rows"):
        if not numbering.isActive:
            numbering.awaitTermination()  # raises what made it fail
            return read_arrivals(spark, folder) if folder_exists(spark, f"{folder}/rows") else None
        numbering.awaitTermination(1)
    return read_arrivals(spark, folder)


def end_arrivals(spark: SparkSession, folder: str) -> None:
    """Mark the end of a bounded stream, so that queries on it give out what they still hold.

    The mark is a row with the last possible event time and ``arrival`` -1; it belongs to no key.
    """
    schema = spark.read.parquet(f"{folder}/rows/*").schema
    values = {"arrival": -1, "epoch_s": LAST_EPOCH}
    mark = spark.range(1).select(*(F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema))
    mark.write.mode("overwrite").parquet(f"{folder}/_staged/end")
    publish(spark, f"{folder}/_staged/end", f"{folder}/rows/end")


def watermarked(arrivals: DataFrame, delay_s: int, *columns: Column | str) -> DataFrame:
    """``id, arrival, epoch_s``, the exact watermark ``wm`` before each arrival and ``columns``.

    Spark's watermark runs along to drive timers. Its column is left out, so that Spark itself
    drops nothing. Rows without event time are left out.
    """
    wm = F.coalesce(F.col("top_epoch") - delay_s, F.lit(NO_WATERMARK))
    timed = arrivals.where(F.col("epoch_s").isNotNull()).withColumn("event_time", F.timestamp_seconds("epoch_s"))
    return timed.withWatermark("event_time", f"{delay_s} seconds").select("id", "arrival", "epoch_s", wm.alias("wm"), *columns)
