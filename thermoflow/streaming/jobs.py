"""Streaming jobs: ingest with quarantine, running counts with an upsert sink, keyed state.

Each job takes a streaming DataFrame (a Kafka topic, or files replayed with
``maxFilesPerTrigger``), a sink folder and a checkpoint folder, and returns the started
``StreamingQuery``. Sinks write each micro-batch under its batch id with overwrite, so a
batch replayed after a restart replaces its own output and nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from collections.abc import Callable, Sequence

from thermoflow.functions.text import java_double_text
from thermoflow.operators.changelog import UPSERT, apply_upserts, count_changes
from thermoflow.operators.projections import tag_by_threshold
from thermoflow.sinks import keyvalue, relational, search
from thermoflow.sinks import topics as topic_sink
from thermoflow.session import use_rocksdb_state
from thermoflow.sources import lines
from thermoflow.streaming import processors
from thermoflow.streaming.arrivals import watermarked
from thermoflow.streaming.storage import version_path, versions

TYPED_COLUMNS = ["topic", "partition", "offset", "id", "epoch_s", "temperature", "arrival_ts"]


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_messages(
    messages: DataFrame, table: str, quarantine: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Parse a stream of topic messages into a typed reading table plus a quarantine.

    Each micro-batch is parsed once (persisted), its parsed rows written to
    ``table/batch=<id>`` and its rejected messages to ``quarantine/batch=<id>``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = lines.parse_messages(batch).persist()
        try:
            ok = parsed.where(F.col("reject_reason").isNull()).select(
                "topic", "partition", "offset", "id", "epoch_s", "temperature",
                F.col("timestamp").alias("arrival_ts"),
            )
            bad = parsed.where(F.col("reject_reason").isNotNull()).select(
                "topic", "partition", "offset", "value", F.col("reject_reason").alias("reason")
            )
            ok.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
            bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        finally:
            parsed.unpersist()

    return _start(messages.writeStream.foreachBatch(write), checkpoint, available_now)


BatchWriter = Callable[[DataFrame, int], None]
ARRIVAL = ["timestamp", "partition", "offset"]


def parsed_stream(
    messages: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    quarantine: str | None = None,
    trimmed: bool = False,
    available_now: bool = False,
) -> StreamingQuery:
    """Parse every micro-batch of topic messages once and hand the readings to a sink.

    Rejected messages go to ``quarantine/batch=<id>`` with their coordinates and raw
    bytes; ``write_batch`` receives ``topic, partition, offset, id, epoch_s, temperature,
    timestamp`` and the batch id. Offsets are committed to the checkpoint after the batch,
    so a restart resumes where the last finished batch ended and replays at most one batch.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = lines.parse_messages(batch, trimmed=trimmed).persist()
        try:
            if quarantine:
                bad = lines.rows_where(
                    parsed.withColumnRenamed("reject_reason", "reason"),
                    F.col("reason").isNotNull(),
                    [*lines.COORDINATES, "value", "reason"],
                )
                bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
            ok = lines.rows_where(
                parsed, F.col("reject_reason").isNull(), [*lines.COORDINATES, *lines.READING_COLUMNS, "timestamp"]
            )
            write_batch(ok, batch_id)
        finally:
            parsed.unpersist()

    return _start(messages.writeStream.foreachBatch(run), checkpoint, available_now)


def relay_writer(bootstrap_servers: str, topic: str, options: dict[str, str] | None = None) -> BatchWriter:
    """Publish each reading as ``(id,epoch,temperature)`` text, unkeyed, to a Kafka topic."""

    def write(readings: DataFrame, batch_id: int) -> None:
        topic_sink.publish(readings.select(topic_sink.relay_line().alias("value")), bootstrap_servers, topic, options)

    return write


def hash_writer(name: str, client_factory: Callable[[], object]) -> BatchWriter:
    """Keep each sensor's last-arriving temperature as text in one key-value hash."""

    def write(readings: DataFrame, batch_id: int) -> None:
        keyvalue.write_hash(keyvalue.latest_per_key(readings, F.struct(*ARRIVAL)), name, client_factory)

    return write


def search_writer(index: str, client_factory: Callable[[], object]) -> BatchWriter:
    """Index one string-typed document per reading, identified by its message coordinates."""

    def write(readings: DataFrame, batch_id: int) -> None:
        docs = readings.select(
            *lines.COORDINATES, "id", java_double_text("temperature").alias("temp"),
            F.col("epoch_s").cast("string").alias("ts"),
        )
        search.bulk_index(search.documents(docs, search.message_doc_id(), ["id", "temp", "ts"]), index, client_factory)

    return write


def relational_writer(url: str, table: str, properties: dict[str, str], dialect: str = "merge") -> BatchWriter:
    """Upsert ``(id, time, tem)``: a new id takes its first time, every id its last temperature."""

    def write(readings: DataFrame, batch_id: int) -> None:
        batch = relational.first_time_last_value(readings, F.struct(*ARRIVAL))
        relational.jdbc_upsert(batch, url, table, ["id"], ["tem"], properties, dialect=dialect)

    return write


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The typed table an ingest job wrote, without its batch column."""
    return spark.read.parquet(table).select(*TYPED_COLUMNS)


def running_counts(
    readings: DataFrame, sink: str, checkpoint: str, key: str = "id", available_now: bool = False
) -> StreamingQuery:
    """Running count per key as an upsert changelog materialised in a keyed table.

    Every micro-batch emits one ``(key, cnt, op)`` upsert per key whose count changed
    (``sink/changelog/batch=<id>``) and writes the state after applying them as version
    ``<id>`` (``sink/state/v=<id>``), built from the previous version. A replayed batch
    rebuilds the same version from the same inputs, so reapplying changes nothing.
    """
    counts = readings.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        messages = batch.select(key, "cnt", F.lit(UPSERT).alias("op"))
        messages.write.mode("overwrite").parquet(f"{sink}/changelog/batch={batch_id}")
        earlier = [v for v in versions(spark, f"{sink}/state") if v < batch_id]
        state = spark.read.parquet(version_path(f"{sink}/state", earlier[-1])) if earlier else None
        apply_upserts(state, spark.read.parquet(f"{sink}/changelog/batch={batch_id}"), key).write.mode(
            "overwrite"
        ).parquet(version_path(f"{sink}/state", batch_id))

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def read_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest committed state of a ``running_counts`` sink."""
    return read_latest(spark, sink, "id string, cnt long")


def keyed_numbering(readings: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Number each key's readings in arrival order with per-key value state."""
    use_rocksdb_state(readings.sparkSession)
    numbered = readings.select("id", "seq").groupBy("id").transformWithStateInPandas(
        processors.NumberReadings(), "id string, n long, seq long", "append", "None"
    )
    writer = numbered.writeStream.outputMode("append").format("parquet").option("path", sink)
    return _start(writer, checkpoint, available_now)


def keyed_last_temperatures(
    readings: DataFrame, sink: str, checkpoint: str, size: int = 5, available_now: bool = False
) -> StreamingQuery:
    """Temperatures of each key's last ``size`` arrivals in list state, kept in a keyed sink.

    Each micro-batch emits the new list of every key it touched; the sink keeps the latest
    list per key as a versioned table (``sink/state/v=<batch id>``), so a replayed batch
    rebuilds the same version.
    """
    use_rocksdb_state(readings.sparkSession)
    flagged = readings.select("id", "seq", "temperature", F.col("temperature").isNull().alias("temp_null"))
    held = flagged.groupBy("id").transformWithStateInPandas(
        processors.LastTemperatures(size), "id string, last_temps array<double>, missing array<boolean>, last_seq long",
        "append", "None",
    )
    temps = F.zip_with("last_temps", "missing", lambda t, m: F.when(~m, F.coalesce(t, F.lit(float("nan")))))
    lists_ = held.select("id", temps.alias("last_temps"), "last_seq")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [v for v in versions(spark, f"{sink}/state") if v < batch_id]
        state = spark.read.parquet(version_path(f"{sink}/state", earlier[-1])) if earlier else None
        messages = batch.withColumn("op", F.lit(UPSERT))
        apply_upserts(state, messages).write.mode("overwrite").parquet(version_path(f"{sink}/state", batch_id))

    return _start(lists_.writeStream.foreachBatch(write), checkpoint, available_now)


def read_latest(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """The latest committed version of a versioned keyed sink."""
    done = versions(spark, f"{sink}/state")
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(f"{sink}/state", done[-1]))


def keyed_jump_alerts(
    readings: DataFrame, sink: str, checkpoint: str, threshold: float = 10.0, available_now: bool = False,
    order: str = "seq", keep: Sequence[str] = ("seq",),
) -> StreamingQuery:
    """Jump alerts with the previous temperature per key kept in value state.

    ``order`` orders arrivals and ``keep`` names what identifies an alert: for messages, ``arrival``
    of :func:`thermoflow.streaming.arrivals.number_arrivals` and the message coordinates.
    """
    use_rocksdb_state(readings.sparkSession)
    present = readings.where(F.col("temperature").isNotNull())
    kinds = ", ".join(f"`{c}` {readings.schema[c].dataType.simpleString()}" for c in keep)
    alerts = present.select(*dict.fromkeys(["id", order, "temperature", *keep])).groupBy("id").transformWithStateInPandas(
        processors.JumpAlerts(threshold, order, tuple(keep)), f"{kinds}, id string, prev_temp double, temp double", "append", "None"
    )
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", sink)
    return _start(writer, checkpoint, available_now)


def keyed_rise_alerts(
    readings: DataFrame, sink: str, checkpoint: str, clock: str = "arrival_ts", interval_s: int = 10,
    available_now: bool = False, order: str = "seq",
) -> StreamingQuery:
    """Rise alerts with the last temperature and the pending timer per key in state.

    The arrival stamp is the event time, watermarked without delay: arrivals come in
    order, so a timer fires once any later arrival (of any key) passes its due time.
    """
    use_rocksdb_state(readings.sparkSession)
    timed = (
        readings.where(F.col("temperature").isNotNull())
        .select("id", F.col(order).alias("seq"), "temperature", F.col(clock).alias("event_time"),
                F.unix_micros(clock).alias("arrival_us"))
        .withWatermark("event_time", "0 seconds")
    )
    alerts = timed.groupBy("id").transformWithStateInPandas(
        processors.RiseAlerts(interval_s), "id string, fired_at timestamp, message string", "append", "EventTime"
    )
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", sink)
    return _start(writer, checkpoint, available_now)


def keyed_timer_flushes(
    readings: DataFrame, sink: str, checkpoint: str, delay: str = "3 seconds", timeout_s: int = 60,
    available_now: bool = False,
) -> StreamingQuery:
    """Per-key counts flushed by event-time timers, with Spark's watermark on event time.

    The watermarked column is dropped before grouping, so readings behind the watermark
    still reach the processor and are counted; the watermark itself still drives timers.
    Spark moves the watermark once per micro-batch, so flush points match the per-arrival
    batch job only at one arrival per batch; every reading is counted in exactly one flush.
    """
    use_rocksdb_state(readings.sparkSession)
    timed = (
        readings.where(F.col("epoch_s").isNotNull())
        .withColumn("event_time", F.timestamp_seconds("epoch_s"))
        .withWatermark("event_time", delay)
        .select("id", "seq", "epoch_s")
    )
    flushed = timed.groupBy("id").transformWithStateInPandas(
        processors.TimerFlush(timeout_s), "id string, flush_no long, cnt long, last_epoch long", "append", "EventTime"
    )
    writer = flushed.writeStream.outputMode("append").format("parquet").option("path", sink)
    return _start(writer, checkpoint, available_now)


LATE_WINDOW_SCHEMA = (
    "id string, window_start_s long, firing long, cnt long, n long, sum_temp double, max_temp double, "
    "out_epoch long, tag string, arrival long"
)


def _number(value: str, n: str = "n") -> Column:
    """A figure over ``n`` temperatures: null for none; pandas hands a NaN over as null, so that becomes NaN again."""
    return F.when(F.col(n) > 0, F.coalesce(value, F.lit(float("nan"))))


def _with_temperature(arrivals: DataFrame, delay_s: int) -> DataFrame:
    """Stamped arrivals with their temperature and whether it was missing, which pandas would take for NaN."""
    return watermarked(arrivals, delay_s, F.coalesce("temperature", F.lit(0.0)).alias("temperature"),
                       F.col("temperature").isNull().alias("temp_null"))


def keyed_late_windows(arrivals: DataFrame, delay_s: int = 3, size_s: int = 10, lateness_s: int = 60) -> DataFrame:
    """Window firings under allowed lateness on numbered arrivals, with too-late readings tagged.

    ``arrivals`` comes from :func:`thermoflow.streaming.arrivals.read_arrivals`; the firings do not depend
    on how it is cut. Returns the stream of output rows; ``tag`` separates firings (``fired``) from the side
    output (``too_late``, with the number of the ``arrival`` that was left out). Use ``split_by_tag`` to write each to its own sink.
    """
    use_rocksdb_state(arrivals.sparkSession)
    out = _with_temperature(arrivals, delay_s).groupBy("id").transformWithStateInPandas(
        processors.LateWindows(size_s, lateness_s), LATE_WINDOW_SCHEMA, "append", "EventTime"
    )
    return out.select(
        "id", F.timestamp_seconds("window_start_s").alias("window_start"), "firing", "cnt", "n", _number("sum_temp").alias("sum_temp"),
        (_number("sum_temp") / F.col("n")).alias("avg_temp"), _number("max_temp").alias("max_temp"), "out_epoch", "tag", "arrival",
    )


def keyed_moving_avg(
    arrivals: DataFrame, sink: str, checkpoint: str, preceding: int = 2, delay_s: int = 500, available_now: bool = False
) -> StreamingQuery:
    """Count and mean of each reading and up to ``preceding`` earlier ones by event time, each row written once.

    ``arrivals`` comes from :func:`thermoflow.streaming.arrivals.read_arrivals`. A reading is given out when the
    watermark reaches it; readings behind the watermark before their arrival are dropped.
    """
    use_rocksdb_state(arrivals.sparkSession)
    moved = _with_temperature(arrivals, delay_s).groupBy("id").transformWithStateInPandas(
        processors.MovingFrames(preceding),
        "id string, rn long, arrival long, epoch_s long, cnt long, avg_temp double, n long", "append", "EventTime",
    )
    rows = moved.select("id", "rn", "arrival", F.timestamp_seconds("epoch_s").alias("ts"), "cnt",
                        _number("avg_temp").alias("avg_temp"))
    return _start(rows.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint, available_now)


def keyed_count_windows(
    readings: DataFrame, sink: str, checkpoint: str, size: int = 10, slide: int | None = None, available_now: bool = False
) -> StreamingQuery:
    """Every ``slide`` arrivals of a key, the temperature sum of its last ``size``; by default whole blocks of ``size``."""
    use_rocksdb_state(readings.sparkSession)
    flagged = readings.select("id", "seq", F.coalesce("temperature", F.lit(0.0)).alias("temperature"),
                              F.col("temperature").isNull().alias("temp_null"))
    sums = flagged.groupBy("id").transformWithStateInPandas(
        processors.CountWindows(size, slide or size),
        "id string, row_no long, cnt long, first_seq long, last_seq long, sum_temp double, n long", "append", "None",
    )
    rows = sums.select("id", "row_no", "cnt", "first_seq", "last_seq", _number("sum_temp").alias("sum_temp"))
    return _start(rows.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint, available_now)


def keyed_count_changelog(readings: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Retract changelog of a running count per key: each reading takes back the old count and adds the new one."""
    use_rocksdb_state(readings.sparkSession)
    numbered = readings.select("id", "seq").groupBy("id").transformWithStateInPandas(
        processors.NumberReadings(), "id string, n long, seq long", "append", "None"
    )
    changes = count_changes(numbered, "n")
    return _start(changes.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint, available_now)


def sensor_statuses(readings: DataFrame, high: float = 30.0) -> DataFrame:
    """``id, seq, status``: ``invalid`` without a number, ``high`` above a limit, otherwise ``main``."""
    t = F.col("temperature")
    status = F.when(t.isNull() | F.isnan(t), "invalid").when(t > high, "high").otherwise("main")
    return readings.select("id", "seq", status.alias("status"))


def status_changelog(readings: DataFrame, sink: str, checkpoint: str, high: float = 30.0, available_now: bool = False) -> StreamingQuery:
    """Retract changelog of each sensor's current status: ``seq, is_add, id, status``.

    The last status of each sensor lives in the state store, and the file sink commits each
    micro-batch once, so a restart neither loses nor repeats a message.
    """
    use_rocksdb_state(readings.sparkSession)
    changes = sensor_statuses(readings, high).groupBy("id").transformWithStateInPandas(
        processors.StatusChanges(), "seq long, is_add boolean, id string, status string", "append", "None"
    )
    return _start(changes.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint, available_now)


def session_counts(readings: DataFrame, delay: str = "500 seconds", gap: str = "10 minutes") -> DataFrame:
    """Event-time sessions on a stream with Spark's watermark, for an append sink.

    Spark moves its watermark once per micro-batch, so which readings count as late
    matches the per-arrival definition of the batch job only when each micro-batch holds
    one arrival; larger batches drop fewer readings.
    """
    timed = readings.where(F.col("epoch_s").isNotNull()).withColumn("ts", F.timestamp_seconds("epoch_s"))
    s = timed.withWatermark("ts", delay).groupBy("id", F.session_window("ts", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return s.select("id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "cnt")


def window_counts(readings: DataFrame, delay: str = "1 second", size: str = "10 seconds") -> DataFrame:
    """Tumbling counts on a stream with a watermark, each window emitted once in append mode."""
    timed = readings.where(F.col("epoch_s").isNotNull()).withColumn("ts", F.timestamp_seconds("epoch_s"))
    w = timed.withWatermark("ts", delay).groupBy("id", F.window("ts", size).alias("w")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return w.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")


def split_by_tag(tagged: DataFrame, folders: dict[str, str], checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Write each tag of a tagged stream to its own folder, reading each micro-batch once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for tag, folder in folders.items():
                batch.where(F.col("tag") == tag).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
        finally:
            batch.unpersist()

    return _start(tagged.writeStream.foreachBatch(write), checkpoint, available_now)


def split_readings(
    readings: DataFrame, folders: dict[str, str], checkpoint: str, threshold: float = 30.0, available_now: bool = False
) -> StreamingQuery:
    """Write each reading to the folder of its tag (``main``, ``high`` or ``invalid``), reading each micro-batch once."""
    return split_by_tag(tag_by_threshold(readings, threshold), folders, checkpoint, available_now)
