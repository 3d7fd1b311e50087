"""Jobs over raw topic messages ``reading_lines`` (and the stored table ``sensor_temps``).

Arrival order of messages is ``(timestamp, partition, offset)``: broker time first, the
coordinates breaking ties. Unparsed messages are skipped by these jobs and listed by
``parse_quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.text import java_double_text
from thermoflow.operators import frames, lateness
from thermoflow.operators.alerts import jump_alerts, rise_alerts
from thermoflow.operators.keyed_order import KeyedOrder, micros_chunk
from thermoflow.session import materialize
from thermoflow.sinks import keyvalue, relational, topics
from thermoflow.sources import lines
from thermoflow.sources.tables import MESSAGES, STORED_TEMPS, read_table

ARRIVAL = ["timestamp", "partition", "offset"]
ARRIVAL_CHUNK_SECONDS = 60


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def _parsed(spark: SparkSession, folder: str, trimmed: bool = False, passes: int = 1) -> DataFrame:
    """Parsed readings with their broker time; written once when several passes read them."""
    parsed = lines.parse_readings(_messages(spark, folder), trimmed=trimmed, keep=["timestamp"])
    return materialize(parsed) if passes > 1 else parsed


def arrival_order(hot_rows: int | None = None) -> KeyedOrder:
    """Messages of one sensor in arrival order; hot sensors chunked by minutes of broker time.

    The topic comes last, so that messages of two topics with the same coordinates stay apart.
    """
    order, chunk = [*ARRIVAL, "topic"], micros_chunk("timestamp", ARRIVAL_CHUNK_SECONDS)
    return KeyedOrder(["id"], order, chunk) if hot_rows is None else KeyedOrder(["id"], order, chunk, hot_rows)


def _arrival_struct():
    return F.struct(*ARRIVAL)


# Parsing -------------------------------------------------------------------------------

def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from messages, split on commas without trimming."""
    return lines.parse_readings(_messages(spark, folder))


def parse_readings_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from messages, each field trimmed before conversion."""
    return lines.parse_readings(_messages(spark, folder), trimmed=True)


def parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the untrimmed parser rejects, with raw bytes and a reason."""
    return lines.quarantined_messages(_messages(spark, folder))


def src_csv_table(spark: SparkSession, folder: str, view: str = "readings_csv") -> DataFrame:
    """Message values read as CSV lines into a typed table registered as ``view``."""
    table = lines.register_csv_table(_messages(spark, folder).select("value"), view)
    return spark.table(table.view)


def rejected_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many message values the CSV table of :func:`src_csv_table` rejects, by reason."""
    table = lines.register_csv_table(_messages(spark, folder).select("value"), "readings_csv")
    return table.rejected.groupBy(F.col("reject_reason").alias("reason")).agg(F.count(F.lit(1)).alias("lines"))


def src_topic_csv_table(spark: SparkSession, folder: str, view: str = "readings_topic_csv") -> DataFrame:
    """Each message read as one CSV record, coordinates kept, registered as ``view``."""
    msgs = _messages(spark, folder).select(*lines.COORDINATES, "value")
    table = lines.register_csv_table(msgs, view, keep=lines.COORDINATES)
    return spark.table(table.view)


# Relay and sinks -----------------------------------------------------------------------

def topic_relay_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed readings as parenthesised text lines for an output topic."""
    return _parsed(spark, folder).select(*lines.COORDINATES, topics.relay_line().alias("value"))


def topic_latest_to_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Hash fields: each sensor's temperature from its last-arriving reading, as text."""
    return keyvalue.latest_per_key(_parsed(spark, folder), _arrival_struct())


def topic_upsert_to_relational(spark: SparkSession, folder: str) -> DataFrame:
    """The relational target after upserting every parsed reading in arrival order."""
    batch = relational.first_time_last_value(_parsed(spark, folder), _arrival_struct())
    target = read_table(spark, folder, STORED_TEMPS).select("id", "time", "tem")
    return relational.upsert_keep_time(target, batch)


def topic_readings_to_search_docs(spark: SparkSession, folder: str) -> DataFrame:
    """One string-typed search document per parsed message."""
    p = _parsed(spark, folder)
    return p.select(
        *lines.COORDINATES,
        "id",
        java_double_text("temperature").alias("temp"),
        F.col("epoch_s").cast("string").alias("ts"),
    )


# Alerts and windows --------------------------------------------------------------------

def topic_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed readings more than 10 degrees from the sensor's previous arrival."""
    return jump_alerts(_parsed(spark, folder, passes=3), arrival_order(), 10.0, keep=lines.COORDINATES)


def line_rise_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Rise alerts over trimmed-parsed lines on broker arrival time."""
    return rise_alerts(_parsed(spark, folder, trimmed=True, passes=4), arrival_order(), "timestamp", 10)


def unusable_event_times(spark: SparkSession, folder: str, window_s: int = 1) -> DataFrame:
    """Side output of the event-time jobs: parsed readings whose event time, or the ends of whose window,
    lie outside the years 1 to 9999."""
    return _parsed(spark, folder).where(~lateness.in_calendar("epoch_s", window_s))


def _timed(spark: SparkSession, folder: str, window_s: int = 1) -> DataFrame:
    """Parsed readings with a usable event time; the others do not move the watermark."""
    return _parsed(spark, folder).where(lateness.in_calendar("epoch_s", window_s))


def topic_window_max_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Every firing of 10-second window maxima under a 3 s watermark and 60 s lateness."""
    marked = materialize(lateness.with_watermark_by_arrival(_timed(spark, folder, 10), 3, ARRIVAL, "timestamp"))
    f = lateness.window_firings(marked, ARRIVAL, 10, 60)
    return f.select("id", "window_start", "window_end", "firing", "out_epoch", "max_temp")


def file_moving_avg_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept line, count and mean of the sensor's last three readings by event time."""
    marked = lateness.with_watermark_by_arrival(_timed(spark, folder), 500, ARRIVAL, "timestamp")
    kept = materialize(marked.where(F.col("wm").isNull() | (F.col("epoch_s") >= F.col("wm"))).drop("wm"))
    ko = KeyedOrder(["id"], ["epoch_s", *ARRIVAL], frames.time_chunk("epoch_s", frames.EVENT_CHUNK_SECONDS))
    f = frames.rows_frame(kept, ko, 2)
    return f.select(*lines.COORDINATES, "id", F.timestamp_seconds("epoch_s").alias("ts"), "cnt", "avg_temp")
