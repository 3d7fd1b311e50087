"""Named streaming jobs: they replay a table folder as a stream to completion.

Each run gets fresh sink and checkpoint folders under the session's shared checkpoint
root; calling the job functions in ``thermoflow.streaming.jobs`` with the same folders
again resumes from the checkpoint instead. A job returns once its query has ended, however
long that takes; a query that fails raises its error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflow.operators.projections import HIGH, INVALID, MAIN
from thermoflow.session import job_folder
from thermoflow.sources.tables import MESSAGES, READINGS, stream_table, table_path
from thermoflow.streaming import jobs


def ingest_topic_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw messages into the typed reading table, quarantining bad ones."""
    base = job_folder(spark, "ingest_topic_to_table")
    source = stream_table(spark, table_path(folder, MESSAGES))
    jobs.ingest_messages(source, f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint", True).awaitTermination()
    return jobs.read_ingested(spark, f"{base}/table")


def restartable_sensor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per sensor as a checkpointed stream with an idempotent keyed sink."""
    base = job_folder(spark, "restartable_sensor_counts")
    source = stream_table(spark, table_path(folder, READINGS))
    jobs.running_counts(source, f"{base}/sink", f"{base}/checkpoint", available_now=True).awaitTermination()
    return jobs.read_counts(spark, f"{base}/sink")


def sensor_status_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a sensor's status (invalid, high or main) as a retraction and an addition."""
    base = job_folder(spark, "sensor_status_changelog")
    source = stream_table(spark, table_path(folder, READINGS))
    jobs.status_changelog(source, f"{base}/changelog", f"{base}/checkpoint", available_now=True).awaitTermination()
    return spark.read.parquet(f"{base}/changelog")


def split_to_sinks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all readings into one sink per tag (main, high above 30 degrees, invalid); returns what the sinks hold."""
    base = job_folder(spark, "split_to_sinks")
    source = stream_table(spark, table_path(folder, READINGS))
    folders = {tag: f"{base}/{tag}" for tag in (MAIN, HIGH, INVALID)}
    jobs.split_readings(source, folders, f"{base}/checkpoint", available_now=True).awaitTermination()
    held = [spark.read.parquet(path).select("seq", "id", "temperature", "tag") for path in folders.values()]
    return held[0].unionByName(held[1]).unionByName(held[2])


SENSOR_STATUS_CHANGELOG_SQL = """
WITH arrivals AS (
    SELECT DISTINCT seq, id, CASE WHEN temperature IS NULL OR isnan(temperature) THEN 'invalid'
                                  WHEN temperature > 30.0 THEN 'high' ELSE 'main' END AS status
    FROM sensor_readings
), changes AS (
    SELECT *, lag(status) OVER (PARTITION BY id ORDER BY seq) AS old FROM arrivals
)
SELECT seq, true AS is_add, id, status FROM changes WHERE old IS DISTINCT FROM status
UNION ALL
SELECT seq, false, id, old FROM changes WHERE old <> status
"""
