"""Streams cut into micro-batches anywhere, stopped and restarted, give the rows of the batch jobs."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import compare_rows, compare_with_sql, duckdb_views
from tests.test_streaming import run_in_two_halves
from thermoflow.operators import changelog, frames, lateness
from thermoflow.operators.alerts import jump_alerts, rise_alerts
from thermoflow.plans import readings as reading_jobs
from thermoflow.plans import streams, topic
from thermoflow.sources import lines
from thermoflow.streaming import arrivals, jobs


def same(got, want):
    assert compare_rows(got.collect(), got.columns, want.collect(), want.columns) is None


def numbered(spark, tmp_path, table, order=("seq",), parts=5):
    """Number a table's arrivals in two runs over ``parts`` micro-batches, and mark the end."""
    folder = str(tmp_path / "arrivals")
    (tmp_path / "numbering").mkdir()
    run_in_two_halves(spark, tmp_path / "numbering", table,
                      lambda s: arrivals.number_arrivals(s, folder, str(tmp_path / "numbering/ckpt"), order, available_now=True), parts)
    rows = spark.read.parquet(f"{folder}/rows/*")
    arrivals.end_arrivals(spark, folder)
    return folder, rows.where("arrival >= 0")


def replay(spark, folder, start, batches=2):
    """Run a query over the numbered arrivals a few files at a time."""
    query = start(arrivals.read_arrivals(spark, folder, batches_per_trigger=batches))
    query.awaitTermination(600)
    assert query.exception() is None


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def readings(spark, folder):
    return spark.read.parquet(os.path.join(folder, "sensor_readings.parquet"))


@pytest.fixture(scope="module")
def numbered_readings(spark, tmp_path_factory, readings):
    return numbered(spark, tmp_path_factory.mktemp("readings"), readings)


def test_watermarks_equal_the_batch_job(spark, readings, numbered_readings):
    _, rows = numbered_readings
    assert rows.count() == rows.select("arrival").distinct().count() == readings.count()
    assert rows.agg(F.max("arrival")).first()[0] == readings.count() - 1
    # Of several copies of an arrival, the first has only earlier arrivals before it.
    first = rows.groupBy("seq", "epoch_s").agg((F.min_by("top_epoch", "arrival") - 3).alias("wm_before"))
    same(first.select("seq", "epoch_s", "wm_before"), lateness.watermarks(readings, 3))


def test_moving_average_gives_each_row_once(spark, tmp_path, folder, numbered_readings):
    source, rows = numbered_readings
    sink = str(tmp_path / "sink")
    replay(spark, source, lambda s: jobs.keyed_moving_avg(s, sink, str(tmp_path / "ckpt"), available_now=True))
    got = spark.read.parquet(sink).join(rows.select("arrival", "seq"), "arrival")
    same(got.select("id", "rn", "seq", "ts", "cnt", "avg_temp"), reading_jobs.stream_over_moving_avg(spark, folder))


def test_late_windows_equal_the_batch_job(spark, tmp_path, folder, readings, numbered_readings):
    source, rows = numbered_readings
    folders = {"fired": str(tmp_path / "fired"), "too_late": str(tmp_path / "late")}
    replay(spark, source, lambda s: jobs.split_by_tag(jobs.keyed_late_windows(s), folders, str(tmp_path / "ckpt"), available_now=True))
    fired = spark.read.parquet(folders["fired"]).select("id", "window_start", F.col("firing").cast("int").alias("firing"), "n", "avg_temp")
    same(fired, reading_jobs.stream_late_window_avg(spark, folder))
    late = spark.read.parquet(folders["too_late"]).select("arrival").join(rows, "arrival")
    want = lateness.late_side_output(readings).select("seq")
    same(late.select("seq").distinct(), want)


def test_message_alerts_survive_restarts(spark, tmp_path, folder):
    messages = spark.read.parquet(os.path.join(folder, "reading_lines.parquet"))
    parsed = lines.parse_readings(messages, keep=["timestamp"])
    order = Window.orderBy(*arrivals.MESSAGE_ORDER)
    source, rows = numbered(spark, tmp_path, parsed.withColumn("seq", F.row_number().over(order)), arrivals.MESSAGE_ORDER)
    assert rows.where("arrival != seq - 1").count() == 0
    keep = [*lines.COORDINATES]
    jumps, rises = str(tmp_path / "jumps"), str(tmp_path / "rises")
    replay(spark, source, lambda s: jobs.keyed_jump_alerts(s.where("arrival >= 0"), jumps, str(tmp_path / "c1"), available_now=True, order="arrival", keep=keep))
    same(spark.read.parquet(jumps), jump_alerts(parsed, topic.arrival_order(), 10.0, keep=keep))
    replay(spark, source, lambda s: jobs.keyed_rise_alerts(s.where("arrival >= 0"), rises, str(tmp_path / "c2"), "timestamp", available_now=True, order="arrival"))
    same(spark.read.parquet(rises).select("id", "fired_at"), rise_alerts(parsed, topic.arrival_order(), "timestamp", 10).select("id", "fired_at"))


@pytest.mark.parametrize("size, slide", [(10, None), (10, 5), (3, 7)])
def test_count_windows_survive_restarts(spark, tmp_path, folder, readings, size, slide):
    sink = str(tmp_path / "sink")
    run_in_two_halves(spark, tmp_path, readings, lambda s: jobs.keyed_count_windows(s, sink, str(tmp_path / "ckpt"), size, slide, True), 6)
    got = spark.read.parquet(sink)
    if slide is None:
        same(got.select("id", (F.col("row_no") / 10).cast("long").alias("block_no"), "first_seq", "last_seq", "sum_temp"), reading_jobs.tumble_count(spark, folder))
    elif size == 10:
        same(got.select("id", "row_no", "cnt", "sum_temp"), reading_jobs.slide_count(spark, folder))
    else:
        f = frames.rows_frame(readings, frames.arrival_order(), size - 1).where(F.col("rn") % slide == 0)
        same(got.select("id", "row_no", "cnt", "sum_temp"), f.select("id", F.col("rn").alias("row_no"), "cnt", "sum_temp"))


def test_count_changelog_survives_restarts(spark, tmp_path, readings):
    sink = str(tmp_path / "sink")
    run_in_two_halves(spark, tmp_path, readings, lambda s: jobs.keyed_count_changelog(s, sink, str(tmp_path / "ckpt"), True))
    got = spark.read.parquet(sink)
    same(got, changelog.retract_changelog(readings))


def test_status_changelog_survives_restarts(spark, tmp_path, folder, readings):
    sink = str(tmp_path / "sink")
    run_in_two_halves(spark, tmp_path, readings, lambda s: jobs.status_changelog(s, sink, str(tmp_path / "ckpt"), available_now=True))
    got = spark.read.parquet(sink)
    con = duckdb_views(folder)
    assert compare_with_sql(got, con, streams.SENSOR_STATUS_CHANGELOG_SQL) is None
    assert compare_with_sql(streams.sensor_status_changelog(spark, folder), con, streams.SENSOR_STATUS_CHANGELOG_SQL) is None
    now = jobs.sensor_statuses(readings).groupBy("id").agg(F.max_by("status", "seq").alias("status")).groupBy("status").agg(F.count("*").alias("cnt"))
    same(changelog.current_totals(got, "status").where("cnt > 0"), now)
