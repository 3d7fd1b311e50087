"""Streaming jobs stopped and restarted from their checkpoints give the batch result."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import compare_rows
from thermoflow.operators import changelog, state
from thermoflow.operators.alerts import jump_alerts
from thermoflow.operators.frames import arrival_order
from thermoflow.sources import lines
from thermoflow.sources.tables import stream_table
from thermoflow.streaming import jobs


def split_into_files(df, folder, parts, order="seq"):
    """Write a table as ``parts`` Parquet files, one range of ``order`` each."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p:03d}")
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def run_in_two_halves(spark, tmp_path, table, start_query, parts=4):
    """Feed half the files, stop, add the rest and restart from the same checkpoint."""
    staging = tmp_path / "staging"
    source = tmp_path / "source"
    source.mkdir()
    paths = split_into_files(table, str(staging), parts)
    schema = table.schema
    for i, path in enumerate(paths):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), source / f"{i:03d}-{f}")
        if i in (parts // 2 - 1, parts - 1):
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(source))
            q = start_query(stream)
            q.awaitTermination(300)
            assert q.exception() is None


@pytest.fixture(scope="module")
def readings(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "sensor_readings.parquet"))


def test_running_counts_survive_restart(spark, tmp_path, readings):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    run_in_two_halves(spark, tmp_path, readings, lambda s: jobs.running_counts(s, sink, ckpt, available_now=True))
    got = jobs.read_counts(spark, sink)
    want = changelog.counts(readings)
    assert compare_rows(got.collect(), got.columns, want.collect(), want.columns) is None


def test_upsert_replay_changes_nothing(spark, readings):
    messages = changelog.upsert_messages(changelog.counts(readings))
    once = changelog.apply_upserts(None, messages)
    twice = changelog.apply_upserts(once, messages)
    assert compare_rows(twice.collect(), twice.columns, once.collect(), once.columns) is None


def test_ingest_survives_restart(spark, tmp_path, data_root):
    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "reading_lines.parquet"))
    table, quarantine, ckpt = (str(tmp_path / n) for n in ("table", "quarantine", "ckpt"))
    ordered = messages.withColumn("seq", F.col("offset") * 8 + F.col("partition"))
    run_in_two_halves(
        spark, tmp_path, ordered,
        lambda s: jobs.ingest_messages(s.drop("seq"), table, quarantine, ckpt, available_now=True),
    )
    got = jobs.read_ingested(spark, table)
    want = lines.parse_readings(messages, keep=["timestamp"]).withColumnRenamed("timestamp", "arrival_ts")
    assert compare_rows(got.collect(), got.columns, want.collect(), want.columns) is None
    bad = spark.read.parquet(quarantine).count()
    assert bad == lines.quarantined_messages(messages).count()


def test_keyed_numbering_survives_restart(spark, tmp_path, readings):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    run_in_two_halves(spark, tmp_path, readings, lambda s: jobs.keyed_numbering(s, sink, ckpt, available_now=True))
    got = spark.read.parquet(sink).select("id", "n", "seq")
    want = state.number_readings(readings)
    assert compare_rows(got.collect(), got.columns, want.collect(), want.columns) is None


def test_keyed_jump_alerts_stream_equals_batch(spark, tmp_path, readings):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    run_in_two_halves(spark, tmp_path, readings, lambda s: jobs.keyed_jump_alerts(s, sink, ckpt, available_now=True))
    got = spark.read.parquet(sink).select("seq", "id", "prev_temp", "temp")
    want = jump_alerts(readings, arrival_order(), 10.0)
    assert compare_rows(got.collect(), got.columns, want.collect(), want.columns) is None


def test_stream_table_reads_one_file(spark, data_root):
    path = os.path.join(data_root, "sf0.001", "sensor_readings.parquet")
    assert stream_table(spark, path).isStreaming


def test_keyed_rise_alerts_stream_equals_batch(spark, tmp_path, readings):
    from thermoflow.operators.alerts import rise_alerts

    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    run_in_two_halves(spark, tmp_path, readings, lambda s: jobs.keyed_rise_alerts(s, sink, ckpt, available_now=True))
    got = spark.read.parquet(sink).select("id", "fired_at")
    want = rise_alerts(readings, arrival_order(), "arrival_ts", 10).select("id", "fired_at")
    assert want.count() > 0
    assert compare_rows(got.collect(), got.columns, want.collect(), want.columns) is None


def test_keyed_timer_flushes_count_every_reading(spark, tmp_path, readings):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    run_in_two_halves(spark, tmp_path, readings, lambda s: jobs.keyed_timer_flushes(s, sink, ckpt, available_now=True))
    flushed = spark.read.parquet(sink)
    timed = readings.where("epoch_s IS NOT NULL")
    # Pending timers fire only when the watermark passes them; what is left is still held.
    assert flushed.agg(F.sum("cnt")).first()[0] <= timed.count()
    assert flushed.count() > 0
    numbers = flushed.groupBy("id").agg(F.max("flush_no").alias("m"), F.count("*").alias("n"))
    assert numbers.where("m != n").count() == 0


def test_keyed_last_temperatures_survive_restart(spark, tmp_path, readings):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    run_in_two_halves(spark, tmp_path, readings, lambda s: jobs.keyed_last_temperatures(s, sink, ckpt, available_now=True))
    got = jobs.read_latest(spark, sink, "id string, last_temps array<double>, last_seq long")
    want = state.last_temperatures(readings, 5)
    got = got.select("id", "last_temps", "last_seq")
    assert compare_rows(got.collect(), got.columns, want.collect(), want.columns) is None


def test_parsed_stream_relays_lines_across_restart(spark, tmp_path, data_root):
    from thermoflow.sinks.topics import relay_line

    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "reading_lines.parquet"))
    out, quarantine, ckpt = (str(tmp_path / n) for n in ("out", "quarantine", "ckpt"))

    def to_files(readings, batch_id):
        readings.select(*lines.COORDINATES, relay_line().alias("value")).write.mode("overwrite").parquet(
            f"{out}/batch={batch_id}")

    ordered = messages.withColumn("seq", F.col("offset") * 8 + F.col("partition"))
    run_in_two_halves(
        spark, tmp_path, ordered,
        lambda s: jobs.parsed_stream(s.drop("seq"), to_files, ckpt, quarantine, available_now=True),
    )
    got = spark.read.parquet(out).select(*lines.COORDINATES, "value")
    want = lines.parse_readings(messages).select(*lines.COORDINATES, relay_line().alias("value"))
    assert compare_rows(got.collect(), got.columns, want.collect(), want.columns) is None
    assert spark.read.parquet(quarantine).count() == lines.quarantined_messages(messages).count()
