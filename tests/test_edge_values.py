"""Values at the edge of what sensors and producers send: long fields, huge epochs, NaN, stored-twice rows."""

import os
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from thermoflow import cli
from thermoflow.functions import text
from thermoflow.operators import alerts, frames, lateness
from thermoflow.plans import topic
from thermoflow.streaming import jobs


def test_long_quoted_csv_fields_parse(spark):
    long = "a" * 150_000 + '""' * 20_000
    rows = [(f'"{long}",1,2',), ('"x""y",,"z"',), ('"x"y,1,2',), ("1,2",), ('"open,1,2',)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(text.csv_fields("v")).collect()]
    assert got == [[long.replace('""', '"'), "1", "2"], ['x"y', "", "z"], ['"x"y', "1", "2"], None, ['"open', "1", "2"]]


def test_number_text_is_the_shortest(spark):
    values = {8.41e21: "8.41E21", 1e22: "1.0E22", 2.0**70: "1.1805916207174113E21", -8.41e21: "-8.41E21", 1.5e-4: "1.5E-4",
              1e7: "1.0E7", 0.1: "0.1", 1.7976931348623157e308: "1.7976931348623157E308", 8.41e-21: "8.41E-21"}
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert {r.v: r.t for r in df.select("v", text.java_double_text("v").alias("t")).collect()} == values


def test_a_spike_stored_twice_is_one_spike(spark):
    rows = [(1, "a", 10.0), (2, "a", 30.0), (2, "a", 30.0), (3, "a", 11.0)]
    found = alerts.spikes(spark.createDataFrame(rows, "seq long, id string, temperature double"), frames.arrival_order())
    assert [r.seq for r in found.collect()] == [2]


def stream_of(spark, tmp_path, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "in"))
    return spark.readStream.schema(schema).parquet(str(tmp_path / "in"))


def test_nan_breaks_a_streamed_jump(spark, tmp_path):
    nan = float("nan")
    rows = [("a", 1, 10.0), ("a", 2, nan), ("a", 3, 50.0), ("b", 4, 10.0), ("b", 5, None), ("b", 6, 50.0)]
    source = stream_of(spark, tmp_path, rows, "id string, seq long, temperature double")
    jobs.keyed_jump_alerts(source, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    assert [r.seq for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [6]


class Windows(dict):
    """The map state of one key."""

    def exists(self):
        return bool(self)

    def iterator(self):
        return iter([((k[0],), v) for k, v in self.items()])

    getValue, containsKey, updateValue, removeKey = dict.__getitem__, dict.__contains__, dict.__setitem__, dict.__delitem__


class Clock:
    """Watermark, timers and expired timers as the state handle gives them."""

    def __init__(self):
        self.now, self.timers = 0, set()

    def registerTimer(self, at):
        self.timers.add(at)

    def getCurrentWatermarkInMs(self):
        return self.now

    def getExpiryTimeInMs(self):
        return self.at


def test_windows_of_a_steady_sensor_are_freed():
    import pandas as pd

    from thermoflow.streaming.processors import LateWindows

    processor, clock = LateWindows(10, 60), Clock()
    processor.handle, processor.windows = clock, Windows()
    for i in range(300):
        row = pd.DataFrame({"arrival": [i], "epoch_s": [1_000_000 + 10 * i], "wm": [clock.now // 1000], "temperature": [1.0], "temp_null": [False]})
        list(processor.handleInputRows(("a",), iter([row]), clock))
        clock.now = (1_000_000 + 10 * i - 3) * 1000
        for clock.at in sorted(t for t in clock.timers if t <= clock.now):
            clock.timers.remove(clock.at)
            list(processor.handleExpiredTimer(("a",), clock, clock))
    assert len(processor.windows) <= 9


def test_epochs_beyond_the_calendar_go_to_a_side_output(spark, tmp_path):
    values = ["a,1777852801,20.5", "a,9223372036854775807,21", "a,99999999999999,22", "a,-9223372036854775808,3", "a,1777852803,25", "a,1777852805000,26"]
    rows = [(None, v.encode(), "t", 0, i) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(1777852800) + F.col("offset"))).withColumn("timestampType", F.lit(0))
    messages.write.parquet(str(tmp_path / "reading_lines.parquet"))
    assert [r.max_temp for r in topic.topic_window_max_with_lateness(spark, str(tmp_path)).collect()] == [25.0]
    assert topic.file_moving_avg_report(spark, str(tmp_path)).count() == 2
    assert topic.unusable_event_times(spark, str(tmp_path)).count() == 4


class Recorder:
    """A search client that appends what it gets to a file."""

    def __init__(self, path):
        self.path = path

    def bulk(self, operations):
        with open(self.path, "a", encoding="utf-8") as f:
            f.writelines(f"{action['index']['_id']} {source}\n" for action, source in operations)


def test_counts_become_documents_keyed_by_id(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    cli.main(["file_counts_to_search_upsert", "--input", folder, "--sink", "search", "--sink-option", "index=sensors",
              "--sink-option", f"client={__name__}:Recorder", "--sink-option", f"client.path={tmp_path / 'docs'}"])
    written = (tmp_path / "docs").read_text(encoding="utf-8").splitlines()
    assert len(written) == spark.read.parquet(f"{folder}/sensor_readings.parquet").select("id").distinct().count()


@pytest.mark.parametrize("name", ["materialize", "read_table", "_parsed"])
def test_only_jobs_run_from_the_command_line(name):
    with pytest.raises(SystemExit):
        cli.find_job(name)


def test_windows_must_lie_in_the_calendar(spark):
    first, last = lateness.FIRST_EPOCH, lateness.LAST_EPOCH
    assert datetime.fromtimestamp(last, UTC).isoformat() == "9999-12-31T23:59:59+00:00"
    df = spark.createDataFrame([(e,) for e in (first - 1, first, last - 10, last - 9, last, last + 1)], "e long")
    assert [r[0] for r in df.select(lateness.in_calendar("e")).collect()] == [False, True, True, True, True, False]
    # The window of the last ten seconds ends in the year 10000.
    assert [r[0] for r in df.select(lateness.in_calendar("e", 10)).collect()] == [False, True, True, False, False, False]
