"""The SQL forms equal the DataFrame forms; text files parse like topic messages."""

import os

import pytest

from tests.support import collect_rows, compare_rows
from thermoflow.operators import changelog, frames, sessions, sql_forms, windows
from thermoflow.sources import lines
from thermoflow.sources.tables import read_text_lines


@pytest.fixture(scope="module")
def readings(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "odd", "sensor_readings.parquet"))
    df.createOrReplaceTempView("odd_readings")
    return df


def same(a, b):
    return compare_rows(collect_rows(a), a.columns, collect_rows(b), b.columns) is None


def test_count_sql(spark, readings):
    assert same(sql_forms.count_by_id(spark, "odd_readings"), changelog.counts(readings))


def test_tumble_sql(spark, readings):
    assert same(sql_forms.tumble_counts(spark, "odd_readings"), windows.tumble_counts(readings))


def test_slide_sql(spark, readings):
    assert same(sql_forms.slide_counts(spark, "odd_readings"), windows.slide_event(readings))


def test_session_sql(spark, readings):
    assert same(sql_forms.session_counts(spark, "odd_readings"), sessions.event_sessions(readings, 600))


def test_moving_avg_sql(spark, readings):
    assert same(sql_forms.moving_avg(spark, "odd_readings"), frames.moving_avg(readings))


def test_text_file_lines_parse_like_messages(spark, tmp_path):
    # Made-up lines for the test, one of them malformed.
    path = tmp_path / "readings.txt"
    path.write_text("s1,1,20.5\ns2, 2 ,3\n\ts3,3,NaN\n")
    got = lines.parse_messages(read_text_lines(spark, str(path)))
    rows = {r.value: (r.id, r.epoch_s, r.reject_reason) for r in got.collect()}
    assert rows == {"s1,1,20.5": ("s1", 1, None), "s2, 2 ,3": (None, None, "bad_epoch"), "\ts3,3,NaN": ("\ts3", 3, None)}
