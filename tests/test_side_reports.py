"""What jobs leave out or set aside can be reported and written by jobs of its own."""

import os
import re

import pytest

from tests import bruteforce as bf
from tests.support import compare_with_sql, duckdb_views
from thermoflow import cli
from thermoflow.plans import fleet, readings, streams, topic


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_rejected_lines_and_table_rows_add_up(spark, folder):
    rejected = topic.rejected_csv_lines(spark, folder).collect()
    lines = spark.read.parquet(os.path.join(folder, "reading_lines.parquet")).count()
    assert all(r.reason for r in rejected)
    assert sum(r.lines for r in rejected) == lines - topic.src_csv_table(spark, folder).count() > 0


def test_readings_without_a_sensor(spark, folder):
    ids = [r["id"] for r in bf.load(folder, "sensor_readings")]
    want = sum(re.sub('[\\x00-\\x20"]', "", i) == "" for i in ids)
    assert [r.readings for r in fleet.readings_without_id(spark, folder).collect()] == [want]


def test_overall_delay_loses_what_it_says(spark, folder):
    rows = {r["seq"]: r["epoch_s"] for r in bf.load(folder, "sensor_readings") if r["epoch_s"] is not None}
    lags, high = [], None
    for seq in sorted(rows):
        lags.append(max(0, 0 if high is None else high - rows[seq]))
        high = rows[seq] if high is None else max(high, rows[seq])
    [found] = fleet.overall_watermark_delay(spark, folder).collect()
    assert (found.arrivals, found.behind, found.max_lag) == (len(lags), sum(x > 0 for x in lags), max(lags))
    for delay, share in ((found.delay_99, 100), (found.delay_999, 1000)):
        assert sum(x > delay for x in lags) * share <= len(lags)
        assert delay == 0 or sum(x > delay - 1 for x in lags) * share > len(lags)


def test_each_tag_has_its_own_sink(spark, folder):
    found = streams.split_to_sinks(spark, folder)
    assert compare_with_sql(found, duckdb_views(folder), readings.SIDE_OUTPUT_SPLIT_SQL) is None


def test_reports_run_from_the_command_line(tmp_path, spark, folder):
    cli.main(["rejected_csv_lines", "--input", folder, "--sink-option", f"path={tmp_path / 'out'}"])
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
