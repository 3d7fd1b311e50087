"""The chunked paths for hot keys give the same rows as the reference SQL.

A low hot-key threshold and narrow chunks force every large sensor through the
multi-chunk code (offsets, carried lags, prefix aggregates, halo rows, stitched sessions).
"""

import os

import pytest
from pyspark.sql import functions as F

from tests.support import compare_with_sql, duckdb_views
from thermoflow.operators import frames, lateness, sessions, state
from thermoflow.operators.alerts import jump_alerts
from thermoflow.operators.keyed_order import KeyedOrder, time_chunk, value_chunk
from thermoflow.plans import readings as plans

HOT = 200


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_views(folder)


@pytest.fixture(scope="module")
def table(spark, folder):
    return spark.read.parquet(os.path.join(folder, "sensor_readings.parquet"))


def event_ko():
    return KeyedOrder(["id"], ["epoch_s", "seq"], time_chunk("epoch_s", 900), HOT)


def seq_ko():
    return KeyedOrder(["id"], ["seq"], value_chunk("seq", 700), HOT)


def test_hot_key_is_split(table):
    from thermoflow.operators.keyed_order import assign_chunks

    chunks = assign_chunks(table.where(F.col("epoch_s").isNotNull()), event_ko()).where(F.col("id") == "tx000001")
    assert chunks.select("__chunk").distinct().count() > 10


def test_moving_avg(table, con):
    f = frames.rows_frame(frames.event_rows(table), event_ko(), 2).select("id", "rn", "seq", "ts", "cnt", "avg_temp")
    assert compare_with_sql(f, con, plans.OVER_MOVING_AVG_SQL) is None


def test_bounded_rows(table, con):
    f = frames.rows_frame(table, seq_ko(), 10).select("id", "rn", "seq", "cnt", "sum_temp", "min_temp")
    assert compare_with_sql(f, con, plans.OVER_BOUNDED_ROWS_PROC_SQL) is None


def test_running_range(table, con):
    f = frames.running_frame(frames.event_rows(table), event_ko(), peer_col="epoch_s")
    f = f.select("id", "rn", "seq", "ts", "cnt", "sum_temp", "min_temp")
    assert compare_with_sql(f, con, plans.OVER_UNBOUNDED_RANGE_EVENT_SQL) is None


def test_trailing_range(table, con):
    f = frames.trailing_range_frame(frames.event_rows(table), event_ko(), "epoch_s", 60, 120)
    f = f.select("id", "rn", "seq", "ts", "cnt", "sum_temp", "min_temp")
    assert compare_with_sql(f, con, plans.OVER_BOUNDED_RANGE_EVENT_SQL) is None


@pytest.mark.parametrize("hot_rows", [HOT, 1 << 24])
def test_trailing_range_reads_each_row_a_fixed_number_of_times(spark, hot_rows):
    """60,000 rows within one range: a frame walked anew for every row would take 1.8 billion steps."""
    rows = spark.range(60_000).selectExpr("'s' AS id", "id AS seq", "id DIV 1000 AS t", "double(id % 7) AS temperature")
    ko = KeyedOrder(["id"], ["t", "seq"], F.lit(0), hot_rows)
    f = frames.trailing_range_frame(rows, ko, "t", 60, 120)
    assert "specifiedwindowframe(RangeFrame, -60" not in f._jdf.queryExecution().toString()
    last = f.where("rn = 60000").first()
    assert (last.seq, last["cnt"], last.sum_temp, last.min_temp) == (59_999, 60_000, sum(i % 7 for i in range(60_000)), 0.0)
    first = f.where("seq = 1500").first()
    assert (first.rn, first["cnt"]) == (1501, 2000)


def test_sessions(table, con):
    s = sessions.event_sessions(table, 600, chunk_seconds=1800, hot_rows=HOT)
    assert compare_with_sql(s, con, plans.SESSION_EVENT_TIME_SQL) is None


def test_jump_alerts(table, con):
    a = jump_alerts(table, seq_ko(), 10.0)
    assert compare_with_sql(a, con, plans.JUMP_ALERT_SQL) is None


def test_watermark_buckets(table, con):
    arrivals = table.select("seq", "epoch_s").dropDuplicates(["seq"])
    w = lateness.with_watermark_by_seq(arrivals, 3, out="wm_before", bucket=1000).select("seq", "epoch_s", "wm_before")
    assert compare_with_sql(w, con, plans.WATERMARK_BOUNDED_SQL) is None


def test_timer_flushes(table, con):
    t = state.timer_flushes(table, 3, 60, ko=seq_ko(), bucket=1000)
    assert compare_with_sql(t, con, plans.KEYED_EVENT_TIMER_SQL) is None


def test_session_setting_lowers_threshold(spark, table, con):
    from thermoflow.operators.keyed_order import HOT_KEY_SETTING

    spark.conf.set(HOT_KEY_SETTING, "300")
    try:
        f = plans.over_bounded_rows_event(spark, os.path.dirname(table.inputFiles()[0].replace("file:", "")))
        assert compare_with_sql(f, con, plans.OVER_BOUNDED_ROWS_EVENT_SQL) is None
    finally:
        spark.conf.unset(HOT_KEY_SETTING)


def test_rise_alerts_split(table):
    from thermoflow.operators.alerts import rise_alerts

    from tests.support import compare_rows

    split = rise_alerts(table, seq_ko(), "arrival_ts", 10).select("id", "fired_at")
    whole = rise_alerts(table, frames.arrival_order(), "arrival_ts", 10).select("id", "fired_at")
    assert whole.count() > 0
    assert compare_rows(split.collect(), split.columns, whole.collect(), whole.columns) is None


def test_pauses_split(table, con):
    p = sessions.pauses(table, 600, hot_rows=HOT)
    assert compare_with_sql(p, con, plans.SENSOR_PAUSE_REPORT_SQL) is None


def test_spikes_split(table, con):
    from thermoflow.operators.alerts import spikes

    assert compare_with_sql(spikes(table, seq_ko(), 10.0), con, plans.READING_SPIKES_SQL) is None


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_list_operators_split(spark, data_root, scale, monkeypatch):
    from thermoflow.operators import ordering, roster
    from thermoflow.plans import lists

    # Narrow chunks so that every long list spans many of them.
    monkeypatch.setattr(ordering, "POS_CHUNK", 16)
    monkeypatch.setattr(roster, "ID_CHUNK", 64)
    monkeypatch.setattr(roster, "EDIT_CHUNK", 8)

    folder = os.path.join(data_root, scale)
    entries = spark.read.parquet(os.path.join(folder, "roster_entries.parquet"))
    edits = spark.read.parquet(os.path.join(folder, "roster_edits.parquet"))
    db = duckdb_views(folder)
    assert compare_with_sql(ordering.reverse_lists(entries, hot_rows=20), db, lists.REVERSE_ROWS_SQL) is None
    assert compare_with_sql(roster.union_sorted(entries, edits, hot_rows=20), db, lists.UNION_SORTED_SQL) is None
    assert compare_with_sql(roster.append_rows(entries, edits, hot_rows=2), db, lists.APPEND_ROWS_SQL) is None
    assert compare_with_sql(roster.delete_by_key(entries, edits, hot_rows=1), db, lists.DELETE_BY_KEY_SQL) is None
