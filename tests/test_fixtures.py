"""Small hand-built inputs with boundaries, ties, first rows, late rows and bad lines."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from thermoflow.functions.text import java_double_text
from thermoflow.operators import changelog, frames, lateness, ordering, projections, roster, sessions, state, windows
from thermoflow.operators.alerts import jump_alerts, rise_alerts
from thermoflow.plans import topic
from thermoflow.sources import lines

T0 = 1704067200
UTC = datetime.timezone.utc

# Basic readings: (seq, id, t, temperature); t in seconds after T0.
F1 = [
    (1, "s1", 1, 20.0),
    (2, "s2", 2, 15.0),
    (3, "s1", 4, 30.0),
    (4, "s1", 9, 40.5),
    (5, "s1", 10, 25.0),
    (6, "s2", 12, 15.0),
    (7, "s1", 7, 26.0),
    (8, "s3", 25, -5.0),
]


def ts(t):
    """An input instant, t seconds after T0."""
    return datetime.datetime.fromtimestamp(T0 + t, UTC)


def at(t):
    """The same instant as Spark returns it in a UTC session (without a zone)."""
    return ts(t).replace(tzinfo=None)


@pytest.fixture(scope="module")
def f1(spark):
    rows = [(i, T0 + t, temp, seq, ts(seq)) for seq, i, t, temp in F1]
    return spark.createDataFrame(rows, "id string, epoch_s long, temperature double, seq long, arrival_ts timestamp")


def by(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_group_count(f1):
    assert by(changelog.counts(f1), "id", "cnt") == [("s1", 5), ("s2", 2), ("s3", 1)]


def test_tumble(f1):
    got = by(windows.tumble_counts(f1), "id", "window_start", "cnt")
    assert got == [("s1", at(0), 4), ("s1", at(10), 1), ("s2", at(0), 1), ("s2", at(10), 1), ("s3", at(20), 1)]


def test_window_max_reduce(f1):
    got = {(r.id, r.window_start): (r.out_epoch - T0, r.max_temp) for r in windows.window_max_reduce(f1).collect()}
    assert got[("s1", at(0))] == (8, 40.5)
    assert got[("s3", at(20))] == (25, -5.0)


def test_window_avg(f1):
    got = {(r.id, r.window_start): r.avg_temp for r in windows.window_avg(f1).collect()}
    assert got[("s1", at(0))] == pytest.approx(29.125)


def test_slide(f1):
    got = by(windows.slide_event(f1.where("id = 's1'"), "10 seconds", "5 seconds"), "window_start", "cnt")
    assert got == [(at(-5), 2), (at(0), 4), (at(5), 3), (at(10), 1)]


def test_sessions_gap_is_inclusive(f1):
    got = by(sessions.event_sessions(f1, 10), "id", "session_start", "session_end", "cnt")
    assert got == [("s1", at(1), at(20), 5), ("s2", at(2), at(22), 2), ("s3", at(25), at(35), 1)]


def test_count_windows(spark, f1):
    n = state.number_readings_with(f1.where("id = 's1'"), ["temperature"])
    blocks = n.groupBy(F.floor((F.col("n") - 1) / 2).alias("b")).agg(F.count("*").alias("c"), F.sum("temperature").alias("s"))
    assert sorted(r.s for r in blocks.where("c = 2").collect()) == [50.0, 65.5]
    slid = frames.rows_frame(f1.where("id = 's1'"), frames.arrival_order(), 3).where("rn % 2 = 0")
    assert sorted(r.sum_temp for r in slid.collect()) == [50.0, 115.5]


def test_moving_avg(f1):
    got = sorted((r.rn, r.cnt, r.avg_temp) for r in frames.moving_avg(f1).where("id = 's1'").collect())
    assert [c for _, c, _ in got] == [1, 2, 3, 3, 3]
    assert [a for _, _, a in got] == pytest.approx([20, 25, 76 / 3, 96.5 / 3, 30.5])


def test_trailing_range(f1):
    f = frames.trailing_range_frame(frames.event_rows(f1), frames.event_order(), "epoch_s", 5, 600)
    got = sorted((r.rn, r.sum_temp) for r in f.where("id = 's1'").collect())
    assert [s for _, s in got] == [20.0, 50.0, 56.0, 96.5, 91.5]


def test_range_and_rows_ties(spark):
    rows = [("k", T0 + 1, 1.0, 1), ("k", T0 + 1, 2.0, 2), ("k", T0 + 2, 4.0, 3)]
    df = spark.createDataFrame(rows, "id string, epoch_s long, temperature double, seq long")
    by_range = frames.running_frame(df, frames.event_order(), peer_col="epoch_s")
    by_rows = frames.running_frame(df, frames.event_order())
    assert [r.sum_temp for r in by_range.orderBy("rn").collect()] == [3.0, 3.0, 7.0]
    assert [r.sum_temp for r in by_rows.orderBy("rn").collect()] == [1.0, 3.0, 7.0]


def test_jump_alert(f1):
    got = by(jump_alerts(f1, frames.arrival_order(), 10.0), "id", "prev_temp", "temp")
    assert got == [("s1", 30.0, 40.5), ("s1", 40.5, 25.0)]


def test_alerts_on_topic_messages(spark):
    """Messages have no ``seq``: a redelivered one counts once, one of another topic with the same coordinates by itself."""
    rows = [("t", 0, 1, ts(0), "a", 20.0), ("t", 0, 1, ts(0), "a", 20.0), ("u", 0, 1, ts(0), "a", 40.0), ("u", 0, 2, ts(12), "a", 41.0)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, id string, temperature double")
    assert by(jump_alerts(df, topic.arrival_order(), 10.0, keep=["topic", "offset"]), "topic", "offset", "prev_temp") == [("u", 1, 20.0)]
    assert by(rise_alerts(df, topic.arrival_order(), "timestamp", 10), "fired_at") == [(at(10),)]


def test_jump_alert_nan_and_infinity(spark):
    rows = [("a", 1.0, 1), ("a", math.nan, 2), ("a", 50.0, 3), ("a", math.inf, 4), ("a", None, 5), ("a", math.inf, 6)]
    df = spark.createDataFrame(rows, "id string, temperature double, seq long")
    got = by(jump_alerts(df, frames.arrival_order(), 10.0), "seq")
    assert got == [(4,)]


def test_retract_changelog(f1):
    got = by(changelog.retract_changelog(f1).where("id = 's2'"), "seq", "cnt", "is_add")
    assert got == [(2, 1, True), (6, 1, False), (6, 2, True)]


def test_rise_alert(spark):
    # (id, arrival second, temperature); alerts expected at the listed seconds.
    cases = {
        "a": ([(0, 1), (4, 2), (8, 3)], [10]),
        "b": ([(0, 5), (4, 4), (6, 4.5)], [16]),
        "c": ([(0, 5)], [10]),
        "d": ([(0, -5), (3, -5)], []),
        "e": ([(0, 1), (5, 1), (12, 1), (14, 2)], [10, 24]),
        "f": ([(0, 1), (10, 0.5)], [10]),
    }
    rows, seq = [], 0
    for key, (readings, _) in cases.items():
        for t, v in readings:
            seq += 1
            rows.append((key, float(v), seq, ts(t)))
    df = spark.createDataFrame(rows, "id string, temperature double, seq long, arrival_ts timestamp")
    got = rise_alerts(df, frames.arrival_order(), "arrival_ts", 10, horizon=F.lit(ts(30)))
    fired = sorted((r.id, r.fired_at) for r in got.collect())
    assert fired == sorted((k, at(t)) for k, (_, alerts) in cases.items() for t in alerts)


def test_lateness_classes(spark):
    # One key, 3 s delay, 10 s windows, 60 s lateness: (seq, t, temperature).
    rows = [(1, 1, 10.0), (2, 12, 11.0), (3, 8, 12.0), (4, 13, 13.0), (5, 5, 50.0), (6, 73, 14.0), (7, 6, 99.0), (8, 15, 15.0)]
    df = spark.createDataFrame(
        [("k", T0 + t, v, s, ts(s)) for s, t, v in rows],
        "id string, epoch_s long, temperature double, seq long, arrival_ts timestamp",
    )
    classes = {r.seq: r["class"] for r in lateness.lateness_classes(df).collect()}
    assert classes == {1: "on_time", 2: "on_time", 3: "on_time", 4: "on_time", 5: "late", 6: "on_time",
                       7: "too_late", 8: "late"}
    marked = lateness.with_watermark_by_seq(df, 3)
    fired = sorted(
        (r.window_start, r.firing, r.out_epoch - T0, r.max_temp)
        for r in lateness.window_firings(marked, ["seq"], 10, 60).collect()
    )
    assert fired == [
        (at(0), 1, 9, 12.0), (at(0), 2, 6, 50.0), (at(10), 1, 14, 13.0), (at(10), 2, 16, 15.0), (at(70), 1, 73, 14.0),
    ]
    assert [r.seq for r in lateness.late_side_output(df).collect()] == [7]


def test_side_output_tags(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (2, "a", math.nan), (3, "a", 30.0), (4, "a", 30.5), (5, "a", math.inf)],
        "seq long, id string, temperature double",
    )
    assert by(projections.tag_by_threshold(df), "seq", "tag") == [
        (1, "invalid"), (2, "invalid"), (3, "main"), (4, "high"), (5, "high"),
    ]


# Line parsing: made-up raw lines, some deliberately malformed.
LINES = [
    ("s1,1,20.5", ("s1", 1, 20.5), ("s1", 1, 20.5)),
    ("s1,1,20.5,extra", ("s1", 1, 20.5), ("s1", 1, 20.5)),
    (" s1,1, 20.5", (" s1", 1, 20.5), ("s1", 1, 20.5)),
    ("s1, 1 ,20.5", None, ("s1", 1, 20.5)),
    ("\ts1,1,20.5", ("\ts1", 1, 20.5), ("s1", 1, 20.5)),
    (",1,20.5", ("", 1, 20.5), ("", 1, 20.5)),
    ("s1,1", None, None),
    ("s1,1,", None, None),
    ("", None, None),
    ("s1,1.5,20", None, None),
    ("s1,1,warm", None, None),
    ("s1,1,inf", None, None),
    ("s1,1,-Infinity", ("s1", 1, -math.inf), ("s1", 1, -math.inf)),
    ("s1,99999999999999999999,1", None, None),
    ("s1,1,2.5e3\r", ("s1", 1, 2500.0), ("s1", 1, 2500.0)),
]


@pytest.mark.parametrize("trimmed", [False, True])
def test_parse_lines(spark, trimmed):
    msgs = spark.createDataFrame(
        [("t", 0, i, bytearray(text.encode())) for i, (text, _, _) in enumerate(LINES)]
        + [("t", 0, len(LINES), bytearray(b"\xff\xfe,1,2")), ("t", 0, len(LINES) + 1, None)],
        "topic string, partition int, offset long, value binary",
    )
    got = {r.offset: (r.id, r.epoch_s, r.temperature) for r in lines.parse_readings(msgs, trimmed=trimmed).collect()}
    expected = {i: (exp[2] if trimmed else exp[1]) for i, exp in enumerate(LINES) if (exp[2] if trimmed else exp[1])}
    assert got == expected
    if not trimmed:
        bad = {r.offset for r in lines.quarantined_messages(msgs).collect()}
        assert bad == set(range(len(LINES) + 2)) - set(expected)


def test_strict_parse_fails(spark):
    msgs = spark.createDataFrame([("t", 0, 0, bytearray(b"s1,1"))], "topic string, partition int, offset long, value binary")
    with pytest.raises(Exception, match="unparsable"):
        lines.parse_readings(msgs, strict=True).collect()


def test_csv_lines(spark):
    text = ['"a,b",1,2.0', '"q""x",2,3', "a,1,2,3", 'a, 1,2', 'a,1,"NaN"', '"",5,1e2']
    df = spark.createDataFrame([(t,) for t in text], "value string")
    got = [(r.id, r.epoch_s, r.temperature) for r in lines.csv_readings(df).where("reject_reason IS NULL").collect()]
    assert got[:2] == [("a,b", 1, 2.0), ('q"x', 2, 3.0)]
    assert got[3] == ("", 5, 100.0) and math.isnan(got[2][2])
    assert len(got) == 4


def test_java_double_text(spark):
    values = [20.0, 35.0, 1.0e7, 9999999.0, 0.001, 0.0001, 0.00012345, 1.0e-5, -0.00025, 123456.7, -3.5,
              math.nan, math.inf, -math.inf, 1.5e300, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(java_double_text("x").alias("t")).collect()]
    assert got == ["20.0", "35.0", "1.0E7", "9999999.0", "0.001", "1.0E-4", "1.2345E-4", "1.0E-5", "-2.5E-4",
                   "123456.7", "-3.5", "NaN", "Infinity", "-Infinity", "1.5E300", "0.30000000000000004"]


def test_ordered_records(spark):
    lst = spark.createDataFrame([(1, p, h, f"h{h}") for p, h in enumerate([1, 4, 7, 2], 1)],
                                "list_id long, pos long, hero_id int, hero_name string")
    rev = ordering.reverse_lists(lst).orderBy("rev_pos")
    assert [r.hero_id for r in rev.collect()] == [2, 7, 4, 1]
    assert [r.hero_id for r in ordering.nth_from_end(lst, 3).collect()] == [4]
    with pytest.raises(ValueError):
        ordering.nth_from_end(lst, 0)
    edits = spark.createDataFrame(
        [(i, 1, "add_ordered", h, f"h{h}") for i, h in enumerate([3, 6, 5, 8], 1)],
        "edit_id long, list_id long, op string, hero_id int, hero_name string",
    )
    merged = roster.union_sorted(lst.where("hero_id != 7 or true"), edits).orderBy("new_pos")
    assert [r.hero_id for r in merged.collect()] == [1, 2, 3, 4, 5, 6, 7, 8]


def test_delete_and_update(spark):
    rows = spark.createDataFrame([(1, 1, 1, "x"), (1, 2, 2, "y"), (1, 3, 2, "z")],
                                 "list_id long, pos long, hero_id int, hero_name string")
    dels = spark.createDataFrame([(1, 1, "delete", 2, None), (2, 1, "delete", 9, None)],
                                 "edit_id long, list_id long, op string, hero_id int, hero_name string")
    assert by(roster.delete_by_key(rows, dels), "hero_id", "hero_name") == [(1, "x"), (2, "z")]
    ups = spark.createDataFrame([(1, 1, "update", 1, "q"), (2, 1, "update", 9, "r")],
                                "edit_id long, list_id long, op string, hero_id int, hero_name string")
    assert by(roster.update_by_key(rows.where("pos < 3"), ups), "hero_id", "hero_name") == [(1, "q"), (2, "y")]


def test_recent_keys(spark):
    log = spark.createDataFrame(
        [(1, 1, "put", 1, 10), (1, 2, "put", 2, 20), (1, 3, "get", 1, None), (1, 4, "put", 3, 30), (1, 5, "get", 9, None)],
        "cache_id long, seq long, op string, cache_key int, cache_value int",
    )
    got = by(ordering.lru_contents(log, 2), "recency", "cache_key", "cache_value")
    assert got == [(1, 3, 30), (2, 1, 10)]


def test_sort_positions_are_dense(spark):
    rows = [(i, "a", v) for i, v in enumerate([3.0, None, -0.0, 0.0, math.nan, -1.0, 3.0, 2.0])]
    df = spark.createDataFrame(rows, "seq long, id string, temperature double").repartition(3)
    got = [r.seq for r in ordering.sort_by_temperature(df).orderBy("pos").collect()]
    assert got == [5, 2, 3, 7, 0, 6, 4, 1]
