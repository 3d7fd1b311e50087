"""Jobs without a SQL statement, checked against plain-Python versions of their rules."""

import math
import os
from collections import defaultdict

import pytest

from tests import bruteforce as bf
from tests.support import collect_rows, compare_rows
from thermoflow.plans import lists, readings, streams, topic

SCALES = os.environ.get("BRUTEFORCE_SCALES", "sf0.001,odd").split(",")


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def same(df, expected, cols=None):
    problem = compare_rows(collect_rows(df), df.columns, expected, cols or df.columns)
    assert problem is None, problem


def messages(folder):
    return bf.load(folder, "reading_lines")


def coords(m):
    return (m["topic"], m["partition"], m["offset"])


def test_parse_readings(spark, folder):
    exp = [(*coords(m), *p) for m in messages(folder) if (p := bf.parse_line(m["value"]))]
    same(topic.parse_readings(spark, folder), exp)


def test_parse_readings_trimmed(spark, folder):
    exp = [(*coords(m), *p) for m in messages(folder) if (p := bf.parse_line(m["value"], trimmed=True))]
    same(topic.parse_readings_trimmed(spark, folder), exp)


def test_parse_quarantine_partitions_messages(spark, folder):
    exp = [(*coords(m), m["value"]) for m in messages(folder) if bf.parse_line(m["value"]) is None]
    same(topic.parse_quarantine(spark, folder).drop("reason"), exp)


def test_src_topic_csv_table(spark, folder):
    exp = [(*coords(m), *p) for m in messages(folder) if (p := bf.parse_csv_record(m["value"]))]
    same(topic.src_topic_csv_table(spark, folder), exp)


def test_src_csv_table(spark, folder):
    exp = [p for m in messages(folder) if (p := bf.parse_csv_record(m["value"]))]
    same(topic.src_csv_table(spark, folder), exp)


def test_topic_relay_lines(spark, folder):
    exp = [
        (*coords(m), f"({m['id']},{m['epoch_s']},{bf.java_double(m['temperature'])})")
        for m in bf.parsed_messages(messages(folder))
    ]
    same(topic.topic_relay_lines(spark, folder), exp)


def test_topic_readings_to_search_docs(spark, folder):
    exp = [
        (*coords(m), m["id"], bf.java_double(m["temperature"]), str(m["epoch_s"]))
        for m in bf.parsed_messages(messages(folder))
    ]
    same(topic.topic_readings_to_search_docs(spark, folder), exp)


def test_topic_latest_to_hash(spark, folder):
    latest = {}
    for m in sorted(bf.parsed_messages(messages(folder)), key=bf.arrival_key):
        latest[m["id"]] = bf.java_double(m["temperature"])
    same(topic.topic_latest_to_hash(spark, folder), list(latest.items()))


def test_topic_upsert_to_relational(spark, folder):
    table = {r["id"]: [r["time"], r["tem"]] for r in bf.load(folder, "sensor_temps")}
    for m in sorted(bf.parsed_messages(messages(folder)), key=bf.arrival_key):
        if m["id"] in table:
            table[m["id"]][1] = m["temperature"]
        else:
            table[m["id"]] = [m["epoch_s"], m["temperature"]]
    same(topic.topic_upsert_to_relational(spark, folder), [(k, *v) for k, v in table.items()])


def test_topic_jump_alerts(spark, folder):
    prev, exp = {}, []
    for m in sorted(bf.parsed_messages(messages(folder)), key=bf.arrival_key):
        p = prev.get(m["id"])
        if p is not None:
            d = abs(m["temperature"] - p)
            if not math.isnan(d) and d > 10.0:
                exp.append((*coords(m), m["id"], p, m["temperature"]))
        prev[m["id"]] = m["temperature"]
    same(topic.topic_jump_alerts(spark, folder), exp)


def test_topic_window_max_with_lateness(spark, folder):
    usable = [m for m in bf.parsed_messages(messages(folder)) if -62135596800 <= m["epoch_s"] < 253402300790]
    ordered = sorted(usable, key=bf.arrival_key)
    exp = bf.window_firings(ordered, 3, 10, 60)
    same(topic.topic_window_max_with_lateness(spark, folder), exp)


def test_file_moving_avg_report(spark, folder):
    usable = [m for m in bf.parsed_messages(messages(folder)) if -62135596800 <= m["epoch_s"] < 253402300800]
    ordered = sorted(usable, key=bf.arrival_key)
    high, kept = None, []
    for m in ordered:
        wm = None if high is None else high - 500
        if wm is None or m["epoch_s"] >= wm:
            kept.append(m)
        high = m["epoch_s"] if high is None else max(high, m["epoch_s"])
    by_id = defaultdict(list)
    for m in kept:
        by_id[m["id"]].append(m)
    exp = []
    for rows in by_id.values():
        rows.sort(key=lambda m: (m["epoch_s"], *bf.arrival_key(m)))
        for i, m in enumerate(rows):
            frame = [r["temperature"] for r in rows[max(0, i - 2): i + 1]]
            avg = math.nan if any(math.isnan(t) for t in frame) else sum(frame) / len(frame)
            exp.append((*coords(m), m["id"], m["epoch_s"] * 1_000_000, len(frame), avg))
    same(topic.file_moving_avg_report(spark, folder), exp)


def test_line_rise_alerts(spark, folder):
    parsed = bf.parsed_messages(messages(folder), trimmed=True)
    rows = [(m["id"], bf.arrival_key(m), bf.micros(m["timestamp"]), m["temperature"]) for m in parsed]
    horizon = max(r[2] for r in rows)
    exp = bf.rise_alerts(rows, 10_000_000, horizon)
    same(topic.line_rise_alerts(spark, folder).select("id", "fired_at"), exp)


def test_rise_alert(spark, folder):
    table = bf.load(folder, "sensor_readings")
    rows = [(r["id"], r["seq"], bf.micros(r["arrival_ts"]), r["temperature"]) for r in table if r["temperature"] is not None]
    horizon = max(bf.micros(r["arrival_ts"]) for r in table)
    exp = bf.rise_alerts(rows, 10_000_000, horizon)
    same(readings.rise_alert(spark, folder).select("id", "fired_at"), exp)


def test_recent_keys(spark, folder):
    same(lists.recent_keys(spark, folder), bf.lru(bf.load(folder, "cache_log"), 16))


def test_apply_roster_edits(spark, folder):
    exp = bf.roster_edits(bf.load(folder, "roster_entries"), bf.load(folder, "roster_edits"))
    same(lists.apply_roster_edits(spark, folder), exp)


def test_sink_topic_csv_round_trip(spark, folder):
    from pyspark.sql import functions as F

    from thermoflow.sinks.topics import read_csv_message

    msgs = readings.sink_topic_csv_table(spark, folder)
    back = msgs.select("seq", read_csv_message(F.col("value")).alias("r")).select("seq", "r.*")
    exp = [(r["seq"], r["id"], r["epoch_s"], r["temperature"]) for r in bf.load(folder, "sensor_readings")]
    same(back, exp)


def test_ingest_topic_to_table(spark, folder):
    exp = [
        (*coords(m), m["id"], m["epoch_s"], m["temperature"], m["timestamp"])
        for m in bf.parsed_messages(messages(folder))
    ]
    same(streams.ingest_topic_to_table(spark, folder), exp)
