"""Sink writers with a recording client in place of a server, and the upsert statements."""

import json
import os
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from thermoflow.sinks import keyvalue, relational, search

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingClient:
    """Made up for the test: appends every call to a file instead of talking to a server."""

    def __init__(self, path):
        self.path = path

    def pipeline(self):
        return self

    def hset(self, name, field, value):
        with open(self.path, "a") as f:
            f.write(json.dumps(["hset", name, field, value]) + "\n")

    def execute(self):
        pass

    def bulk(self, ops):
        with open(self.path, "a") as f:
            for action, source in ops:
                f.write(json.dumps(["bulk", action, source]) + "\n")


def calls(path):
    if not os.path.exists(path):
        return []
    with open(path) as f:
        return [json.loads(line) for line in f]


def test_hash_writes_latest_value_per_id(spark, tmp_path):
    readings = spark.createDataFrame(
        [("a", 1, 20.0), ("a", 2, 21.5), ("b", 3, 1.0e7), ("", 4, 0.0001)], "id string, seq long, temperature double"
    )
    entries = keyvalue.latest_per_key(readings, F.col("seq"))
    path = str(tmp_path / "calls.jsonl")
    keyvalue.write_hash(entries, "sensor", lambda: RecordingClient(path))
    got = sorted((c[2], c[3]) for c in calls(path))
    assert got == [("", "1.0E-4"), ("a", "21.5"), ("b", "1.0E7")]


def test_search_documents_have_stable_ids(spark, tmp_path):
    df = spark.createDataFrame([("t", 1, 7, "s1", "20.5", "10")], "topic string, partition int, offset long, id string, temp string, ts string")
    docs = search.documents(df, search.message_doc_id(), ["id", "temp", "ts"])
    path = str(tmp_path / "calls.jsonl")
    search.bulk_index(docs, "sensor", lambda: RecordingClient(path))
    search.bulk_index(docs, "sensor", lambda: RecordingClient(path))
    ids = {c[1]["index"]["_id"] for c in calls(path)}
    assert ids == {"t/1/7"}
    assert json.loads(calls(path)[0][2]) == {"id": "s1", "temp": "20.5", "ts": "10"}


def test_merge_statement():
    sql = relational.merge_statement("sensor_temps", "sensor_temps_staging", ["id"], ["tem"], ["id", "time", "tem"])
    assert sql == (
        "MERGE INTO sensor_temps t USING sensor_temps_staging s ON t.id = s.id "
        "WHEN MATCHED THEN UPDATE SET tem = s.tem "
        "WHEN NOT MATCHED THEN INSERT (id, time, tem) VALUES (s.id, s.time, s.tem)"
    )


def test_upsert_keeps_first_time(spark):
    target = spark.createDataFrame([("a", 5, 1.0), ("z", 6, None)], "id string, time long, tem double")
    batch = spark.createDataFrame([("a", 9, 2.0), ("b", 10, 3.0)], "id string, time long, tem double")
    once = relational.upsert_keep_time(target, batch)
    twice = relational.upsert_keep_time(once, batch)
    expected = [("a", 5, 2.0), ("b", 10, 3.0), ("z", 6, None)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_stream_batch_writers(spark, tmp_path):
    import datetime

    from thermoflow.streaming import jobs

    t = datetime.datetime(2026, 5, 4, tzinfo=datetime.timezone.utc)
    readings = spark.createDataFrame(
        [("x", 0, 5, "a", 1, 20.0, t), ("x", 1, 2, "a", 2, 35.0, t + datetime.timedelta(seconds=1)),
         ("x", 2, 9, "b", 3, 1.0e7, t)],
        "topic string, partition int, offset long, id string, epoch_s long, temperature double, timestamp timestamp",
    )
    path = str(tmp_path / "calls.jsonl")
    jobs.hash_writer("sensor", lambda: RecordingClient(path))(readings, 0)
    assert sorted((c[2], c[3]) for c in calls(path)) == [("a", "35.0"), ("b", "1.0E7")]
    docs = str(tmp_path / "docs.jsonl")
    jobs.search_writer("sensor", lambda: RecordingClient(docs))(readings, 0)
    assert sorted(c[1]["index"]["_id"] for c in calls(docs)) == ["x/0/5", "x/1/2", "x/2/9"]


def test_csv_sink_round_trip_keeps_odd_values(spark, tmp_path):
    import math

    from thermoflow.sinks import files

    # Made-up ids with the characters a CSV writer must protect.
    rows = [("", 1.0), (None, 2.0), (" a\t", None), ('q"x,y', math.nan), ("z", math.inf), ("w", -math.inf),
            ('"', -0.0), ("b", 1.0e7), ("  ", 3.5)]
    df = spark.createDataFrame(rows, "id string, temperature double")
    folder = str(tmp_path / "csv")
    files.append_csv(df, folder)
    files.append_csv(df, folder)
    back = files.read_csv(spark, folder, "id string, temperature double").collect()

    def key(r):
        t = r[1]
        return (r[0] is None, r[0] or "", "nan" if t is not None and math.isnan(t) else repr(t))

    assert sorted(map(key, back)) == sorted(map(key, rows * 2))
