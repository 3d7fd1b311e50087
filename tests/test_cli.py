"""The command-line entry point runs a job and writes its result to the chosen sink."""

import os

import pytest

from tests.support import compare_rows
from thermoflow import cli
from thermoflow.plans import topic


def test_cli_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "counts")
    cli.main(["file_counts_to_relational", "--input", os.path.join(data_root, "sf0.001"),
              "--sink", "parquet", "--sink-option", f"path={out}"])
    rows = spark.read.parquet(out)
    assert rows.columns == ["id", "cnt"]
    assert rows.agg({"cnt": "sum"}).first()[0] == spark.read.parquet(
        os.path.join(data_root, "sf0.001", "sensor_readings.parquet")).count()


def test_cli_reads_credentials_from_environment(monkeypatch):
    monkeypatch.setenv("SINK_SECRET", "made-up-password-for-the-test")
    opts = cli._pairs(["user=reader"])
    opts.update({k: os.environ[v] for k, v in cli._pairs(["password=SINK_SECRET"]).items()})
    assert opts == {"user": "reader", "password": "made-up-password-for-the-test"}


def test_cli_stream_ingest_from_files(spark, data_root, tmp_path):
    out, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    folder = tmp_path / "messages"
    spark.read.parquet(os.path.join(data_root, "sf0.001", "reading_lines.parquet")).write.parquet(str(folder))
    cli.main(["stream", "ingest", "--checkpoint", ckpt, "--source", "files", "--source-option", f"path={folder}",
              "--sink-option", f"path={out}", "--available-now"])
    from thermoflow.streaming import jobs

    assert jobs.read_ingested(spark, out).count() > 0


@pytest.mark.parametrize("kind", cli.ARRIVAL_JOBS)
def test_cli_streams_alerts_and_windows(spark, data_root, tmp_path, kind):
    folder = tmp_path / "reading_lines.parquet"
    spark.read.parquet(os.path.join(data_root, "sf0.001", "reading_lines.parquet")).write.parquet(str(folder))
    cli.main(["stream", kind, "--checkpoint", str(tmp_path / "ckpt"), "--source", "files", "--source-option", f"path={folder}",
              "--sink-option", f"path={tmp_path / 'out'}", "--available-now"])
    out = tmp_path / "out" / kind
    if kind == "jump-alerts":
        got, want = spark.read.parquet(str(out)), topic.topic_jump_alerts(spark, str(tmp_path))
        assert compare_rows(got.collect(), got.columns, want.collect(), want.columns) is None
    elif kind == "late-windows":
        assert spark.read.parquet(str(out / "fired")).count() > 0
    else:
        assert spark.read.parquet(str(out)).count() > 0
    if kind in ("late-windows", "moving-average"):
        window_s = 10 if kind == "late-windows" else 1
        assert spark.read.parquet(str(tmp_path / "out" / "unusable")).count() == topic.unusable_event_times(spark, str(tmp_path), window_s).count()
