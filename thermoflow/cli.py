"""Command-line entry point: run a named job with its source, sink and credentials as options.

    python -m thermoflow.cli JOB --input FOLDER [--sink KIND] [--sink-option KEY=VALUE ...]
                                 [--conf KEY=VALUE ...]
    python -m thermoflow.cli stream KIND --checkpoint PATH
                                 [--source kafka|files] [--source-option KEY=VALUE ...]
                                 [--sink-option KEY=VALUE ...] [--quarantine PATH] [--trimmed]

Streaming jobs read topic messages (``--source kafka`` with ``kafka.*`` and ``subscribe``
options, or ``--source files`` with ``path=`` of Parquet message files), parse each
micro-batch once, quarantine bad messages and write the readings to the sink; restarted
with the same checkpoint they resume after the last finished batch. ``KIND`` is ``relay``,
``hash``, ``search``, ``relational`` or ``ingest`` for the readings themselves, or
``jump-alerts``, ``rise-alerts``, ``late-windows`` or ``moving-average``, which write to
Parquet files under ``path=``.

``--input`` is a folder of Parquet tables. ``--sink`` is one of ``parquet`` (default;
``path=``), ``csv`` (``path=``), ``kafka`` (``kafka.bootstrap.servers=``, ``topic=``, any
``kafka.*`` security settings), ``jdbc`` (``url=``, ``dbtable=``, ``user=``, ``password=``,
``driver=``, ``keys=``; the table of ``file_counts_to_relational`` is created if absent),
``search`` (``index=``, ``client=module:callable``, ``id=``: one document per row, replaced
by its id) or ``console``. Credentials can also come from environment
variables named in ``--sink-option-env KEY=ENV_NAME``, so they stay off the command line.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import lateness
from thermoflow.plans import fleet, lists, readings, streams, topic
from thermoflow.sources import lines
from thermoflow.streaming import arrivals
from thermoflow.streaming import jobs as stream_jobs
from thermoflow.sinks import files
from thermoflow.sinks import relational, search
from thermoflow.sinks import topics as topic_sink

MODULES = (readings, topic, lists, streams, fleet)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and job.__module__ == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def _pairs(values: list[str] | None) -> dict[str, str]:
    out = {}
    for item in values or []:
        key, _, value = item.partition("=")
        out[key] = value
    return out


def write(result: DataFrame, sink: str, options: dict[str, str]) -> None:
    if sink == "parquet":
        files.write_table(result, options["path"], options.get("mode", "overwrite"))
    elif sink == "csv":
        files.append_csv(result, options["path"])
    elif sink == "kafka":
        extra = {k: v for k, v in options.items() if k.startswith("kafka.") and k != "kafka.bootstrap.servers"}
        topic_sink.publish(result.select("value"), options["kafka.bootstrap.servers"], options["topic"], extra)
    elif sink == "jdbc":
        props = {k: options[k] for k in ("user", "password", "driver") if k in options}
        keys = options.get("keys", "id").split(",")
        update = [c for c in result.columns if c not in keys]
        relational.jdbc_upsert(result, options["url"], options["dbtable"], keys, update, props,
                               create_sql=options.get("create_sql", relational.default_table(result, options["dbtable"])), dialect=options.get("dialect", "merge"))
    elif sink == "search":
        key = F.col(options.get("id", "id")).cast("string")
        search.bulk_index(search.documents(result, key, result.columns), options["index"], _client_factory(options))
    elif sink == "console":
        result.show(int(options.get("rows", "20")), truncate=False)
    else:
        raise SystemExit(f"unknown sink: {sink}")


def _client_factory(options: dict[str, str]):
    """A client factory from ``client=module:callable`` plus ``client.*`` keyword options."""
    module_name, _, attr = options["client"].partition(":")
    kwargs = {k[len("client."):]: v for k, v in options.items() if k.startswith("client.")}

    def build():
        import importlib

        return getattr(importlib.import_module(module_name), attr)(**kwargs)

    return build


#: Streaming jobs whose result depends on the order of arrivals across all sensors.
ARRIVAL_JOBS = ["jump-alerts", "rise-alerts", "late-windows", "moving-average"]


def arrival_job(kind: str, messages: DataFrame, path: str, checkpoint: str, trimmed: bool, available_now: bool) -> None:
    """Parse topic messages, number their arrivals, and run one of ``ARRIVAL_JOBS`` on them into Parquet files.

    The numbered arrivals, and the readings that have no usable event time, lie beside the checkpoints.
    """
    by_event_time = kind in ("late-windows", "moving-average")
    window_s = 10 if kind == "late-windows" else 1
    parsed = lines.parse_readings(messages, trimmed=trimmed, keep=["timestamp"])
    usable = parsed.where(lateness.in_calendar("epoch_s", window_s)) if by_event_time else parsed
    folder = f"{checkpoint}/arrivals"
    queries = [arrivals.number_arrivals(usable, folder, f"{checkpoint}/numbering", arrivals.MESSAGE_ORDER, available_now=available_now)]
    if by_event_time:
        unusable = parsed.where(~lateness.in_calendar("epoch_s", window_s)).writeStream.format("parquet").option("path", f"{path}/unusable")
        unusable = unusable.option("checkpointLocation", f"{checkpoint}/unusable")
        queries.append((unusable.trigger(availableNow=True) if available_now else unusable).start())
    if available_now:
        queries[0].awaitTermination()
    source = arrivals.await_arrivals(queries[0], messages.sparkSession, folder)
    if source is not None:
        out, state = f"{path}/{kind}", f"{checkpoint}/{kind}"
        keep = {"order": "arrival", "available_now": available_now}
        if kind == "jump-alerts":
            queries.append(stream_jobs.keyed_jump_alerts(source, out, state, keep=lines.COORDINATES, **keep))
        elif kind == "rise-alerts":
            queries.append(stream_jobs.keyed_rise_alerts(source, out, state, "timestamp", **keep))
        elif kind == "moving-average":
            queries.append(stream_jobs.keyed_moving_avg(source, out, state, available_now=available_now))
        else:
            folders = {"fired": f"{out}/fired", "too_late": f"{out}/too_late"}
            queries.append(stream_jobs.split_by_tag(stream_jobs.keyed_late_windows(source), folders, state, available_now))
    for query in queries:
        query.awaitTermination()


def stream_main(argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="thermoflow stream")
    parser.add_argument("kind", choices=["relay", "hash", "search", "relational", "ingest", *ARRIVAL_JOBS])
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--source", default="kafka", choices=["kafka", "files"])
    parser.add_argument("--source-option", action="append", help="KEY=VALUE")
    parser.add_argument("--source-option-env", action="append", help="KEY=ENVIRONMENT_VARIABLE")
    parser.add_argument("--sink-option", action="append", help="KEY=VALUE")
    parser.add_argument("--sink-option-env", action="append", help="KEY=ENVIRONMENT_VARIABLE")
    parser.add_argument("--quarantine")
    parser.add_argument("--trimmed", action="store_true")
    parser.add_argument("--available-now", action="store_true")
    args = parser.parse_args(argv)

    source_opts = _pairs(args.source_option)
    source_opts.update({k: os.environ[v] for k, v in _pairs(args.source_option_env).items()})
    sink = _pairs(args.sink_option)
    sink.update({k: os.environ[v] for k, v in _pairs(args.sink_option_env).items()})
    spark = SparkSession.builder.appName(f"thermoflow-stream-{args.kind}").getOrCreate()
    if args.source == "kafka":
        messages = spark.readStream.format("kafka").options(**source_opts).load()
    else:
        path = source_opts.pop("path")
        schema = spark.read.parquet(path).schema
        messages = spark.readStream.schema(schema).options(**source_opts).parquet(path)

    if args.kind in ARRIVAL_JOBS:
        arrival_job(args.kind, messages, sink["path"], args.checkpoint, args.trimmed, args.available_now)
        return
    if args.kind == "ingest":
        query = stream_jobs.ingest_messages(
            messages, sink["path"], args.quarantine or f"{sink['path']}_quarantine", args.checkpoint, args.available_now
        )
    else:
        if args.kind == "relay":
            extra = {k: v for k, v in sink.items() if k.startswith("kafka.") and k != "kafka.bootstrap.servers"}
            writer = stream_jobs.relay_writer(sink["kafka.bootstrap.servers"], sink["topic"], extra)
        elif args.kind == "hash":
            writer = stream_jobs.hash_writer(sink.get("name", "sensor"), _client_factory(sink))
        elif args.kind == "search":
            writer = stream_jobs.search_writer(sink.get("index", "sensor"), _client_factory(sink))
        else:
            props = {k: sink[k] for k in ("user", "password", "driver") if k in sink}
            writer = stream_jobs.relational_writer(sink["url"], sink["dbtable"], props, sink.get("dialect", "merge"))
        query = stream_jobs.parsed_stream(
            messages, writer, args.checkpoint, args.quarantine, args.trimmed, args.available_now
        )
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "stream":
        stream_main(argv[1:])
        return
    parser = argparse.ArgumentParser(prog="thermoflow")
    parser.add_argument("job", help="job name, for example daily_sensor_summary or topic_jump_alerts")
    parser.add_argument("--input", required=True, help="folder of Parquet tables")
    parser.add_argument("--sink", default="parquet", choices=["parquet", "csv", "kafka", "jdbc", "search", "console"])
    parser.add_argument("--sink-option", action="append", help="KEY=VALUE")
    parser.add_argument("--sink-option-env", action="append", help="KEY=ENVIRONMENT_VARIABLE")
    parser.add_argument("--conf", action="append", help="Spark setting KEY=VALUE")
    args = parser.parse_args(argv)

    options = _pairs(args.sink_option)
    options.update({k: os.environ[v] for k, v in _pairs(args.sink_option_env).items()})
    builder = SparkSession.builder.appName(f"thermoflow-{args.job}")
    for key, value in _pairs(args.conf).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    write(find_job(args.job)(spark, args.input), args.sink, options)


if __name__ == "__main__":
    main(sys.argv[1:])
