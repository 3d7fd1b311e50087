"""Versioned folders on any Hadoop file system, for idempotent streaming sinks."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def versions(spark: SparkSession, folder: str, prefix: str = "v=") -> list[int]:
    """Committed version numbers under ``folder`` (sub-folders ``v=<n>`` with a _SUCCESS mark)."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    found = []
    pattern = re.compile(rf"^{re.escape(prefix)}(\d+)$")
    for status in fs.listStatus(path):
        m = pattern.match(status.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(folder: str, version: int, prefix: str = "v=") -> str:
    return f"{folder.rstrip('/')}/{prefix}{version}"


def folder_exists(spark: SparkSession, folder: str) -> bool:
    fs, path = _fs(spark, folder)
    return fs.exists(path)


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Let a finished folder appear under its final name in one step, as Spark does with its checkpoints."""
    fs, target = _fs(spark, final)
    fs.mkdirs(target.getParent())
    if not fs.rename(_fs(spark, staged)[1], target):
        raise OSError(f"could not rename {staged} to {final}")
