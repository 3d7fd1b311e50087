"""Helpers for Arrow map tasks: state kept per worker process, and batches of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import SparkSession

#: Texts are handled in portions of about this many characters, whatever the batch size.
PORTION_CHARS = 1_000_000


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def worker_state(spark: SparkSession, **values: object) -> Broadcast:
    """Broadcast a dict. A worker process loads it once and keeps it for its later tasks,
    so :func:`once` can store costly objects such as caches in it."""
    return spark.sparkContext.broadcast(dict(values))


def once(state: Broadcast, name: str, make: Callable[[dict], object]) -> object:
    """The object called ``name`` in the worker's copy of ``state``, made on first use."""
    values = state.value
    if name not in values:
        values[name] = make(values)
    return values[name]


def portions(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with their texts (null: empty), of about ``PORTION_CHARS`` each."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(text)).fill_null(0).to_pylist()
        first = total = 0
        for i, size in enumerate(sizes):
            total += size
            if total >= PORTION_CHARS or i + 1 == len(sizes):
                part = batch.slice(first, i + 1 - first)
                yield part, [t or "" for t in part.column(text).to_pylist()]
                first, total = i + 1, 0


def partition_id() -> int:
    return TaskContext.get().partitionId()
