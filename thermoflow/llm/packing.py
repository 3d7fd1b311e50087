"""Best-two-fit packing of tokenized documents into training sequences of fixed capacity.

A bin is filled greedily with the largest pieces that fit. Then its smallest piece is
replaced by two unpacked pieces if two exist that fill the gap better. The choice of bins
depends only on how many pieces there are of each length, so it is made once on that
count table (at most ``capacity`` rows, at any input size): a bin layout is repeated as
often as the counts allow. Each piece then finds its place from its rank among the pieces
of its length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from thermoflow.llm.tasks import once, partition_id, portions, worker_state
from thermoflow.llm.word_encoding import library_encoder
from thermoflow.session import job_folder

PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long"
RANK_BITS = 44


class Ranks:
    """Numbers the pieces of each length within one task, from 0."""

    def __init__(self, capacity: int):
        self.seen = np.zeros(capacity + 1, dtype=np.int64)

    def add(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """The batch with its task (``_task``) and each piece's number (``_nth``)."""
        sizes = batch.column("length").to_numpy(zero_copy_only=False)
        order = np.argsort(sizes, kind="stable")
        ordered = sizes[order]
        nth = np.empty(len(sizes), dtype=np.int64)
        nth[order] = np.arange(len(sizes)) - np.searchsorted(ordered, ordered) + self.seen[ordered]
        self.seen += np.bincount(sizes, minlength=len(self.seen))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(sizes), partition_id())), pa.array(nth)],
                                          [*batch.schema.names, "_task", "_nth"])


def token_pieces(documents: DataFrame, spec: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text", ids: bool = True, ranks: bool = False) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity`` into full pieces and a rest.

    Returns one row per piece: the id column, ``piece`` from 0, ``start`` (ids before it),
    ``length``, ``ids_crc32`` and, if asked for, ``ids`` (little-endian unsigned 32-bit) and
    the ranks that :func:`pack_documents` needs. Every document ends with ``end_id``, so null and empty texts give one piece of length 1. Rows with
    null or repeated ids are documents of their own; other columns are left out.
    """
    state = worker_state(documents.sparkSession, spec=spec)
    docs = documents.select(F.col(id_col), F.col(text_col).alias("text"))
    end = int(end_id).to_bytes(4, "little")

    def cut(batches):
        encoder, numbers = once(state, "encoder", lambda s: library_encoder(s["spec"])), Ranks(capacity)
        for part, texts in portions(batches, "text"):
            rows, cuts = [], []
            for i, coded in enumerate(encoder.encode(texts)):
                coded += end
                for piece, at in enumerate(range(0, len(coded), 4 * capacity)):
                    some = coded[at : at + 4 * capacity]
                    rows.append(i)
                    cuts.append((piece, at // 4, len(some) // 4, zlib.crc32(some), some if ids else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*cuts, strict=True), (
                pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            out = pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), *columns],
                                             [id_col, "piece", "start", "length", "ids_crc32", "ids"])
            out = out if ids else out.select(out.schema.names[:-1])
            yield numbers.add(out) if ranks else out

    columns = PIECE_COLUMNS + ", ids binary" * ids + ", _task long, _nth long" * ranks
    return docs.mapInArrow(cut, f"`{id_col}` {documents.schema[id_col].dataType.simpleString()}, {columns}")


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Best-two-fit over a count of pieces per length: ``(copies, lengths in the bin)`` per layout."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    sizes = np.arange(capacity + 1)
    layouts = []
    while left.any():
        rest, room, items = left.copy(), capacity, []
        while room and (fits := np.flatnonzero(rest[: room + 1])).size:
            size = int(fits[-1])
            n = min(int(rest[size]), room // size)
            rest[size] -= n
            room -= n * size
            items += [size] * n
        if room and len(items) > 1:
            # The best partner of each size is the largest one left that fits beside it.
            gap = room + items[-1]
            largest = np.maximum.accumulate(np.where(rest > 0, sizes, 0))
            one = np.flatnonzero(rest[: gap + 1])
            two = largest[gap - one]
            alone = (two == one) & (rest[one] < 2)
            two[alone] = largest[one[alone] - 1]
            total = np.where(two > 0, one + two, 0)
            if total.size and total.max() > items[-1]:
                best = int(total.argmax())
                items[-1:] = [int(one[best]), int(two[best])]
        used = np.bincount(items, minlength=capacity + 1)
        copies = int((left[used > 0] // used[used > 0]).min())
        left -= copies * used
        layouts.append((copies, items))
    return layouts


def _places(layouts: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (key, offset, sequence) sorted by key, where key holds a length and the first rank it covers."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for copies, items in layouts:
        offset = 0
        for size in items:
            first = ranks.get(size, 0)
            rows.append(((size << RANK_BITS) + first, offset, sequence))
            ranks[size] = first + copies
            offset += size
        sequence += copies
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to every row of ``pieces``.

    ``length`` must lie between 1 and ``capacity``. Columns named like the two new ones, or
    ``_task`` and ``_nth``, are left out; all others, null ids and repeated rows included, are kept. An empty
    table stays empty.
    """
    source = pieces.drop("sequence_id", "offset", "_task", "_nth")

    def number(batches):
        numbers = Ranks(capacity)
        for batch in batches:
            yield numbers.add(batch)

    schema = StructType([*source.schema.fields, StructField("_task", LongType()), StructField("_nth", LongType())])
    return _place(source.mapInArrow(number, schema), capacity)


def pack_documents(documents: DataFrame, spec: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", ids: bool = True) -> DataFrame:
    """The pieces of :func:`token_pieces` with their places as in :func:`pack`, tokenized and numbered in one step."""
    return _place(token_pieces(documents, spec, capacity, end_id, id_col, text_col, ids, ranks=True), capacity)


def _place(ranked: DataFrame, capacity: int) -> DataFrame:
    """Places of pieces numbered by :class:`Ranks`. They are written once to the shared job folder, because
    each row's rank counts the rows of its length in earlier tasks and in its own."""
    spark, kept = ranked.sparkSession, [c for c in ranked.columns if c not in ("_task", "_nth")]
    path = f"{job_folder(spark, 'packing')}/pieces"
    ranked.write.option("compression", "zstd").parquet(path)
    numbered = spark.read.schema(ranked.schema).parquet(path)

    per_task = numbered.groupBy("_task", "length").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    state = worker_state(spark, places=_places(plan_bins(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, offsets, sequences = state.value["places"].T
        key = (length.to_numpy() << RANK_BITS) + rank.to_numpy()
        row = np.searchsorted(keys, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[row] + key - keys[row], "offset": offsets[row]})

    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("_task", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (
        numbered.join(before, ["_task", "length"])
        .withColumn("_place", place("length", F.col("_before") + F.col("_nth")))
        .select(*(F.col(f"`{c}`") for c in kept), "_place.sequence_id", "_place.offset")
    )
