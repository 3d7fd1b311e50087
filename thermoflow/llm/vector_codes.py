"""Product codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined over a few rounds in whole numbers. Every part keeps a lower bound on
its distance to all entries but its own, stamped with the round that measured it. The
codebooks of all rounds are kept, so a bound is later lowered by how far the entries have
moved in all since then, start to end, which is less than the sum of their single moves.
Only where the bound no longer keeps the own entry ahead are all entries compared again.
"""

from __future__ import annotations

import hashlib
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.tasks import worker_state
from thermoflow.session import job_folder

SCALE = 1024
#: Partial sums of the tasks are added up in this many tasks before the driver adds the rest.
ADDING_TASKS = 32


def whole_numbers(vectors: DataFrame, vector_col: str, parts: int) -> tuple[DataFrame, int]:
    """Vectors as ``ints`` of one length that ``parts`` divides, and that length.

    Each component x becomes floor(1024 x). Vectors that are null or hold null or non-finite
    components are left out; shorter ones count as ending in zeros. Components beyond what
    squared distances in 64 bits can hold (131,072 at length 64) count as that limit.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite)
    length = -(-(usable.agg(F.max(F.size(vector))).first()[0] or 0) // parts) * parts
    limit = isqrt(2**60 // max(1, length))
    ints = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(limit)), F.lit(-limit)).cast("int"))
    padded = F.concat(ints, F.array_repeat(F.lit(0), F.lit(length) - F.size(vector)))
    return usable.withColumn("ints", padded), length


def squared_distances(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number rows and entries; floating point serves while it is exact."""
    top = max(int(np.abs(rows).max(initial=0)), int(np.abs(book).max(initial=0)))
    kind = np.float64 if 4 * top * top * book.shape[1] < 2**53 else np.int64
    rows, book = rows.astype(kind), book.astype(kind)
    return ((rows**2).sum(axis=1)[:, None] - 2 * (rows @ book.T) + (book**2).sum(axis=1)).astype(np.int64)


def rescan(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row (ties: lowest number), and a lower bound on the distance to all others."""
    far = squared_distances(rows, book)
    code = far.argmin(axis=1)
    far[np.arange(len(rows)), code] = np.iinfo(np.int64).max
    return code, np.sqrt(far.min(axis=1)) * (1 - 1e-12)


def reassign(rows: np.ndarray, books: list[np.ndarray], code: np.ndarray, bound: np.ndarray, stamp: np.ndarray) -> int:
    """Bring one part's codes, bounds and stamps up to the last of ``books``; returns how many rows were compared again.

    A row keeps its entry if that is nearer than its bound less the farthest net move of any
    other entry since the bound's stamp. A stamp of -1 means that there is no bound yet.
    """
    now, latest = books[-1], len(books) - 1
    stay = np.zeros(len(rows), dtype=bool)
    for s in np.unique(stamp[stamp >= 0]):
        held = np.flatnonzero(stamp == s)
        moved = np.sqrt(((now - books[s]).astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-12)
        farthest = int(moved.argmax())
        others = np.full(len(moved), moved[farthest])
        others[farthest] = np.delete(moved, farthest).max(initial=0)
        least = bound[held] - others[code[held]]
        own = ((rows[held] - now[code[held]]) ** 2).sum(axis=1)
        stay[held] = (least > 0) & (least * least * (1 - 1e-12) > own)
    again = np.flatnonzero(~stay)
    for some in np.array_split(again, max(1, len(again) // 4096)):
        code[some], bound[some] = rescan(rows[some], now)
    stamp[again] = latest
    return len(again)


def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A column with one list per row of ``values``."""
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel(), kind), values.shape[1]).cast(pa.list_(kind))


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


class Coder:
    """Assigns whole batches of vectors to the entries of the last codebooks.

    ``history`` holds per round an array (part, entry, place in the part).
    """

    def __init__(self, history: list[np.ndarray]):
        self.history = history
        self.parts, self.entries, self.width = history[0].shape

    def assign(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Vectors by part, codes, bounds and stamps of a batch; those of an earlier round are carried on."""
        rows = _matrix(batch.column("ints"), self.parts * self.width, np.int64).reshape(-1, self.parts, self.width)
        if "code" in batch.schema.names:
            state = [_matrix(batch.column(c), self.parts, t) for c, t in (("code", np.int64), ("bound", np.float64), ("stamp", np.int64))]
        else:
            state = [np.zeros((len(rows), self.parts), dtype=np.int64), np.zeros((len(rows), self.parts)),
                     np.full((len(rows), self.parts), -1)]
        for p in range(self.parts):
            columns = [s[:, p].copy() for s in state]
            reassign(rows[:, p], [h[p] for h in self.history], *columns)
            for s, column in zip(state, columns, strict=True):
                s[:, p] = column
        return rows, *state

    def errors(self, rows: np.ndarray, code: np.ndarray) -> np.ndarray:
        entries = self.history[-1][np.arange(self.parts), code]
        return ((rows - entries) ** 2).sum(axis=(1, 2))


def _one_round(vectors: DataFrame, keep: list[str], history: list[np.ndarray], path: str) -> np.ndarray:
    """Assign all vectors, write them with their bounds to ``path`` and return the refined codebooks.

    Each task adds one row with the sums of its vectors by part and entry, so the sums come
    from the same finished tasks as the rows and need no second pass.
    """
    spark, state = vectors.sparkSession, worker_state(vectors.sparkSession, history=history)
    shape = (*history[0].shape[:2], history[0].shape[2] + 1)
    kinds = {"code": ("smallint", pa.int16()), "bound": ("double", pa.float64()), "stamp": ("tinyint", pa.int8())}

    def run(batches):
        coder, sums, schema = Coder(state.value["history"]), np.zeros(shape, dtype=np.int64), None
        for batch in batches:
            rows, *found = coder.assign(batch)
            for p in range(coder.parts):
                np.add.at(sums[p, :, 0], found[0][:, p], 1)
                np.add.at(sums[p, :, 1:], found[0][:, p], rows[:, p])
            kept = [*keep, "ints"]
            columns = [*map(batch.column, kept), *(lists(v, k) for v, (_, k) in zip(found, kinds.values(), strict=True))]
            out = pa.RecordBatch.from_arrays([*columns, pa.nulls(len(rows), pa.binary())], [*kept, *kinds, "sums"])
            schema = out.schema
            yield out
        if schema:
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(1, f.type) for f in schema if f.name != "sums"), pa.array([sums.tobytes()], pa.binary())], schema.names)

    fields = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in [*keep, "ints"])
    fields += "".join(f", {c} array<{t}>" for c, (t, _) in kinds.items()) + ", sums binary"
    vectors.mapInArrow(run, fields).write.parquet(path)

    def add(batches):
        total = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            for sums in batch.column(0):
                total += np.frombuffer(sums.as_py(), dtype=np.int64).reshape(shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    partial = spark.read.parquet(path).where("sums is not null").select("sums").repartition(ADDING_TASKS)
    total = sum(np.frombuffer(r.sums, dtype=np.int64).reshape(shape) for r in partial.mapInArrow(add, "sums binary").collect())
    count = total[:, :, :1]
    return np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), history[-1])


def train_and_encode(spark: SparkSession, vectors: DataFrame, keep: list[str], length: int, first: list[list[int]],
                     parts: int, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """The columns ``keep`` with ``code`` (hexadecimal) and ``error`` per vector, and the final codebooks."""
    base = job_folder(spark, "vector_codes")
    history = [np.array(first, dtype=np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)]
    for n in range(rounds):
        history.append(_one_round(vectors, keep, history, f"{base}/round{n}"))
        vectors = spark.read.parquet(f"{base}/round{n}").where("sums is null").drop("sums")
    state = worker_state(spark, history=history)

    def encode(batches):
        coder = Coder(state.value["history"])
        for batch in batches:
            rows, code, _, _ = coder.assign(batch)
            hexed = [c.tobytes().hex() for c in code.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), pa.array(hexed, pa.string()), pa.array(coder.errors(rows, code))], [*keep, "code", "error"])

    fields = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in keep)
    vectors.mapInArrow(encode, f"{fields}, code string, error long").write.parquet(f"{base}/codes")
    return spark.read.parquet(f"{base}/codes"), history[-1]


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Codes of all usable vectors: the id column, ``code`` (two hexadecimal digits a part), ``error``
    (squared distance to the coded entries), ``label_error`` (its sum over equal labels, nulls
    together) and ``codebooks_sha256``.

    The codebooks start as the ``entries`` (256 at most) vectors with the smallest ids, repeated rows
    counting as often as they occur and rows without id last. An entry that no part is nearest
    to stays as it is. See :func:`whole_numbers` for unusable, short and very large vectors. Other
    columns are left out; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    plain = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    ready, length = whole_numbers(plain, "vector", parts)
    ready = ready.select("id", "label", "ints")
    first = [r.ints for r in ready.orderBy(F.col("id").asc_nulls_last(), "ints").limit(entries).collect()] if length else []
    if not first:
        kinds = f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}, code string, error long, label_error long, codebooks_sha256 string"
        return spark.createDataFrame([], kinds)
    coded, books = train_and_encode(spark, ready, ["id", "label"], length, first, parts, rounds)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
