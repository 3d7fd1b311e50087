"""Token archives: documents as entropy-coded token ids, in ascending id order.

The coder is a static range asymmetric numeral system. One frequency table, counted over
all documents, is shared by all blocks. A block holds whole documents and is coded on its
own: its tokens are dealt to ``LANES`` interleaved coder states, so one numpy step codes
one token in every lane. Checkpoints inside a block keep the states and the place in the
word stream, so that sections decode in parallel; each section has a CRC-32 of its ids.

An archive folder holds two Parquet tables: ``frequencies`` (token, frequency) and
``blocks`` (one row per block; the files' order is that of the documents).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflow.llm.tasks import once, partition_id, portions, worker_state
from thermoflow.llm.word_encoding import library_encoder
from thermoflow.session import materialize

LANES = 1024
SCALE_BITS = 20
BLOCK_TOKENS = 1 << 20
SECTION_TOKENS = 1 << 19
LOWEST = np.uint64(1 << 32)
WORD = np.uint64(0xFFFFFFFF)
BITS_32 = np.uint64(32)
SCALE = np.uint64(SCALE_BITS)


def scale_frequencies(counts: dict[int, int]) -> dict[int, int]:
    """Frequencies that add up to ``2**SCALE_BITS``, at least 1 for each token counted."""
    if not counts:
        return {}
    spare, total = (1 << SCALE_BITS) - len(counts), sum(counts.values())
    scaled = {t: 1 + n * spare // total for t, n in counts.items()}
    scaled[max(counts, key=lambda t: (counts[t], -t))] += (1 << SCALE_BITS) - sum(scaled.values())
    return scaled


class RangeCoder:
    """Encodes and decodes arrays of token ids under one frequency table."""

    def __init__(self, frequencies: dict[int, int]):
        tokens = np.array(sorted(frequencies), dtype=np.int64)
        freq = np.array([frequencies[t] for t in tokens.tolist()], dtype=np.uint64)
        self.freq = np.zeros(int(tokens.max(initial=0)) + 1, dtype=np.uint64)
        self.start = np.zeros_like(self.freq)
        self.freq[tokens] = freq
        self.start[tokens] = np.cumsum(freq) - freq
        self.token_at = np.repeat(tokens.astype(np.uint32), freq.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(words, states, word places): a state per lane and the place in ``words`` for each section."""
        freq, start = self.freq[ids], self.start[ids]
        states = np.full(LANES, LOWEST)
        chunks, written, saved = [], 0, []
        for at in reversed(range(0, len(ids), LANES)):
            f, c = freq[at : at + LANES], start[at : at + LANES]
            x = states[: len(f)]
            full = x >= (f << np.uint64(64 - SCALE_BITS))
            out = (x[full] & WORD).astype("<u4")
            chunks.append(out)
            written += len(out)
            x[full] >>= BITS_32
            whole = x // f
            x[:] = (whole << SCALE) + (x - whole * f) + c
            if at % SECTION_TOKENS == 0:
                saved.append((states.copy(), written))
        words = np.concatenate(chunks[::-1]) if chunks else np.zeros(0, "<u4")
        places = np.array([written - w for _, w in saved[::-1]], dtype=np.int64)
        return words, np.array([s for s, _ in saved[::-1]], dtype="<u8").reshape(-1, LANES), places

    def decode(self, words: np.ndarray, states: np.ndarray, place: int, n: int) -> np.ndarray:
        """``n`` ids from a section's states and its place in the word stream."""
        states, ids = states.astype(np.uint64), np.empty(n, dtype="<u4")
        words = words.astype(np.uint64)
        for at in range(0, n, LANES):
            x = states[: min(LANES, n - at)]
            slot = x & np.uint64((1 << SCALE_BITS) - 1)
            token = self.token_at[slot]
            ids[at : at + len(x)] = token
            x[:] = self.freq[token] * (x >> SCALE) + slot - self.start[token]
            low = np.flatnonzero(x < LOWEST)
            x[low] = (x[low] << BITS_32) | words[place : place + len(low)]
            place += len(low)
        return ids


def _token_runs(documents: DataFrame, spec: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Runs of whole documents in id order: part, first_token (in the part), ids of documents, lengths, tokens."""
    state = worker_state(documents.sparkSession, spec=spec)
    end = int(end_id).to_bytes(4, "little")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once(state, "encoder", lambda s: library_encoder(s["spec"]))
        part, first, size = partition_id(), 0, 0
        keys, lengths, coded = [], [], []

        def block() -> pa.RecordBatch:
            row = part, first, keys, lengths, zstandard.ZstdCompressor(level=1).compress(b"".join(coded))
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int64(), pa.list_(key_type), pa.list_(pa.int64()),
                                                        pa.binary()), strict=True)],
                ["part", "first_token", "documents", "lengths", "tokens"])

        for rows, texts in portions(batches, "text"):
            key_type = rows.column(0).type
            for key, ids in zip(rows.column(0).to_pylist(), encoder.encode(texts), strict=True):
                keys.append(key)
                coded.append(ids + end)
                lengths.append(len(ids) // 4 + 1)
                size += lengths[-1]
                if size >= BLOCK_TOKENS:
                    yield block()
                    first, size = first + size, 0
                    keys, lengths, coded = [], [], []
        if keys:
            yield block()

    id_type = documents.schema[id_col].dataType.simpleString()
    return (
        documents.select(F.col(id_col), F.col(text_col).alias("text"))
        .repartitionByRange(F.col(id_col).asc_nulls_first())
        .sortWithinPartitions(F.col(id_col).asc_nulls_first(), "text")
        .mapInArrow(tokenize, f"part int, first_token long, documents array<{id_type}>, lengths array<long>, tokens binary")
    )


def _tokens(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), "<u4")


def write_archive(documents: DataFrame, path: str, spec: str, end_id: int = 2,
                  id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every whole text, append ``end_id``, and write the archive to ``path``.

    Null texts count as empty. Documents with a null id come first; those that share an id
    follow each other in the order of their texts. Other columns are left out. An empty
    table gives an archive without blocks.
    """
    spark = documents.sparkSession
    runs = materialize(_token_runs(documents, spec, end_id, id_col, text_col))

    def count(batches):
        seen = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for packed in batch.column("tokens").to_pylist():
                n = np.bincount(_tokens(packed))
                if len(n) > len(seen):
                    seen, n = n, seen
                seen[: len(n)] += n
        tokens = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(seen[tokens])], ["token", "n"])

    counted = runs.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    frequencies = scale_frequencies({r["token"]: r["n"] for r in counted.collect()})  # at most one row per vocabulary entry
    spark.createDataFrame(list(frequencies.items()), "token long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    state = worker_state(spark, frequencies=frequencies)

    def encode(batches):
        coder = once(state, "coder", lambda s: RangeCoder(s["frequencies"]))
        for batch in batches:
            for i, packed in enumerate(batch.column("tokens").to_pylist()):
                ids = _tokens(packed)
                words, states, places = coder.encode(ids)
                sums = [zlib.crc32(ids[a : a + SECTION_TOKENS].tobytes()) for a in range(0, len(ids), SECTION_TOKENS)]
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    [*row.columns[:4], pa.array([words.tobytes()]), pa.array([states.tobytes()]),
                     pa.array([places.tolist()], pa.list_(pa.int64())), pa.array([sums], pa.list_(pa.int64()))],
                    [*row.schema.names[:4], "words", "states", "places", "checksums"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.schema.fields[:4])
    blocks = runs.mapInArrow(encode, f"{kept}, words binary, states binary, places array<long>, checksums array<long>")
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")


def read_archive(spark: SparkSession, path: str, id_col: str = "doc_id", digests: bool = False) -> DataFrame:
    """Decode an archive: one row per document with ``start`` (ids of all documents before it),
    ``n_tokens`` and its ``ids``, or with ``digests`` their ``ids_crc32`` (little-endian unsigned
    32-bit). A section whose checksum does not match stops the job."""
    blocks = spark.read.parquet(f"{path}/blocks")
    frequencies = {r["token"]: r["frequency"] for r in spark.read.parquet(f"{path}/frequencies").collect()}
    state = worker_state(spark, frequencies=frequencies)
    last = ("ids_crc32", pa.int64()) if digests else ("ids", pa.list_(pa.int64()))

    def decode(batches):
        coder = once(state, "coder", lambda s: RangeCoder(s["frequencies"]))
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            words, states = np.frombuffer(row["words"], "<u4"), np.frombuffer(row["states"], "<u8").reshape(-1, LANES)
            n, sections = sum(row["lengths"]), []
            for k, (place, checksum) in enumerate(zip(row["places"], row["checksums"], strict=True)):
                ids = coder.decode(words, states[k], place, min(SECTION_TOKENS, n - k * SECTION_TOKENS))
                if zlib.crc32(ids.tobytes()) != checksum:
                    raise ValueError(f"damaged section {k} of the block at token {row['first_token']} of part {row['part']}")
                sections.append(ids)
            ids, ends = np.concatenate(sections), np.cumsum(row["lengths"])
            each = [ids[e - m : e] for e, m in zip(ends, row["lengths"], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["documents"], key_type), pa.array([row["part"]] * len(each), pa.int32()),
                 pa.array(row["first_token"] + ends - row["lengths"]), pa.array(row["lengths"], pa.int64()),
                 pa.array([zlib.crc32(x.tobytes()) if digests else x for x in each], last[1])],
                [id_col, "part", "start_in_part", "n_tokens", last[0]])

    id_type = blocks.schema["documents"].dataType.elementType
    key_type = pa.int64() if id_type.simpleString() == "bigint" else pa.int32() if id_type.simpleString() == "int" else pa.string()
    rows = blocks.mapInArrow(decode, f"`{id_col}` {id_type.simpleString()}, part int, start_in_part long, n_tokens long, "
                                     f"{last[0]} {'long' if digests else 'array<long>'}")
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(parts), "part").select(
        id_col, (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", last[0])
