"""Order MinHash fingerprints, which tell how close texts are in edit distance.

Every letter k-mer of a text is numbered by its occurrence and hashed. The hashes fall into
``BANDS`` bands; each band picks its ``PICKED`` smallest, puts them in text order and hashes
that tuple. A band with too few, as short texts leave them, goes on with the text's other
k-mers in an order of its own, so every tuple tells of order. Texts with long common parts in the same order agree in many bands; the same
k-mers in another order do not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tasks import portions

KMER = 8
PICKED = 2
BAND_BITS = 6
BANDS = 1 << BAND_BITS
ODD_A, ODD_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    x = x * ODD_A
    x ^= x >> np.uint64(32)
    x *= ODD_B
    return x ^ (x >> np.uint64(29))


def sketch(text: str) -> np.ndarray:
    """16-bit tuple hash of each band; all 0 for an empty text."""
    letters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    out = np.zeros(BANDS, dtype=">u2")
    if not len(letters):
        return out
    n = max(1, len(letters) - KMER + 1)
    grams = np.zeros(n, dtype=np.uint64)
    for i in range(min(KMER, len(letters))):
        grams = grams * ODD_B + letters[i : i + n]
    # Sorting hash and position as one number numbers equal k-mers in text order.
    bits = np.uint64(n.bit_length())
    places = np.uint64((1 << int(bits)) - 1)
    grams = mix(grams)
    at = np.sort(((grams >> bits) << bits) | np.arange(n, dtype=np.uint64)) & places
    kmers = grams[at]
    first = np.flatnonzero(np.diff(kmers, prepend=kmers[0] + np.uint64(1)))
    occurrence = np.arange(n) - np.repeat(first, np.diff([*first, n]))
    hashed = mix(kmers + occurrence.astype(np.uint64) * ODD_A)
    order = np.sort(((hashed >> bits) << bits) | at)
    band = (order >> np.uint64(64 - BAND_BITS)).astype(np.int64)
    starts = np.searchsorted(band, np.arange(BANDS + 1))
    value = np.zeros(n, dtype=np.uint64)
    value[at] = hashed
    picks = np.full((BANDS, PICKED), n, dtype=np.int64)
    for k in range(PICKED):
        some = starts[:-1] + k < starts[1:]
        picks[some, k] = order[starts[:-1][some] + k] & places
    few = np.flatnonzero(np.diff(starts) < PICKED)[:, None].astype(np.uint64)
    if len(few):
        rank = mix(hashed + (few + np.uint64(1)) * ODD_B)
        rank[hashed >> np.uint64(64 - BAND_BITS) == few] = 0
        some = min(PICKED, n)
        picks[few[:, 0].astype(np.int64), :some] = at[np.argpartition(rank, some - 1, axis=1)[:, :some]]
    picks.sort(axis=1)
    value = np.append(value, np.uint64(0))
    tuples = np.zeros(BANDS, dtype=np.uint64)
    for k in range(PICKED):
        tuples = mix(tuples + value[picks[:, k]] + np.uint64(k + 1))
    out[:] = (tuples >> np.uint64(48)) | np.uint64(1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common k-mers: the share of agreeing bands, brought back from tuples to single picks."""
    used = (a > 0) | (b > 0)
    return float((a[used] == b[used]).mean() ** (1 / PICKED)) if used.any() else 1.0


def in_id_ranges(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows dealt to ranges of ascending ids and sorted in them, each range followed by the next one's first row.

    ``_range``, ``_after`` (the row belongs to the next range) and the two columns. Range
    bounds are quantiles of the ids, a few per shuffle partition; after the last range
    comes the first.
    """
    spark = documents.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(documents.approxQuantile(id_col, [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    width = max(1, round(len(cuts) ** 0.5))
    groups = [cuts[i : i + width] for i in range(0, len(cuts), width)]
    key = F.coalesce(F.col(id_col).cast("double"), F.lit(float("-inf")))

    def passed(bounds) -> F.Column:
        return F.size(F.filter(bounds, lambda c: c <= key))

    if groups:
        coarse = F.greatest(passed(F.array(*[F.lit(float(g[0])) for g in groups])), F.lit(1))
        fine = F.element_at(F.array(*[F.array(*[F.lit(float(c)) for c in g]) for g in groups]), coarse)
        number = (coarse - 1) * width + passed(fine)
    else:
        number = F.lit(0)
    docs = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), number.cast("int").alias("_range"))
    # A null id is smaller than any other; min() would skip it.
    heads = docs.groupBy("_range").agg(F.min(F.struct(F.col("_id").isNotNull(), "_id"))["_id"].alias("_id")).orderBy("_range").collect()
    before = [(h["_id"], heads[i - 1]["_range"]) for i, h in enumerate(heads)]  # one row per range
    before = spark.createDataFrame(before, f"_head {documents.schema[id_col].dataType.simpleString()}, _before int")
    copies = F.array(F.struct(F.col("_range"), F.lit(False).alias("_after")),
                     F.struct(F.col("_before").alias("_range"), F.lit(True).alias("_after")))
    joined = docs.join(F.broadcast(before), F.col("_id").eqNullSafe(F.col("_head")), "left")
    return (
        joined.select("_id", "_text", F.explode(F.filter(copies, lambda c: c["_range"].isNotNull())).alias("_copy"))
        .select("_copy.*", "_id", "_text")
        .repartition(ranges // 4, "_range")
        .sortWithinPartitions("_range", "_after", F.col("_id").asc_nulls_first(), "_text")
    )


def fingerprint_with_edits(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text, and a copy whose last quarter is replaced by the next document's start.

    Documents follow each other by id (null first, equal ids by text), the first after the
    last. Returns the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``: how like the text's
    fingerprint is to that of its edited copy and of the next document (0 to 1). Null
    texts count as empty. The id must be a number.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part, texts in portions(batches, "_text"):
            rows = []
            for number, after, key, text in zip(*(part.column(c).to_pylist() for c in ("_range", "_after", "_id")), texts, strict=True):
                if after and (last is None or last[0] != number):
                    continue  # an equal row has been taken already
                own = sketch(text)
                if last is not None and last[0] == number:
                    _, known, before, printed = last
                    kept = len(before) - len(before) // 4
                    edited = before[:kept] + text[: len(before) - kept]
                    other = printed if edited == before else sketch(edited)
                    rows.append((known, len(before), hashlib.sha256(edited.encode()).hexdigest(), printed.tobytes().hex(),
                                 other.tobytes().hex(), likeness(printed, other), likeness(printed, own)))
                last = None if after else (number, key, text, own)
            kinds = [part.column("_id").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, [id_col, *outputs])

    outputs = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    id_type = documents.schema[id_col].dataType.simpleString()
    return in_id_ranges(documents, id_col, text_col).mapInArrow(
        compare, f"`{id_col}` {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
