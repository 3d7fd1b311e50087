"""Near-duplicate groups from SimHash fingerprints, searched with vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to a pivot. By the
triangle inequality a fingerprint within ``max_bits`` of another lies on the same side of
every split, or within ``max_bits`` of its radius. The top of the tree, fitted on a
bounded sample, deals all distinct fingerprints to shards; one near a boundary also
visits the shards beyond it. Each shard continues the tree over its own fingerprints and
compares the few that no split separates, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from thermoflow.llm.components import connected_components
from thermoflow.llm.tasks import partition_id, portions
from thermoflow.session import job_folder

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SHARD_FINGERPRINTS = 20_000
SAMPLE_FINGERPRINTS = 50_000
LEAF_FINGERPRINTS = 256
PAIR_BUFFER = 1 << 21


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """64-bit SimHash: each bit is set if it is in over half of the shingle hashes (as a signed number).

    Words are separated by ASCII white space, with A-Z in lower case; a text with fewer
    words than a shingle is one shingle, and a text without words gives 0.
    """
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(documents: DataFrame, keep: list[str], text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """The columns ``keep`` with ``_row``, a number for each row, and ``_fingerprint``.

    The numbers depend on the tasks that read the table: write the result before using
    them. Null texts count as empty.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = partition_id() << 40
        for part, texts in portions(batches, text_col):
            prints = pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())
            numbers = pa.array(np.arange(row, row + len(texts)))
            row += len(texts)
            yield pa.RecordBatch.from_arrays([*map(part.column, keep), numbers, prints], [*keep, "_row", "_fingerprint"])

    schema = StructType([*(documents.schema[c] for c in keep), StructField("_row", LongType()), StructField("_fingerprint", LongType())])
    return documents.mapInArrow(add, schema)


def distances(prints: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints ^ pivot)


def choose_split(prints: np.ndarray, max_bits: int) -> tuple[np.uint64, int] | None:
    """A pivot and radius that part the fingerprints well and leave few near the boundary."""
    best = None
    step = max(1, len(prints) // 8)
    for pivot in prints[::step][:8]:
        counts = np.bincount(distances(prints[:: max(1, len(prints) // 4096)], pivot), minlength=65)
        inside = np.cumsum(counts)
        total = inside[-1]
        radii = np.flatnonzero((inside >= 0.2 * total) & (inside <= 0.8 * total))
        for radius in radii.tolist():
            near = inside[min(64, radius + max_bits)] - (inside[radius - max_bits] if radius >= max_bits else 0)
            share = inside[radius] / total
            cost = (1 + near / total) * (1 + abs(share - 0.5))
            if best is None or cost < best[0]:
                best = (cost, pivot, radius)
    return best and best[1:]


def fit_tree(sample: np.ndarray, shards: int, max_bits: int) -> list:
    """The top of the tree: ``[pivot, radius, inside, outside]`` nodes and ``[shard]`` leaves."""
    made = 0

    def grow(prints: np.ndarray, shards: int) -> list:
        nonlocal made
        split = choose_split(prints, max_bits) if shards > 1 and len(prints) > 1 else None
        if split is None:
            made += 1
            return [made - 1]
        inside = distances(prints, split[0]) <= split[1]
        share = min(shards - 1, max(1, round(shards * inside.mean())))
        return [*split, grow(prints[inside], share), grow(prints[~inside], shards - share)]

    return grow(sample, shards)


def route(tree: list, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shard, fingerprint, is it at home there): the home shard of each and the earlier ones it must visit."""
    out = []

    def walk(node: list, prints: np.ndarray, home: np.ndarray) -> None:
        if not len(prints):
            return
        if len(node) == 1:
            out.append((np.full(len(prints), node[0]), prints, home))
            return
        pivot, radius, inside, outside = node
        d = distances(prints, pivot).astype(np.int64)
        # A pair across a boundary is found where its inner side lives, so only outer ones visit.
        near = d <= radius + max_bits
        walk(inside, prints[near], home[near] & (d[near] <= radius))
        beyond = (d > radius) | (~home & (d > radius - max_bits))
        walk(outside, prints[beyond], home[beyond])

    walk(tree, prints, np.ones(len(prints), dtype=bool))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, int), prints, prints > 0)


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked entries the smallest label that they reach."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def link_shard(prints: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the index of the first one in its local group; links join home ones to all."""
    labels = np.arange(len(prints))
    buffer, held = [], 0

    def flush() -> None:
        nonlocal buffer, held
        if buffer:
            merge_labels(labels, *map(np.concatenate, zip(*buffer, strict=True)))
        buffer, held = [], 0

    def search(members: np.ndarray, visitors: np.ndarray) -> None:
        nonlocal held
        split = choose_split(prints[members], max_bits) if len(members) > LEAF_FINGERPRINTS else None
        if split is None:
            step = max(1, PAIR_BUFFER // max(1, len(members)))
            for at in range(0, len(visitors), step):
                some = visitors[at : at + step]
                v, m = np.nonzero(np.bitwise_count(prints[some, None] ^ prints[members]) <= max_bits)
                v, m = some[v], members[m]
                apart = v != m
                buffer.append((v[apart], m[apart]))
                held += int(apart.sum())
                if held >= PAIR_BUFFER:
                    flush()
            return
        pivot, radius = split
        d = distances(prints[members], pivot).astype(np.int64)
        e = distances(prints[visitors], pivot).astype(np.int64)
        search(members[d <= radius], visitors[e <= radius + max_bits])
        search(members[d > radius], visitors[e > radius - max_bits])

    search(np.flatnonzero(home), np.arange(len(prints)))
    flush()
    return labels


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints at most ``max_bits`` apart into groups.

    ``prints`` holds distinct non-null values in ``_fingerprint``. Each shard returns at
    most one link per fingerprint, however many pairs are close.
    """
    total = prints.count()
    shards = -(-total // SHARD_FINGERPRINTS)
    chance = min(1.0, SAMPLE_FINGERPRINTS / max(1, total))
    drawn = prints.where((F.xxhash64("_fingerprint", F.lit(1)) % 1_000_000 + 1_000_000) % 1_000_000 < chance * 1_000_000)
    sample = np.array([r[0] for r in drawn.collect()] if shards > 1 else [], dtype=np.int64).view(np.uint64)
    tree = fit_tree(np.sort(sample), shards, max_bits)

    def deal(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            shard, value, home = route(tree, values, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(value.view(np.int64)), pa.array(home)],
                                             ["shard", "value", "home"])

    def link(table: pa.Table) -> pa.Table:
        values = table.column("value").to_numpy()
        order = np.argsort(values)
        values = values[order]
        first = values[link_shard(values.view(np.uint64), table.column("home").to_numpy()[order], max_bits)]
        apart = first != values
        return pa.table({"a": values[apart], "b": first[apart]})

    dealt = prints.select("_fingerprint").mapInArrow(deal, "shard long, value long, home boolean")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The id, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable over fingerprints at most ``max_bits``
    apart. Null texts count as empty; all texts without words form one group. Rows with a
    null id keep it, and get a null component only if no row of their group has an id.
    Repeated rows stay. An empty table gives no rows.
    """
    printed = _written(with_fingerprints(documents.select(id_col, text_col), [id_col], text_col, shingle_words))
    named = _group_minimum(printed, F.col(id_col), max_bits)
    return printed.join(named, "_fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("_fingerprint")), 16, "0").alias("fingerprint"), F.col("_least").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with the smallest id.

    Rows with a null id are kept only where their group has no other; of rows that share
    the id, one stays.
    """
    printed = _written(with_fingerprints(documents, documents.columns, text_col, shingle_words))
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("_row"))
    kept = _group_minimum(printed, order, max_bits).select(F.col("_least._row").alias("_row")).distinct()
    return printed.join(kept, "_row", "left_semi").drop("_row", "_fingerprint")


def _written(df: DataFrame) -> DataFrame:
    path = f"{job_folder(df.sparkSession, 'simhash')}/documents"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _group_minimum(printed: DataFrame, value, max_bits: int) -> DataFrame:
    """(``_fingerprint``, ``_least``): the smallest value in the near-duplicate group of each fingerprint."""
    distinct = printed.groupBy("_fingerprint").agg(F.min(value).alias("_first"))
    stars = connected_components(fingerprint_links(distinct, max_bits))
    grouped = distinct.join(stars, distinct["_fingerprint"] == stars["node"], "left").select(
        "_fingerprint", "_first", F.coalesce("component", "_fingerprint").alias("_group"))
    least = grouped.groupBy("_group").agg(F.min("_first").alias("_least"))
    return grouped.join(least, "_group").select("_fingerprint", "_least")
