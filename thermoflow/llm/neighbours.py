"""Approximate nearest neighbours by inner product, with a small-world graph per shard.

Equal vectors are indexed once. Distinct vectors are dealt to shards of bounded size by a
hash, and each shard gets a hierarchical navigable small-world graph: flat arrays of
neighbour numbers per layer, nodes of higher layers first. Many nodes or queries move
through the graph together, one numpy step at a time. Every query visits all shards, whose
results are scored exactly and merged.

Shards grow with the table up to ``LARGEST_SHARD`` vectors, and larger ones are searched more
widely. Blocks of queries meet the shards in place, without a copy for each shard: a task
takes one block through a group of shards and keeps only the best results. Memory, shuffles
and disk space so stay in proportion to the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.session import materialize

SHARD_VECTORS = 8192
LARGEST_SHARD = 32768
#: Groups of shards; each gives at most k results for a query.
SHARD_GROUPS = 16
BLOCK_QUERIES = 4096
LINKS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 128
TOGETHER = 256


def dots(vectors: np.ndarray, rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner product of each query with its own rows of ``vectors``; missing rows (-1) get minus infinity."""
    found = np.matmul(vectors[rows], queries[:, :, None])[:, :, 0]
    found[rows < 0] = -np.inf
    return found


class Graph:
    """A layered graph over vectors lifted to one length, on which inner product orders like distance."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @staticmethod
    def lift(vectors: np.ndarray) -> np.ndarray:
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        extra = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
        return np.concatenate([vectors, extra[:, None]], axis=1).astype(np.float32)

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Layer sizes fall by a factor of ``LINKS``; the vectors must come in random order."""
        graph = cls(cls.lift(vectors), [])
        sizes = [len(vectors)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        for size in reversed(sizes):
            graph.add_layer(size, 2 * LINKS if size == len(vectors) else LINKS)
        return graph

    def add_layer(self, size: int, width: int) -> None:
        layer = np.full((size, width), -1, dtype=np.int32)
        above = list(self.layers)
        self.layers.append(layer)
        done = min(size, width + 1)
        for i in range(done):
            others = [j for j in range(done) if j != i]
            layer[i, : len(others)] = others
        while done < size:
            new = np.arange(done, min(size, done + min(done, TOGETHER)))
            queries = self.vectors[new]
            near, score = self.walk(layer, queries, self.enter(above, queries), BUILD_WIDTH)
            # The new nodes may also be close to one another.
            own = queries @ queries.T
            np.fill_diagonal(own, -np.inf)
            best = np.argsort(-own, axis=1)[:, :LINKS]
            near = np.concatenate([near, np.where(np.isinf(np.take_along_axis(own, best, 1)), -1, new[best])], axis=1)
            score = np.concatenate([score, np.take_along_axis(own, best, 1)], axis=1)
            layer[new] = self.spread(near, score, width)
            self.link_back(layer, new, width)
            done = int(new[-1]) + 1

    def spread(self, near: np.ndarray, score: np.ndarray, width: int) -> np.ndarray:
        """Of each row's candidates the closest ones that no closer pick is nearer to, then the closest others."""
        order = np.argsort(-score, axis=1, kind="stable")
        near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
        vectors = self.vectors[near]
        between = np.matmul(vectors, vectors.transpose(0, 2, 1))
        picked = np.zeros(near.shape, dtype=bool)
        covered = np.full(near.shape, -np.inf, dtype=np.float32)
        for i in range(near.shape[1]):
            pick = (near[:, i] >= 0) & (covered[:, i] < score[:, i]) & (picked.sum(axis=1) < width)
            picked[:, i] = pick
            covered[pick] = np.maximum(covered[pick], between[pick, i])
        rank = np.argsort(~picked, axis=1, kind="stable")[:, :width]
        return np.take_along_axis(near, rank, 1)

    def link_back(self, layer: np.ndarray, new: np.ndarray, width: int) -> None:
        """Add each new node to the lists of its neighbours, which are thinned out where they overflow."""
        target, source = layer[new].ravel(), np.repeat(new, width)
        target, source = target[target >= 0], source[target >= 0]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        most = min(int(counts.max(initial=0)), 4 * width)
        slots = np.arange(most)
        more = np.where(slots < counts[:, None], source[np.minimum(first[:, None] + slots, len(source) - 1)], -1)
        for at in range(0, len(nodes), TOGETHER):
            some = nodes[at : at + TOGETHER]
            added = more[at : at + TOGETHER].copy()
            added[(added[:, :, None] == layer[some][:, None, :]).any(axis=2)] = -1
            near = np.concatenate([layer[some], added], axis=1)
            layer[some] = self.spread(near, dots(self.vectors, near, self.vectors[some]), width)

    def enter(self, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
        """The node of the layers above that each query comes down to."""
        entry = np.zeros((len(queries), 1), dtype=np.int64)
        for layer in layers:
            entry = self.walk(layer, queries, entry, 4)[0][:, :1]
        return entry

    def walk(self, layer: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of one layer for the ``width`` nearest nodes of each query, in order."""
        rows = np.arange(len(queries))[:, None]
        met = np.zeros((len(queries), len(layer) + 1), dtype=bool)
        met[:, -1] = True  # where missing neighbours (-1) point
        near = np.concatenate([entry, np.full((len(queries), width - entry.shape[1]), -1)], axis=1)
        met[rows, near] = True
        score = dots(self.vectors, near, queries)
        open_ = near >= 0
        while open_.any():
            first = np.argsort(~open_, axis=1, kind="stable")[:, :4]
            chosen = np.where(np.take_along_axis(open_, first, 1), np.take_along_axis(near, first, 1), -1)
            np.put_along_axis(open_, first, False, 1)
            after = np.where(chosen[:, :, None] >= 0, layer[chosen], -1).reshape(len(queries), -1)
            after = np.sort(after, axis=1)
            after[:, 1:][after[:, 1:] == after[:, :-1]] = -1
            after[met[rows, after]] = -1
            met[rows, after] = True
            near = np.concatenate([near, after], axis=1)
            score = np.concatenate([score, dots(self.vectors, after, queries)], axis=1)
            open_ = np.concatenate([open_, after >= 0], axis=1)
            order = np.argsort(-score, axis=1, kind="stable")[:, :width]
            near, score, open_ = (np.take_along_axis(x, order, 1) for x in (near, score, open_))
        return near, score

    def search(self, queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
        """Numbers of the nearest nodes found for each query, nearest first; -1 where there are fewer."""
        lifted = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1).astype(np.float32)
        found = [self.walk(self.layers[-1], q, self.enter(self.layers[:-1], q), width)[0]
                 for q in (lifted[i : i + TOGETHER] for i in range(0, len(lifted), TOGETHER))]
        return np.concatenate(found)


def build_index(vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per shard: ``shard``, ``vectors`` (distinct, float32), ``ids`` (per vector its ``k + 1``
    smallest ids, enough for any list of k), ``sizes`` and ``links`` of the layers."""
    # Rows of one vector are cut to its smallest ids before the shuffle, however many copies there are.
    copies = Window.partitionBy(vector_col).orderBy(id_col)
    few = vectors.withColumn("_copy", F.dense_rank().over(copies)).where(F.col("_copy") <= k + 1)
    distinct = materialize(few.groupBy(vector_col).agg(F.sort_array(F.collect_set(id_col)).alias("ids")))
    count = distinct.count()
    shards = max(1, -(-count // max(SHARD_VECTORS, min(LARGEST_SHARD, count // SHARD_GROUPS))))

    def build(table: pa.Table) -> pa.Table:
        data = table.column("vector").combine_chunks().flatten().to_numpy().astype(np.float32).reshape(table.num_rows, -1)
        graph = Graph.build(data)
        return pa.table({
            "shard": table.column("shard")[:1], "vectors": pa.array([data.tobytes()]),
            "ids": pa.array([table.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
            "sizes": pa.array([[x for layer in graph.layers for x in layer.shape]], pa.list_(pa.int32())),
            "links": pa.array([b"".join(layer.tobytes() for layer in graph.layers)])})

    dealt = distinct.select(F.pmod(F.xxhash64(vector_col), F.lit(shards)).cast("int").alias("shard"), F.col(vector_col).alias("vector"), "ids")
    return materialize(dealt.repartitionById(shards, "shard").groupBy("shard").applyInArrow(
        build, "shard int, vectors binary, ids array<array<long>>, sizes array<int>, links binary"))


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, and without null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each query by inner product: ``query_id``, ``rank``, the id and ``score``.

    Both tables hold an id and a vector; all vectors must have the length of the others.
    Unusable vectors (see :func:`usable`) and null ids take no part. A query's own id is
    no result. Equal scores go by the smaller id, repeated rows count once, and there are
    fewer than ``k`` results where there are fewer candidates.
    """
    fit = F.col(id_col).isNotNull() & usable(F.col(vector_col))
    index = build_index(vectors.where(fit).select(id_col, vector_col), k, id_col, vector_col)
    asked = queries.where(fit).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).distinct()
    found = search_shards(index, query_blocks(asked), k, id_col)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def query_blocks(asked: DataFrame) -> DataFrame:
    """Rows of ``id`` and ``vector`` in blocks of about ``BLOCK_QUERIES``, one to a partition."""
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    dealt = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).repartitionById(blocks, "block")
    return materialize(dealt.groupBy("block").agg(F.collect_list(F.struct("id", "vector")).alias("queries")))


def search_shards(index: DataFrame, blocks: DataFrame, k: int, id_col: str = "vec_id") -> DataFrame:
    """The ``k`` best results of each query in each of at most ``SHARD_GROUPS`` groups of shards:
    ``query_id``, the id and ``score``."""

    def search(batches):
        best: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                data = np.frombuffer(row["vectors"], np.float32).reshape(len(row["ids"]), -1)
                shapes, links, layers = np.reshape(row["sizes"], (-1, 2)), np.frombuffer(row["links"], np.int32), []
                for shape in shapes:
                    layers.append(links[: shape.prod()].reshape(shape))
                    links = links[shape.prod() :]
                wanted = np.array([q["vector"] for q in row["queries"]], dtype=np.float64)
                # A walk of one width finds less in a larger graph.
                width = max(int(SEARCH_WIDTH * max(1, len(data) / 8192) ** 0.3), 2 * k)
                found = Graph(Graph.lift(data), layers).search(wanted, width)
                for q, query, nodes in zip(row["queries"], wanted, found, strict=True):
                    nodes = nodes[nodes >= 0]
                    scores = data[nodes].astype(np.float64) @ query
                    near = [(-s, i) for s, n in zip(scores.tolist(), nodes.tolist(), strict=True) for i in row["ids"][n] if i != q["id"]]
                    best[q["id"]] = sorted(best.get(q["id"], []) + near)[:k]
        out = [(q, i, -s) for q, near in best.items() for s, i in near]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in out], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
            ["query_id", id_col, "score"])

    pairs = index.coalesce(SHARD_GROUPS).crossJoin(blocks.hint("shuffle_replicate_nl"))
    return pairs.select("vectors", "ids", "sizes", "links", "queries").mapInArrow(
        search, f"query_id long, `{id_col}` long, score double")
