"""Nearest neighbours against brute force, and chat snapshots against a plain prefix rule."""

import numpy as np
import pytest

from thermoflow.llm import chat, neighbours


def plain_nearest(rows, query, vector, k):
    vector = np.array(vector, dtype=np.float64)
    scores = {(i, -float(np.array(v, dtype=np.float32).astype(np.float64) @ vector)) for i, v in rows if i != query}
    return [i for i, _ in sorted(scores, key=lambda r: (round(r[1], 12), r[0]))[:k]]


def test_recall_over_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16))
    data = (centres[draw.integers(0, 12, 2000)] + 0.3 * draw.normal(size=(2000, 16))) * draw.uniform(0.5, 2, size=(2000, 1))
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(data)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    want = {q: plain_nearest(rows, q, v, 10) for q, v in rows if q % 20 == 0}
    assert found.keys() == want.keys()
    assert np.mean([len(set(found[q]) & set(want[q])) / 10 for q in want]) > 0.95


def test_results_to_merge_do_not_grow_with_the_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 50)
    monkeypatch.setattr(neighbours, "LARGEST_SHARD", 50)
    monkeypatch.setattr(neighbours, "SHARD_GROUPS", 4)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 15)
    data = np.random.default_rng(5).normal(size=(1000, 8)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<float>")
    index = neighbours.build_index(df, k=5)
    assert index.count() == 20
    asked = df.where("vec_id % 20 = 0").selectExpr("vec_id AS id", "embedding AS vector")
    found = neighbours.search_shards(index, neighbours.query_blocks(asked), k=5)
    assert found.count() == 50 * 5 * 4
    assert "SortMergeJoin" not in found._jdf.queryExecution().toString()


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [None, 1.0]), (None, [1.0, 1.0]),
            (5, [2.0, 1.0]), (5, [2.0, 1.0]), (6, [-1.0, 0.0]), *((i, [1.0, 1.0]) for i in range(10, 40))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(df, df, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found.keys() == {0, 5, 6, *range(10, 40)}
    assert found[0] == [(5, 2.0), (10, 1.0), (11, 1.0), (12, 1.0), (13, 1.0)]
    assert found[12] == [(5, 3.0), (10, 2.0), (11, 2.0), (13, 2.0), (14, 2.0)]
    assert neighbours.nearest(df.where("vec_id = 2"), df, k=5).count() == 0
    assert [r.vec_id for r in neighbours.nearest(df.where("vec_id in (0, 6)"), df.where("vec_id = 0"), k=5).collect()] == [6]


# Made-up chat turns; each list is one logged conversation.
CHATS = {
    1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["hi", "hello", "bye"], 5: ["hello"], 6: ["hi", "other"],
    7: [None, "x"], 8: [None], None: ["hi", "hello"], 9: [""],
}


@pytest.mark.parametrize("run", [1, 1024])
def test_only_the_longest_snapshots_stay(spark, monkeypatch, run):
    monkeypatch.setattr(chat, "RUN_TURNS", run)
    rows = [(c, i, ["user", "assistant"][i % 2], t, "clash") for c, texts in CHATS.items() for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:5], "conv_id long, turn long, role string, text string, learn string")
    assert {r.conv_id for r in chat.maximal_conversations(df).collect()} == {3, 5, 6, 7, 9}
    shown = sorted((r.turn, r.formatted, r.learn) for r in chat.format_chats(df).where("conv_id = 3").collect())
    assert shown == [(0, "<|user|>\nhi\n<|end|>\n", False), (1, "<|assistant|>\nhello\n<|end|>\n", True), (2, "<|user|>\nbye\n<|end|>\n", False)]
    assert chat.format_chats(df.where("turn < 0")).count() == 0
