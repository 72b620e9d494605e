"""Nearest neighbours against brute force."""

import numpy as np
import pytest

from tradebook.llm import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def _brute_force(rows, queries, count):
    """``(query_id, vec_id)`` for the nearest of each query, ties to the smaller id."""
    usable = [(i, np.array(v, dtype=np.float64)) for i, v, *_ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for own, vector in usable:
        if own in queries:
            scores = [(-round(float(v @ vector / np.linalg.norm(v) / np.linalg.norm(vector)), 12), i) for i, v in usable if i != own and len(v) == len(vector)]
            out[own] = [i for _, i in sorted(scores)[:count]]
    return out


def _found(table):
    out = {}
    for row in sorted(table.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(row.query_id, []).append(row.vec_id)
    return out


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist(), "x") for i in range(60)]
    rows += [(100 + i, [1.0] * 8, "copy") for i in range(20)]
    rows += [(None, [1.0] * 8, None), (200, None, None), (201, [0.0] * 8, None), (202, [1.0] * 7 + [None], None)]
    rows += [(203, [1.0] * 7 + [float("nan")], None), (204, [1.0] * 7 + [float("inf")], None), (205, [], None), (206, [1.0, 2.0], None), (207, [2.0, 1.0], None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    asked = {0, 7, 50, 100, 119, 200, 201, 202, 203, 204, 205, 206}
    got = _found(nearest_neighbours.nearest(vectors, vectors.where(vectors.vec_id.isin(*asked)), 5))
    assert got == _brute_force(rows, asked, 5)
    assert got[119] == [100, 101, 102, 103, 104] and got[206] == [207]


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], "x")], SCHEMA)
    assert nearest_neighbours.nearest(rows, rows.limit(0)).count() == 0
    assert nearest_neighbours.nearest(rows.limit(0), rows).count() == 0
    assert nearest_neighbours.nearest(rows, rows).count() == 0


@pytest.mark.parametrize("numbers", [nearest_neighbours.SHARD_NUMBERS, 64 * 500])
def test_recall(spark, data_dir, monkeypatch, numbers):
    monkeypatch.setattr(nearest_neighbours, "SHARD_NUMBERS", numbers)
    vectors = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    true = _brute_force(rows, {i for i, _ in rows if i % 50 == 0}, 5)
    got = _found(nearest_neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5))
    assert sum(len(set(got[i]) & set(near)) for i, near in true.items()) >= 0.97 * sum(map(len, true.values()))


def test_recall_in_a_crowded_graph():
    """Clusters of near copies, which part a graph most easily."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(100, 32))
    vectors = (centres[rng.integers(0, 100, 6000)] + 0.05 * rng.normal(size=(6000, 32))).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = nearest_neighbours.Graph.of(vectors)
    true = np.argsort(-(vectors[:200] @ vectors.T), axis=1)[:, :6]
    got = graph.search(vectors[:200])[:, :6]
    assert np.mean([len(set(a) & set(b)) / 6 for a, b in zip(true.tolist(), got.tolist())]) > 0.95
