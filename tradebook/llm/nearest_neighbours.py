"""Approximate nearest neighbours by cosine: a small-world graph per shard, whose results are merged.

Every shard is a hierarchical navigable small world in flat arrays: a row of neighbour numbers for
each vector and layer. Vectors stand in random order, and each layer holds the first part of them,
so a vector's number tells its layers. A search starts at vector 0 and keeps the nearest found so
far on every layer down. Many vectors are searched for at once, step by step together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.storage import stored

#: About the most numbers in a shard's vectors, and in those of a block of queries.
SHARD_NUMBERS, QUERY_NUMBERS = 1 << 20, 1 << 20
#: Neighbours of a vector on the lowest layer, half as many above; each layer holds one in so many of the one below.
DEGREE, SHRINK = 32, 16
#: How many of the nearest are kept in view while a vector is put in, and while it is searched for.
BUILD_WIDTH, SEARCH_WIDTH = 40, 64
#: Vectors searched for together, and how many of the nearest each looks around from in one step.
_TOGETHER, _AROUND = 512, 4


def _best(numbers: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest scores of each row, highest first."""
    order = np.argsort(-scores, axis=1)[:, :count]
    return np.take_along_axis(numbers, order, 1), np.take_along_axis(scores, order, 1)


class Graph:
    """The vectors of a shard, of length 1, and their neighbours on each layer, the lowest first; -1 is none."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def of(cls, vectors: np.ndarray) -> Graph:
        """Puts vectors in by growing batches. Each meets those put in before and those of its batch."""
        sizes = [len(vectors)]
        while sizes[-1] > SHRINK:
            sizes.append(sizes[-1] // SHRINK)
        graph = cls(vectors, [np.full((size, DEGREE if not i else DEGREE // 2), -1, dtype=np.int32) for i, size in enumerate(sizes)])
        done = 0
        while done < len(vectors):
            to = min(len(vectors), done + max(1, min(done, _TOGETHER)))
            graph._insert(done, to)
            done = to
        return graph

    def _insert(self, start: int, end: int) -> None:
        wanted = self.vectors[start:end]
        mates = wanted @ wanted.T
        np.fill_diagonal(mates, -np.inf)
        near, scores = np.zeros((end - start, 1), dtype=np.int32), (wanted @ self.vectors[:1].T).astype(np.float32)
        for layer in reversed(self.layers):
            if start:
                near, scores = self._walk(layer, wanted, near, scores, BUILD_WIDTH)
            own = min(end, len(layer)) - start
            if own > 0:
                others, theirs = _best(np.broadcast_to(np.arange(start, start + own, dtype=np.int32), (own, own)), mates[:own, :own], BUILD_WIDTH)
                both = np.c_[near[:own], others], np.c_[scores[:own], theirs]
                if not start:
                    both = others, theirs
                self._link(layer, np.arange(start, start + own), *_best(*both, BUILD_WIDTH))

    def _link(self, layer: np.ndarray, nodes: np.ndarray, near: np.ndarray, scores: np.ndarray) -> None:
        """Joins the nodes with the most telling of the near ones, and those with them."""
        chosen = self._spread(near, scores, layer.shape[1])
        layer[nodes] = chosen
        source, target = np.repeat(nodes, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        olds, firsts, counts = np.unique(target, return_index=True, return_counts=True)
        if not len(olds):
            return
        # Those that very many new ones point to choose among them by similarity, as ever.
        for part in range(0, len(olds), _TOGETHER):
            own, width = olds[part : part + _TOGETHER], int(counts[part : part + _TOGETHER].max())
            at = firsts[part : part + _TOGETHER, None] + np.arange(width)
            new = np.where(np.arange(width) < counts[part : part + _TOGETHER, None], source[np.minimum(at, len(source) - 1)], -1)
            new[(new[:, :, None] == layer[own][:, None, :]).any(2)] = -1
            both = np.c_[layer[own], new].astype(np.int32)
            alike = np.einsum("nd,ncd->nc", self.vectors[own], self.vectors[both], optimize=True)
            alike[both < 0] = -np.inf
            layer[own] = self._spread(*_best(both, alike, BUILD_WIDTH), layer.shape[1])

    def _spread(self, near: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` of the near ones, nearest first, leaving out those that are nearer to one already chosen.

        What room is left goes to the nearest of those left out, so that crowded vectors stay joined.
        """
        near = np.where(np.isfinite(scores), near, -1)
        theirs = self.vectors[near]
        between = theirs @ theirs.transpose(0, 2, 1)
        taken, hidden = np.zeros(near.shape, dtype=bool), near < 0
        for i in range(near.shape[1]):
            taken[:, i] = ~hidden[:, i]
            hidden |= taken[:, i, None] & (between[:, i] > scores)
        rank = np.where(taken, 0, np.where(near < 0, 2, 1)) * near.shape[1] + np.arange(near.shape[1])
        order = np.argsort(rank, axis=1)[:, :count]
        out = np.full((len(near), count), -1, dtype=np.int32)
        out[:, : order.shape[1]] = np.take_along_axis(near, order, 1)
        return out

    def _walk(self, layer: np.ndarray, wanted: np.ndarray, near: np.ndarray, scores: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest found on a layer, walking on from ``near`` until nothing nearer comes up."""
        rows = np.arange(len(wanted))[:, None]
        seen = np.zeros((len(wanted), len(layer) + 1), dtype=bool)  # the last column stands for no neighbour
        seen[rows, near] = seen[:, -1] = True
        fresh = np.isfinite(scores)
        active = np.arange(len(wanted))
        pad = width - near.shape[1]
        if pad > 0:
            near = np.pad(near, ((0, 0), (0, pad)), constant_values=-1)
            scores = np.pad(scores, ((0, 0), (0, pad)), constant_values=-np.inf)
            fresh = np.pad(fresh, ((0, 0), (0, pad)))
        while len(active):
            own, open_ = near[active], fresh[active]
            order = np.argsort(~open_, axis=1, kind="stable")[:, :_AROUND]
            from_ = np.where(np.take_along_axis(open_, order, 1), np.take_along_axis(own, order, 1), -1)
            np.put_along_axis(open_, order, False, 1)
            found = np.where(from_[:, :, None] >= 0, layer[from_], -1).reshape(len(active), -1)
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[seen[active[:, None], found]] = -1
            seen[active[:, None], found] = True
            alike = (self.vectors[found] @ wanted[active][:, :, None])[:, :, 0]
            alike[found < 0] = -np.inf
            all_scores = np.c_[scores[active], alike]
            order = np.argsort(-all_scores, axis=1)[:, :width]
            near[active] = np.take_along_axis(np.c_[own, found], order, 1)
            scores[active] = np.take_along_axis(all_scores, order, 1)
            fresh[active] = np.take_along_axis(np.c_[open_, alike > -np.inf], order, 1)
            active = active[fresh[active].any(axis=1)]
        return near, scores

    def search(self, wanted: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
        """Numbers of the ``width`` nearest vectors found for each wanted one, nearest first, filled up with -1."""
        out = []
        for start in range(0, len(wanted), _TOGETHER):
            part = wanted[start : start + _TOGETHER]
            near, scores = np.zeros((len(part), 1), dtype=np.int32), part @ self.vectors[:1].T
            for layer in reversed(self.layers):
                near, scores = self._walk(layer, part, near, scores, width if layer is self.layers[0] else _AROUND)
            out.append(np.where(np.isfinite(scores), near, -1))
        return np.concatenate(out)


def _built(shard: pa.Table) -> pa.Table:
    """One row with a shard's graph, vectors and ids."""
    order = np.argsort(np.array([ids[0] for ids in shard.column("ids").to_pylist()]), kind="stable")
    order = np.random.default_rng(0).permutation(order)
    ids = shard.column("ids").take(pa.array(order)).to_pylist()
    vectors = _matrix(shard.column("vector"))[order]
    graph = Graph.of(_unit(vectors).astype(np.float32))
    return pa.table(
        {
            "length": shard.column("length")[:1],
            "shard": shard.column("shard")[:1],
            "ids": pa.array([np.concatenate(ids).astype(np.int64).tobytes()], pa.binary()),
            "copies": pa.array([np.array([len(own) for own in ids], dtype=np.int32).tobytes()], pa.binary()),
            "vectors": pa.array([vectors.tobytes()], pa.binary()),
            "layers": pa.array([[layer.tobytes() for layer in graph.layers]], pa.list_(pa.binary())),
        }
    )


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1. Dividing by the largest number first keeps squares from running over."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _searched(count: int, width: int):
    def searched(shard: pa.Table, queries: pa.Table) -> pa.Table:
        """The nearest of a shard for each query of a block."""
        if not shard.num_rows or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        one, length = shard.to_pylist()[0], queries.column("length")[0].as_py()
        vectors = np.frombuffer(one["vectors"]).reshape(-1, length)
        layers = [np.frombuffer(x, dtype=np.int32).reshape(-1, DEGREE // 2 if i else DEGREE) for i, x in enumerate(one["layers"])]
        graph = Graph(_unit(vectors).astype(np.float32), layers)
        copies = np.frombuffer(one["copies"], dtype=np.int32)
        held = np.arange(copies.max()) < copies[:, None]
        ids = np.zeros(held.shape, dtype=np.int64)
        ids[held] = np.frombuffer(one["ids"], dtype=np.int64)
        own_ids, wanted, out = queries.column("query_id").to_numpy(), _matrix(queries.column("vector")), []
        for start in range(0, len(wanted), _TOGETHER):
            own, part = own_ids[start : start + _TOGETHER], wanted[start : start + _TOGETHER]
            near = graph.search(_unit(part).astype(np.float32), max(width, 2 * count))
            lengths = np.linalg.norm(part, axis=1)[:, None] * np.linalg.norm(vectors, axis=1)[near]
            scores = np.einsum("qd,qnd->qn", part, vectors[near]) / lengths
            found = ids[near]
            usable = held[near] & (near >= 0)[:, :, None] & (found != own[:, None, None])
            scores = np.where(usable, scores[:, :, None], -np.inf).reshape(len(part), -1)
            found = found.reshape(len(part), -1)
            order = np.lexsort((found, -scores))[:, :count]
            found, scores = np.take_along_axis(found, order, 1), np.take_along_axis(scores, order, 1)
            usable = np.isfinite(scores)
            out.append((np.repeat(own, usable.sum(axis=1)), found[usable], scores[usable]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    return searched


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector, length`` of the rows with an id and a direction."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .withColumn("length", F.size("vector"))
    )


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``count`` nearest ``vectors`` found for each of ``queries``: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id, embedding``; other columns are ignored. ``score`` is the cosine in
    double precision, by which ``rank`` counts from 1; ties go to the smaller ``vec_id``. Rows with
    the query's own id are never among its neighbours. A larger ``width`` finds more of the true
    ones and takes longer.

    Rows without an id, and vectors that are null, zero, or hold nulls or numbers that are not
    finite, take no part. Vectors are only compared with those of the same length. Equal vectors
    stand in a graph once, with as many of the smallest ids as a result can show. Of queries that
    share an id, the one with the least vector counts. Empty tables give no rows.
    """
    copies = Window.partitionBy("length", "vector").orderBy("vec_id")
    distinct = stored(
        _usable(vectors)
        .withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= count + 1)
        .groupBy("length", "vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "vectors",
    )
    shards = distinct.groupBy("length").agg(F.ceil(F.count("*") * F.col("length") / SHARD_NUMBERS).cast("int").alias("shards"))
    # Building takes long for few bytes, so the number of tasks is fixed lest Spark merges them.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    graphs = stored(
        distinct.join(shards, "length")
        .withColumn("shard", F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int"))
        .repartition(tasks, "length", "shard")
        .groupBy("length", "shard")
        .applyInArrow(_built, "length int, shard int, ids binary, copies binary, vectors binary, layers array<binary>"),
        "graphs",
    )
    asked = _usable(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.struct("length", "vector")).alias("one"))
    asked = stored(asked.select("query_id", "one.*"), "queries")
    blocks = asked.groupBy("length").agg(F.ceil(F.count("*") * F.col("length") / QUERY_NUMBERS).cast("int").alias("blocks"))
    dealt = (
        asked.join(blocks, "length")
        .withColumn("block", F.pmod(F.xxhash64("query_id"), F.col("blocks")).cast("int"))
        .join(graphs.select("length", "shard"), "length")
    )
    dealt = dealt.toDF(*dealt.columns)  # its columns would pass for those of the other side
    sent = graphs.join(blocks, "length").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = (
        sent.groupBy("length", "shard", "block")
        .cogroup(dealt.groupBy("length", "shard", "block"))
        .applyInArrow(_searched(count, width), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
