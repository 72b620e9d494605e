"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``edges`` (``node, root``) but the roots; a root is its component's smallest node.

    Large and small stars in turn: every node hands the smallest of its neighbours to the larger
    ones, then to the smaller ones, until nothing changes. No step gathers a node's neighbours.
    """
    edges, before = stored(edges.where("node <> root").distinct(), "edges"), None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        down = large.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).where("node <> root").distinct()
        down = stored(down, "edges")
        least = down.groupBy("node").agg(F.min("root").alias("least"))
        small = down.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(small.union(least.select("node", F.col("least").alias("root"))).distinct(), "edges")
    return edges


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
