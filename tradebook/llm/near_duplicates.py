"""Near copies: a join of documents whose sets of five-word runs are alike by Jaccard similarity.

Signatures of minimal hashes stand in a forest of prefix tries. Each document's matched prefixes are
shortened, more where few others share them, until the expected share of its partners that it meets
reaches the target. Documents that meet in this way hang together as a family, in which every pair is
compared exactly, block by block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.components import components
from tradebook.llm.hashes import run_hashes, word_hashes
from tradebook.llm.storage import fresh, numbered, stored

RUN = 5
SIMILARITY = 0.8
#: Tries in the forest, levels in each, and the expected share of pairs of the least similarity that meet.
TREES, LEVELS, RECALL = 16, 8, 0.998
#: Most documents, and about the most bytes of text, in one block of a family.
BLOCK_DOCS, BLOCK_BYTES = 400, 8_000_000
#: Bytes of a signature for one level.
_LABEL = 2

_rng = np.random.default_rng(40)
_FACTORS = _rng.integers(0, 2**31, (TREES * LEVELS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def depth_for(recall: float, similarity: float = SIMILARITY) -> int:
    """The deepest level at which ``recall`` of the pairs share a prefix in some trie."""
    depth = LEVELS
    while depth > 1 and 1 - (1 - similarity**depth) ** TREES < recall:
        depth -= 1
    return depth


def runs(text: str) -> np.ndarray:
    """The set of hashed runs of ``RUN`` words. A shorter text is one run, an empty one has none."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(RUN, max(len(words), 1))))


def _signature(found: np.ndarray) -> bytes:
    """For each trie, the labels from its root to its leaf: bits of minimal hashes."""
    # Half of each hash is enough here, and takes far less time to multiply.
    found = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(found), 2048):
        mixed = found[start : start + 2048] * _FACTORS
        mixed ^= mixed >> np.uint32(15)
        least = np.minimum(least, mixed.min(axis=1))
    # The least of many values has zeros on top, so labels are mixed from all bits.
    return (least * np.uint32(0x9E3779B1) >> np.uint32(32 - 8 * _LABEL)).astype(np.uint16).tobytes()


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, signatures = [], []
        for text in batch.column("text"):
            found = runs(text.as_py())
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            signatures.append(_signature(found) if len(found) else None)
        columns = [batch.column("doc_id"), batch.column("row"), batch.column("bytes"), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "bytes", "key", "signature"])


def _candidates(sets: DataFrame, recall: float) -> DataFrame:
    """``node, root``: sets that meet in the forest, each with the least set of a prefix they share.

    A set's prefixes are shortened step by step, the least crowded first and the longest of those,
    until ``recall`` of its partners of the least similarity are expected to share one. Prefixes that
    no other set has count for nothing, so a set with few partners goes down to the shortest length in
    every trie, while one in a crowd stops at longer prefixes.
    """
    shortest = max(depth_for(recall) - 1, 1)
    width = _LABEL * LEVELS
    paths = sets.select("key", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "signature").select(
        "key", "tree", F.expr(f"substring(signature, tree * {width} + 1, {width})").alias("path")
    )
    # Most sets share not even the shortest prefixes. They leave before the tries are built.
    trunks = paths.withColumn("trunk", F.substring("path", 1, _LABEL * shortest))
    shared = trunks.groupBy("tree", "trunk").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    met = stored(trunks.join(shared, ["tree", "trunk"]).select("key", "tree", "path"), "paths")

    steps = met.select("key", "tree", "path", F.explode(F.sequence(F.lit(shortest), F.lit(LEVELS))).alias("depth")).select(
        "key", "tree", "depth", F.expr(f"substring(path, 1, {_LABEL} * depth)").alias("prefix")
    )
    node = ["tree", "depth", "prefix"]
    nodes = steps.groupBy(*node).agg(F.min("key").alias("root"), F.count("*").alias("n")).where("n > 1")
    reached = stored(steps.join(nodes, node), "trie-nodes")

    # Missing a partner in all tries multiplies the chances of missing it in each, so their logarithms add up.
    found = lambda depth: -F.log(1 - F.pow(F.lit(SIMILARITY), depth))
    gain = found(F.col("depth")) - F.when(F.col("depth") < LEVELS, found(F.col("depth") + 1)).otherwise(0.0)
    crowd = F.floor(F.log2("n") / 3)
    before = Window.partitionBy("key").orderBy(crowd, F.desc("depth"), "tree").rowsBetween(Window.unboundedPreceding, -1)
    taken = reached.withColumn("found", F.coalesce(F.sum(gain).over(before), F.lit(0.0))).where(F.col("found") < -math.log(1 - recall))
    # A prefix that one set takes brings in all that share it.
    return reached.join(taken.select(*node).distinct(), node, "left_semi").select(F.col("key").alias("node"), "root").distinct()


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets of ``left`` with all of ``right``."""
    sizes = [len(s) for s in (*left, *right)]
    _, place, count = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    of, common = np.repeat(np.arange(len(sizes)), sizes), count[place] > 1
    column, of = (np.cumsum(count > 1) - 1)[place[common]], of[common]
    order = np.argsort(column, kind="stable")
    column, of = column[order], of[order]
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, (start, start + 4096)))
        held = np.zeros((len(sizes), 4096), dtype=np.float32)
        held[of[part], column[part] - start] = 1
        out += held[: len(left)] @ held[len(left) :].T
    return out


def _compared(group: pa.Table) -> pa.Table:
    """``node, root, links`` for the sets of two blocks of a family that have a partner in the other."""
    keys, copies, block = (group.column(c).to_pylist() for c in ("key", "copies", "block"))
    low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
    sets = [runs(text.as_py()) for text in group.column("text")]
    left = [i for i, b in enumerate(block) if b == low]
    right = [i for i, b in enumerate(block) if b == high]
    if not left or not right:
        return pa.table({"node": pa.array([], pa.binary()), "root": pa.array([], pa.binary()), "links": pa.array([], pa.int64())})
    both = _shared([sets[i] for i in left], [sets[i] for i in right])
    all_of = np.add.outer([len(sets[i]) for i in left], [len(sets[i]) for i in right]) - both
    near = both >= SIMILARITY * all_of - 1e-6
    if low == high:
        np.fill_diagonal(near, False)
    links, parent = [0] * len(keys), list(range(len(keys)))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for a, b in zip(*(x.tolist() for x in np.nonzero(near))):
        i, j = left[a], right[b]
        links[i] += copies[j]
        if low != high:
            links[j] += copies[i]
        first, second = sorted((top(i), top(j)), key=keys.__getitem__)
        parent[second] = first
    linked = [i for i, n in enumerate(links) if n]
    return pa.table(
        {
            "node": pa.array([keys[i] for i in linked], pa.binary()),
            "root": pa.array([keys[top(i)] for i in linked], pa.binary()),
            "links": pa.array([links[i] for i in linked], pa.int64()),
        }
    )


def _links(rows: DataFrame, sets: DataFrame, families: DataFrame) -> DataFrame:
    """Exact comparison of all sets of each family.

    A family is cut into blocks, and each pair of blocks meets in a task of its own, so a task's
    size is bounded however large the family is. Only sums and one link per set come out.
    """
    roots = families.select(F.col("root").alias("node"), "root").distinct()
    members = stored(families.union(roots).join(sets.drop("signature"), F.col("node") == F.col("key")).drop("node"), "families")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("bytes") / BLOCK_BYTES)).cast("int")
    sizes = members.groupBy("root").agg(blocks.alias("blocks"))
    placed = stored(
        members.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")), "families"
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Row numbers alone are so small that Spark can long filter the texts before it shuffles them.
    wanted = stored(placed.select("row"), "family-rows")
    return (
        rows.select("row", "text")
        .join(wanted, "row", "left_semi")
        .join(placed.drop("bytes"), "row")
        .withColumn("other", other)
        .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "key", "copies", "text")
        .groupBy("root", "low", "high")
        .applyInArrow(_compared, "node binary, root binary, links long")
    )


def near_copies(docs: DataFrame, recall: float = RECALL, row_id: str | None = None) -> DataFrame:
    """One row per document: ``row_id, doc_id, class_id, n_links, kept``.

    ``n_links`` counts the other documents of at least ``SIMILARITY`` that were found, equal ones
    included. Documents that links connect are a class, named by its smallest ``doc_id``; the first
    row with that id is the one kept. Null and empty texts have no links and a class of their own.
    Texts may be of any length, and an empty table gives no rows. ``row_id`` names a column that
    numbers the rows already.
    """
    if not row_id:
        docs, row_id = numbered(docs.select("doc_id", "text"), "row"), "row"
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(row_id).alias("row"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    signed = stored(
        rows.withColumn("bytes", F.octet_length("text").cast("long"))
        .select("doc_id", "row", "bytes", "text")
        .mapInArrow(_signed, "doc_id long, row long, bytes long, key binary, signature binary"),
        "signatures",
    )
    sets = stored(
        signed.where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.min(F.struct("row", "bytes", "signature")).alias("one"), F.count("*").alias("copies"))
        .select("key", "copies", "one.*"),
        "sets",
    )
    links = stored(_links(rows, sets, components(_candidates(sets, recall))), "links")
    classes = components(links.select("node", "root"))
    found = links.groupBy(F.col("node").alias("key")).agg(F.sum("links").alias("links"))
    marked = (
        signed.drop("signature", "bytes")
        .join(sets.select("key", "copies"), "key", "left")
        .join(found, "key", "left")
        .join(classes.select(F.col("node").alias("key"), "root"), "key", "left")
        .withColumn("class", F.coalesce("root", "key"))
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    firsts = marked.where("class IS NOT NULL AND (copies > 1 OR links > 0)").groupBy("class").agg(first)
    return marked.join(firsts, "class", "left").select(
        F.col("row").alias("row_id"),
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of :func:`near_copies`, with all its columns."""
    row_id = fresh("row_id", docs.columns)
    rows = numbered(docs, row_id)
    dropped = near_copies(rows, row_id=row_id).where("NOT kept").select(F.col("row_id").alias(row_id))
    return rows.join(stored(dropped, "copies"), row_id, "left_anti").drop(row_id)
