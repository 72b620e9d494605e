"""Document quality by attention over passages.

Every passage of a text is encoded on its own; gated attention weighs the encodings, and the
weighted sum is scored. Labels belong to whole documents, so training also learns which passages
give a document away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a fit uses; they are those with the smallest hash of their id.
MOST_LABELLED = 4000
#: Bytes of a passage, buckets of its byte pairs, and size of its encoding.
PASSAGE, BUCKETS, WIDTH = 1024, 128, 24
_BLOCK = 1024 * PASSAGE
#: Byte pairs at which a passage counts half.
_LITTLE = 100


@dataclass
class Model:
    """Weights by name; ``None`` when there was nothing to learn from, which gives every text 0.5."""

    weights: dict[str, np.ndarray] | None

    def score(self, text: str) -> float:
        if self.weights is None:
            return 0.5
        w = self.weights
        hidden = np.concatenate([np.tanh(x @ w["encode"] + w["shift"]) for x in passages(text)])
        gate = np.tanh(hidden @ w["value"]) / (1 + np.exp(-hidden @ w["gate"]))
        weight = gate @ w["attend"]
        weight = np.exp(weight - weight.max())
        return float(1 / (1 + np.exp(-(weight @ hidden / weight.sum() @ w["judge"] + w["bias"][0]))))


def passages(text: str) -> Iterator[np.ndarray]:
    """Blocks of rows, one for each passage.

    A row has the square root of each bucket's share of the byte pairs, the share of words that the
    passage had before, and the share of words that equal the word before them. Short passages say
    little, so their rows shrink towards that of an empty text, which is all zeros.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    for start in range(0, max(len(data), 1), _BLOCK):
        block = data[start : start + _BLOCK].astype(np.int64)
        count = max(1, -(-len(block) // PASSAGE))
        pairs = (block[:-1] * 37 + block[1:]) % BUCKETS + np.arange(max(len(block) - 1, 0)) // PASSAGE * BUCKETS
        found = np.bincount(pairs, minlength=count * BUCKETS).reshape(count, BUCKETS).astype(np.float32)
        total = found.sum(axis=1, keepdims=True)
        rows = np.empty((count, BUCKETS + 2), dtype=np.float32)
        rows[:, :BUCKETS] = np.sqrt(found / np.maximum(total, 1))
        for i in range(count):
            at = start + i * PASSAGE
            words = data[at : min(at + PASSAGE, start + len(block))].tobytes().split()
            rows[i, BUCKETS] = 1 - len(set(words)) / max(len(words), 1)
            rows[i, BUCKETS + 1] = sum(map(eq, words, words[1:])) / max(len(words), 1)
        yield rows * (total / (total + _LITTLE))


def train(bags: list[np.ndarray], labels: np.ndarray, steps: int = 400, rate: float = 0.02, seed: int = 3) -> Model:
    """Fits by Adam over all bags at once. A bag holds the passages of one document."""
    if not bags:
        return Model(None)
    rng, x, y = np.random.default_rng(seed), np.concatenate(bags), labels.astype(np.float32)
    sizes = np.array([len(bag) for bag in bags])
    starts, of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)
    shapes = {"encode": (BUCKETS + 2, WIDTH), "shift": (WIDTH,), "value": (WIDTH, WIDTH), "gate": (WIDTH, WIDTH), "attend": (WIDTH,), "judge": (WIDTH,), "bias": (1,)}
    w = {k: (rng.standard_normal(s) / np.sqrt(s[0]) if k not in ("shift", "bias") else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        hidden = np.tanh(x @ w["encode"] + w["shift"])
        value, gate = np.tanh(hidden @ w["value"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
        weight = (value * gate) @ w["attend"]
        weight = np.exp(weight - np.maximum.reduceat(weight, starts)[of])
        weight /= np.add.reduceat(weight, starts)[of]
        bag = np.add.reduceat(weight[:, None] * hidden, starts)
        error = (1 / (1 + np.exp(-(bag @ w["judge"] + w["bias"]))) - y) / len(y)
        to_hidden = (error[:, None] * w["judge"])[of]
        to_weight = (hidden * to_hidden).sum(axis=1)
        to_weight = weight * (to_weight - np.add.reduceat(weight * to_weight, starts)[of])
        to_value = to_weight[:, None] * w["attend"] * gate * (1 - value**2)
        to_gate = to_weight[:, None] * w["attend"] * value * gate * (1 - gate)
        to_hidden = to_hidden * weight[:, None] + to_value @ w["value"].T + to_gate @ w["gate"].T
        to_hidden *= 1 - hidden**2
        slopes = {
            "encode": x.T @ to_hidden,
            "shift": to_hidden.sum(axis=0),
            "value": hidden.T @ to_value,
            "gate": hidden.T @ to_gate,
            "attend": (value * gate).T @ to_weight,
            "judge": bag.T @ error,
            "bias": error.sum(keepdims=True),
        }
        for k, slope in slopes.items():
            slope = slope + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            w[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return Model(w)


def held_out() -> Column:
    """Whether a document's label is kept back for measuring, which a third of the ids are."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Model:
    """Learns from ``labels`` (``doc_id, quality``), of which at most ``most`` documents are used.

    Null ids and labels don't count; a document with several labels has the lowest. Only the
    passages' counts of the chosen documents reach the Spark driver.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [np.concatenate(list(passages(text.as_py() or ""))).astype(np.float16).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(bags, pa.binary())], ["doc_id", "quality", "bag"])

    rows = texts.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text").mapInArrow(
        encoded, "doc_id long, quality int, bag binary"
    )
    found = sorted((r.doc_id, r.quality, bytes(r.bag)) for r in rows.collect())
    bags = [np.frombuffer(bag, dtype=np.float16).astype(np.float32).reshape(-1, BUCKETS + 2) for _, _, bag in found]
    return train(bags, np.array([quality > 0 for _, quality, _ in found]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for each row; null texts are scored as empty ones."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double")


def accepted(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(text.as_py() or "") >= least for text in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
