"""Importance resampling: draw documents that look like those of a target set.

Texts become counts of hashed word runs. A scanner finds the runs: all separators are first
collapsed to single spaces, then overlapping matches give each run's span, whose bytes are hashed
as they stand. How much commoner a bucket is in the target than in the documents is its gain; a
document's weight is the sum over its runs. Gumbel noise on top of the weights and a cut at the
highest scores draw without replacement, in proportion to the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.llm.storage import stored
from tradebook.operators.ordering import with_position

#: Buckets that runs are hashed to; the most words in a run.
BUCKETS, LONGEST = 10_000, 1
#: Of the documents with so many words at least, so many in a hundred are drawn.
LEAST_WORDS, PERCENT = 20, 10
SEED = 2024


def _letter(byte: int) -> int:
    """Lower case for A-Z, a space for all else in ASCII but letters and digits."""
    character = chr(byte)
    return ord(character.lower()) if byte > 127 or character.isalnum() and byte < 128 else 32


_LETTERS = bytes(byte if byte > 127 else _letter(byte) for byte in range(256))


def run_buckets(text: bytes, longest: int, buckets: int) -> tuple[int, list[int]]:
    """The number of words in a text in UTF-8, and the bucket of each run of 1 to ``longest`` words."""
    words = text.translate(_LETTERS).split()
    spaced, found = b" %b " % b" ".join(words), []
    for size in range(1, longest + 1):
        run = regex.compile(rb" [^ ]+" * size + rb"(?= )")
        spans = (match.span() for match in run.finditer(spaced, overlapped=True))
        found += [zlib.crc32(spaced[start + 1 : end]) % buckets for start, end in spans]
    return len(words), found


def _hashed(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id, n_words, n_features, buckets``: the buckets of each row's runs, packed as 32-bit numbers."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sizes, packed = [], [], []
            for text in batch.column("text"):
                count, found = run_buckets(text.as_py() or b"", longest, buckets)
                words.append(count)
                sizes.append(len(found))
                packed.append(np.array(found, dtype=np.uint32).tobytes())
            columns = [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "buckets"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, n_words long, n_features long, buckets binary")


def _totals(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many runs each bucket holds. Tasks add up their own rows first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for packed in batch.column("buckets"):
                total += np.bincount(np.frombuffer(packed.as_py(), dtype=np.uint32), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    rows = hashed.select("buckets").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for row in rows.collect():  # one row for each bucket at most
        out[row.bucket] = row.n
    return out


def gains(in_docs: np.ndarray, in_target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much commoner each bucket is in the target, rounded down.

    Every bucket counts one more run than it has on either side.
    """
    size, all_docs, all_target = len(in_docs), float(in_docs.sum()), float(in_target.sum())
    shares = ((in_target + 1.0) * (all_docs + size)) / ((in_docs + 1.0) * (all_target + size))
    return np.array([math.floor(1000 * math.log(share)) for share in shares.tolist()], dtype=np.int64)


def _weighted(hashed: DataFrame, gain: np.ndarray) -> DataFrame:
    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gain[np.frombuffer(packed.as_py(), dtype=np.uint32)].sum()) for packed in batch.column("buckets")]
            columns = [batch.column(name) for name in ("doc_id", "n_words", "n_features")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    return hashed.mapInArrow(weighted, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, the same for a document in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_features, weight, score, rank``.

    ``rank`` counts from 1 for the documents drawn, highest score first, and is null for the others.
    Ties go to the smaller ``doc_id``, and rows without an id come last among them. Rows that repeat
    an id share its noise and are drawn each on its own. Null and empty texts have no runs, weigh
    nothing and are never drawn unless ``least_words`` is 0. Texts may be of any length. An empty
    ``target`` or empty ``docs`` count as no runs. Other columns are ignored.
    """
    hashed = stored(_hashed(docs, longest, buckets), "runs")
    # A text of the target needs no id, and any table with texts will do.
    wanted = _hashed(target.select(F.lit(None).alias("doc_id"), "text"), longest, buckets)
    scored = _weighted(hashed, gains(_totals(hashed, buckets), _totals(wanted, buckets)))
    scored = stored(scored.withColumn("score", F.col("weight") + _noise(seed)), "scores")
    long_enough = F.col("n_words") >= least_words
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.desc("weight"), F.desc("n_features"), F.desc("n_words")]
    ranked = with_position(scored.where(long_enough), order, "rank")
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
