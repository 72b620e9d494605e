"""Removal of passages that an earlier document already has, by difference-cover anchors.

``COVER`` holds six residues modulo ``PERIOD`` such that any two places, moved on together by some
number of words below ``PERIOD``, both lie on the cover. So short windows are hashed there alone,
about one in five, and still any two equal passages of ``PASSAGE`` words share an anchor. Around
shared anchors the match is extended: every window of full length that holds one is compared with
the windows of other documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.hashes import mixed, run_hashes, word_hashes
from tradebook.llm.storage import numbered

PASSAGE = 50
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Words of an anchor: what is left of a passage after the longest way to the cover.
ANCHOR = PASSAGE - PERIOD + 1
#: The place of documents without an id in the order of ids.
_LAST = 2**63 - 1

_WINDOWS = "key long, settled boolean, hit boolean, doc long, row long, at int"


def _windows(rows: list[tuple[int, int, np.ndarray, np.ndarray]], earlier_only: bool) -> pa.RecordBatch:
    """Rows of ``_WINDOWS`` for ``(doc, row, places, hashes)``, settled as far as the batch itself tells.

    Of the windows with one hash, only those of the smallest document have to meet those of other
    batches. The rest has been found in another document already: they are hits, and their key is
    their own place. So a passage that very many documents share doesn't gather its rows in one task.
    ``earlier_only``: only windows that an earlier document has are hits, else all shared ones.
    """
    sizes = [len(places) for _, _, places, _ in rows]
    doc = np.repeat(np.array([r[0] for r in rows], dtype=np.int64), sizes)
    row = np.repeat(np.array([r[1] for r in rows], dtype=np.int64), sizes)
    at = np.concatenate([np.empty(0, np.int32), *(r[2] for r in rows)]).astype(np.int32)
    key = np.concatenate([np.empty(0, np.uint64), *(r[3] for r in rows)])
    settled = hit = np.zeros(len(key), dtype=bool)
    if len(key):
        order = np.argsort(key)
        new = np.r_[True, key[order][1:] != key[order][:-1]]
        group = np.empty(len(key), dtype=np.int64)
        group[order] = np.cumsum(new) - 1
        least = np.minimum.reduceat(doc[order], np.flatnonzero(new))
        settled = doc > least[group]
        hit = settled if earlier_only else (np.maximum.reduceat(doc[order], np.flatnonzero(new)) > least)[group]
        own = mixed(row.astype(np.uint64) * np.uint64(1_000_003) + at.astype(np.uint64))
        key = np.where(settled, own, key)
    columns = [key.view(np.int64), settled, hit, doc, row, at]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "settled", "hit", "doc", "row", "at"])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    on_cover = np.isin(np.arange(PERIOD), COVER)
    for batch in batches:
        rows = []
        for doc, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "row", "text"))):
            words = word_hashes(text)
            if len(words) >= PASSAGE:
                hashes = run_hashes(words, ANCHOR)
                places = np.flatnonzero(on_cover[np.arange(len(hashes)) % PERIOD])
                rows.append((doc, row, places, hashes[places]))
        yield _windows(rows, earlier_only=False)


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of full length that hold a shared anchor."""
    for batch in batches:
        rows = []
        for doc, row, text, places in zip(*(batch.column(c) for c in ("doc", "row", "text", "places"))):
            if places.is_valid:
                hashes = run_hashes(word_hashes(text.as_py()), PASSAGE)
                anchors = places.values.to_numpy(zero_copy_only=False)
                around = _covered(np.maximum(anchors - (PASSAGE - ANCHOR), 0), anchors + 1, len(hashes))
                rows.append((doc.as_py(), row.as_py(), np.flatnonzero(around), hashes[around]))
        yield _windows(rows, earlier_only=True)


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, np.minimum(starts, size), 1)
    np.add.at(change, np.minimum(ends, size), -1)
    return np.cumsum(change[:-1]) > 0


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, removed, kept = [], [], []
        for text, places in zip(batch.column("text"), batch.column("places")):
            own = text.as_py().encode("utf-8", "replace").split()
            words.append(len(own))
            if places.is_valid:
                starts = places.values.to_numpy(zero_copy_only=False)
                stay = ~_covered(starts, starts + PASSAGE, len(own))
                own = [word for word, stays in zip(own, stay.tolist()) if stays]
            removed.append(words[-1] - len(own))
            kept.append(b" ".join(own).decode())
        columns = [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])


def _places(docs: DataFrame, found: Callable, test: str) -> DataFrame:
    """``row, places`` of the windows that ``found`` makes and that pass ``test`` among those of equal hash."""
    same = Window.partitionBy("settled", "key")
    windows = docs.mapInArrow(found, _WINDOWS).withColumns({"least": F.min("doc").over(same), "most": F.max("doc").over(same)})
    return windows.where(f"hit OR {test}").groupBy("row").agg(F.collect_list("at").alias("places"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, text``, the words left joined by one space.

    A word goes if a window of ``PASSAGE`` words around it also stands in a document with a smaller
    ``doc_id``, as the texts came in. Null ids count as the largest; documents that share an id take
    nothing from each other. Null texts have no words. Texts may be of any length, and an empty table
    gives no rows.
    """
    rows = numbered(docs.select("doc_id", "text"), "row").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
        "row",
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    anchors = _places(rows, _anchors, "least < most")
    # Both joins read the texts dealt out by row, so Spark shuffles them once.
    windows = _places(rows.join(anchors, "row", "left"), _extended, "least < doc")
    return rows.join(windows, "row", "left").mapInArrow(_removed, "doc_id long, n_words long, n_removed long, text string")
