"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Byte offsets at which tokens of both end cut a text into groups; all tokens of a group are linked
in pairs. Links stand in an inverted index: for each pair and block of documents, a compressed
bitmap of the documents that hold it, and a plane for each binary digit of how often they hold it
beyond once. The bits of a pair's bitmaps count its documents. Blocks share no document, so these
counts add up over blocks, and the postings carry them back to the documents as scores.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.byte_bpe import PATTERN
from tradebook.llm.storage import stored

#: A block of documents ends at about so many bytes of text, or at so many documents.
BLOCK_BYTES, BLOCK_DOCS = 3_000_000, 1 << 16
#: Groups with more links than this have equal tokens counted before they are paired.
_LARGE = 64
#: Bits for a token id, and for a document's place in its block.
_ID, _SLOT = 20, 16

_DOCUMENT = "block long, slot int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_POSTING = "a int, b int, times long, n int, bits binary"
_COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Pair:
    """Both tokenizers, and the bytes of their tokens."""

    def __init__(self, bytes_path: str, pieces_path: str):
        with open(bytes_path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["id"] for token in content["added_tokens"]}
        letters = _byte_letters()
        vocabulary = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}
        merges = (merge.split(" ") if isinstance(merge, str) else merge for merge in content["model"]["merges"])
        made = [content["model"]["vocab"]["".join(merge)] for merge in merges]
        if made != sorted(made):
            raise ValueError(f"the merges of {bytes_path} are not in the order of their ids")
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = token
        self.b_bytes = [self._piece(i) for i in range(len(self.b))]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        self.names = np.array([f"{i}{mark}" for size, marks in ((len(self.a_bytes), ",|"), (len(self.b), ",;")) for mark in marks for i in range(size)], dtype=object)

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes((int(piece[3:-1], 16),)) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both for a text with a space before it; none where either doesn't give the bytes back."""
        if not text:
            return [], []
        spaced = " " + text
        a, b, data = self.a.encode_ordinary(spaced), self.b.encode(text), spaced.encode()
        same = b"".join(map(self.b_bytes.__getitem__, b)) == data == b"".join(map(self.a_bytes.__getitem__, a))
        return (a, b) if same else ([], [])


def _byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable ones stand for themselves, the rest follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(other)}


@lru_cache(maxsize=2)
def _pair(bytes_path: str, pieces_path: str) -> Pair:
    return Pair(bytes_path, pieces_path)


def _linked(groups: tuple[np.ndarray, np.ndarray], ids: tuple[np.ndarray, np.ndarray], times: tuple[np.ndarray, np.ndarray], count: int) -> tuple:
    """``a, b, group, times`` for all pairs of an a and a b of the same group; groups ascend on both sides."""
    of_b = np.bincount(groups[1], minlength=count)
    starts = np.cumsum(of_b) - of_b
    repeats = of_b[groups[0]]
    left = np.repeat(np.arange(len(ids[0])), repeats)
    within = np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    right = starts[groups[0]][left] + within
    return ids[0][left], ids[1][right], groups[0][left], times[0][left] * times[1][right]


class _Block:
    """Documents that are aligned and indexed together."""

    def __init__(self, pair: Pair, number: int):
        self.pair, self.number, self.bytes = pair, number, 0
        self.doc_ids: list[int | None] = []
        self.tokens: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])

    def add(self, doc_id: int | None, text: str | None) -> None:
        for side, ids in zip(self.tokens, self.pair.encode(text)):
            side.append(np.array(ids, dtype=np.int64))
        self.doc_ids.append(doc_id)
        self.bytes += len(text or "")

    def full(self, most_bytes: int) -> bool:
        return self.bytes >= most_bytes or len(self.doc_ids) >= BLOCK_DOCS

    def rows(self, keep: Callable[[str], str]) -> Iterator[pa.RecordBatch]:
        """The block's documents, then its postings."""
        docs, pair = len(self.doc_ids), self.pair
        ids = tuple(np.concatenate(side) for side in self.tokens)
        sizes = tuple(np.array([len(own) for own in side]) for side in self.tokens)
        ends = np.cumsum(pair.a_sizes[ids[0]]), np.cumsum(pair.b_sizes[ids[1]])
        cuts = np.intersect1d(*ends, assume_unique=True)
        groups = tuple(np.searchsorted(cuts, side) for side in ends)
        in_groups = tuple(np.bincount(side, minlength=len(cuts)) for side in groups)
        doc_of = np.zeros(len(cuts), dtype=np.int64)
        doc_of[groups[0]] = np.repeat(np.arange(docs), sizes[0])
        links = np.zeros(docs, dtype=np.int64)
        np.add.at(links, doc_of, in_groups[0] * in_groups[1])
        columns = [
            pa.array(np.full(docs, self.number)),
            pa.array(np.arange(docs, dtype=np.int32)),
            pa.array(self.doc_ids, pa.int64()),
            pa.array(sizes[0]),
            pa.array(sizes[1]),
            pa.array(np.bincount(doc_of, minlength=docs)),
            pa.array(links),
            pa.array([keep(text) if text else "" for text in self._written(ids, groups, in_groups, sizes)], pa.string()),
        ]
        yield _batch(columns, [pa.nulls(docs, kind) for kind in (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary())])
        yield from self._postings(ids, groups, in_groups[0] * in_groups[1] > _LARGE, doc_of)

    def _written(self, ids: tuple, groups: tuple, in_groups: tuple, sizes: tuple) -> Iterator[str]:
        """The groups of each document: ``a1,a2|b1;a3|b2,b3``."""
        a_size, b_size = len(self.pair.a_bytes), len(self.pair.b_bytes)
        last = tuple(np.diff(side, append=-1) != 0 for side in groups)
        before = np.cumsum(in_groups[1]) - in_groups[1], np.cumsum(in_groups[0])
        written = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
        written[np.arange(len(ids[0])) + before[0][groups[0]]] = ids[0] + a_size * last[0]
        written[np.arange(len(ids[1])) + before[1][groups[1]]] = ids[1] + b_size * last[1] + 2 * a_size
        start = 0
        for size in (sizes[0] + sizes[1]).tolist():
            yield "".join(self.pair.names[written[start : start + size]].tolist())[:-1]
            start += size

    def _postings(self, ids: tuple, groups: tuple, large: np.ndarray, doc_of: np.ndarray) -> Iterator[pa.RecordBatch]:
        small = tuple(~large[side] for side in groups)
        found = [_linked(*(tuple(x[s] for x, s in zip(part, small)) for part in (groups, ids, tuple(map(np.ones_like, ids)))), len(large))]
        if large.any():
            counted = [np.unique(group[~s] << _ID | own[~s], return_counts=True) for group, own, s in zip(groups, ids, small)]
            keys, times = zip(*counted)
            found.append(_linked(tuple(key >> _ID for key in keys), tuple(key & (1 << _ID) - 1 for key in keys), times, len(large)))
        a, b, group, times = (np.concatenate(part) for part in zip(*found))
        if not len(a):
            return
        key = (a << _ID | b) << _SLOT | doc_of[group]
        order = np.argsort(key, kind="stable")
        firsts = np.flatnonzero(np.diff(key[order], prepend=-1))
        key, beyond = key[order][firsts], np.add.reduceat(times[order], firsts) - 1
        yield self._plane(key, 0)
        digit = 1
        while len(key := key[beyond > 0]):
            beyond = beyond[beyond > 0]
            if (held := beyond & 1 > 0).any():
                yield self._plane(key[held], digit)
            beyond, digit = beyond >> 1, 2 * digit

    def _plane(self, key: np.ndarray, times: int) -> pa.RecordBatch:
        """One bitmap for each pair among the keys. ``times`` is 0 for the documents themselves."""
        pairs, slots = key >> _SLOT, (key & (1 << _SLOT) - 1).astype(np.uint16)
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        counts = np.diff(starts, append=len(pairs))
        bits = packed(slots, starts, counts, len(self.doc_ids))
        pairs, rows = pairs[starts], len(starts)
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        columns = [pa.array(np.full(rows, self.number)), *(pa.nulls(rows, kind) for kind in kinds)]
        a, b = (pairs >> _ID).astype(np.int32), (pairs & (1 << _ID) - 1).astype(np.int32)
        return _batch(columns, [pa.array(a), pa.array(b), pa.array(np.full(rows, times)), pa.array(counts.astype(np.int32)), bits])


def _batch(document: list[pa.Array], posting: list[pa.Array]) -> pa.RecordBatch:
    names = [field.split()[0] for field in f"{_DOCUMENT}, {_POSTING}".split(", ")]
    return pa.RecordBatch.from_arrays([*document, *posting], names)


def packed(slots: np.ndarray, starts: np.ndarray, counts: np.ndarray, size: int) -> pa.Array:
    """A compressed bitmap of ``size`` bits for each run of slots: the slots as 16-bit numbers, or all bits where that is shorter."""
    dense_bytes = (size + 7) // 8
    dense = 2 * counts > dense_bytes
    lengths = np.where(dense, dense_bytes, 2 * counts)
    ends = np.cumsum(lengths)
    out = np.zeros(int(ends[-1]), dtype=np.uint8)
    sparse = np.repeat(~dense, counts)
    places = np.repeat(ends - lengths, counts) + 2 * (np.arange(len(slots)) - np.repeat(starts, counts))
    out[places[sparse]], out[places[sparse] + 1] = slots[sparse] & 255, slots[sparse] >> 8
    for i in np.flatnonzero(dense):
        held = np.zeros(size, dtype=bool)
        held[slots[starts[i] : starts[i] + counts[i]]] = True
        out[ends[i] - dense_bytes : ends[i]] = np.packbits(held, bitorder="little")
    offsets = pa.py_buffer(np.r_[0, ends].astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(out.tobytes())])


def unpacked(bits: bytes, count: int, size: int) -> np.ndarray:
    """The slots of a bitmap that :func:`packed` made."""
    if 2 * count > (size + 7) // 8:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bits, dtype=np.uint8), bitorder="little")[:size])
    return np.frombuffer(bits, dtype="<u2")


def _scored(docs: pa.Table, postings: pa.Table) -> pa.Table:
    """The documents of a block with what the postings say of their pairs."""
    size = docs.num_rows
    slots = docs.column("slot").to_numpy()
    sums, best = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    n, times, count, is_best = (postings.column(c).to_numpy() for c in ("n", "times", "count", "is_best"))
    if len(n):
        held = np.concatenate([unpacked(bits.as_py(), k, size) for bits, k in zip(postings.column("bits"), n.tolist())])
        times = np.maximum(times, 1)
        np.add.at(sums, held, np.repeat(times * count, n))
        np.add.at(best, held, np.repeat(times * is_best, n))
    columns = {name: docs.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
    return pa.table(columns | {"n_best": pa.array(best[slots]), "count_sum": pa.array(sums[slots]), "groups": docs.column("groups")})


def aligned(docs: DataFrame, bytes_path: str, pieces_path: str, keep: Callable[[str], str] = str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``bytes_path`` is a byte-level BPE in JSON whose ids follow its merges (a), ``pieces_path`` a
    SentencePiece model (b); every executor finds both there. ``groups`` writes the token ids of
    each group as ``a1,a2|b1;a3|b2,b3``. It is several times as long as the text, so ``keep`` may
    turn it into something shorter, such as a digest, before it is stored. A pair's count is the
    number of rows that hold it linked: ``count_sum`` adds it up over a document's links, and
    ``n_best`` counts the links whose pair has the highest count of all with their a, ties included.

    Null and empty texts, and texts whose bytes either tokenizer doesn't give back, have no tokens:
    zeros and an empty string. Rows that repeat an id or a text are documents of their own. Texts
    may be of any length; a block holds at least one. Other columns are ignored.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = _pair(bytes_path, pieces_path), TaskContext.get().partitionId() << 32
        block = _Block(pair, number)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                block.add(doc_id.as_py(), text.as_py())
                if block.full(block_bytes):
                    yield from block.rows(keep)
                    number += 1
                    block = _Block(pair, number)
        if block.doc_ids:
            yield from block.rows(keep)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    index = stored(rows.mapInArrow(indexed, f"{_DOCUMENT}, {_POSTING}"), "token-links")
    postings = index.where("a IS NOT NULL").select("block", "a", "b", "times", "n", "bits")
    counts = stored(postings.where("times = 0").groupBy("a", "b").agg(F.sum("n").alias("count")), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("long").alias("is_best"))
    documents = index.where("a IS NULL").drop("a", "b", "times", "n", "bits")
    told = postings.join(counts, ["a", "b"]).drop("a", "b")
    told = told.toDF(*told.columns)  # its columns would pass for those of the documents
    return documents.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(_scored, _COUNTED)
