"""Byte-level BPE: encoding by a lazily built transducer, and streaming decoding.

The last token of a prefix's encoding follows from the last tokens of shorter prefixes: it is the
one token that ends there and doesn't merge differently with the token before it. The transducer's
state is the longest end of what was read that a vocabulary entry starts with, together with the
last tokens at the places within it, as no later token can start before them. Its transitions are
made when a text first needs them. A token is given out once all these places agree on it, which
takes a bounded look ahead, so that even a very long match is never held whole.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text; tokens never cross these matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Stands before the first token of a match.
_START = -1
#: Pairs of tokens, and encodings of short matches, that a process keeps before it starts afresh.
_MOST_PAIRS, _MOST_MATCHES, _SHORT = 400_000, 150_000, 64
#: Bytes of a match read before its settled tokens are given out.
_STRETCH = 1 << 16
#: Characters of a text that are split at once.
_BLOCK = 1 << 20


class Transducer:
    """Encodes the bytes of one match. ``ranks`` maps token bytes to ids, which are merge ranks too."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.starts = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self.edges: dict[int, tuple[list, list]] = {_START: ([], [])}
        self.pairs: dict[int, bool] = {}
        #: What each state stands for, and the tokens that end there with their lengths, the longest first.
        self.states, self.ending = [b""], [()]
        self.numbers, self.moves = {b"": 0}, {}

    def _edge(self, token: int) -> tuple[list, list]:
        """What stands at the token's right and left end while it is merged, each with the rank that ends it."""
        if token not in self.edges:
            parts = [bytes((byte,)) for byte in self.tokens[token]]
            right, left = [], []
            while len(parts) > 1:
                ranked = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
                i = min(range(len(ranked)), key=ranked.__getitem__)
                if i == len(parts) - 2:
                    right.append((parts[-1], ranked[i]))
                if i == 0:
                    left.append((parts[0], ranked[i]))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            never = len(self.ranks)
            self.edges[token] = [*right, (parts[0], never)], [*left, (parts[0], never)]
        return self.edges[token]

    def _fit(self, before: int, token: int) -> bool:
        """Whether the two tokens stay as they are side by side.

        They don't if, at some time, what stands at their border merges before either side merges
        inwards. Of equal ranks the leftmost merges first.
        """
        right, left = self._edge(before)[0], self._edge(token)[1]
        i = j = 0
        while i < len(right) and j < len(left):
            (a, a_ends), (b, b_ends) = right[i], left[j]
            across = self.ranks.get(a + b)
            if across is not None and across < a_ends and across <= b_ends:
                return False
            i, j = i + (a_ends <= b_ends), j + (b_ends <= a_ends)
        return True

    def _move(self, state: int, byte: int) -> int:
        """The state after one more byte."""
        read = self.states[state] + bytes((byte,))
        while read not in self.starts:
            read = read[1:]
        number = self.numbers.setdefault(read, len(self.states))
        if number == len(self.states):
            self.states.append(read)
            ends = ((len(read) - i, self.ranks.get(read[i:])) for i in range(len(read)))
            self.ending.append(tuple((length, token) for length, token in ends if token is not None))
        self.moves[state << 8 | byte] = number
        return number

    def _read(self, state: int, data: bytes, lasts: list[int]) -> int:
        """Adds the last token at each further place to ``lasts``, and returns the state there."""
        moves, ending, pairs = self.moves, self.ending, self.pairs
        for byte in data:
            state = moves.get(state << 8 | byte) or self._move(state, byte)
            for length, token in ending[state]:
                before = lasts[-length]
                fits = pairs.get(before << 20 | token)
                if fits is None:
                    fits = pairs[before << 20 | token] = self._fit(before, token)
                if fits:
                    lasts.append(token)
                    break
        return state

    def _path(self, lasts: list[int], at: int) -> list[int]:
        """The tokens that lead to a place, the last one first."""
        out = []
        while at:
            out.append(lasts[at])
            at -= len(self.tokens[out[-1]])
        return out

    def _settled(self, lasts: list[int], open_bytes: int) -> int:
        """The last place that the tokens up to each open place, the last ``open_bytes`` of them and the end, all pass."""
        places = set(range(len(lasts) - 1 - open_bytes, len(lasts)))
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - len(self.tokens[lasts[last]]))
        return places.pop()

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        if len(self.pairs) > _MOST_PAIRS:
            self.pairs.clear()
        out, lasts, state = [], [_START], 0
        for start in range(0, len(data), _STRETCH):
            state = self._read(state, data[start : start + _STRETCH], lasts)
            if start + _STRETCH < len(data):
                place = self._settled(lasts, len(self.states[state]))
                out += reversed(self._path(lasts, place))
                lasts = lasts[place:]
        return out + self._path(lasts, len(lasts) - 1)[::-1]


class _Matches(dict):
    """Packed ids by match; a missing match is encoded. Once full, only matches that are used again stay."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer
        self.before: dict[str, bytes] = {}

    def __missing__(self, match: str) -> bytes:
        ids = self.before.get(match) or array("i", self.transducer.encode(match.encode())).tobytes()
        if len(match) <= _SHORT:
            if len(self) >= _MOST_MATCHES:
                self.before = dict(self)
                self.clear()
            self[match] = ids
        return ids


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[_Matches, list[bytes]]:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return _Matches(Transducer(ranks)), tokens


def _blocks(text: str) -> Iterator[str]:
    """The text in blocks that end between a visible character and white space, where no match runs on."""
    at = 0
    while len(text) - at > _BLOCK:
        cut = _CUT.search(text, at + _BLOCK)
        if not cut:
            break
        yield text[at : cut.start() + 1]
        at = cut.start() + 1
    yield text[at:] if at else text


_CUT = regex.compile(r"\S(?=\s)")
_SPLIT = regex.compile(PATTERN)


def encode_text(text: str, path: str) -> np.ndarray:
    """Ids of a text under the rank file at ``path``."""
    matches, _ = _vocabulary(path)
    packed = b"".join(b"".join(map(matches.__getitem__, _SPLIT.findall(block))) for block in _blocks(text))
    return np.frombuffer(packed, dtype=np.int32)


def decode_stream(ids: Iterable[np.ndarray], path: str) -> Iterator[str]:
    """Text of ids that arrive in pieces; a character is given out once its last byte is there.

    Bytes that are no UTF-8 become the replacement character.
    """
    _, tokens = _vocabulary(path)
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for piece in ids:
        yield state.decode(b"".join(map(tokens.__getitem__, piece.tolist())))
    yield state.decode(b"", final=True)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, token_ids`` for each row of ``docs``. Null texts count as empty and have no ids.

    ``path`` is a rank file that every executor finds there.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [encode_text(text.as_py() or "", path) for text in part.column("text")]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "token_ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encoded, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, path: str, piece: int = 65_536) -> DataFrame:
    """``encoded`` with ``doc_id, token_ids`` and the ``text`` they stand for. Null ids give an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                column = part.column("token_ids")
                lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
                ids, texts, start = column.flatten().to_numpy(zero_copy_only=False), [], 0
                for length in lengths.tolist():
                    own = ids[start : start + length]
                    texts.append("".join(decode_stream((own[i : i + piece] for i in range(0, length, piece)), path)))
                    start += length
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), column, pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"]
                )

    return encoded.select("doc_id", "token_ids").mapInArrow(decoded, "doc_id long, token_ids array<int>, text string")
