"""Hashes of a text's words and of runs of words, for a whole text at once."""

from __future__ import annotations

import hashlib

import numpy as np

#: Bytes hashed in one step; longer words are hashed on their own.
_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15

_rng = np.random.default_rng(20)
_OF_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(_BLOCK, _BASE, np.uint64)])
_INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(_BLOCK, pow(_BASE, -1, 2**64), np.uint64)])
_VISIBLE = np.ones(256, dtype=np.int8)
_VISIBLE[[9, 10, 11, 12, 13, 32]] = 0


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit spread over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, in text order. Words are runs of anything but ASCII white space."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_VISIBLE[data], prepend=np.int8(0), append=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    out, at = np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        first = starts[at]
        to = int(np.searchsorted(ends, first + _BLOCK, side="right"))
        if to == at:
            digest = hashlib.blake2b(data[first : ends[at]].tobytes(), digest_size=8).digest()
            out[at], to = int.from_bytes(digest, "little"), at + 1
        else:
            block = data[first : ends[to - 1]]
            sums = np.zeros(len(block) + 1, dtype=np.uint64)
            np.cumsum(_OF_BYTE[block] * _POWERS[: len(block)], out=sums[1:])
            out[at:to] = (sums[ends[at:to] - first] - sums[starts[at:to] - first]) * _INVERSES[starts[at:to] - first]
        at = to
    return mixed(out)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, put together from runs of powers of two."""
    count = len(words) - size + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    total, done, part, width = np.zeros(count, dtype=np.uint64), 0, words, 1
    while width <= size:
        if size & width:
            total += part[done : done + count] * np.uint64(pow(_BASE, done, 2**64))
            done += width
        if 2 * width <= size:
            part = part[:-width] + part[width:] * np.uint64(pow(_BASE, width, 2**64))
        width *= 2
    return mixed(total)
