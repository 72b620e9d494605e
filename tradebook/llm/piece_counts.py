"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists the vocabulary's pieces that end at each character; a dynamic
programme carries the best score and the number of pieces that reach it. Of equal scores the one
whose last piece is longest wins, as in the tokenizers that use such vocabularies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: What a character that no piece covers costs beyond the worst piece.
UNKNOWN_PENALTY = 10.0
#: Counts of short stretches that a process keeps before it starts afresh.
_MOST_KEPT, _SHORT = 300_000, 64


class PieceCounter:
    """Counts pieces of a text. ``pieces`` maps them to scores.

    ``byte_fallback``: an unknown character counts as its UTF-8 bytes. Otherwise a run of unknown
    characters counts as one.
    """

    def __init__(self, pieces: dict[str, float], byte_fallback: bool):
        self.byte_fallback = byte_fallback
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        # If the space mark only begins pieces, no piece runs across the start of a word.
        apart = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.stretches = regex.compile("▁*[^▁]+|▁+" if apart else "(?s).+")
        self.kept: dict[str, tuple[int, float]] = {}

    def best(self, stretch: str) -> tuple[int, float]:
        """Pieces and score of the best way to cut ``stretch``."""
        scores, counts, unknown = [0.0], [0], [False]
        found = self.automaton.iter(stretch)
        end, match = next(found, (-1, None))
        for here, char in enumerate(stretch):
            top, count, covered = float("-inf"), 0, False
            while end == here:
                length, score = match
                covered |= length == 1
                if scores[here + 1 - length] + score > top:
                    top, count = scores[here + 1 - length] + score, counts[here + 1 - length] + 1
                end, match = next(found, (-1, None))
            alone = not covered and scores[here] + self.unknown > top
            if alone:
                top = scores[here] + self.unknown
                count = counts[here] + (len(char.encode()) if self.byte_fallback else not unknown[here])
            scores.append(top)
            counts.append(count)
            unknown.append(alone)
        return counts[-1], scores[-1]

    def count(self, text: str) -> tuple[int, float]:
        """Pieces and score of a normalised text, in which ``▁`` stands for a space."""
        pieces, total, kept = 0, 0.0, self.kept
        for match in self.stretches.finditer(text):
            stretch = match[0]
            found = kept.get(stretch)
            if found is None:
                found = self.best(stretch)
                if len(stretch) <= _SHORT:
                    if len(kept) >= _MOST_KEPT:
                        kept.clear()
                    kept[stretch] = found
            pieces += found[0]
            total += found[1]
        return pieces, total


@lru_cache(maxsize=2)
def load(path: str) -> tuple[SentencePieceProcessor, PieceCounter]:
    """The model file's normaliser, and a counter over its ordinary pieces."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(len(model))
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    pieces = {model.id_to_piece(i): model.get_score(i) for i in ids if not any(kind(i) for kind in special)}
    return model, PieceCounter(pieces, any(map(model.is_byte, ids)))


def count_pieces(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, n_tokens, score`` for each row of ``docs``; null and empty texts have no tokens.

    ``path`` is a sentencepiece model that every executor finds there. Scores add up in double
    precision, each word's on its own.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counter = load(path)
        for batch in batches:
            found = [counter.count(model.normalize(text.as_py() or "")) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([n for n, _ in found], pa.int64()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                ["doc_id", "n_tokens", "score"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(counted, "doc_id long, n_tokens long, score double")
