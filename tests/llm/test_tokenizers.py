"""Tokenizer operators against the libraries that define them."""

import base64
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tradebook.llm import byte_bpe, piece_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts with odd characters.
TEXTS = [
    "", " ", "a", "It's they'll  two   spaces \n\n tabs\t\tand\x0b\x1c\x85end ", "naïve façade — ½ ²³ ٣٤ 漢字かな交じり文 🙂🙃👩‍👩‍👧",
    "x" * 5000, "ab" * 3000, " " * 700, "!?" * 900 + "…" * 400, "<|endoftext|>  　 ﻿ \x00", "antidisestablishmentarianism " * 40,
    "​‍" * 50 + "ǅ" * 9,
]


def _random_texts(n, seed=5):
    rng = random.Random(seed)
    parts = ["th", "er", "ing", "tion", " ", " ", "\n", "é", "ü", "ß", "12", "'s", "!", "##", "漢", "🙂", "a", "nd", "Z", " "]
    return ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(n)]


def test_ids_equal_those_of_the_library():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in TEXTS + _random_texts(4000):
        assert byte_bpe.encode_text(text, RANKS).tolist() == library.encode_ordinary(text), repr(text[:80])


def test_long_texts_are_split_in_blocks(monkeypatch):
    whole = [byte_bpe.encode_text(text, RANKS).tolist() for text in TEXTS]
    monkeypatch.setattr(byte_bpe, "_BLOCK", 7)
    assert [byte_bpe.encode_text(text, RANKS).tolist() for text in TEXTS] == whole


def test_decoding_gives_the_text_back_however_the_ids_arrive():
    for text in TEXTS:
        ids = byte_bpe.encode_text(text, RANKS)
        assert "".join(byte_bpe.decode_stream((ids[i : i + 1] for i in range(len(ids))), RANKS)) == text


def test_decoding_replaces_a_cut_character():
    ids = byte_bpe.encode_text("🙂", RANKS)
    assert "".join(byte_bpe.decode_stream([ids[:-1]], RANKS)) == "�"


def test_round_trip_of_rows(spark):
    rows = [(1, "Two words", "x"), (2, None, "x"), (None, "", None), (2, "Two words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, ""), (1, "Two words"), (2, ""), (2, "Two words")]
    assert byte_bpe.encode(docs.limit(0), RANKS).count() == 0


@pytest.fixture(scope="module")
def unigram():
    model, counter = piece_counts.load(PIECES)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]
    # Control and byte pieces keep their ids but get names that no text holds where they aren't needed.
    pieces = [("" + p if model.is_control(i) or model.is_unknown(i) else p, s if not model.is_byte(i) else -1.0) for i, (p, s) in enumerate(pieces)]
    return model, counter, Tokenizer(Unigram(pieces, unk_id=0, byte_fallback=True))


def test_counts_equal_those_of_the_library(unigram):
    model, counter, library = unigram
    for text in TEXTS + _random_texts(3000, 6):
        normal = model.normalize(text)
        assert counter.count(normal)[0] == len(library.encode(normal).ids), repr(text[:80])


def test_ties_go_to_the_longer_last_piece():
    counter = piece_counts.PieceCounter({"a": -1.0, "b": -1.0, "ab": -2.0, "c": -3.0}, byte_fallback=False)
    assert counter.count("ab") == (1, -2.0)
    assert counter.count("xyab")[0] == 2  # the unknown run counts once


def test_counts_of_rows(spark):
    docs = spark.createDataFrame([(1, "one two", 5), (2, None, 5), (3, "", 5)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r.n_tokens for r in piece_counts.count_pieces(docs, PIECES).collect()}
    assert got[1] > 0 and got[2] == got[3] == 0


def test_long_matches_are_given_out_in_stretches(monkeypatch):
    texts = ["x" * 5000, "ab" * 3000 + "tion" * 500, "=-" * 2000, "漢字" * 900, "antidisestablishmentarianism" * 90]
    whole = [byte_bpe.encode_text(text, RANKS).tolist() for text in texts]
    monkeypatch.setattr(byte_bpe, "_STRETCH", 37)
    assert [byte_bpe.encode_text(text, RANKS).tolist() for text in texts] == whole
