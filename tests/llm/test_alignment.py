"""Token alignment against a plain restatement, with the libraries' own tokens."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tradebook.llm import token_alignment

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, block int, count string"


def _plain(texts):
    """``n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` of each text."""
    a, b = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    letters = token_alignment._byte_letters()
    groups, held = [], []
    for text in texts:
        spaced, own = " " + (text or ""), []
        ids = a.encode(spaced, add_special_tokens=False).ids, b.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]]
        b_bytes = [bytes((int(b.id_to_piece(i)[3:-1], 16),)) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]
        if text and b"".join(a_bytes) == b"".join(b_bytes) == spaced.encode():
            i = j = at_a = at_b = 0
            group = [], []
            while i < len(ids[0]) or j < len(ids[1]):
                if at_a <= at_b:
                    group[0].append(ids[0][i])
                    at_a, i = at_a + len(a_bytes[i]), i + 1
                else:
                    group[1].append(ids[1][j])
                    at_b, j = at_b + len(b_bytes[j]), j + 1
                if at_a == at_b:
                    own.append(group)
                    group = [], []
        groups.append(own)
        held.append(Counter((x, y) for left, right in own for x in left for y in right))
    count = Counter(pair for own in held for pair in own)
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return [
        (
            sum(len(left) for left, _ in own),
            sum(len(right) for _, right in own),
            len(own),
            links.total(),
            sum(n for pair, n in links.items() if count[pair] == best[pair[0]]),
            sum(n * count[pair] for pair, n in links.items()),
            ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in own),
        )
        for own, links in zip(groups, held)
    ]


def test_counts_equal_the_plain_restatement(spark):
    rng = random.Random(3)
    parts = ["the ", "fuel", "ing", " ", "\n", "é", "12", "<|endoftext|>", "漢", "🙂", "ZZ", "##", "</s>", "<0x0A>", "ation "]
    # Made-up texts with odd characters.
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", " ", "  two", "x" * 9000, "-=" * 700, " " * 900, "▁under", "the fuel " * 4000, "\x00"]
    plain = _plain(texts)
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], SCHEMA).repartition(3)
    for size in (token_alignment.BLOCK_BYTES, 5000):
        got = token_alignment.aligned(docs, BYTES, PIECES, block_bytes=size).collect()
        assert len(got) == len(texts)
        for row in got:
            assert tuple(row)[1:] == plain[row.doc_id], repr(texts[row.doc_id])


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "same words", None, None), (4, "same words", None, None), (4, "same words", None, None), (5, None, None, None)], SCHEMA)
    got = token_alignment.aligned(docs, BYTES, PIECES, keep=lambda text: str(len(text))).collect()
    assert [(r.count_sum, r.n_best, r.groups) for r in got if r.n_a] == [(3 * r.n_links, r.n_links, got[0].groups) for r in got if r.n_a]
    assert sorted(r.doc_id or 0 for r in got) == [0, 4, 4, 5]
    assert token_alignment.aligned(docs.limit(0), BYTES, PIECES).count() == 0


def test_bitmaps_come_back_as_they_were():
    rng = np.random.default_rng(4)
    held = [np.sort(rng.choice(1000, size, replace=False)).astype(np.uint16) for size in (1, 20, 62, 63, 64, 999, 1000)]
    counts = np.array(list(map(len, held)))
    bits = token_alignment.packed(np.concatenate(held), np.cumsum(counts) - counts, counts, 1000)
    for own, one in zip(held, bits):
        assert token_alignment.unpacked(one.as_py(), len(own), 1000).tolist() == own.tolist()
