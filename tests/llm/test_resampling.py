"""Importance resampling against a plain restatement for small tables."""

import hashlib
import math
import re
import zlib
from collections import Counter

from tradebook.llm import importance_resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, buckets int"


def _runs(text, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1)]
    return len(words), [zlib.crc32(run.encode()) for run in runs]


def _plain(docs, target, percent, least, longest, buckets):
    """``doc_id, n_features, weight, score, rank`` for each document."""
    counts = [Counter(r % buckets for text in texts for r in _runs(text, longest)[1]) for texts in ([t for _, t in docs], target)]
    s, t = counts
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(buckets)}
    rows = []
    for doc_id, text in docs:
        words, runs = _runs(text, longest)
        weight = sum(gain[r % buckets] for r in runs)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    ranked = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(ranked[: len(ranked) * percent // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def test_ranks_equal_the_plain_restatement(spark):
    docs = [(i, f"Price {i % 7} of the FUEL-oil é{i % 5} " * (1 + i % 9)) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "..., !"), (203, "word " * 30_000), (204, "x" * 100_000), (205, "naïve  漢字\tÉtude A\x00b")]
    target = ["the fuel price é1", "oil, oil", None]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, buckets in ((1, 10_000), (3, 50)):
        got = importance_resampling.resample(table, wanted, 30, 5, longest, buckets)
        rows = sorted((r.doc_id, r.n_features, r.weight, r.score, r.rank) for r in got.collect())
        assert rows == _plain(docs, target, 30, 5, longest, buckets)


def test_odd_rows(spark):
    rows = [(None, "a few plain words here", None, None), (None, None, None, None), (3, "same text in both", "x", 1), (3, "same text in both", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = importance_resampling.resample(docs, docs, percent=100, least_words=1).collect()
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3] and len(got) == 4
    assert importance_resampling.resample(docs.limit(0), docs).count() == 0
    assert importance_resampling.resample(docs, docs.limit(0)).count() == 4
