"""Corpus operators against plain Python on small made-up tables with odd rows."""

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tradebook.llm import exact_duplicates, hashes, licences, mixing, near_duplicates, quality_classifier, quality_rules, repeated_passages, warc
from tradebook.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, row_id string, MIX int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(n, rng, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Invented documents: copies, near copies, shared passages, nulls, repeated rows and ids."""
    rng = random.Random(11)
    texts = [" ".join(_words(rng.randint(1, 300), rng)) for _ in range(60)]
    passage = " ".join(_words(70, rng))
    texts += [f"{' '.join(_words(30, rng))}\n{passage}\t{' '.join(_words(rng.randint(0, 40), rng))}" for _ in range(8)]
    texts += [texts[i].replace(" ", "  ") for i in range(10)] + [texts[3]] * 5
    for i in range(12):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += ["", None, " \n", "one", "one", "two words", "x" * 70_000, " ".join(_words(9000, rng))]
    rng.shuffle(texts)
    out = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), "extra", 1) for i, t in enumerate(texts)]
    return out + out[5:8] + [(None, texts[0], "en", "a", None, None), (4, "another text under a known id", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_word_hashes_depend_on_words_alone():
    text = "a bb\tccc é\x0bbb " + "long" * 40_000 + " a"
    found = hashes.word_hashes(text)
    assert len(found) == 7 and found[1] == found[4] and found[0] == found[6] and len(set(found.tolist())) == 5
    assert hashes.run_hashes(found, 8).size == 0
    runs = hashes.run_hashes(np.r_[found, found], 7)
    assert runs[0] == runs[7] and len(set(runs.tolist())) == 7


def test_exact_copies(docs, rows):
    def normal(text):
        return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")

    groups = defaultdict(list)
    for row in rows:
        groups[normal(row[1])].append(row[0])
    least = {k: min((i for i in ids if i is not None), default=None) for k, ids in groups.items()}
    expected = Counter((r[0], least[k := normal(r[1])], len(groups[k]), hashlib.sha256(k.encode()).hexdigest()) for r in rows)
    got = exact_duplicates.exact_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert all(r.doc_id == r.keep_id for r in got if r.kept) and sum(r.kept for r in got) == len(groups)
    left = exact_duplicates.without_exact_copies(docs)
    assert left.columns == docs.columns and Counter(normal(r.text) for r in left.collect()) == Counter(groups.keys())


def test_repeated_passages(docs, rows):
    last, first = 2**63, {}
    texts = [(last if r[0] is None else r[0], WORD.findall(r[1] or "")) for r in rows]
    for i, words in texts:
        for at in range(len(words) - 49):
            key = tuple(words[at : at + 50])
            first[key] = min(first.get(key, i), i)
    expected = Counter()
    for (i, words), row in zip(texts, rows):
        gone = {at + k for at in range(len(words) - 49) if first[tuple(words[at : at + 50])] < i for k in range(50)}
        expected[row[0], len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)] += 1
    assert Counter(map(tuple, repeated_passages.without_repeated_passages(docs).collect())) == expected
    assert any(k[2] for k in expected)


def test_cover_aligns_any_two_places():
    on = set(repeated_passages.COVER)
    period = repeated_passages.PERIOD
    assert all(any((d + a) % period in on and a % period in on for a in range(period)) for d in range(period))


def test_near_copies(docs, rows):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in (WORD.findall(r[1] or "") for r in rows)]
    links = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    classes = list(range(len(rows)))
    while True:
        order = lambda i: (rows[i][0] is None, rows[i][0] or 0, i)
        new = [min([classes[i], *(classes[j] for j in links[i])], key=order) for i in range(len(rows))]
        if new == classes:
            break
        classes = new
    got = near_duplicates.near_copies(docs).collect()
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in got) == Counter((r[0], rows[c][0], len(l)) for r, c, l in zip(rows, classes, links))
    assert near_duplicates.without_near_copies(docs).count() == len(set(classes))


def test_large_families_are_compared_in_blocks(docs, monkeypatch):
    whole = sorted(map(str, near_duplicates.near_copies(docs).select("doc_id", "class_id", "n_links").collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 1)
    assert sorted(map(str, near_duplicates.near_copies(docs).select("doc_id", "class_id", "n_links").collect())) == whole


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "node long, root long")).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 130)}}


def test_source_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 900), ("B", 500), (None, 500), ("z", 0), ("a", None)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # In order B 5, a 2, b 1, z 5, null 2: B, a, z and null fill up, b takes the rest of 3000.
    assert got == {"B": 1000.0, "a": 200.0, "b": pytest.approx(800.0), "z": 0.0, None: 1000.0}


def test_mix_repeats_documents(docs, rows):
    marked = mixing.with_copies(docs)
    mix = marked.columns[-1]
    assert marked.columns[:-1] == docs.columns and mix != "MIX"
    taken = [r[-1] for r in marked.collect()]
    assert len(taken) == len(rows) and all(m.copies in (0, 1, 2) for m in taken)
    assert sum(m.size for m in taken) == sum(len(WORD.findall(r[1] or "")) for r in rows)
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(docs).count() == sum(m.copies for m in taken)


def test_text_statistics(docs, rows):
    expected = Counter()
    for doc_id, text, *_ in [*rows]:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected[doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)] += 1
    got = quality_rules.text_statistics(docs).drop("lang", "source").collect()
    assert Counter(map(tuple, got)) == expected


def test_outliers_are_rejected_in_their_group(spark):
    rng, rows = random.Random(2), []
    for i in range(300):
        words = _words(rng.randint(80, 400), rng, 5000)
        if i % 50 == 0:
            words = [w + "#*$%" * 5 for w in words]
        rows.append((i, " ".join(words), None if i % 2 else "en", "s"))
    got = quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(0, 300, 50))


def test_small_groups_are_judged_by_wider_ones(spark):
    """Made-up texts: a rare source of a common language, a language of rare sources, and a rare language, each with junk."""
    rng, rows = random.Random(3), []
    groups = [("en", "s")] * 90 + [("en", "rare")] * 5 + [("de", f"s{i % 9}") for i in range(70)] + [("fr", None)] * 5
    for i, group in enumerate(groups):
        junk = i in (92, 120, 167)
        rows.append((i, " ".join(w + "#*$%" * 5 * junk for w in _words(rng.randint(80, 400), rng, 5000)), *group))
    got = quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert all(r.distance is not None for r in got)
    assert {r.doc_id for r in got if not r.kept} == {92, 120, 167}


def test_licences(spark):
    apache = "Licensed under the Apache License, Version 2.0.\nYou may not use this file except in compliance with the License."
    texts = ["Text. " + apache + " All rights  reserved.", "Licensed under CC BY-NC 4.0.", "the licensed mit", "", None, apache + "\n" + apache]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.licences, r.unmatched) for r in licences.licence_scan(docs).collect()}
    assert got[0] == (["Apache-2.0", "All rights reserved"], 0) and got[1] == (["CC-BY-NC-4.0"], 0)
    assert got[2] == got[3] == got[4] == ([], 0) and got[5] == (["Apache-2.0"], 0)


APACHE = """
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """
3. Neither the name of the University of Somewhere nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL_3 = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    You should have received a copy of the GNU General Public License
    along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""
GPL_2 = GPL_3.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2")


def test_wrapped_licence_texts(spark):
    texts = {"Apache-2.0": APACHE, "MIT": MIT, "BSD-2-Clause": BSD_2, "BSD-3-Clause": BSD_3, "GPL-3.0": GPL_3, "GPL-2.0": GPL_2}
    texts["CC-BY-4.0"] = "An open line\nThis work is licensed under a Creative Commons\r\nAttribution 4.0 International License."
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    got = {r.doc_id: (r.licences, r.unmatched) for r in licences.licence_scan(docs).collect()}
    assert got == {name: ([name], 0) for name in texts}


def test_archives_with_records_inside_pages(spark, tmp_path):
    inner = "<p>WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n</p>"
    pages = [(i, f"http://a/{i}", f"<p>{i} é {'x' * 900}</p>") for i in range(40)]
    pages += [(50, "http://a b/\n", inner), (51, None, inner + "WARC/1.1\r\n" + inner), (52, "u", inner), (53, "u", None), (54, "u", "")]
    pages += [(55, "u", "WARC/1.1\r\n"), (None, "u", "no id")]
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = warc.read_archives(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    data = {i: (html or "").encode() for i, _, html in pages}
    expected = Counter((i, len(d), base64.b32encode(hashlib.sha1(d).digest()).decode(), {52: 50, 54: 53}.get(i)) for i, d in data.items())
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got) == expected
    assert all(r.intact and (r.record_type == "revisit") == (r.refers_to is not None) for r in got)


def test_quality_of_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    out = quality_classifier.held_out()
    scores = quality_classifier.score(docs, quality_classifier.fit(docs, labels.where(~out)))
    found = scores.where(out).join(labels, "doc_id").select("score", "quality").collect()
    right = [(r.score >= 0.5) == (r.quality == 1) for r in found]
    assert len(right) > 1000 and sum(right) / len(right) > 0.98


def test_quality_without_labels(spark, docs):
    model = quality_classifier.fit(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert quality_classifier.accepted(docs, model).count() == docs.count()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for operator in (
        exact_duplicates.exact_copies, near_duplicates.near_copies, repeated_passages.without_repeated_passages,
        mixing.mixed, quality_rules.quality_rules, licences.licence_scan,
    ):
        assert operator(empty).count() == 0, operator


#: Notices as projects write them, and the licence each states.
NOTICES = {
    "This project is licensed under the MIT License.": "MIT",
    "This project is licensed under the MIT License - see the LICENSE file for details": "MIT",
    "This file is licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "# SPDX-License-Identifier: MIT\nimport os": "MIT",
    "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
    "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/.": "MPL-2.0",
    "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 3 of the License, or (at your option) any later version.": "LGPL-3.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "AGPL-3.0",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/": "EPL-2.0",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    "The MIT License is short.": None,
    "We asked whether this project is licensed under the MIT License or not.": None,
    "SPDX-License-Identifier is a tag. MIT is a university.": None,
}


def test_licence_notices(spark):
    texts = list(NOTICES)
    table = [(i, text, "x") for i, text in enumerate(texts)] + [(100, "word " * 200_000 + "\n" + texts[0], "x"), (101, None, None), (102, "neither the name of " * 9000, None)]
    docs = spark.createDataFrame(table, "doc_id long, text string, licences string")
    got = {r.doc_id: r.licences for r in licences.licence_scan(docs).collect()}
    assert {texts[i]: (got[i] or [None])[0] for i in range(len(texts))} == NOTICES and all(len(got[i]) < 2 for i in got)
    assert got[100] == ["MIT"] and got[101] == got[102] == []
    assert licences.licence_scan(docs.limit(0)).count() == 0


def test_partners_at_the_least_similarity_meet(spark):
    """Made-up texts in pairs just above 0.8, half of them beside a crowd of closer copies."""
    rng, rows, pairs = random.Random(5), [], []
    for i in range(300):
        words = [f"p{i}x{j}" for j in range(204)]
        other = [*words[:182], *(f"q{i}x{j}" for j in range(22))]  # 178 of 222 runs are shared
        pairs.append((len(rows), len(rows) + 1))
        rows += [" ".join(words), " ".join(other)]
        for _ in range(rng.randrange(1, 12) if i % 2 else 0):
            at = rng.randrange(204)
            rows.append(" ".join([*words[:at], "changed", *words[at + 1 :]]))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_copies(docs).collect()}
    assert sum(got[a] == got[b] for a, b in pairs) >= 0.99 * len(pairs)
