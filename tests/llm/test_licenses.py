"""License phrases against a plain search; quoted templates by planted copies."""

import re

import numpy as np

from transitlens.llm.licenses import DENSE, GAP, GRAM, LEAST_SHARE, LEAST_WORDS, PHRASES, chain, find_licenses
from transitlens.llm.license_texts import NOTICES, TEXTS


def expected(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    at, labels = [], set()
    for phrase, label in PHRASES.items():
        own = phrase.split()
        hits = [i for i in range(len(words)) if words[i : i + len(own)] == own]
        at += hits
        labels |= {label} if hits else set()
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels))


def test_phrases_and_templates(spark):
    rng = np.random.default_rng(6)
    pool = "under the mit license apache version 2 cc by nc é Under THE".split()
    texts = [rng.choice([" ", "-", ". "]).join(rng.choice(pool, n)) for n in rng.integers(0, 60, 80)]
    texts += [None, "", "CC-BY-NC cc by nc by nc", "Licensed under the Apache License, Version 2.0."] * 2
    quoted = TEXTS["bsd"].replace("binary forms", "binary or other forms")
    texts += ["x y z " * 50 + quoted + " w", "the software " * 100, "redistribution and use"]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id int, text string, size int")).collect()}
    assert {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in got.items()} == {i: expected(t) for i, t, _ in rows}
    n = len(texts)
    assert got[n - 3].labels == "bsd" and got[n - 3].spans[0].start == 150 and 0.6 <= got[n - 3].score <= 1
    assert got[n - 2].labels == got[n - 1].labels == "" and got[n - 1].score == 0


def test_short_notices(spark):
    texts = ["x y. This work is licensed under the GNU General Public License, version 3. z", "(c) A. All rights reserved.", "all rights"]
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: (r.labels, r.base_labels) for r in got} == {0: ("gpl", ""), 1: ("all-rights-reserved", ""), 2: ("", "")}


WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def quoted(text):
    """Labels by comparing words at all pairs of positions."""
    words, labels = re.findall(WORD, text.lower()), set()
    for template, label in [*((t, k) for k, t in TEXTS.items()), *NOTICES.items()]:
        own = re.findall(WORD, template.lower())
        hits = [(i, p) for i in range(len(words) - GRAM + 1) for p in range(len(own) - GRAM + 1) if words[i : i + GRAM] == own[p : p + GRAM]]
        spans = {}
        for diagonal in sorted({i - p for i, p in hits}):
            last = max(spans, default=None)
            key = last if last is not None and diagonal - spans[last][-1] <= GAP else diagonal
            spans.setdefault(key, []).append(diagonal)
        for diagonals in spans.values():
            held = sorted(h for h in hits if h[0] - h[1] in diagonals)
            best = {}  # longest chain that ends in each hit
            for i, p in held:
                best[i, p] = max((best[h] for h in best if h[0] < i and h[1] < p), key=len, default=[]) + [(i, p)]
            links = max(best.values(), key=len)
            text_words, template_words = ({x[side] + k for x in links for k in range(GRAM)} for side in (0, 1))
            enough = len(links) >= LEAST_SHARE * (len(own) - GRAM + 1) or len(template_words) >= LEAST_WORDS
            if enough and len(text_words) >= DENSE * (links[-1][0] + GRAM - links[0][0]):
                labels.add(label)
    return labels


def labels_of(spark, texts):
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), phrases={"no such phrase": "x"})
    return {r.doc_id: set(filter(None, r.labels.split(","))) for r in got.collect()}


def test_quotes_equal_a_comparison_of_all_positions(spark):
    rng = np.random.default_rng(9)
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.integers(1, 4)):
            own = TEXTS[rng.choice(list(TEXTS))].split()
            start = rng.integers(len(own))
            piece = own[start : start + rng.integers(1, 90)]
            words += [w for w in piece for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2]))] + ["filler"] * int(rng.integers(8))
        texts.append(" ".join(words))
    want = {i: quoted(t) for i, t in enumerate(texts)}
    assert labels_of(spark, texts) == want and 15 < sum(map(bool, want.values())) < 60


def test_repeated_phrases_are_no_license_and_long_parts_are(spark):
    phrases = ["the terms of", "this source code", "licensed under the", "the software is", "in no event shall the"]
    parts = [text[len(text) // 2 :] for text in TEXTS.values() if len(text.split()) > 70]
    got = labels_of(spark, [" ".join([p] * 300) for p in phrases] + parts)
    assert all(not got[i] for i in range(len(phrases)))
    assert [got[i] for i in range(len(phrases), len(got))] == [{k} for k, text in TEXTS.items() if len(text.split()) > 70]


def test_chains_rise_on_both_sides():
    assert chain([(5, 1), (1, 1), (2, 2), (2, 0), (3, 9), (4, 3)]) == [(1, 1), (2, 2), (4, 3)]
    assert chain([]) == []


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id int, text string")).collect() == []
