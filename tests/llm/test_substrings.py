"""Passage removal against a direct comparison of all windows."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from transitlens.llm.substrings import remove_repeats, representatives


def expected(rows, window=13):
    words = {k: re.findall("[^\x20\x09-\x0D]+", text or "") for k, (_, text) in enumerate(rows)}
    rank = {k: float("inf") if rows[k][0] is None else rows[k][0] for k in words}
    first = {}
    for k, own in words.items():
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            first[key] = min(first.get(key, float("inf")), rank[k])
    out = []
    for k, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < rank[k]:
                gone |= set(range(i, i + window))
        out.append((rows[k][0], len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(out, key=repr)


def texts():
    rng = np.random.default_rng(5)
    vocabulary = ["a", "b", "the", "of", "über", "x1", "日本"]
    passages = [" ".join(rng.choice(vocabulary, 20)) for _ in range(6)]
    rows = [(i, " ".join([*rng.choice(vocabulary, rng.integers(0, 12)), *rng.choice(passages, rng.integers(0, 4)),
                          *rng.choice(vocabulary, rng.integers(0, 12))])) for i in range(60)]
    return [*rows, (100, None), (101, ""), (102, " \n\t"), (103, "a " * 300), (104, "b " + "a " * 40), (105, "a " * 12),
            (104, "b " + "a " * 40), (None, passages[0]), (-5, passages[1] + " " + passages[2]),
            (106, "the\x0bof\x0c" + passages[0].replace(" ", "\r\n"))]


def test_matches_direct_comparison(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "made up", 1) for i, t in rows], "doc_id long, text string, block string, n_words int")
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()]
    assert sorted(got, key=repr) == expected(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=13, max_size=13), st.lists(st.integers(0, 3), max_size=9),
       st.lists(st.integers(0, 3), max_size=9), st.data())
def test_equal_windows_have_equal_representatives(inner, before, after, data):
    values = np.array([3, 7, 11, 13], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    alone = representatives(values[inner], np.zeros(13, int))[0]
    around = np.array([*before, *inner, *after], dtype=int)
    assert representatives(values[around], np.zeros(len(around), int))[len(before)] == alone
