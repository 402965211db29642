"""Groups of near copies against a comparison of all pairs."""

import os
import re

import numpy as np
from pyspark.sql import functions as F

from transitlens import session
from transitlens.llm.near_copies import group_near_copies, same_sets


def expected(rows):
    sets = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
        if not changed:
            break
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(11)
    draw = lambda n: [f"w{x}" for x in rng.integers(0, 5000, n)]
    rows = []
    for size, copies, changes in ((200, 40, 4), (60, 10, 1), (100, 5, 3), (30, 6, 1)):
        original = draw(size)
        for k in range(copies):  # each copy changes other words: copies are closer to the original than to each other
            own = list(original)
            for at in rng.integers(0, size, changes if k != copies // 2 else 0):
                own[at] = draw(1)[0]
            rows.append(" ".join(own))
    rows += [" ".join(draw(n)) for n in (3, 4, 5, 6, 50, 300)] + ["one two", "One  TWO", "", None, " ", "x " * 400, "x " * 7]
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(rows)) - 3, rows)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, keys string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_copies(docs).collect()}
    assert got == expected(rows)


def test_pairs_within_a_family(spark):
    """All texts of a family are 72 % alike, and pairs of them 77 %."""
    rng = np.random.default_rng(3)
    draw = lambda n: [f"w{x}" for x in rng.integers(0, 10**6, n)]
    core, rows = draw(420), []
    for _ in range(60):
        both = draw(15)
        rows += [" ".join(core + both + draw(65)) for _ in range(2)]
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(rows)), rows)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = expected(rows)
    assert len({x[1] for x in want.values()}) == 60
    assert got == want


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert all(r.kept for r in group_near_copies(docs).collect())
    assert group_near_copies(docs.limit(0)).collect() == []


def test_ids_of_all_64_bits(spark):
    text = " ".join(f"w{x}" for x in range(40))
    ids = [2**63 - 1, -2**63, 2**62 + 5, -2**60]
    rows = [(i, text + " " + "end " * k) for k, i in enumerate(ids)] + [(2**61, "another text of six words"), (2**61 + 1, "")]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected(rows)
    assert {got[i][1] for i in ids} == {-2**63}


def test_one_document_stands_for_equal_sets(spark):
    """Of copies only the first is compared with others; a repeated id keeps its other texts."""
    rows = [(3, 2, b"x"), (1, 2, b"x"), (2, 2, b"x"), (2, 5, b"y"), (1, 2, b"x"), (4, 0, b"-"), (5, 0, b"-")]
    found = same_sets(spark.createDataFrame(rows, "doc_id long, n_shingles long, set binary"))
    assert sorted((r.doc_id, bytes(r.set), r.first) for r in found.select("doc_id", "set", F.col("first")).collect()) == [(2, b"x", 1), (3, b"x", 1)]


def test_bucket_keys_are_stored_once_in_the_end(spark):
    # made-up texts
    docs = spark.createDataFrame([(i, f"one two three four five six {i % 3}") for i in range(9)], "doc_id long, text string")
    folder = session.shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    group_near_copies(docs)
    assert len([name for name in set(os.listdir(folder)) - before if name.startswith("buckets-")]) == 1
