"""Removal of repeated byte strings against a direct comparison of all windows."""

import numpy as np

from transitlens.llm.suffixes import remove_repeated_bytes


def expected(rows, window=50):
    rank = [float("inf") if i is None else i for i, _ in rows]
    data = [(t or "").encode() for _, t in rows]
    first = {}
    for r, own in zip(rank, data):
        for i in range(len(own) - window + 1):
            key = own[i : i + window]
            first[key] = min(first.get(key, float("inf")), r)
    out = []
    for r, own, (i, _) in zip(rank, data, rows):
        gone = np.zeros(len(own) + 1, bool)
        for k in range(len(own) - window + 1):
            if first[own[k : k + window]] < r:
                gone[k : k + window] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((i, len(own), int(gone.sum()), spans, bytes(b for b, g in zip(own, gone) if not g)))
    return sorted(out, key=repr)


def test_matches_direct_comparison(spark):
    rng = np.random.default_rng(3)
    letters = list("abcde üß\n")
    draw = lambda n: "".join(rng.choice(letters, n))
    shared = [draw(n) for n in (45, 50, 51, 80, 120, 300)]
    rows = [(int(i), "".join([draw(rng.integers(0, 40)), *rng.choice(shared, rng.integers(0, 4)), draw(rng.integers(0, 40))])) for i in range(80)]
    rows += [(200, None), (201, ""), (202, "a" * 700), (203, "b" + "a" * 90), (204, shared[4]), (204, shared[4]), (None, shared[5]),
             (-1, shared[3]), (205, "\x00" * 60), (206, "\x00" * 49), (207, "ab" * 60), (208, "ba" * 60)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_spans int")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in remove_repeated_bytes(docs).collect()]
    assert sorted(got, key=repr) == expected(rows)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
