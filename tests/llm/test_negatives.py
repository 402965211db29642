"""Hard negatives against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlens.llm import negatives as N

SCHEMA = "vec_id long, label int, embedding array<float>, note string"


def brute(rows):
    rows = {i: (label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(np.int64)) for i, label, v, _ in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a in rows:
        if a % 10:
            continue
        label, vector = rows[a]
        scored = sorted((-int(vector @ v), i, other == label) for i, (other, v) in rows.items())
        for p, i, same in [s for s in scored if s[2] and s[1] != a][:5]:
            fit = [(s, j) for s, j, alike in scored if not alike and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out |= {(a, i, rank, j, -p, -s) for rank, (s, j) in enumerate(fit, 1)}
    return out


def mined(spark, rows):
    found = N.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def made(n, dims, labels=3, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    return [(i, int(rng.integers(labels)), (centres[i % 6] * rng.uniform(0.2, 2) + rng.normal(0, 0.4, dims)).astype(np.float32).tolist(), None) for i in range(n)]


@pytest.mark.parametrize("limits", [{}, {"CANDIDATES": 30, "ANCHORS": 7, "MEMBERS": 10, "STEP": 8}])
def test_same_as_comparing_all_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(N, name, value)
    rows = made(600, 8)
    expected = brute(rows)
    assert len(expected) > 500
    assert mined(spark, rows) == expected


def test_ties_zeros_and_rows_that_take_no_part(spark):
    same = [0.5, 0.25]
    rows = [(0, 1, same, "x"), *((i, i % 2, same, "x") for i in range(1, 30)), (40, 1, [0.0, 0.0], None), (41, 0, [0.0, 0.0], None),
            (50, None, same, None), (60, 1, None, None), (70, 1, [0.5, None], None), (80, 0, [float("nan"), 1.0], None), (90, 0, [float("inf"), 1.0], None),
            (None, 1, same, None), (100, 1, [-0.5, 0.1], None)]
    assert mined(spark, rows) == brute(rows)


def test_repeated_ids_count_once_and_empty_tables_give_nothing(spark):
    rows = made(80, 4)
    assert mined(spark, rows + rows[:40]) == brute(rows)
    assert mined(spark, []) == set()
    assert mined(spark, [(0, 1, [1.0], None)]) == set()


def test_long_lists_are_left_early():
    rng = np.random.default_rng(1)
    candidates = rng.normal(size=(20_000, 4)) * 256
    anchors = np.tile(rng.normal(size=4) * 256, (3, 1)) + rng.normal(size=(3, 4))
    looked = []

    def allowed(members, rows):
        looked.append(len(rows))
        return np.ones((len(members), len(rows)), bool)

    ids, floor = np.arange(20_000), np.full(3, N.LOWEST + 1)
    request, row, score = N.walk(anchors, candidates, ids, allowed, np.arange(3), floor, np.full(3, N.HIGHEST), 5)
    exact = N._scores(anchors, candidates)
    for a in range(3):
        assert row[request == a].tolist() == np.lexsort((ids, -exact[a]))[:5].tolist()
    assert sum(looked) < 4_000
