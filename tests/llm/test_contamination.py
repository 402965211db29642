"""Benchmark items planted in documents, whole and reworded, are found."""

from itertools import combinations

import numpy as np
import pyarrow as pa

from transitlens.llm import contamination, hashing
from transitlens.llm.contamination import common_words, find_leaks


def test_planted_items(spark):
    rng = np.random.default_rng(12)
    pool = np.array(["the", "of", "and", "to"] * 200 + [f"w{i}" for i in range(3000)])
    draw = lambda n: list(rng.choice(pool, n))
    items = [draw(n) for n in (12, 30, 45, 60, 90)]
    rows, want = [], set()
    for i in range(300):
        text = draw(rng.integers(1, 400))
        if i % 10 == 0:
            own, at = list(items[i // 10 % 5]), rng.integers(0, len(text) + 1)
            if i % 20 == 0:  # every eighth word left out, some added
                own = [w for k, w in enumerate(own) if k % 8]
                own.insert(5, "indeed")
            text[at:at] = own
            want.add((i, i // 10 % 5))
        rows.append((i, " ".join(text), "kept"))
    rows += [(1000, None, None), (1001, "", None), (1002, "of " * 5000, None)]
    benchmark = [(k, " ".join(x)) for k, x in enumerate(items)] + [(7, None), (8, "too short"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cosine string")
    table = spark.createDataFrame(benchmark, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, table).collect()} == want
    assert find_leaks(docs, table.limit(0)).collect() == find_leaks(docs.limit(0), table).collect() == []


def test_widely_held_items(spark):
    """An item in a third of all documents is found in each, also one of everyday words."""
    rng = np.random.default_rng(5)
    everyday = [f"e{i}" for i in range(40)]
    pool = np.array(everyday * 50 + [f"w{i}" for i in range(3000)])
    items = [[f"w{i}" for i in range(15)], [everyday[i] for i in rng.permutation(40)[:20]], [f"w{i}" for i in range(100, 140)]]
    rows, want = [], set()
    for i in range(600):
        text = list(rng.choice(pool, 150))
        held = {0: 0, 1: 1}.get(i % 3, 2 if i % 30 == 2 else None)
        if held is not None:
            text[70:70] = items[held]
            want.add((i, held))
        rows.append((i, " ".join(text)))
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                       spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_short_items(spark):
    """Items of a few words are found word for word, not across documents."""
    texts = ["so what is the capital of France then", "What is  the capital", "of france", "capital the is what of france", None, "yes"]
    items = [(1, "What is the capital of France"), (2, "of France"), (2, "of France"), (3, "of france"), (4, "Yes"), (5, " "), (6, None)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.common) for r in found.collect()) == [(0, 1, 1), (0, 2, 1), (0, 3, 1), (2, 2, 1), (2, 3, 1), (3, 2, 1), (3, 3, 1), (5, 4, 1)]


def test_common_words():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = rng.integers(0, 4, 7), rng.integers(0, 4, 6)
        best = max(n for n in range(7) if any(list(x) == list(y) for x in combinations(a, n) for y in combinations(b, n)))
        assert common_words(a, b) == best


def test_latent_space_follows_all_documents(spark, monkeypatch):
    """Eight long texts among 40,000 short ones each set a direction."""
    monkeypatch.setattr(contamination, "DIMENSIONS", 8)
    heavy = [f"heavy{k}" for k in range(8)]
    docs = spark.range(40_000, numPartitions=4).selectExpr("concat('plain x', id % 50) as text")
    docs = docs.union(spark.createDataFrame([(f"{w} " * 20_000,) for w in heavy], "text string"))
    found = hashing.words(pa.array([" ".join([*heavy, "plain", *(f"x{i}" for i in range(50))])]))
    known = np.unique(found.hashes())
    weights, basis = contamination.latent_space(docs, found, known)
    at = np.searchsorted(known, found.hashes()[:8])
    assert np.linalg.norm(basis[at], axis=1).min() > 0.99
    assert np.allclose(weights[at], np.log(40_009 / 2), atol=1e-3)
