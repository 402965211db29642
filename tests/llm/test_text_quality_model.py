"""The quality classifier on held-out texts, and on odd ones.  Texts are made up."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from transitlens.llm import text_quality_model as Q

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, quality int"


def made(n, seed=0):
    """Sentences of invented words; a quarter is broken up by bars."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randrange(2, 8))) for _ in range(3_000)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 80))]
        good = i % 4 > 0
        rows.append((i, (" " if good else " | ").join(text) + ".", int(good)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made(800)
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], DOCS)
    labels = spark.createDataFrame([(i, good) for i, _, good in rows], LABELS)
    model = Q.learn(docs, labels, ~Q.held_out())
    scored = Q.score_quality(docs, model).where(Q.held_out()).collect()
    truth = {i: good for i, _, good in rows}
    assert len(scored) > 200
    assert np.mean([r.predicted == truth[r.doc_id] for r in scored]) > 0.97
    # calibrated: the mean probability is near the share of good texts
    assert abs(np.mean([r.score for r in scored]) - np.mean([truth[r.doc_id] for r in scored])) < 0.05


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "A word. " * 60_000, "x"), (None, "No id.", "x"), (4, "Again.", "x")], DOCS)
    labels = spark.createDataFrame([(1, None), (2, 1), (2, 1), (9, 0), (None, 1)], LABELS)
    scored = Q.score_quality(docs, Q.learn(docs, labels, F.lit(True))).collect()
    assert len(scored) == 6 and all(0 <= r.score <= 1 for r in scored)
    assert len({r.score for r in scored if r.doc_id in (1, 2, 3)}) == 1
    empty = docs.limit(0)
    assert Q.score_quality(empty, Q.learn(empty, labels.limit(0), F.lit(True))).collect() == []


def test_tokens_and_word_vectors_follow_their_definition(spark):
    word, first = Q.tokens(pa.array(["ab c!! ab", None, "é|ab"]))
    assert first.tolist() == [0, 4, 4, 7]
    assert word[0] == word[3] == word[6] and len(set(word.tolist())) == 5
    docs = spark.createDataFrame([(1, "ab c!! ab", ""), (2, None, ""), (3, "é|ab", "")], DOCS).repartition(3)
    place, sign = Q._marks()
    sums = np.zeros((Q.WORDS, Q.DIMS))
    for text in (word[:4], word[4:]):
        for i, w in enumerate(text):
            for j in range(max(0, i - Q.REACH), min(len(text), i + Q.REACH + 1)):
                for k in range(Q.MARKED if j != i else 0):
                    sums[w, place[text[j], k]] += sign[text[j], k]
    lengths = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
    assert np.allclose(Q.word_vectors(docs), sums / lengths, atol=1e-5)
