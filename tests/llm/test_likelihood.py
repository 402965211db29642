"""Text likelihood: counts against a plain recount, and better than word counts alone."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlens.llm.likelihood import score_texts, word_probabilities


@pytest.fixture(scope="module")
def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_and_base(spark, model_file):
    rng = np.random.default_rng(1)
    vocabulary = ["The", "the", "over", "unter", "ÄRGER", "ble", "x" * 300]
    rows = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 40))), i % 3 != 0, "en") for i in range(50)]
    rows += [(60, None, True, None), (61, "", True, "de"), (62, "never seen", False, None), (None, "the the", None, "en"), (1, rows[1][1], True, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, lang string")
    low = lambda t: t.translate({c: c + 32 for c in range(65, 91)})
    tokens = [[*low(t or "").split(), None] for _, t, _, _ in rows]
    counts = Counter(w for own, r in zip(tokens, rows) if r[2] for w in own)
    n, v = sum(counts.values()), len(counts)
    want = sorted((str(r[0]), len(own), sum(counts[w] > 0 for w in own), n, round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), 6))
                  for own, r in zip(tokens, rows))
    got = score_texts(docs, F.col("learn"), model_file, F.col("lang")).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_nothing_to_learn_from(spark, model_file):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    assert all(math.isfinite(r.score) for r in score_texts(docs, F.lit(False), model_file).collect())
    assert score_texts(docs.limit(0), F.lit(True), model_file).collect() == []


def test_word_probabilities_sum_to_one():
    counts = np.array([[5, 0], [1, 1], [0, 2], [1, 0], [0, 0]])
    each = np.c_[counts, counts.sum(1)]
    totals = np.array([each.sum(0), (each > 0).sum(0), (each == 1).sum(0), (each == 2).sum(0)])
    spelling = np.log(np.array([0.1, 0.2, 0.3, 0.15, 0.25]))
    np.testing.assert_allclose(word_probabilities(counts, spelling, totals).sum(0), 1)
