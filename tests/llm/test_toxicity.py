"""Toxicity: obfuscated spellings are restored, held-out labels are met.  All
texts are made up for the test."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlens.llm.toxicity import Model, learn, score_toxicity, toxic_documents


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(9)
    plain = ["garden", "station", "morning", "train", "letter", "window", "river", "moon", "iron", "silent"]
    rows = []
    for i in range(600):
        words = list(rng.choice(plain, 20))
        if i % 8 == 0:
            words[3] = ["idiot", "moron", "trash"][i // 8 % 3]
        rows.append((i, " ".join(words) + f" n{i}", int(i % 8 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return learn(table.select("doc_id", "text"), table.select("doc_id", "toxic"), F.lit(True))


@pytest.mark.parametrize("text", ["You IDIOT.", "an 1d10t", "m0r0n!", "so i d i o t here", "t.r.a.s.h", "idiiiiot", "tr4sh, then", "m o r o n"])
def test_obfuscated_words_are_found(model, text):
    assert model.score(text) >= 0.7


@pytest.mark.parametrize("text", ["", "the 10 trains at 5", "a b c d", "moooon", "window1 river", "x" * 10**6, "1" * 1000 + "a"])
def test_clean_texts_pass(model, text):
    assert model.score(text) < 0.7


def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(None, None, 5.0), (1, "idiot", None), (1, "idiot", None)], "doc_id long, text string, score double")
    assert sorted(r.predicted for r in score_toxicity(docs, model).collect()) == [0, 1, 1]
    nothing = learn(docs.limit(0), docs.limit(0).select("doc_id", F.lit(1).alias("toxic")), F.lit(True))
    assert nothing.score("idiot") < 0.7


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    counts = {(r.toxic, r.predicted): r["count"] for r in toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.85
    assert counts.get((0, 1), 0) / counts[0, 0] < 0.01


def test_long_words_are_restored_to_their_end():
    letters = {"^^a": 9, "^^": 9, "^ab": 9, "^a": 9, "abo": 9, "ab": 9, "boa": 9, "bo": 9, "oab": 9, "oa": 9}
    assert Model({}, letters).restore("ab0" * 2000) == "abo" * 2000


def test_all_labelled_texts_are_learnt_from(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "concat('plain x', id) as text", "0 as toxic")
    assert learn(docs.drop("toxic"), docs.drop("text"), F.lit(True)).letters["^^"] == 60_000
