"""The whole pipeline keeps clean documents and drops the planted rest."""

import os

import pytest
from pyspark.sql import functions as F

from transitlens.llm.toxicity import held_out
from transitlens.session import materialize


def test_stages(spark, sf001):
    import corpus_pipeline

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf001))
        assert docs.columns == columns
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert all(b <= a for a, b in zip(ids, ids[1:])) and len(ids[-1]) > 100
    assert {r.doc_id for r in corpus_pipeline.run(spark, sf001).select("doc_id").collect()} == ids[-1]


def test_odd_rows(spark, sf001):
    import corpus_pipeline

    rows = [(None, None, None, None, None), (1, "", "en", None, 0), (1, "", "en", None, 0), (2, "plain text " * 9, None, "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for own in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            own = materialize(stage(spark, own, sf001))


def test_toxic_texts_are_learnt_from_every_label(spark, scratch):
    """Texts and labels are made up for the test."""
    import corpus_pipeline

    rows = spark.range(1200).withColumnRenamed("id", "doc_id").withColumn("toxic", (held_out() & (F.col("doc_id") % 2 == 0)).cast("int"))
    rows.select("doc_id", "toxic").write.parquet(f"{scratch}/labels.parquet")
    text = F.concat(F.lit("the garden by the river "), F.when(F.col("toxic") == 1, "moron ").otherwise(""), F.col("doc_id"))
    kept = corpus_pipeline.drop_toxic(spark, rows.select("doc_id", text.alias("text")), scratch)
    assert kept.count() == rows.where("toxic = 0").count() < 1200
