"""Prepare documents for training: drop toxic texts, near copies, repeated
passages and benchmark items, then pack what is left into sequences.

Each stage takes (spark, docs, folder of the tables) and works on all documents
that the one before it kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens import session
from transitlens.llm import contamination, near_copies, packing, substrings, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of all labelled ones does not call toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.learn(docs, labels, F.lit(True))
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.group_near_copies(docs).where("kept").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those without any keep their
    text as it is, and those of which nothing is left go."""
    left = substrings.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cleaned = left.withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; those without an id stay."""
    leaks = contamination.find_leaks(docs.select("doc_id", "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written out before the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        done = session.materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        session.release(docs)
        docs = done
    return docs
