"""Find license texts in documents by voting along diagonals.

A document that quotes a license shares runs of ``GRAM`` words with its
template.  Each shared run votes for the difference of its two positions;
neighbouring differences, as where words were added or left out, make a span.  A
span is verified by its longest chain of runs that come in the template's order,
each template position once, so a phrase repeated many times counts as one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens import session
from transitlens.llm import hashing
from transitlens.llm.license_texts import NOTICES, TEXTS

GRAM = 3
#: Diagonals at most so far apart belong to one span.
GAP = 3
#: A span must hold this share of its template's runs, or so many words of it.
LEAST_SHARE, LEAST_WORDS = 0.6, 30
#: Share of a span's own words that must be the template's.
DENSE = 0.6
#: Phrases that name a license by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Words are runs of letters, digits and bytes outside ASCII.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of GRAM words, their documents, and word counts."""
    found = hashing.words(texts, SEPARATORS, lower=True)
    grams, document = hashing.window_hashes(found.hashes(), GRAM), found.documents()
    whole = document[: len(grams)] == document[GRAM - 1 :][: len(grams)]
    place = np.arange(len(grams)) - found.first[document[: len(grams)]]
    return grams.view(np.int64)[whole], np.c_[document[: len(grams)], place][whole], np.diff(found.first)


def _positions(texts: list[str]) -> list[tuple[int, int, int]]:
    """(text number, position, hash) of all runs in a few texts."""
    grams, at, _ = _hashes(pa.array(texts))
    return [(int(d), int(p), int(g)) for g, (d, p) in zip(grams, at)]


def _hits(known: np.ndarray):
    """Word counts of documents, and their runs that a template or phrase has."""
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in hashing.slices(batch):
                grams, at, sizes = _hashes(piece["text"])
                hit = np.isin(grams, known)
                edges = np.r_[0, np.cumsum(np.bincount(at[hit, 0], minlength=len(piece)))].astype(np.int32)
                runs = pa.StructArray.from_arrays([pa.array(grams[hit]), pa.array(at[hit, 1])], ["gram", "at"])
                names = [n for n in piece.schema.names if n != "text"]
                yield pa.RecordBatch.from_arrays([*(piece[n] for n in names), pa.array(sizes), pa.ListArray.from_arrays(pa.array(edges), runs)], [*names, "n_words", "runs"])

    return hits


def chain(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest chain of (position in the text, position in the template) pairs in
    which both rise."""
    least, ends, before = [], [], {}
    for at, place in sorted(hits, key=lambda hit: (hit[0], -hit[1])):
        n = bisect_left(least, place)
        before[at, place] = ends[n - 1] if n else None
        least[n:n + 1], ends[n:n + 1] = [place], [(at, place)]
    links = [ends[-1]] if ends else []
    while links and before[links[-1]]:
        links.append(before[links[-1]])
    return links[::-1]


def covered(places: list[int]) -> int:
    """Words that runs starting at these rising places cover."""
    return GRAM + sum(min(GRAM, b - a) for a, b in zip(places, places[1:]))


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that quote enough of their template: start, end and share."""
    for batch in batches:
        rows = []
        for span in batch.to_pylist():
            at, places = zip(*chain([(h["at"], h["place"]) for h in span["hits"]]))
            share, start, end = len(places) / span["size"], at[0], at[-1] + GRAM
            enough = share >= LEAST_SHARE or covered(places) >= LEAST_WORDS
            if enough and covered(at) >= DENSE * (end - start):
                rows.append({"__row": span["__row"], "start": start, "end": end, "label": span["label"], "share": share})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("__row", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("share", pa.float64())]))


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEXTS, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """Documents, without their text, with the licenses that they name or quote.

    Adds ``n_words``; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels``: how often one of ``phrases`` stands in the text, where the
    first and the last start, and their labels; ``spans``: quoted templates with
    label, start, end and share; ``labels`` of both; and ``score``, the largest
    share (1 for a phrase, 0 for none).  Labels are distinct, sorted and joined
    by commas.  Phrases and templates have three words or more.  Null texts have
    no words.
    """
    spark = docs.sparkSession
    long = [(label, p, g, True, n) for n, (phrase, label) in enumerate(phrases.items()) for _, p, g in _positions([phrase])]
    long += [(label, p, g, False, len(phrases) + n) for n, (label, text) in enumerate([*templates.items(), *((label, text) for text, label in notices.items())]) for _, p, g in _positions([text])]
    known = spark.createDataFrame(long, "label string, place long, gram long, is_phrase boolean, template long")
    sizes = known.groupBy("template").agg(F.count("*").alias("size"))
    known = known.join(sizes, "template")  # Spark broadcasts it if it is small
    docs = docs.drop("n_words", "runs", "__row", "n_base", "first_word", "last_word", "base_labels", "labels", "spans", "score").withColumn("__row", F.monotonically_increasing_id())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    runs = docs.mapInArrow(_hits(np.array([x[2] for x in long])), f"{schema}, n_words long, runs array<struct<gram:long, at:long>>")
    runs = session.materialize(runs, "license-runs")
    votes = (runs.select("__row", F.explode("runs").alias("run")).select("__row", "run.*").join(known, "gram")
             .groupBy("__row", "template", "label", "is_phrase", "size", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.count("*").alias("votes"), F.collect_list(F.struct("at", "place")).alias("hits")))  # runs of one document
    named = (votes.where("is_phrase and votes = size").groupBy("__row")
             .agg(F.count("*").alias("n_base"), F.min("diagonal").alias("first_word"), F.max("diagonal").alias("last_word"), F.collect_set("label").alias("named")))
    in_order = Window.partitionBy("__row", "template").orderBy("diagonal")
    spans = (votes.where("not is_phrase")
             .withColumn("new", F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > GAP, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("new").over(in_order))
             .groupBy("__row", "template", "label", "size", "span")
             .agg(F.sum("votes").alias("votes"), F.flatten(F.collect_list("hits")).alias("hits"))
             .where((F.col("votes") >= LEAST_SHARE * F.col("size")) | (F.col("votes") >= LEAST_WORDS // GRAM))
             .select("__row", "label", "size", "hits").mapInArrow(_verify, "__row long, start long, end long, label string, share double")
             .groupBy("__row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "label", "share"))).alias("spans")))
    none = F.array().cast("array<string>")
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    base, quoted = F.coalesce("named", none), F.coalesce(F.col("spans.label"), none)
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.share"), F.lit(0.0)))
    return (runs.drop("runs").join(named, "__row", "left").join(spans, "__row", "left")
            .withColumns({"n_base": F.coalesce("n_base", F.lit(0)), "base_labels": joined(base), "labels": joined(F.concat(base, quoted)), "score": score})
            .drop("__row", "named"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
