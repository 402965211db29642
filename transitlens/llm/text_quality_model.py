"""Classify texts by quality with word vectors and a small neural network.

Word vectors come from random indexing: every word has a sparse random mark, and
a word's vector is the sum of the marks of its neighbours over all documents.
The sums are plain counts, so Spark adds them up in any order and one pass over
the corpus is enough.  Words share a fixed number of vectors by hash, which
bounds the model however large the vocabulary is.  A document is the mean and
the spread of its words' vectors; a network of two layers, fitted on the driver
to a bounded sample of labelled documents, turns these into a probability whose
temperature is set on labelled documents the network was not fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import hashing

#: Vectors that all words share, and the length of each.
WORDS, DIMS = 1 << 14, 32
#: Places at which a word's random mark is not zero.
MARKED = 2
#: Neighbours on each side that count as context.
REACH = 2
#: The network is fitted to about so many labelled documents at most.
LABELLED = 20_000
HIDDEN = 32
THRESHOLD = 0.5

_LETTERS = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number (below ``WORDS``) of each token, and where each text's tokens
    start.  A token is a run of letters and digits, or of other signs."""
    data, at = hashing.utf8(texts)
    kind = np.where(hashing.WHITE_SPACE[data], 0, np.where(_LETTERS[data], 1, 2))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[at] = edge[-1] = True
    edge[1:-1] |= kind[1:] != kind[:-1]
    cuts = np.flatnonzero(edge)
    start, end = cuts[:-1], cuts[1:]
    word = kind[start] > 0
    start, end = start[word], end[word]
    hashes = hashing.range_hashes(hashing.BYTE_VALUES[data], start, end)
    return (hashes % hashing.U64(WORDS)).astype(np.int64), np.searchsorted(start, at)


def _marks() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of every word's random mark."""
    random = hashing.mix(np.arange(WORDS * MARKED, dtype=np.uint64) + hashing.U64(77)).reshape(WORDS, MARKED)
    return (random % hashing.U64(DIMS)).astype(np.int64), np.where(random >> hashing.U64(63), 1.0, -1.0)


def _add_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the marks of each word's neighbours over a task's documents."""
    place, sign = _marks()
    sums, seen = np.zeros(WORDS * DIMS), np.zeros(WORDS)
    for batch in batches:
        for piece in hashing.slices(batch):
            word, first = tokens(piece["text"])
            document = np.repeat(np.arange(len(first) - 1), np.diff(first))
            seen += np.bincount(word, minlength=WORDS)
            for apart in range(1, REACH + 1):
                near = document[apart:] == document[:-apart]
                left, right = word[:-apart][near], word[apart:][near]
                for one, other in ((left, right), (right, left)):
                    for k in range(MARKED):
                        sums += np.bincount(one * DIMS + place[other, k], weights=sign[other, k], minlength=WORDS * DIMS)
    found = np.flatnonzero(seen)
    values = sums.reshape(WORDS, DIMS)[found].astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(seen[found].astype(np.int64)), *(pa.array(v) for v in values.T)],
                                     ["word", "seen", *(f"v{d}" for d in range(DIMS))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One vector per word number, learnt from the texts of all documents."""
    columns = [f"v{d}" for d in range(DIMS)]
    parts = docs.select("text").mapInArrow(_add_contexts, ", ".join(f"{c} long" for c in ("word", "seen", *columns)))
    rows = parts.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("seen", *columns))).toPandas()  # WORDS rows at most
    vectors = np.zeros((WORDS, DIMS), np.float32)
    vectors[rows["word"].to_numpy(np.int64)] = rows[columns].to_numpy(np.float64) / rows[["seen"]].to_numpy(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of each text's word vectors; zeros without words."""
    word, first = tokens(texts)
    counts = np.diff(first)
    pooled = np.zeros((len(counts), 2 * DIMS))
    some = np.flatnonzero(counts)
    if len(some):
        held, n = vectors[word], counts[some, None]
        mean = np.add.reduceat(held, first[some], axis=0, dtype=np.float64) / n
        square = np.add.reduceat(held * held, first[some], axis=0, dtype=np.float64) / n
        pooled[some] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])
    return pooled


@dataclass
class Model:
    """Word vectors and the network on top of their pooled values."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def _layers(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = (pooled - self.centre) / self.scale
        w1, b1, w2, b2 = self.weights
        hidden = np.tanh(x @ w1 + b1)
        return x, hidden, hidden @ w2 + b2

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return self._layers(pooled)[2]

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def fit(pooled: np.ndarray, y: np.ndarray, vectors: np.ndarray, rounds: int = 60, batch: int = 128, decay: float = 1e-4) -> Model:
    """A network fitted to four fifths of the rows, its temperature to the rest.

    Weights follow Adam from a fixed start, so equal rows give an equal model."""
    random = np.random.default_rng(0)
    spread = pooled.std(axis=0) if len(y) else np.ones(2 * DIMS)
    weights = [random.normal(0, 1 / np.sqrt(2 * DIMS), (2 * DIMS, HIDDEN)), np.zeros(HIDDEN), random.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(())]
    model = Model(vectors, pooled.mean(axis=0) if len(y) else np.zeros(2 * DIMS), np.maximum(spread, 1e-3), weights)
    if len(set(y.tolist())) < 2:  # nothing to tell apart: the share of good texts so far
        share = (y.sum() + 1) / (len(y) + 2)
        model.weights = [w * 0 for w in weights[:3]] + [np.log(share / (1 - share))]
        return model
    order = random.permutation(len(y))
    rest, used = order[::5], np.setdiff1d(order, order[::5])
    speed, size, step = [w * 0 for w in weights], [w * 0 for w in weights], 0
    for _ in range(rounds):
        for rows in np.array_split(random.permutation(used), max(1, len(used) // batch)):
            x, hidden, logits = model._layers(pooled[rows])
            wrong = (1 / (1 + np.exp(-logits)) - y[rows]) / len(rows)
            back = np.outer(wrong, weights[2]) * (1 - hidden * hidden)
            slopes = [x.T @ back + decay * weights[0], back.sum(axis=0), hidden.T @ wrong + decay * weights[2], wrong.sum()]
            step += 1
            for k, slope in enumerate(slopes):
                speed[k] = 0.9 * speed[k] + 0.1 * slope
                size[k] = 0.999 * size[k] + 0.001 * slope * slope
                weights[k] = weights[k] - 0.003 * (speed[k] / (1 - 0.9**step)) / (np.sqrt(size[k] / (1 - 0.999**step)) + 1e-8)
            model.weights = weights
    logits = model.logits(pooled[rest])
    model.temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: _loss(logits / t, y[rest]))
    return model


def learn(docs: DataFrame, labels: DataFrame, training: Column, labelled: int = LABELLED) -> Model:
    """Word vectors from all documents, and a network fitted to the labelled ones
    for which ``training`` holds (about ``labelled`` of them, by a hash of their
    id).  Documents without a label teach words only."""
    vectors = word_vectors(docs)
    labels = labels.where(training & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    share = min(1.0, labelled / max(1, labels.count()))
    labels = labels.where(F.xxhash64("doc_id", F.lit(13)) / 2.0**64 + 0.5 <= share)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in hashing.slices(batch):
                rows = pool(piece["text"], vectors)
                yield pa.RecordBatch.from_arrays([piece["doc_id"].cast(pa.string()), piece["quality"], pa.array(list(rows), pa.list_(pa.float64()))], ["doc_id", "quality", "pooled"])

    known = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    rows = known.mapInArrow(pooled, "doc_id string, quality double, pooled array<double>").toPandas().sort_values(["doc_id", "quality"], kind="stable")
    return fit(np.array(rows["pooled"].tolist()).reshape(len(rows), 2 * DIMS), rows["quality"].to_numpy(np.float64), vectors)


def score_quality(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Documents with ``score`` (0 to 1, higher is better) and ``predicted`` (1
    from ``threshold`` on).  Null, empty and blank texts are scored alike, as texts
    without words.  Columns of the same names are replaced."""
    docs = docs.drop("score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in hashing.slices(batch):
                scores = model.probability(pool(piece["text"], model.vectors))
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], [*piece.schema.names, "score", "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, score double, predicted int")


def held_out() -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out())
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
