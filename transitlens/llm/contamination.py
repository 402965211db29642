"""Find benchmark items in documents, also where they were paraphrased.

Wherever a document holds enough of an item's rarest words, which carry its
answer, close together, the longest common subsequence of words is taken.  The
stretch that holds most of the item must also point the same way as the item: both
are compared by their TF-IDF vectors in a latent space from a randomised SVD.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import hashing

#: Words in a passage; passages overlap by half.
PASSAGE = 64
#: Passages multiplied at once.
TOGETHER = 48
DIMENSIONS = 256
#: Items that one search holds in each task; more are searched in turns.
ITEMS = 250
LEAST_COSINE = 0.4
#: Share of an item's words, in order, that a document must hold.
LEAST_COMMON = 0.6
#: How many of an item's rarest words count as its answer, and the share needed.
ANSWER, LEAST_ANSWER = 8, 0.5
#: Items of fewer words are found only where they stand word for word.
SHORTEST = 8
U64 = np.uint64


def _number(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in sorted ``known``; -1 if it is not there."""
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def _count_documents(known: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents = np.zeros(len(known), np.int64), 0
        for batch in batches:
            for piece in hashing.slices(batch):
                found = hashing.words(piece["text"], lower=True)
                word = _number(known, found.hashes())
                pairs = np.unique(found.documents()[word >= 0] * len(known) + word[word >= 0])
                held += np.bincount(pairs % len(known), minlength=len(known))
                documents += len(piece)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(known))), pa.array(np.r_[documents, held])], ["word", "documents"])

    return count


def _ranges(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All numbers from each a up to its b."""
    sizes = b - a
    return np.arange(sizes.sum()) + np.repeat(a - (np.cumsum(sizes) - sizes), sizes)


def _passages(found: hashing.Words, number: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Weighted words of a few passages at a time: their numbers, and a row per
    passage with the weight of each.  ``number`` is -1 for words without a weight."""
    place = np.zeros(len(weights), np.int64)
    at = np.flatnonzero(number >= 0)
    word, half = number[at], PASSAGE // 2
    per = np.maximum(1, -(-np.diff(found.first) // half) - 1)  # none is left over at the end of a text
    document = np.repeat(np.arange(len(per)), per)
    start = found.first[document] + (np.arange(len(document)) - np.repeat(np.cumsum(per) - per, per)) * half
    a, b = np.searchsorted(at, start), np.searchsorted(at, np.minimum(start + PASSAGE, found.first[document + 1]))
    for k in range(0, len(a), TOGETHER):
        own, ends = a[k : k + TOGETHER], b[k : k + TOGETHER]
        words = word[_ranges(own, ends)]
        held = np.flatnonzero(np.bincount(words, minlength=len(weights)))
        place[held] = np.arange(len(held))
        cells = np.repeat(np.arange(len(own)), ends - own) * len(held) + place[words]
        yield held, np.bincount(cells, minlength=len(own) * len(held)).reshape(len(own), len(held)).astype(np.float32) * weights[held]


def _add_product(total: np.ndarray, found: hashing.Words, number: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> None:
    """Add the passages' part in (their matrix transposed) x (their matrix) x basis."""
    for held, matrix in _passages(found, number, weights):
        total[held] += matrix.T @ (matrix @ basis[held])


def _multiply(known: np.ndarray, weights: np.ndarray, basis: np.ndarray):
    """The passages' part in (their matrix transposed) x (their matrix) x basis."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(basis)
        for batch in batches:
            for piece in hashing.slices(batch):
                found = hashing.words(piece["text"], lower=True)
                _add_product(total, found, _number(known, found.hashes()), weights, basis)
        hit = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(list(total[hit]), pa.list_(pa.float32()))], ["word", "row"])

    return multiply


def latent_space(docs: DataFrame, found: hashing.Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each known word, by how few documents hold it, and the main
    directions of the weighted passages of all documents and items (``found``)."""
    counts = np.zeros(len(known) + 1)
    for row in docs.select("text").mapInArrow(_count_documents(known), "word long, documents long").groupBy("word").agg(F.sum("documents").alias("n")).collect():  # words of the items
        counts[row.word + 1] = row.n
    share = (counts[1:] + 1) / (counts[0] + 1)
    weights = -np.log(np.minimum(share, 0.99)).astype(np.float32)  # positive: an item may have made its own words common
    number = _number(known, found.hashes())
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(len(known), min(DIMENSIONS, len(known)))))[0].astype(np.float32)
    columns = [F.sum(F.col("row")[k]).alias(str(k)) for k in range(basis.shape[1])]
    for _ in range(2):
        total = np.zeros(basis.shape)
        _add_product(total, found, number, weights, basis)
        for row in docs.select("text").mapInArrow(_multiply(known, weights, basis), "word long, row array<float>").groupBy("word").agg(*columns).collect():  # words of the items
            total[row[0]] += row[1:]
        basis = np.linalg.qr(total + 1e-9 * basis)[0].astype(np.float32)
    return weights, basis


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit per word of the item."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    state = full
    for word in text.tolist():
        held = state & places.get(word, 0)
        state = ((state + held) | (state - held)) & full
    return len(item) - state.bit_count()


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _places(found: hashing.Words, hashes: np.ndarray, answers: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(document, item, word) where enough words of an item's answer begin to
    follow each other closely; of neighbouring places only the first."""
    keys, key = np.unique(answers, return_inverse=True)
    order = np.argsort(key.ravel(), kind="stable")
    holder = order // answers.shape[1]
    edges = np.searchsorted(key.ravel()[order], np.arange(len(keys) + 1))
    number = _number(keys, hashes)
    at = np.flatnonzero(number >= 0)
    a, b = edges[number[at]], edges[number[at] + 1]
    item, at = holder[_ranges(a, b)], np.repeat(at, b - a)
    group = found.documents()[at] * len(answers) + item
    order = np.argsort(group, kind="stable")
    group, at = group[order], at[order]
    more = int(np.ceil(LEAST_ANSWER * answers.shape[1])) - 1
    n = max(0, len(at) - more)
    near = np.flatnonzero((group[more:] == group[:n]) & (at[more:] - at[:n] < lengths[group[:n] % len(answers)] + PASSAGE // 2))
    group, at = group[near], at[near]
    run = at // (PASSAGE // 2)
    new = np.r_[True, (group[1:] != group[:-1]) | (run[1:] != run[:-1])][: len(near)]
    return zip((group[new] // len(answers)).tolist(), (group[new] % len(answers)).tolist(), at[new].tolist())


def _closest(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The stretch of the item's length that holds most of its words."""
    held = np.r_[0, np.cumsum(np.isin(text, item))]
    size = min(len(item), len(text))
    start = int(np.argmax(held[size:] - held[: len(held) - size]))
    return text[start : start + size]


def _exact(found: hashing.Words, hashes: np.ndarray, short: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """(document, item) for short items, given by length as sorted hashes and item numbers."""
    document = found.documents()
    for size, (keys, numbers) in short.items():
        grams = hashing.window_hashes(hashes, size)
        whole = document[: len(grams)] == document[size - 1 :][: len(grams)]
        a, b = np.searchsorted(keys, grams), np.searchsorted(keys, grams, side="right")
        n = np.where(whole, b - a, 0)
        pairs = np.unique(np.c_[np.repeat(document[: len(grams)], n), numbers[_ranges(a, a + n)]], axis=0)
        yield from map(tuple, pairs.tolist())


def _search(ids: list, items: list[np.ndarray], answers: np.ndarray, known: np.ndarray, weighted: np.ndarray):
    def vector(words: np.ndarray) -> np.ndarray:
        number = _number(known, words)
        return _unit(weighted[number[number >= 0]].sum(axis=0, keepdims=True))[0]

    latent, lengths = [vector(own) for own in items], np.array([len(own) for own in items])
    long, short = np.flatnonzero(lengths >= SHORTEST), {}
    for size in np.unique(lengths[(lengths > 0) & (lengths < SHORTEST)]).tolist():
        numbers = np.flatnonzero(lengths == size)
        keys = np.array([hashing.window_hashes(items[i], size)[0] for i in numbers])
        order = np.argsort(keys)
        short[size] = keys[order], numbers[order]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in hashing.slices(batch, size=hashing.SLICE_BYTES // 2):
                found, best = hashing.words(piece["text"], lower=True), {}
                hashes = found.hashes()
                for pair in _exact(found, hashes, short):
                    best[pair] = 1.0, 1.0
                for document, place, at in _places(found, hashes, answers, lengths[long]) if len(long) else ():
                    item = int(long[place])
                    own = items[item]
                    text = hashes[max(found.first[document], at - len(own) - PASSAGE // 2) : min(found.first[document + 1], at + len(own) + PASSAGE)]
                    if np.isin(answers[place], text).mean() < LEAST_ANSWER:
                        continue
                    share = common_words(own, text) / len(own)
                    if share >= LEAST_COMMON and share > best.get((document, item), (0, 0))[0]:
                        cosine = float(vector(_closest(own, text)) @ latent[item])
                        if cosine >= LEAST_COSINE:
                            best[document, item] = share, cosine
                rows = np.array([d for d, _ in best], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(piece[n].take(pa.array(rows)) for n in piece.schema.names if n != "text"), pa.array([ids[i] for _, i in best], pa.int64()),
                     pa.array([c for _, c in best.values()], pa.float64()), pa.array([s for s, _ in best.values()], pa.float64())],
                    [*(n for n in piece.schema.names if n != "text"), "item_id", "cosine", "common"])

    return search


def _find(docs: DataFrame, rows: list) -> DataFrame:
    found = hashing.words(pa.array([r.text for r in rows], pa.string()), lower=True)
    hashes = found.hashes()
    known = np.unique(np.r_[hashes, U64(0)])
    weights, basis = latent_space(docs, found, known)
    items = [hashes[a:b] for a, b in zip(found.first, found.first[1:])]
    rarest = np.array([own[np.argsort(-weights[_number(known, own)], kind="stable")[:ANSWER]] for own in items if len(own) >= SHORTEST])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(_search([r.item_id for r in rows], items, rarest, known, basis * weights[:, None]),
                           f"{schema}, item_id long, cosine double, common double")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Returns the documents' columns without the text, ``item_id``, ``cosine`` of
    the closest stretch and ``common``, the share of the item's words that the
    document holds in order.  Items of fewer than eight words are found where they
    stand word for word; null texts hold nothing; of items with equal ids and
    texts, one counts.  Columns of the same names are replaced.
    """
    docs = docs.drop("item_id", "cosine", "common")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    turns = items.count() // ITEMS + 1
    out = None
    for turn in range(turns):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(turns)) == turn).collect()  # about ITEMS rows
        if rows:
            found = _find(docs, rows)
            out = found if out is None else out.union(found)
    if out is None:
        out = docs.drop("text").limit(0).withColumns({"item_id": F.lit(0).cast("long"), "cosine": F.lit(0.0), "common": F.lit(0.0)})
    return out


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
