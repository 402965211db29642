"""Score texts by a language model learnt from the corpus itself.

A word's probability combines how often the training texts hold it with the
probability that a subword lattice gives its spelling, which also covers words
never seen.  Word counts and the refitted lattice come from all training
texts.  Each group of training texts, such as a language, has word counts of
its own; a text's probability is the sum over the groups it may belong to.
Within a text, words become likelier as they recur: a token's probability is
(earlier uses in the text + WEIGHT * p) / (earlier tokens + WEIGHT).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens import session
from transitlens.llm import blocks, hashing
from transitlens.llm.lattice import Pieces

#: How many tokens of its own a text needs until they count as much as the corpus.
WEIGHT = 3000
#: How often the piece probabilities are refitted to the words of the corpus.
REFITS = 2
#: Groups with a smaller share of the training texts are counted together.
LEAST_SHARE = 0.01
GROUP = "__group"
COUNTS = "part long, data binary, sizes binary, counts binary, totals array<long>"
U64 = np.uint64


def _tokens(piece: pa.Table) -> tuple[hashing.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a piece, and its tokens' keys, documents and places: each
    document's words and then its end, which is an empty word."""
    found = hashing.words(piece["text"].combine_chunks() if isinstance(piece, pa.Table) else piece["text"], lower=True)
    n = len(found.first) - 1
    end = hashing.range_hashes(np.zeros(0, U64), np.zeros(n, int), np.zeros(n, int))
    document = np.r_[found.documents(), np.arange(n)]
    place = np.r_[np.arange(len(found.start)) - found.first[document[: len(found.start)]], np.diff(found.first)]
    return found, np.r_[found.hashes(), end], document, place


def _counts_row(part: int, data: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> dict:
    """Words of one part with a count for each group; ``totals`` has, for each
    group and then for all, the tokens and the words seen at all, once, twice."""
    each = np.c_[counts, counts.sum(axis=1)]
    totals = np.array([each.sum(0), (each > 0).sum(0), (each == 1).sum(0), (each == 2).sum(0)])
    return {"part": part, "data": blocks.pack(data), "sizes": blocks.pack(sizes.astype(np.uint32)), "counts": blocks.pack(counts),
            "totals": totals.ravel().tolist()}


def _gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    ends = np.cumsum(size)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)]


def _rows(rows: list[dict]) -> pa.Table:
    fields = [pa.field(k, {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}[t]) for k, t in (x.split() for x in COUNTS.split(", "))]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def _count_words(parts: int, groups: int):
    """Distinct words of runs of documents with their counts in training texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in hashing.slices(batch, size=blocks.BLOCK_BYTES // 2):
                found, keys, document, _ = _tokens(piece)
                distinct, at, which = np.unique(keys, return_index=True, return_inverse=True)
                group = piece[GROUP].to_numpy()[document]
                learnt = group >= 0
                counts = np.bincount(which[learnt] * groups + group[learnt], minlength=len(distinct) * groups).reshape(-1, groups)
                part = (distinct % U64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                start, end = np.r_[found.start, np.zeros(len(piece), int)][at], np.r_[found.end, np.zeros(len(piece), int)][at]
                to, edges = np.unique(part[order], return_index=True)
                rows = []
                for p, a, b in zip(to, edges, [*edges[1:], len(order)]):
                    own = order[a:b]
                    rows.append(_counts_row(int(p), _gather(found.data, start[own], (end - start)[own]), (end - start)[own], counts[own]))
                yield from _rows(rows).to_batches()

    return count


def _word_keys(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum(sizes, dtype=np.int64)
    return hashing.range_hashes(hashing.BYTE_VALUES[data], ends - sizes, ends), ends


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, sizes, counts = (np.concatenate([np.zeros(0, t), *(blocks.unpack(x, t) for x in table[c].to_pylist())])
                           for c, t in (("data", np.uint8), ("sizes", np.uint32), ("counts", np.int64)))
    return data, sizes, counts.reshape(len(sizes), -1)


def _merge_counts(table: pa.Table) -> pa.Table:
    data, sizes, counts = _unpacked(table)
    keys, ends = _word_keys(data, sizes)
    order = np.argsort(keys, kind="stable")
    head = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    at, total = order[head], np.add.reduceat(counts[order], head)
    return _rows([_counts_row(table["part"][0].as_py(), _gather(data, (ends - sizes)[at], sizes[at].astype(np.int64)), sizes[at], total)])


def _log_words(pieces: Pieces, data: np.ndarray, ends: np.ndarray, expect: bool):
    """The lattice over many words, some thousands at a time."""
    for a in range(0, len(ends), 50_000):
        own = ends[a : a + 50_000]
        begin = ends[a - 1] if a else 0
        yield pieces.lattice(data[begin : own[-1]], own - begin, expect)


def _expected_uses(pieces: Pieces):
    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(len(pieces.log))
        for batch in batches:
            data, sizes, counts = _unpacked(pa.Table.from_batches([batch]))
            seen = np.flatnonzero(counts.any(axis=1))
            sizes = sizes.astype(np.int64)
            data = _gather(data, (np.cumsum(sizes) - sizes)[seen], sizes[seen])
            for _, uses in _log_words(pieces, data, np.cumsum(sizes[seen]), True):
                used += uses
        hit = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(hit, pa.int64()), pa.array(used[hit])], ["piece", "uses"])

    return expected


def _ask(parts: int):
    def ask(table: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate([np.unique(_tokens(piece)[1]) for piece in blocks.batches(table)]))
        return blocks.requests(table[blocks.BLOCK][0].as_py(), parts, keys, np.zeros(len(keys), np.int64))

    return ask


def _tell(pieces: Pieces):
    """Answer each block with its words' counts and spelling probabilities."""
    def tell(asked: pa.Table, words: pa.Table) -> pa.Table:
        data, sizes, counts = _unpacked(words)
        keys, ends = _word_keys(data, sizes)
        spelling = np.concatenate([np.zeros(0), *_log_words(pieces, data, ends, False)]).astype(np.float32)
        order = np.argsort(keys)
        at = [order[np.searchsorted(keys, blocks.unpack(x, U64), sorter=order)] for x in asked["keys"].to_pylist()]
        return pa.table({blocks.BLOCK: asked["block"], "keys": asked["keys"],
                         "counts": pa.array([blocks.pack(counts[x].astype(np.int64)) for x in at], pa.binary()),
                         "spelling": pa.array([blocks.pack(spelling[x]) for x in at], pa.binary())})

    return tell


def word_probabilities(counts: np.ndarray, spelling: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """A probability per word and group.  Absolute discounting takes a share of
    each seen word; a group passes it on to the counts of all groups together,
    and these pass theirs on to the spelling."""
    tokens, seen, once, twice = (np.maximum(x, 1) for x in totals)
    discount = np.clip(once / (once + 2 * twice), 0.05, 0.95)
    below = np.exp(spelling.astype(float))
    smooth = lambda c, below, g: (np.maximum(c - discount[g], 0) + discount[g] * seen[g] * below) / tokens[g]
    if not totals[0, -1]:
        return np.repeat(below[:, None], counts.shape[1], axis=1)
    below = smooth(counts.sum(axis=1), below, -1)
    return np.stack([smooth(counts[:, g], below, g) for g in range(counts.shape[1])], axis=1)


def _score(totals: np.ndarray, shares: np.ndarray, weight: float):
    n, types = int(totals[0, -1]), int(totals[1, -1])

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        read = lambda c, t: np.concatenate([np.zeros(0, t), *(blocks.unpack(x, t) for x in replies[c].to_pylist())])
        known = read("keys", U64)
        order = np.argsort(known)
        known, counts = known[order], read("counts", np.int64).reshape(-1, len(shares))[order]
        likely = word_probabilities(counts, read("spelling", np.float32)[order], totals)
        counts, out = counts.sum(axis=1), []
        for piece in blocks.batches(table):
            _, keys, document, place = _tokens(piece)
            at = np.searchsorted(known, keys)
            order = np.lexsort((place, keys, document))
            new = np.r_[True, (keys[order][1:] != keys[order][:-1]) | (document[order][1:] != document[order][:-1])]
            nth = np.arange(len(order))
            before = np.empty(len(order))
            before[order] = nth - np.maximum.accumulate(np.where(new, nth, 0))
            total = lambda x: np.bincount(document, weights=x, minlength=len(piece))
            by_group = [np.log10(share) + total(np.log10((before + weight * likely[at, g] + 1e-300) / (place + weight)))
                        for g, share in enumerate(shares)]
            best = np.max(by_group, axis=0)
            out.append(piece.drop_columns([blocks.BLOCK, GROUP])
                       .append_column("n_tokens", pa.array(np.bincount(document, minlength=len(piece))))
                       .append_column("n_known", pa.array(total(counts[at] > 0).astype(np.int64)))
                       .append_column("train_tokens", pa.array(np.full(len(piece), n)))
                       .append_column("base_score", pa.array(total(np.log10((counts[at] + 1) / (n + types + 1)))))
                       .append_column("score", pa.array(best + np.log10(np.sum(10 ** (by_group - best), axis=0)))))
        return pa.concat_tables(out) if out else table.slice(0, 0)

    return score


def score_texts(docs: DataFrame, training: Column, model_file: str, group: Column | None = None, weight: float = WEIGHT) -> DataFrame:
    """Documents with the log10 probability of their text.

    Adds ``n_tokens`` (lower-cased words and one end), ``n_known`` (those that
    training texts hold), ``train_tokens``, ``base_score`` (a word-count model
    with add-one smoothing, to compare with) and ``score``.  The model learns
    from the rows where ``training`` is true (null: false); ``group`` says which
    of them are alike, and no score depends on its own row's group.  Null texts
    count as empty and have only an end.  With no training row, spelling alone
    decides.  ``model_file`` is a sentencepiece model, read on the driver.
    Columns of the same names are replaced.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    group = F.coalesce((F.lit("") if group is None else group).cast("string"), F.lit(""))
    sizes = docs.where(training).groupBy(group.alias("name")).count()
    least = LEAST_SHARE * (sizes.agg(F.sum("count")).first()[0] or 0)
    large = {r["name"]: r["count"] for r in sizes.where(F.col("count") >= least).collect()}  # 100 at most
    shares = np.array([*large.values(), max(1, least)], float)
    number = F.coalesce(F.create_map(*(F.lit(x) for kv in zip(large, range(len(large))) for x in kv))[group], F.lit(len(large))) if large else F.lit(0)
    docs = docs.withColumn(GROUP, F.when(training, number).otherwise(-1).cast("int")).drop(*added, blocks.BLOCK)
    dealt, parts = blocks.in_blocks(docs)
    merged = docs.select("text", GROUP).mapInArrow(_count_words(parts, len(shares)), COUNTS).groupBy("part").applyInArrow(_merge_counts, COUNTS)
    counts = session.materialize(merged, "word-counts")
    totals = np.zeros(4 * (len(shares) + 1), np.int64)
    for row in counts.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("total")).collect():  # four per group
        totals[row.pos] = row.total
    totals = totals.reshape(4, -1)
    pieces = Pieces(model_file)
    for _ in range(REFITS if totals.any() else 0):
        uses = counts.select("data", "sizes", "counts").mapInArrow(_expected_uses(pieces), "piece long, uses double")
        refitted = np.zeros(len(pieces.log))
        for row in uses.groupBy("piece").agg(F.sum("uses").alias("uses")).collect():  # one row per piece of the model
            refitted[row.piece] = row.uses
        pieces.fit(refitted)
    asked = dealt.groupBy(blocks.BLOCK).applyInArrow(_ask(parts), blocks.REQUEST)
    told = asked.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(_tell(pieces), f"{blocks.BLOCK} long, keys binary, counts binary, spelling binary")
    schema = blocks.schema_of(docs.drop(GROUP), "n_tokens long", "n_known long", "train_tokens long", "base_score double", "score double")
    return blocks.with_replies(dealt, told, _score(totals, shares / shares.sum(), weight), schema)


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model of six sevenths of them; the
    rest is held out, by a checksum of the id."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"), model_file, F.col("lang"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
