"""Remove word passages that an earlier document already holds.

Recompression gives equal passages equal names without comparing them: each
round replaces runs of one symbol, then pairs of neighbouring symbols, by a new
symbol named after its parts.  Names are 64-bit fingerprints, so all tasks
agree on them.  Whether two symbols pair up depends on them alone; a symbol in
the inside of a passage is therefore the same wherever the passage stands.

Every window of ``window`` words is represented by the highest symbol that its
own words determine.  Spark first finds the symbols that several documents
share, then checks the whole windows that they represent, and last removes the
words that a window of an earlier document covers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import blocks, hashing

WINDOW = 13
#: One round names symbols of up to two runs from about seven words around them;
#: what another round needs to know seldom fits into a window of 13 words.
ROUNDS = 1
U64 = np.uint64
NONE = U64(2**64 - 1)


def _merge(names, edges, low, high, join, salt):
    """Join each symbol to its left neighbour where ``join`` says so.  What a
    symbol depends on grows by its neighbours on both sides."""
    head = np.flatnonzero(~join)
    last = np.r_[head[1:], len(names)] - 1
    summed = np.add.reduceat(names * hashing.powers(hashing.BASE, len(names))[np.arange(len(names)) - np.repeat(head, last - head + 1)], head)
    named = np.where(last > head, hashing.mix(summed + U64(salt)), names[head])
    return named, edges[head], np.r_[-1, low][head], np.r_[high, high[-1] + 1][last + 1]


def recompress(words: np.ndarray, document: np.ndarray, rounds: int = ROUNDS):
    """Yield the symbols of each round: names, and the range of words that
    determine each.  Symbols never reach over the edge of a document."""
    at = np.arange(len(words))
    names, edges, low, high = words, at, at, at + 1
    for k in range(rounds):
        for pairs in (False, True):
            if not len(names):
                return
            same = np.r_[False, document[edges[1:]] == document[edges[:-1]]]
            if pairs:
                left = (hashing.mix(names + U64(2 * k + 1)) >> U64(63)).astype(bool)
                join = same & np.r_[False, left[:-1] & ~left[1:]]
            else:
                join = same & np.r_[False, names[1:] == names[:-1]]
            names, edges, low, high = _merge(names, edges, low, high, join, 2 * k + pairs)
        yield low, high


def representatives(words: np.ndarray, document: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each window start, the name of the symbol that represents it.  Equal
    windows have equal representatives.  A window whose words determine no
    symbol, such as one long run, represents itself."""
    n = max(0, len(words) - window + 1)
    chosen = np.full(n, NONE)
    for level, (low, high) in enumerate(recompress(words, document)):
        inside = (high - low <= window) & (low >= 0) & (high <= len(words))
        low, high = low[inside], high[inside]
        rank = U64(ROUNDS - level) << U64(62)
        name = (hashing.range_hashes(words, low, high) >> U64(2)) | rank
        for back in range(window):
            reach = (low - back >= 0) & (low - back < n) & (high - low + back <= window)
            start = low[reach] - back
            chosen[start] = np.minimum(chosen[start], name[reach])
    alone = chosen == NONE
    chosen[alone] = hashing.window_hashes(words, window)[alone] >> U64(2)
    return chosen


def _windows(piece: pa.Table, window: int):
    """Words of a piece; hashes and document numbers of its windows' starts,
    and which starts keep to one document."""
    found = hashing.words(piece["text"].combine_chunks())
    hashes, document = found.hashes(), found.documents()
    n = max(0, len(hashes) - window + 1)
    whole = document[:n] == document[window - 1 :] if n else np.zeros(0, bool)
    return found, hashes, document, whole


def _ask_symbols(parts: int, window: int):
    def ask(table: pa.Table) -> pa.Table:
        keys, ids = [np.zeros(0, U64)], [np.zeros(0, np.int64)]
        for piece in blocks.batches(table):
            _, hashes, document, whole = _windows(piece, window)
            names = representatives(hashes, document, window)[whole]
            holder = blocks.ids_of(piece)[document[: len(whole)][whole]]
            new = np.r_[True, (names[1:] != names[:-1]) | (holder[1:] != holder[:-1])][: len(names)]
            keys.append(names[new])
            ids.append(holder[new])
        return blocks.requests(table[blocks.BLOCK][0].as_py(), parts, np.concatenate(keys), np.concatenate(ids))

    return ask


def _ask_windows(parts: int, window: int):
    def ask(table: pa.Table, replies: pa.Table) -> pa.Table:
        held = blocks.holders(replies)
        keys, ids = [np.zeros(0, U64)], [np.zeros(0, np.int64)]
        for piece in blocks.batches(table):
            _, hashes, document, whole = _windows(piece, window)
            names = representatives(hashes, document, window)
            shared = whole & (blocks.look_up(names, held) != blocks.LAST_ID)
            keys.append(hashing.window_hashes(hashes, window)[shared])
            ids.append(blocks.ids_of(piece)[document[: len(whole)][shared]])
        block = table[blocks.BLOCK][0].as_py() if len(table) else 0
        return blocks.requests(block, parts, np.concatenate(keys), np.concatenate(ids))

    return ask


def _remove(window: int):
    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        held, out = blocks.holders(replies), []
        for piece in blocks.batches(table):
            found, hashes, document, whole = _windows(piece, window)
            ids = blocks.ids_of(piece)[document[: len(whole)]]
            earlier = whole & (blocks.look_up(hashing.window_hashes(hashes, window), held) < ids)
            gone = blocks.covered(earlier, window) if len(whole) else np.zeros(len(hashes), bool)
            n = len(piece)
            out.append(piece.drop_columns([blocks.BLOCK])
                       .append_column("n_words", pa.array(np.diff(found.first)))
                       .append_column("n_removed", pa.array(np.bincount(document[gone], minlength=n)))
                       .append_column("kept_text", hashing.joined(found, ~gone)))
        return pa.concat_tables(out) if out else table.slice(0, 0)

    return remove


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents with ``n_words``, ``n_removed`` and ``kept_text``: their words,
    joined by one space, without those that a window of ``window`` words covers
    which also starts in a document with a smaller ``doc_id``.

    Windows are judged on the input, not on what is left, so every first copy
    stays.  Null and empty texts have no words; a text shorter than a window
    stays whole; repeated ids count as one document; a missing id comes last.
    Columns of the same names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text", blocks.BLOCK)
    dealt, parts = blocks.in_blocks(docs)
    symbols = blocks.shared_keys(dealt.groupBy(blocks.BLOCK).applyInArrow(_ask_symbols(parts, window), blocks.REQUEST))
    windows = blocks.shared_keys(blocks.with_replies(dealt, symbols, _ask_windows(parts, window), blocks.REQUEST))
    return blocks.with_replies(dealt, windows, _remove(window), blocks.schema_of(docs, "n_words long", "n_removed long", "kept_text string"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier ones are gone."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
