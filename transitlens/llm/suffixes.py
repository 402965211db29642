"""Remove byte strings that an earlier document already holds.

Every window of ``window`` bytes is represented by the ``GRAM`` bytes in it
with the smallest fingerprint, its anchor.  Only text around anchors that
several documents share can repeat.  Spark brings those fragments together,
aligned at their anchor, and each group builds a column-wise Burrows-Wheeler
transform: a round inserts the next symbol of every fragment, from the last
column to the first, and updates the order of all suffixes.  Neighbours in that
order that have ``window`` symbols in common hold the same window.

A fragment is shorter than two windows, so the number of rounds is fixed
whatever the length of the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import blocks, hashing

WINDOW = 50
#: Bytes of an anchor.
GRAM = 16
FRAGMENTS = "block long, part long, fragments binary"
U64 = np.uint64


def fragment_type(window: int) -> np.dtype:
    """A fragment: fingerprint, id of its document, the first and the last
    column where a window starts, and its bytes with the anchor in place."""
    return np.dtype([("key", "u8"), ("id", "i8"), ("first", "u2"), ("last", "u2"), ("text", "u1", 2 * window - GRAM)])


class Anchors:
    """Anchors of all windows in a piece of a table, in order, with the first
    and the last window start that each represents."""

    def __init__(self, piece: pa.Table, window: int):
        self.data, at = hashing.utf8(piece["text"].combine_chunks())
        values = hashing.BYTE_VALUES[self.data]
        grams, n = hashing.window_hashes(values, GRAM), max(0, len(values) - window + 1)
        bits = U64(max(24, len(grams).bit_length()))
        least = (grams >> bits << bits) | np.arange(len(grams), dtype=U64)
        width, wanted = 1, window - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        sizes = np.diff(at)
        whole = np.ones(n, bool)
        for back in (range(1, window) if n else ()):  # starts too close to the end of their document
            ends = at[1:][sizes >= back] - back
            whole[ends[ends < n]] = False
        start = np.flatnonzero(whole)
        place = (least[:n][start] & ((U64(1) << bits) - U64(1))).astype(np.int64)
        document = np.searchsorted(at, start, side="right") - 1
        new = np.r_[True, (place[1:] != place[:-1]) | (document[1:] != document[:-1])][: len(place)]
        head = np.flatnonzero(new)
        self.offsets = at
        self.place, self.first = place[head], start[head]
        self.last = start[np.r_[head[1:], len(start)] - 1] if len(head) else self.first
        self.ids = blocks.ids_of(piece)[document[head]]
        self.keys = grams[self.place]
        self.fragments = hashing.mix(hashing.range_hashes(values, self.first, self.last + window) + (self.place - self.first).astype(U64))


def _ask_anchors(parts: int, window: int):
    def ask(table: pa.Table) -> pa.Table:
        found = [Anchors(piece, window) for piece in blocks.batches(table)]
        return blocks.requests(table[blocks.BLOCK][0].as_py(), parts, np.concatenate([x.keys for x in found]), np.concatenate([x.ids for x in found]))

    return ask


def _send_fragments(parts: int, window: int):
    """Distinct fragments of a block whose anchors other documents hold."""
    def send(table: pa.Table, replies: pa.Table) -> pa.Table:
        held, sent = blocks.holders(replies), []
        for piece in blocks.batches(table):
            found = Anchors(piece, window)
            pick = np.flatnonzero(blocks.look_up(found.keys, held) != blocks.LAST_ID)
            rows = np.zeros(len(pick), fragment_type(window))
            rows["key"], rows["id"] = found.fragments[pick], found.ids[pick]
            origin = found.place[pick] - (window - GRAM)  # the text position of column 0
            rows["first"], rows["last"] = found.first[pick] - origin, found.last[pick] - origin
            for column in range(2 * window - GRAM):
                inside = (column >= rows["first"]) & (column < rows["last"] + window)
                rows["text"][inside, column] = found.data[origin[inside] + column]
            sent.append((found.keys[pick], rows))
        keys = np.concatenate([k for k, _ in sent]) if sent else np.zeros(0, U64)
        rows = np.concatenate([r for _, r in sent]) if sent else np.zeros(0, fragment_type(window))
        order = np.lexsort((rows["id"], rows["key"]))
        order = order[np.r_[True, rows["key"][order][1:] != rows["key"][order][:-1]][: len(order)]]
        part = (keys[order] % U64(parts)).astype(np.int64)
        by_part = np.argsort(part, kind="stable")
        rows, (to, at) = rows[order][by_part], np.unique(part[by_part], return_index=True)
        ends = [*at[1:], len(rows)]
        block = table[blocks.BLOCK][0].as_py() if len(table) else 0
        return pa.table({"block": pa.array([block] * len(to), pa.int64()), "part": pa.array(to, pa.int64()),
                         "fragments": pa.array([blocks.pack(rows[a:b]) for a, b in zip(at, ends)], pa.binary())})

    return send


def repeated_windows(rows: np.ndarray, window: int) -> np.ndarray:
    """For each fragment, a bit per column: whether the window that starts
    there also stands in a fragment of a document with a smaller id."""
    found = np.zeros(len(rows), U64)
    order = np.arange(len(rows))
    for column in reversed(range(rows["text"].shape[1])):
        order = order[np.argsort(rows["text"][order, column], kind="stable")]
        if column > window - GRAM:
            continue
        here = order[(rows["first"][order] <= column) & (column <= rows["last"][order])]
        if len(here) < 2:
            continue
        text = rows["text"][here, column : column + window]
        head = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]).any(axis=1)])
        first = np.minimum.reduceat(rows["id"][here], head)
        earlier = np.repeat(first, np.diff(np.r_[head, len(here)])) < rows["id"][here]
        found[here[earlier]] |= U64(1) << U64(column)
    return found


def _transform(window: int):
    def transform(table: pa.Table) -> pa.Table:
        sent = [blocks.unpack(x, fragment_type(window)) for x in table["fragments"].to_pylist()]
        edges = np.cumsum([0, *map(len, sent)])
        rows = np.concatenate(sent)
        found = repeated_windows(rows, window)
        cut = [a + np.flatnonzero(found[a:b]) for a, b in zip(edges, edges[1:])]
        return pa.table({blocks.BLOCK: table["block"], "keys": pa.array([blocks.pack(rows["key"][x]) for x in cut], pa.binary()),
                         "ids": pa.array([blocks.pack(found[x]) for x in cut], pa.binary())})

    return transform


def _remove(window: int):
    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        held, pieces = blocks.holders(replies), list(blocks.batches(table))
        found = [Anchors(piece, window) for piece in pieces]
        if not found:
            return table.slice(0, 0)
        local = blocks.first_holders(np.concatenate([x.fragments for x in found]), np.concatenate([x.ids for x in found]))[:2]
        out = []
        for piece, own in zip(pieces, found):
            bits = blocks.look_up(own.fragments, held)
            bits = np.where(bits == blocks.LAST_ID, 0, bits)
            copied = blocks.look_up(own.fragments, local) < own.ids  # as a whole, within the block
            starts = np.zeros(max(0, len(own.data) - window + 1), bool)
            for column in range(window - GRAM + 1):
                at = own.place - (window - GRAM) + column
                hit = (copied | (bits >> column & 1).astype(bool)) & (own.first <= at) & (at <= own.last)
                starts[at[hit]] = True
            gone = blocks.covered(starts, window) if len(starts) else np.zeros(len(own.data), bool)
            edge = np.zeros(len(gone), bool)
            edge[own.offsets[:-1][np.diff(own.offsets) > 0]] = True
            begins = gone & (edge | ~np.r_[False, gone[:-1]])
            count = lambda x: np.diff(np.r_[0, np.cumsum(x)][own.offsets])
            kept = np.r_[0, np.cumsum(count(~gone))]
            text = own.data[~gone].tobytes()
            out.append(piece.drop_columns([blocks.BLOCK])
                       .append_column("n_bytes", pa.array(np.diff(own.offsets)))
                       .append_column("n_removed", pa.array(count(gone)))
                       .append_column("n_spans", pa.array(count(begins)))
                       .append_column("kept_bytes", pa.array([text[a:b] for a, b in zip(kept, kept[1:])], pa.binary())))
        return pa.concat_tables(out)

    return remove


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents with ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_bytes``: their UTF-8 text without the bytes that a string of
    ``window`` bytes covers which also starts in a document with a smaller
    ``doc_id``.

    Strings are judged on the input and never reach over the end of a document.
    Null texts count as empty; a missing id comes last; repeated ids count as
    one document; ``window`` is from 17 to 77.  Kept bytes may begin or end inside a
    character.  Columns of the same names are replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_bytes", blocks.BLOCK)
    dealt, parts = blocks.in_blocks(docs)
    anchors = blocks.shared_keys(dealt.groupBy(blocks.BLOCK).applyInArrow(_ask_anchors(parts, window), blocks.REQUEST))
    fragments = blocks.with_replies(dealt, anchors, _send_fragments(parts, window), FRAGMENTS)
    repeats = fragments.groupBy("part").applyInArrow(_transform(window), blocks.REPLY)
    return blocks.with_replies(dealt, repeats, _remove(window),
                               blocks.schema_of(docs, "n_bytes long", "n_removed long", "n_spans long", "kept_bytes binary"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document's bytes once strings of earlier ones are gone."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
