"""Group documents whose sets of word shingles are nearly the same.

One-permutation hashing gives each set one smallest value per bin; bins left
empty borrow from full ones (optimal densification).  Values are banded into
bucket keys.  Of documents with the same set, one stands for all.  Each bucket links its members only to one centre, the member that
shares most of its buckets, so a group of copies costs one candidate per copy
and not one per pair.  Centres' full sets go once to each block of documents
that needs them, where links are confirmed on full sets.  Where a bucket then
still holds several groups, all members outside its largest group are compared
with the whole bucket, so no two that share a bucket are left apart unseen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens import session
from transitlens.llm import blocks, hashing

SHINGLE = 5
PERCENT = 75
#: At 75 % similarity, a pair shares none of the buckets once in 300,000 times.
BANDS, ROWS = 64, 6
BINS = BANDS * ROWS
#: Documents are ranked by a number below this, a hash of their id: a rank then
#: fits beside it into 64 bits.  Two documents have the same number once in 2**56
#: pairs; only a link between just these two would be missed.
NUMBERS = 1 << 56
NUMBER = "__number"
U64 = np.uint64


def _number(doc_id: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(doc_id).cast("long"), F.lit(7)), 8)


def shingle_sets(piece: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, one after the other, and
    where each document's begin."""
    column = piece["text"]
    found = hashing.words(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, lower=True)
    words, document, n = found.hashes(), found.documents(), len(piece)
    grams = hashing.window_hashes(words, SHINGLE)
    whole = document[: len(grams)] == document[SHINGLE - 1 :][: len(grams)]
    sizes = np.diff(found.first)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    hashes = np.r_[grams[whole], hashing.range_hashes(words, found.first[short], found.first[short + 1])]
    document = np.r_[document[: len(grams)][whole], short]
    order = np.lexsort((hashes, document))
    hashes, document = hashes[order], document[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])][: len(hashes)]
    return hashes[new], np.searchsorted(document[new], np.arange(n + 1))


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin of each non-empty set."""
    sizes = np.diff(first)
    row = np.repeat(np.cumsum(sizes > 0) - 1, sizes)
    place = (((hashes >> U64(32)) * U64(BINS)) >> U64(32)).astype(np.int64)
    head = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])][: len(row)])
    least = np.zeros((int((sizes > 0).sum()), BINS), U64)
    full = np.zeros(least.shape, bool)
    least[row[head], place[head]], full[row[head], place[head]] = hashes[head], True
    at, empty = np.nonzero(~full)
    attempt = 0
    while len(at):  # each empty bin tries the same sequence of bins in every document
        attempt += 1
        donor = (hashing.mix(empty.astype(U64) + U64(attempt << 20)) % U64(BINS)).astype(np.int64)
        hit = full[at, donor]
        least[at[hit], empty[hit]] = least[at[hit], donor[hit]]
        at, empty = at[~hit], empty[~hit]
    return least


def _bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in hashing.slices(batch, size=hashing.SLICE_BYTES // 2):
            hashes, first = shingle_sets(piece)
            least = signatures(hashes, first)
            start = np.arange(len(least) * BANDS) * ROWS
            keys = hashing.mix(hashing.range_hashes(least.ravel(), start, start + ROWS) + np.tile(np.arange(BANDS, dtype=U64), len(least)))
            filled = np.cumsum(np.diff(first) > 0) - 1
            packed = [keys[k * BANDS : (k + 1) * BANDS].tobytes() if size else b"" for k, size in zip(filled, np.diff(first))]
            sets = [hashlib.blake2b(hashes[a:b], digest_size=16).digest() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([piece["doc_id"], piece[NUMBER], piece[blocks.BLOCK], pa.array(np.diff(first)), pa.array(packed, pa.binary()), pa.array(sets, pa.binary())],
                                             ["doc_id", NUMBER, blocks.BLOCK, "n_shingles", "keys", "set"])


def same_sets(keys: DataFrame) -> DataFrame:
    """(doc_id, set, first): documents whose set a smaller ``doc_id`` has too, with the
    smallest.  Sets without shingles are never the same."""
    sets = keys.where("n_shingles > 0").select("doc_id", "set")
    first = sets.groupBy("set").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return sets.join(first.drop("last"), "set").where("doc_id > first").select("doc_id", "set", "first")


def _keys_and(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """All bucket keys of a block, each with its document's value in ``column``."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), U64)
    return keys, np.repeat(table[column].to_numpy()[table["n_shingles"].to_numpy() > 0], BANDS)


def _ask_buckets(parts: int):
    return lambda table: blocks.requests(table[blocks.BLOCK][0].as_py(), parts, *_keys_and(table, "doc_id"))


def _ask_centres(parts: int):
    """Ask again for shared buckets only, ranked by how many a document shares."""
    def ask(table: pa.Table, replies: pa.Table) -> pa.Table:
        keys, numbers = _keys_and(table, NUMBER)
        shared = blocks.look_up(keys, blocks.holders(replies)) != blocks.LAST_ID
        alone = BANDS - np.repeat(shared.reshape(-1, BANDS).sum(axis=1), BANDS)
        ranked = np.minimum(alone, 63) * NUMBERS + numbers
        return blocks.requests(table[blocks.BLOCK][0].as_py() if len(table) else 0, parts, keys[shared], ranked[shared])

    return ask


def _centres(table: pa.Table, replies: pa.Table) -> pa.Table:
    """The centres that a block's documents are to be compared with."""
    keys, numbers = _keys_and(table, NUMBER)
    ranked = blocks.look_up(keys, blocks.holders(replies))
    centre = ranked % NUMBERS
    centre = np.unique(centre[(ranked != blocks.LAST_ID) & (centre != numbers)])
    block = table[blocks.BLOCK][0].as_py() if len(table) else 0
    return pa.table({NUMBER: pa.array(centre), "asking": pa.array(np.full(len(centre), block), pa.int64())})


def _ask_groups(parts: int):
    """Ask which buckets hold several groups, and for the largest group of each."""
    def ask(table: pa.Table) -> pa.Table:
        return blocks.requests(table[blocks.BLOCK][0].as_py(), parts, *_keys_and(table, "rank"))

    return ask


def _outside(table: pa.Table, replies: pa.Table) -> pa.Table:
    """For each bucket of several groups, a row for the block, and one for each
    of its documents outside the largest group."""
    keys, ranks = _keys_and(table, "rank")
    _, numbers = _keys_and(table, NUMBER)
    largest = blocks.look_up(keys, blocks.holders(replies))
    mixed = largest != blocks.LAST_ID
    held, own = np.unique(keys[mixed]), mixed & (largest != ranks)
    block = table[blocks.BLOCK][0].as_py() if len(table) else 0
    return pa.table({"key": pa.array(np.r_[held, keys[own]].view(np.int64)), "asking": pa.array([block] * len(held) + [None] * int(own.sum()), pa.int64()),
                     NUMBER: pa.array([None] * len(held) + numbers[own].tolist(), pa.int64())})


def _send_sets(table: pa.Table, wanted: pa.Table) -> pa.Table:
    """Each wanted document's full set, for every block that asks."""
    numbers, asking = wanted[NUMBER].to_numpy(), wanted["asking"].to_numpy()
    out = [[], [], []]
    own = table.filter(pa.array(np.isin(table[NUMBER].to_numpy(), numbers)))
    order = np.argsort(numbers, kind="stable")
    for piece in blocks.batches(own):
        hashes, first = shingle_sets(piece)
        for k, (i, number) in enumerate(zip(blocks.ids_of(piece), piece[NUMBER].to_numpy())):
            a, b = np.searchsorted(numbers, [number, number + 1], sorter=order)
            held = hashes[first[k] : first[k + 1]].tobytes()
            for block in asking[order[a:b]]:
                out[0].append(block), out[1].append(i), out[2].append(held)
    return pa.table({blocks.BLOCK: pa.array(out[0], pa.int64()), "doc_id": pa.array(out[1], pa.int64()), "shingles": pa.array(out[2], pa.binary())})


def _confirm(percent: int):
    def confirm(table: pa.Table, centres: pa.Table) -> pa.Table:
        """Links between a block's documents and the centres sent to it."""
        names, sets = centres["doc_id"].to_numpy(), [np.frombuffer(x, U64) for x in centres["shingles"].to_pylist()]
        found = [np.zeros((0, 2), np.int64)]
        for piece in blocks.batches(table) if len(names) else ():
            hashes, first = shingle_sets(piece)
            ids, sizes = blocks.ids_of(piece), np.diff(first)
            order = np.argsort(hashes, kind="stable")
            ordered, owner = hashes[order], np.repeat(np.arange(len(piece)), sizes)[order]
            for name, own in zip(names, sets):
                a, b = np.searchsorted(ordered, own), np.searchsorted(ordered, own, side="right")
                n = b - a
                if not n.any():
                    continue
                at = np.arange(n.sum()) + np.repeat(a - (np.cumsum(n) - n), n)
                common = np.bincount(owner[at], minlength=len(piece))
                linked = (100 * common >= percent * (sizes + len(own) - common)) & (common > 0) & (ids != name)
                found.append(np.c_[ids[linked], np.full(linked.sum(), name)])
        ids, least = smallest_reachable(np.concatenate(found))
        return pa.table({"a": pa.array(ids), "b": pa.array(least)})

    return confirm


def smallest_reachable(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids in pairs of a block, each with the smallest that its links lead to.
    One row per id then stands for all links of a group."""
    ids, at = np.unique(links, return_inverse=True)
    a, b = at.reshape(-1, 2).T
    least, before = np.arange(len(ids)), None
    while before is None or (least != before).any():
        before = least.copy()
        both = np.minimum(least[a], least[b])
        np.minimum.at(least, a, both)
        np.minimum.at(least, b, both)
        least = least[least]
    return ids, ids[least]


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id): the smallest id that links lead to, for every id
    in ``links`` (a, b) but the smallest of each group.

    Alternates two steps until nothing changes: each node passes its smallest
    neighbour to the larger ones, then to the smaller ones."""
    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = session.materialize(links.where("a > b").distinct(), "links")
    before = None
    while (now := state(links)) != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        large = session.materialize(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = session.materialize(small.union(least.select("a", "m")).distinct(), "links")
        session.release(large)
        session.release(links)
        links, before = small, now
    return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))


def _between_groups(keys: DataFrame, groups: DataFrame, parts: int) -> DataFrame:
    """(number, asking): documents that share a bucket with a larger group, and
    the blocks with members of that bucket."""
    sizes = groups.groupBy("component_id").agg((F.count("*") + 1).alias("size"))
    named = keys.join(groups, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id")).join(sizes, "component_id", "left")
    rank = (63 - F.floor(F.log2(F.coalesce("size", F.lit(1))))) * F.lit(NUMBERS) + _number("component_id")
    named = session.materialize(named.select(NUMBER, blocks.BLOCK, "n_shingles", "keys", rank.cast("long").alias("rank")), "buckets")
    mixed = blocks.shared_keys(named.groupBy(blocks.BLOCK).applyInArrow(_ask_groups(parts), blocks.REQUEST))
    rows = session.materialize(blocks.with_replies(named, mixed, _outside, f"key long, asking long, {NUMBER} long"), "between")
    session.release(named)
    return (rows.where("asking is null").select("key", NUMBER)
            .join(rows.where("asking is not null").select("key", "asking"), "key").select(NUMBER, "asking").distinct())


def group_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Documents with ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of distinct five-word shingles have
    ``percent`` of their union in common; ``component_id`` is the smallest
    ``doc_id`` that links lead to, and only that document is kept.  A text of
    fewer words is one shingle; one without words, null or not, and a row without an id
    are linked with nothing.  Rows with equal ids count as one document.  Columns of the same names are replaced.
    """
    docs = docs.drop("n_shingles", "component_id", "kept", blocks.BLOCK)
    dealt, parts = blocks.in_blocks(docs)
    block = F.pmod(F.col(NUMBER), F.lit(parts))
    texts = dealt.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", _number("doc_id").alias(NUMBER)).withColumn(blocks.BLOCK, block)
    held = session.materialize(texts.mapInArrow(_bucket_keys, f"doc_id long, {NUMBER} long, {blocks.BLOCK} long, n_shingles long, keys binary, set binary"), "buckets")
    copies = session.materialize(same_sets(held), "copies")
    keys = held.join(copies, ["doc_id", "set"], "left_anti").drop("set")
    shared = blocks.shared_keys(keys.groupBy(blocks.BLOCK).applyInArrow(_ask_buckets(parts), blocks.REQUEST))
    ranked = blocks.shared_keys(blocks.with_replies(keys, shared, _ask_centres(parts), blocks.REQUEST))
    wanted = blocks.with_replies(keys, ranked, _centres, f"{NUMBER} long, asking long").withColumn(blocks.BLOCK, block)

    def links(wanted: DataFrame) -> DataFrame:
        sets = blocks.with_replies(texts, wanted, _send_sets, f"{blocks.BLOCK} long, doc_id long, shingles binary")
        return blocks.with_replies(texts, sets, _confirm(percent), "a long, b long")

    groups = components(links(wanted).union(copies.select("doc_id", "first")))
    wanted = _between_groups(keys, groups, parts).withColumn(blocks.BLOCK, block)
    groups = components(groups.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")).union(links(wanted)))
    sizes = held.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return (docs.join(sizes, "doc_id", "left").join(groups, "doc_id", "left")
            .select(*docs.columns, F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of each document, and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return group_near_copies(docs).select("doc_id", "n_shingles", "component_id", "kept")
