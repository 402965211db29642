"""Look up fingerprints of all documents against each other, block by block.

Documents are dealt into blocks of a few megabytes by a hash of their id.  A
block sends every distinct fingerprint once, however often it holds it, to the
part that its value belongs to; the part answers each block with the
fingerprints that other documents hold too.  A passage shared by a third of
all documents therefore costs one entry per block, and no task ever sees all
its occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes per block.  A Python task holds one block and its fingerprints.
BLOCK_BYTES = 8 << 20
BLOCK = "__block"
#: Stands for a missing document id, which comes after all others.
LAST_ID = np.iinfo(np.int64).max

REQUEST = "block long, part long, keys binary, ids binary"
REPLY = f"{BLOCK} long, keys binary, ids binary"


def in_blocks(docs: DataFrame, text: str = "text") -> tuple[DataFrame, int]:
    """Documents with their block number, and how many blocks there are."""
    size = docs.agg(F.sum(F.octet_length(text).cast("double"))).first()[0] or 0
    n = int(size // BLOCK_BYTES) + 1
    return docs.withColumn(BLOCK, number("doc_id", n)), n


def number(doc_id: str, n: int) -> Column:
    """The block, of ``n``, that a document belongs to."""
    return F.pmod(F.xxhash64(F.col(doc_id).cast("long"), F.lit(7)), F.lit(n))


def ids_of(table: pa.Table) -> np.ndarray:
    return table["doc_id"].cast(pa.int64()).fill_null(int(LAST_ID)).to_numpy()


def first_holders(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, with the smallest and the largest id of each."""
    if not len(keys):
        return keys, ids, ids
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[at], np.minimum.reduceat(ids, at), np.maximum.reduceat(ids, at)


def requests(block: int, parts: int, keys: np.ndarray, ids: np.ndarray) -> pa.Table:
    """One row per part with the distinct keys that belong there and their
    first ids.  A key that several documents of the block hold is sent once
    more, with its last id, which tells the part that it is shared."""
    keys, first, last = first_holders(keys, ids)
    several = first != last
    keys, ids = np.r_[keys, keys[several]], np.r_[first, last[several]]
    part = keys % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    keys, ids, part = keys[order], ids[order], part[order]
    to, at = np.unique(part, return_index=True)
    ends = np.r_[at[1:], len(keys)] if len(to) else at
    return pa.table({
        "block": pa.array(np.full(len(to), block), pa.int64()),
        "part": pa.array(to.astype(np.int64)),
        "keys": pa.array([pack(keys[a:b]) for a, b in zip(at, ends)], pa.binary()),
        "ids": pa.array([pack(ids[a:b]) for a, b in zip(at, ends)], pa.binary()),
    })


def pack(values: np.ndarray) -> bytes:
    """An array compressed for the shuffle, after its length in bytes."""
    return values.nbytes.to_bytes(8, "little") + pa.Codec("zstd").compress(values.tobytes(), asbytes=True)


def unpack(packed: bytes, dtype: np.dtype | type) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.Codec("zstd").decompress(packed[8:], size) if size else b"", dtype=dtype)


def _read(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *(unpack(x, dtype) for x in column.to_pylist())])


def _answer(table: pa.Table) -> pa.Table:
    """For each request row, its keys that two or more documents hold."""
    edges = np.r_[0, np.cumsum([int.from_bytes(x[:8], "little") // 8 for x in table["keys"].to_pylist()])]
    keys = _read(table["keys"], np.uint64)
    distinct, first, last = first_holders(keys, _read(table["ids"], np.int64))
    at = np.searchsorted(distinct, keys)
    shared, first = (first != last)[at], first[at]
    cut = [a + np.flatnonzero(shared[a:b]) for a, b in zip(edges, edges[1:])]
    return pa.table({
        BLOCK: table["block"],
        "keys": pa.array([pack(keys[x]) for x in cut], pa.binary()),
        "ids": pa.array([pack(first[x]) for x in cut], pa.binary()),
    })


def shared_keys(asked: DataFrame) -> DataFrame:
    """Answer requests: per block, its keys held by several documents, each
    with the smallest id that holds it."""
    return asked.groupBy("part").applyInArrow(_answer, REPLY)


def holders(replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All answers to one block as sorted keys and their first ids."""
    keys, ids = _read(replies["keys"], np.uint64), _read(replies["ids"], np.int64)
    order = np.argsort(keys)
    return keys[order], ids[order]


def look_up(keys: np.ndarray, held: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The first id holding each key; LAST_ID where no other document does."""
    known, ids = held
    if not len(known):
        return np.full(len(keys), LAST_ID)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, ids[at], LAST_ID)


def covered(starts: np.ndarray, window: int) -> np.ndarray:
    """Mark the positions that a marked window start covers."""
    steps = np.zeros(len(starts) + window, dtype=np.int32)
    steps[: len(starts)] += starts
    steps[window:] -= starts
    return np.cumsum(steps)[:-1] > 0


def with_replies(docs: DataFrame, replies: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work`` on each block of documents and the answers to it."""
    return docs.groupBy(BLOCK).cogroup(replies.groupBy(BLOCK)).applyInArrow(work, schema)


def schema_of(df: DataFrame, *more: str) -> str:
    """DDL of a DataFrame's columns without the block number, and of others."""
    own = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != BLOCK]
    return ", ".join([*own, *more])


def batches(table: pa.Table) -> Iterator[pa.Table]:
    from transitlens.llm.hashing import slices

    return slices(table)
