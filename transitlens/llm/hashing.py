"""Fingerprints of words and byte strings for a whole Arrow column at once.

Texts are taken as UTF-8 bytes.  The hash of any byte range is the difference
of two prefix sums, so words, word windows and byte windows of a batch cost a
few array passes and no Python loop.  Sums and products wrap at 64 bits;
``mix`` spreads the result before it is compared or used to deal out work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)
#: Text bytes handled at once: a few arrays of eight times this size are held.
SLICE_BYTES = 1 << 21

_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=U64)
        steps[0] = 1
        held = _powers[base] = np.multiply.accumulate(steps)
    return held[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


#: One odd random-looking value per byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=U64)) | U64(1)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for every pair of starts and ends."""
    sums = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts] + (ends - starts).astype(U64))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values, one per start."""
    n = max(0, len(values) - size + 1)
    starts = np.arange(n)
    return range_hashes(values, starts, starts + size)


def table(*members: str) -> np.ndarray:
    """True at the byte values of the given characters."""
    held = np.zeros(256, dtype=bool)
    held[[ord(x) for x in "".join(members)]] = True
    return held


WHITE_SPACE = table(" \t\n\v\f\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """Words of consecutive documents; ``first[d]:first[d + 1]`` are those of
    document d.  ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return range_hashes(BYTE_VALUES[self.data], self.start, self.end)

    def documents(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    held = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Split each text at the separator bytes; A-Z in lower case if asked."""
    data, at = utf8(texts)
    data = LOWER[data] if lower else data
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~separators[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[at] = True
    start = np.flatnonzero(inside & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~inside))
    return Words(data, start, end, np.searchsorted(start, at))


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text", size: int = SLICE_BYTES) -> Iterator:
    """Cut a batch into runs of rows of about ``size`` text bytes; a longer
    text makes a run of its own."""
    _, at = utf8(batch[column].combine_chunks() if isinstance(batch, pa.Table) else batch[column])
    row = 0
    while row < len(batch):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + size, side="right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop


def joined(found: Words, keep: np.ndarray) -> pa.Array:
    """Each document's kept words, joined by one space."""
    document = found.documents()[keep]
    start, size = found.start[keep], (found.end - found.start)[keep]
    gap = np.zeros(len(start), dtype=np.int64)
    gap[:-1] = document[1:] == document[:-1]
    ends = np.cumsum(size + gap)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size - gap), size + gap)
    text = found.data[np.minimum(source, len(found.data) - 1)] if len(source) else np.zeros(0, np.uint8)
    text[ends[gap > 0] - 1] = 32
    lengths = np.bincount(document, weights=size + gap, minlength=len(found.first) - 1).astype(np.int64)
    return strings(text, lengths)


def strings(text: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A string column of consecutive byte runs of the given lengths."""
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(text))).cast(pa.string())
