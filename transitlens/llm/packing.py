"""Pack tokenized documents into sequences of one length with little padding.

Documents are cut at every full sequence.  What remains of each is one of
``size - 1`` lengths, so a table of counts by length, however many documents
there are, is all that planning needs.  Sequences are filled by minimum bin
slack: the longest piece left goes first, a subset-sum over the lengths left
finds the rest that comes closest to a full sequence, and that mix is used as
often as the counts allow.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens import session
from transitlens.llm import hashing

SIZE = 1024
END_ID = 0
#: Rows that one task numbers.
NUMBERED = 1_000_000


#: Where the vocabulary's text is cut before its parts are encoded.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(tokenizer_file: bytes) -> Callable[[str], np.ndarray]:
    """The token ids of a text, as the tokenizer in a JSON file gives them.

    A byte-level vocabulary numbered in the order of its merges needs no list of
    merges: the pair with the lowest number is joined first.  tiktoken encodes that
    way several times faster; any other file is left to tokenizers."""
    from tokenizers import Tokenizer

    held = json.loads(tokenizer_file)
    model, split = held["model"], held.get("pre_tokenizer") or {}
    merged = [model["vocab"].get("".join(m.split(" ") if isinstance(m, str) else m), -1) for m in model.get("merges", [])]
    plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
             and not held.get("normalizer") and not model.get("ignore_merges") and merged == sorted(set(merged)) and min(merged, default=0) >= 256)
    tokenizer = Tokenizer.from_str(tokenizer_file.decode())

    def encode(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    if not plain:
        return encode
    import tiktoken

    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]  # written as themselves
    other = [b for b in range(256) if b not in shown]  # written from character 256 on
    byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in held.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode_fast(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")
        except ValueError:  # its pattern gives up on about a million spaces in a row
            return encode(text)

    return encode_fast


def _cut(tokenizer_file: bytes, size: int, keep_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for piece in hashing.slices(batch):
                rows, start, sums, total, tokens = [], [], [], [], []
                for row, text in enumerate(piece["text"].to_pylist()):
                    ids = encode(text or "").tobytes() + end
                    for at in range(0, len(ids), 4 * size):
                        rows.append(row)
                        start.append(at // 4)
                        sums.append(zlib.crc32(ids[at : at + 4 * size]))
                        total.append(len(ids) // 4)
                        tokens.append(ids[at : at + 4 * size] if keep_ids else None)
                names = [n for n in piece.schema.names if n != "text"]
                start, total = np.array(start, np.int64), np.array(total, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(piece[n].take(pa.array(rows, pa.int64())) for n in names), pa.array(start), pa.array(np.minimum(size, total - start)),
                     pa.array(sums, pa.int64()), pa.array(total), pa.array(tokens, pa.binary())],
                    [*names, "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return cut


def _slack(total: int, size: int) -> int:
    """Padding of a sequence; none is needed at a power of two."""
    return 0 if total & (total - 1) == 0 else size - total


def fill(counts: dict[int, int], size: int) -> dict[int, int]:
    """How many pieces of each length go into the next sequence: the longest
    there is, and the others that leave the least slack."""
    longest = max(counts)
    reach, steps = 1, []  # bit n: a sum of n can be reached
    for length in sorted(counts, reverse=True):
        before, room = reach, (1 << (size - longest + 1)) - 1
        for _ in range(min(counts[length] - (length == longest), (size - longest) // length)):
            reach |= (reach << length) & room
        steps.append((length, before))
        if reach >> (size - longest) & 1:
            break
    sums = [n for n in range(size - longest + 1) if reach >> n & 1]
    left = min(sums, key=lambda n: (_slack(longest + n, size), -n))
    used = {longest: 1}
    for length, before in reversed(steps):
        while not before >> left & 1:
            left -= length
            used[length] = used.get(length, 0) + 1
    return used


def plan(counts: dict[int, int], size: int = SIZE) -> list[tuple[int, int, int, int, int]]:
    """(length, first, each, sequence, offset): pieces of this length from
    number ``first`` on go, ``each`` at a time, into the sequences from
    ``sequence`` on, at ``offset``."""
    counts, taken, sequence, out = {k: v for k, v in counts.items() if v}, {}, 0, []
    while counts:
        used, offset = fill(counts, size), 0
        times = min(counts[length] // n for length, n in used.items())
        for length, n in used.items():
            first = taken.get(length, 0)
            out.append((length, first, n, sequence, offset))
            taken[length] = first + n * times
            counts[length] -= n * times
            offset += n * length
            if not counts[length]:
                del counts[length]
        sequence += times
    return out


def _place(planned: np.ndarray):
    planned = planned[np.lexsort((planned[:, 1], planned[:, 0]))]
    heads = (planned[:, 0] << 48) + planned[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["__number"].to_numpy()
            _, first, each, sequence, offset = planned[np.searchsorted(heads, (length << 48) + number, side="right") - 1].T
            names = [n for n in batch.schema.names if n != "__number"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(sequence + (number - first) // each), pa.array(offset + (number - first) % each * length)],
                                             [*names, "sequence_id", "offset"])

    return place


def pack(docs: DataFrame, tokenizer_file: str, size: int = SIZE, keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document, placed in a sequence of ``size`` tokens.

    Adds to the documents' columns, without the text: ``start`` (tokens of the
    document before the piece), ``length``, ``ids_crc32``, ``doc_tokens`` (with
    the end token), ``sequence_id`` and ``offset`` in the sequence, and ``ids``
    (32-bit little-endian) if asked.  Null and empty texts are an end token.
    Rows with equal ids and texts are packed each.  ``tokenizer_file`` is read
    on the driver.  Columns of the same names are replaced.
    """
    added = ("start", "length", "ids_crc32", "doc_tokens", "ids", "sequence_id", "offset", "__number", "__salt", "__before")
    docs = docs.drop(*added)
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    with open(tokenizer_file, "rb") as file:
        cut = _cut(file.read(), size, keep_ids)
    pieces = docs.mapInArrow(cut, f"{own}, start long, length long, ids_crc32 long, doc_tokens long, ids binary")
    pieces = session.materialize(pieces if keep_ids else pieces.drop("ids"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # as many rows as a sequence has tokens
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    salts = sum(counts.values()) // NUMBERED + 1
    salted = pieces.withColumn("__salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(salts)))
    before = (salted.groupBy("length", "__salt").count()
              .withColumn("__before", F.sum("count").over(Window.partitionBy("length").orderBy("__salt")) - F.col("count")).drop("count"))
    number = F.row_number().over(Window.partitionBy("length", "__salt").orderBy("doc_id", "start", "ids_crc32")) - 1
    numbered = (salted.withColumn("__number", number).join(before, ["length", "__salt"])
                .select(*pieces.columns, (F.col("__number") + F.col("__before")).alias("__number")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(_place(np.array(plan(counts, size))), f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    packed = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
