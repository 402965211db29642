"""Packing: exact round trip of all tokens, gapless sequences, little padding."""

import os
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from transitlens.llm.packing import encoder, fill, pack, plan


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip(spark, tokenizer_file):
    rng = np.random.default_rng(7)
    pool = ["the", "don't", "über", "日本語", "\n", " ", "x1", "<|endoftext|>", " ", "\x1c", "'s", "\t"]
    texts = [" ".join(rng.choice(pool, n)) for n in [*rng.integers(0, 500, 80), 6000]] + [None, "", " ", "same", "same"]
    docs = spark.createDataFrame([(i // 2, t, 9) for i, t in enumerate(texts)], "doc_id int, text string, length int")
    rows = pack(docs, tokenizer_file, size=256, keep_ids=True).collect()
    plain = Tokenizer.from_file(tokenizer_file)
    want = sorted(tuple([*plain.encode(t or "", add_special_tokens=False).ids, 0]) for t in texts)
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id, r.doc_tokens].append((r.start, r.ids))
    assert sorted(x for r in rows for x in np.frombuffer(r.ids, "<u4")) == sorted(x for t in want for x in t)
    assert all(sum(len(i) for _, i in v) % (4 * k[1]) == 0 for k, v in documents.items())
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_ids_are_those_of_the_plain_tokenizer(tokenizer_file):
    plain = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, "rb") as file:
        encode = encoder(file.read())
    rng = np.random.default_rng(3)
    pool = ["a", "<|endoftext|>", "b<|endoftext|>", " ", "  ", "\n", "\r\n", "\t", "\xa0", "\u3000", "\u2009x", "\u0120", "\x1c", "it's", "1,000", "é", "😀", "--", "\x00"]
    texts = ["", " ", "a <|endoftext|> b", *(sep.join(rng.choice(pool, n)) for sep in (" ", "") for n in rng.integers(1, 30, 400))]
    texts += ["ab" * 50_000, " " * 1_000_000 + "x", "\n" * 100_000, "1" * 100_000]
    for text in texts:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_other_vocabularies_keep_their_own_tokenizer():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    with open(path, "rb") as file:
        encode = encoder(file.read())
    assert encode("Some WORDS, twice").tolist() == Tokenizer.from_file(path).encode("Some WORDS, twice", add_special_tokens=False).ids


def test_each_sequence_gets_the_least_slack():
    rng = np.random.default_rng(4)
    for _ in range(200):
        counts = {int(k): int(n) for k, n in zip(rng.integers(1, 33, 4), rng.integers(1, 3, 4))}
        longest = max(counts)
        sums = [sum(k * n for k, n in zip(counts, mix)) for mix in product(*(range(n + 1) for n in counts.values())) if mix[list(counts).index(longest)]]
        least = min(0 if n & (n - 1) == 0 else 32 - n for n in sums if n <= 32)
        used = fill(counts, 32)
        total = sum(k * n for k, n in used.items())
        assert used[longest] and all(n <= counts[k] for k, n in used.items())
        assert (0 if total & (total - 1) == 0 else 32 - total) == least


def test_plan_leaves_little_padding():
    rng = np.random.default_rng(8)
    counts = {int(k): int(v) for k, v in zip(*np.unique(rng.integers(1, 1025, 5000), return_counts=True))}
    planned = plan(counts)
    assert sum(k * v for k, v in counts.items()) / (1024 * (max(p[3] for p in planned) + 1)) > 0.99


def test_empty_table(spark, tokenizer_file):
    assert pack(spark.createDataFrame([], "doc_id int, text string"), tokenizer_file).collect() == []
