"""Probability of a word under a subword vocabulary, over all ways to split it.

A word is one initial piece followed by any number of inner pieces and a stop.
Its probability is the sum over all segmentations, from a forward recursion in
log space over the lattice of pieces.  The vocabulary and its scores are given;
``expected`` returns how often each piece is used, from which Spark refits the
probabilities to a corpus.
"""

from __future__ import annotations

import numpy as np

from transitlens.llm import hashing

START = "▁"
U64 = np.uint64


class Pieces:
    """Pieces of a sentencepiece model with log probabilities by their scores."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        held = {}
        for i in range(model.get_piece_size()):
            text, initial = model.id_to_piece(i), False
            if model.is_byte(i):
                data = bytes([int(text[3:5], 16)])
            elif model.is_control(i) or model.is_unknown(i) or text.startswith(START * 2):
                continue
            else:
                initial, data = text.startswith(START), text.removeprefix(START).encode()
            if initial or data:
                held[initial, data] = 1 / (2 + max(-model.get_score(i), 0 if not model.is_byte(i) else 1e5))
        held.setdefault((True, b""), 1e-5)
        self.longest = max(len(data) for _, data in held)
        self.initial = np.array([initial for initial, _ in held])
        values = np.array([self.key(initial, data) for initial, data in held], dtype=U64)
        self.keys, self.order = np.sort(values), np.argsort(values)
        self.slots = np.full(1 << 20, len(values), np.int32)
        #: Pieces whose slot is taken are found by search.
        self.slots[(self.keys >> U64(44))[::-1]] = np.arange(len(values), dtype=np.int32)[::-1]
        self.most = np.unique(self.keys >> U64(44), return_counts=True)[1].max()  # in one slot
        self.bare = list(held).index((True, b""))
        self.fit(np.array(list(held.values())))

    @staticmethod
    def key(initial: bool, data: bytes) -> np.uint64:
        values = hashing.BYTE_VALUES[np.frombuffer(data, np.uint8)]
        return hashing.range_hashes(values, np.array([0]), np.array([len(data)]))[0] ^ U64(initial)

    def fit(self, counts: np.ndarray, words: float | None = None) -> None:
        """Set probabilities in proportion to counts; a stop follows each word."""
        counts = counts + 1e-3
        first, inner = counts[self.initial].sum(), counts[~self.initial].sum()
        words = first if words is None else words
        self.log = np.log(np.where(self.initial, counts / first, counts / (inner + words)))
        self.stop = np.log(words / (inner + words))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece of each key; -1 where there is none."""
        at = self.slots[keys >> U64(44)]
        known = np.flatnonzero(at < len(self.keys))
        at = at[known].astype(np.int64)
        for _ in range(self.most - 1):  # keys are sorted: those of one slot follow each other
            at += (self.keys[at] < keys[known]) & (at + 1 < len(self.keys))
        out = np.full(len(keys), -1)
        hit = self.keys[at] == keys[known]
        out[known[hit]] = self.order[at[hit]]
        return out

    def lattice(self, data: np.ndarray, ends: np.ndarray, expect: bool = False):
        """Natural log probability of each of the consecutive words that end at
        ``ends``; with ``expect``, also the expected uses of each piece."""
        starts = np.r_[0, ends[:-1]].astype(np.int64)
        values, sizes = hashing.BYTE_VALUES[data], ends - starts
        word = np.repeat(np.arange(len(ends)), sizes)
        at = np.arange(len(data))
        root = len(data) + len(ends)  # nodes: one per byte and one per word end
        edges = [(np.full(len(ends), root), starts + np.arange(len(ends)), np.full(len(ends), self.bare))]
        fits = at
        for size in range(1, min(self.longest, sizes.max(initial=0)) + 1):
            fits = fits[fits + size <= ends[word[fits]]]
            keys = hashing.range_hashes(values, fits, fits + size)
            piece = self.find(keys)
            hit = np.flatnonzero(piece >= 0)
            edges.append((fits[hit] + word[fits[hit]], fits[hit] + size + word[fits[hit]], piece[hit]))
            head = np.flatnonzero(fits == starts[word[fits]])
            piece = self.find(keys[head] ^ U64(1))
            hit = np.flatnonzero(piece >= 0)
            edges.append((np.full(len(hit), root), fits[head[hit]] + size + word[fits[head[hit]]], piece[hit]))
        source, target, piece = (np.concatenate(x) for x in zip(*edges))
        node_word = np.repeat(np.arange(len(ends)), sizes + 1)
        depth = target - (starts + np.arange(len(ends)))[node_word[target]]
        order = np.lexsort((target, depth))
        source, target, piece, depth = source[order], target[order], piece[order], depth[order]
        forward = np.full(root + 1, -np.inf)
        forward[root] = 0
        rounds = np.flatnonzero(np.r_[True, depth[1:] != depth[:-1]]) if len(depth) else np.zeros(0, int)
        rounds = list(zip(rounds, [*rounds[1:], len(depth)]))
        value = np.empty(len(source))
        for a, b in rounds:
            value[a:b] = forward[source[a:b]] + self.log[piece[a:b]]
            to = target[a:b]
            head = np.flatnonzero(np.r_[True, to[1:] != to[:-1]])
            most = np.maximum.reduceat(value[a:b], head)
            scaled = np.exp(value[a:b] - np.repeat(most, np.diff(np.r_[head, b - a])))
            forward[to[head]] = most + np.log(np.add.reduceat(scaled, head))
        last = ends + np.arange(len(ends))
        total = forward[last] + self.stop
        if not expect:
            return total
        used = np.zeros(root + 1)
        used[last] = 1
        share = np.exp(value - forward[target])
        for a, b in reversed(rounds):
            share[a:b] *= used[target[a:b]]
            np.add.at(used, source[a:b], share[a:b])
        return total, np.bincount(piece, weights=share, minlength=len(self.log))
