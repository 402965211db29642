"""The lattice against a plain sum over all segmentations."""

import os

import numpy as np
import pytest

from transitlens.llm.lattice import Pieces


@pytest.fixture(scope="module")
def pieces():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def plain(pieces, word):
    look = lambda initial, data: pieces.find(np.array([pieces.key(initial, data)]))[0]
    prob = lambda i: 0.0 if i < 0 else float(np.exp(pieces.log[i]))
    reach = [prob(look(True, word[:k])) for k in range(len(word) + 1)]
    for k in range(1, len(word) + 1):
        reach[k] += sum(reach[k - n] * prob(look(False, word[k - n : k])) for n in range(1, k + 1))
    return np.log(reach[-1]) + pieces.stop


def test_sums_over_all_segmentations(pieces):
    words = [x.encode() for x in ("the", "thandering", "über", "日本語", "x", "\x00\x01", "antidisestablishmentarianism")]
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(x) for x in words])
    got, used = pieces.lattice(data, ends, expect=True)
    np.testing.assert_allclose(got, [plain(pieces, w) for w in words], rtol=1e-9)
    assert used[pieces.initial].sum() == pytest.approx(len(words))


def test_probabilities_sum_to_one_at_most(pieces):
    assert np.exp(pieces.log[pieces.initial]).sum() == pytest.approx(1)
    assert np.exp(pieces.log[~pieces.initial]).sum() + np.exp(pieces.stop) == pytest.approx(1)


def test_very_long_word(pieces):
    data = np.frombuffer(b"ab" * 5000, np.uint8)
    assert np.isfinite(pieces.lattice(data, np.array([len(data)]))).all()


def test_long_pieces_count(pieces):
    assert pieces.find(np.array([pieces.key(True, b"international")]))[0] >= 0
