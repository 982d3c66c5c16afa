"""Word probabilities against enumerated segmentations, for words of any length."""

import math
from itertools import combinations

import numpy as np
import pytest

from sightline.llm import language


def _model():
    counts = {"x": {b"banana": 5, b"ban": 2, "é".encode() * 3: 1}, "y": {b"nab": 4, b"anan": 3}}
    return language.train(counts, [b" ban", b"an", b"ana", b"na", b"nan", b" b", "é".encode(), b"banana"])


def _probabilities(model):
    """Every piece's probability for each language, read off the trie letter by letter."""

    def of(piece: bytes):
        node = 1
        for b in piece:
            node = model.steps[node, language.SYMBOL[b]]
        return model.piece[node]

    return of


def test_short_words_sum_over_every_way_to_cut_them():
    model = _model()
    of = _probabilities(model)
    for word in (b"banana", b"nab", b"q", "éa".encode()):
        text = b" " + word
        want = 0
        for n in range(len(text)):
            for cuts in combinations(range(1, len(text)), n):
                ends = [0, *cuts, len(text)]
                want = want + math.prod((of(text[a:b]) for a, b in zip(ends, ends[1:])), start=np.ones(2))
        data = np.frombuffer(word, np.uint8)
        got = model.log_sums(data, np.array([0]), np.array([len(word)]))[0]
        assert np.exp(got) == pytest.approx(want)
        symbols = np.concatenate([[0], language.SYMBOL[data]])[None]
        assert model.sums(symbols)[0][-1][0] == pytest.approx(want)


def test_long_words_are_not_cut():
    model = _model()
    of = _probabilities(model)
    words = [b"banana" * 7, b"ban", "éa".encode() * 40, b"nab" * 11, b"x" * 33, b"banana" * 200]
    ends = np.cumsum([len(w) for w in words])
    got = model.log_sums(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    for k in range(2):
        for word, found in zip(words, got[:, k]):
            text, logs = b" " + word, [0.0]
            for end in range(1, len(text) + 1):
                terms = [logs[a] + math.log(p) for a in range(max(0, end - 8), end) if (p := of(text[a:end])[k]) > 0]
                logs.append(max(terms) + math.log(sum(math.exp(t - max(terms)) for t in terms)))
            assert found == pytest.approx(logs[-1])


def test_training_parts_end_between_characters():
    words = ["日本語" * 20, "a" * 70, "short", "é" * 16, "xé" * 30]
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in raw])
    data = b"".join(raw)
    starts, stops = language._parts(np.frombuffer(data, np.uint8), ends - [len(w) for w in raw], ends)
    parts = [data[a:b].decode() for a, b in zip(starts, stops)]
    assert "".join(parts) == "".join(words)
    assert max(len(p.encode()) for p in parts) <= language.LONGEST_WORD + 3
