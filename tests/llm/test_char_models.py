"""Scoring texts with character models that are given, not learned."""

from __future__ import annotations

import numpy as np
import pytest

from maskscope.llm.char_lm import BLOCK, HASHES, NO_CONTEXT, CharModels, ngrams

# Made-up texts: a repeated one, an empty one, bytes that are no UTF-8, and one longer than a block.
TEXTS = [b"the cat and the hat", b"", b"the cat sat", b"\xff\xfe\xff", b"the cat and the hat", b"the hat " * (BLOCK // 6)]


@pytest.fixture
def models() -> CharModels:
    """Made-up values for all n-grams of two words; other n-grams are backed off."""
    arrays = {}
    for label, words in (("one", b"the cat"), ("two", b"the hat")):
        grams = ngrams(words)
        keys = np.concatenate([(grams & np.uint64((1 << 8 * n) - 1)) + np.uint64(1 << 8 * n) for n in range(1, 6)])
        hashes = np.unique(keys % np.uint64(HASHES)).astype(np.uint32)
        values = -np.linspace(0.1, 3, len(hashes), dtype=np.float32)
        arrays[label] = {"p": (hashes, values), "b": (hashes, values / 2)}
    return CharModels(arrays)


def test_texts_score_alike_alone_and_together(models):
    labels = ["one", "two", "without a model"]
    together = models.cross_entropies(TEXTS, labels)
    assert together == [models.cross_entropy(text, labels) for text in TEXTS]
    assert together[0] == together[4]
    assert models.cross_entropies([], labels) == []
    for text, found in zip(TEXTS[:4], together):
        each = [-models._log_probability(label, ngrams(text)).mean() for label in labels[:2]]
        assert found == pytest.approx([*each, -NO_CONTEXT])


def test_shared_ngrams_are_looked_up_once(models, monkeypatch):
    looked_up = []
    find = CharModels._log_probability
    monkeypatch.setattr(CharModels, "_log_probability", lambda self, label, grams: looked_up.append(len(grams)) or find(self, label, grams))
    models.cross_entropies([TEXTS[0]] * 50, ["one"])
    assert looked_up == [len(set(ngrams(TEXTS[0]).tolist()))]
