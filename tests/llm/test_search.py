"""Ranked search against scoring every document; all texts are made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from maskscope.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(FOLD)))


def brute_force(docs: list[tuple], queries: list[tuple], k: int = 10) -> set[tuple]:
    found = [(d, terms(t)) for d, t in docs]
    held = [(d, c, sum(c.values())) for d, c in found if c]
    total, df = sum(n for _, _, n in held), Counter(t for _, c, _ in held for t in c)
    out = set()
    for key in {q for q, _ in queries}:
        wanted = set().union(*(terms(t) for q, t in queries if q == key))
        scores = []
        for d, c, n in held:
            norm = 8 * (10 + 90 * n * len(held) // total)
            weigh = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) for t in wanted & set(c)}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + norm)) for t, w in weigh.items()), d))
        out |= {(key, i + 1, d, -s) for i, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])}
    return out


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words[: rng.choice([5, 50, 300])], k=rng.randint(1, 90))) for _ in range(150)]
    texts += [texts[0]] * 12 + ["W1,w2;W3", "naïve Straße-straße", None, "", " .,- ", "w7 " * 50_000, "中文 w9"]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def queries(docs) -> list[tuple]:
    rng = random.Random(4)
    found = [(i, " ".join(rng.choices([f"W{j}" for j in range(320)], k=rng.randint(1, 25)))) for i in range(25)]
    return [*found, (90, docs[0][1]), (91, None), (92, "?!"), (93, "unheard"), (94, "w7"), (94, "STRASSE Straße"), (None, "w1 w2"), found[0]]


@pytest.mark.parametrize("block_terms, block_postings", [(500_000, 2_000_000), (20, 100)])
def test_search_equals_brute_force(spark, docs, queries, monkeypatch, block_terms, block_postings):
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(search, "BLOCK_POSTINGS", block_postings)
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, item_id int").repartition(4)
    asked = spark.createDataFrame([(*q, 3) for q in queries], "item_id int, text string, doc_id int")
    assert {tuple(r) for r in search.search(table, asked).collect()} == brute_force(docs, queries)


def test_no_new_accumulators_once_terms_left_are_too_weak():
    docs = {0: (np.array([1, 2]), np.array([100, 90])), 1: (np.arange(50), np.full(50, 10))}
    found, scores = search.best_documents([0, 1], [np.int64(5), np.int64(1)], docs, 50, 2, 0)
    assert found.tolist() == [1, 2] and scores.tolist() == [510, 460]


def test_repeated_documents_and_empty_tables(spark):
    asked = spark.createDataFrame([(1, "red")], "item_id int, text string")
    table = spark.createDataFrame([(5, "red hat"), (5, "red hat"), (None, "red hat"), (7, "blue"), (8, "green")], "doc_id long, text string")
    assert [r["doc_id"] for r in search.search(table, asked).orderBy("rank").collect()] == [5, 5, None]
    assert search.search(table.where("false"), asked).count() == 0
    assert search.search(table, asked.where("false")).columns == ["item_id", "rank", "doc_id", "score"]
