"""Near fingerprints against all pairs, with and without crowded cells. The fingerprints are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from maskscope.llm import simhash
from maskscope.operators.components import connected_components


def groups(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    root = {n: n for n in nodes}

    def top(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


@pytest.fixture(scope="module")
def values() -> list[int]:
    """Chains of one to five flipped bits from a few centres, many with an equal half, and the extreme values."""
    rng = random.Random(11)
    out = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(12):
        near = [rng.getrandbits(64)]
        for _ in range(25):
            bits = rng.sample(range(rng.choice([32, 64])), rng.randint(1, 5))
            near.append(rng.choice(near) ^ sum(1 << b for b in bits))
        out |= set(near)
    return np.array(sorted(out), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("max_bits,crowded", [(0, 4), (1, 4), (2, 0), (2, 4), (2, 1000), (3, 4), (4, 4), (4, 1000)])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, values, max_bits, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)

    def apart(a: int, b: int) -> int:
        return ((a ^ b) & (1 << 64) - 1).bit_count()

    found = [tuple(r) for r in simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits).collect()]
    assert all(0 < apart(a, b) <= max_bits for a, b in found)
    true = [(a, b) for i, a in enumerate(values) for b in values[:i] if apart(a, b) <= max_bits]
    assert groups(found, values) == groups(true, values)
    if crowded == 1000:  # then the tables give every pair itself
        assert {tuple(sorted(p)) for p in found} == {tuple(sorted(p)) for p in true}


def test_an_equal_half_alone_is_not_near(spark):
    far = spark.createDataFrame([(0,), (0b111 << 32,)], "fingerprint long")
    assert simhash.near_links(far, 2).count() == 0
    assert simhash.near_links(far, 3).count() == 1


def test_a_crowded_half_hides_no_pair(spark):
    """20,000 values with one lower half, far from each other but for one pair."""
    rng = random.Random(2)
    uppers = {rng.getrandbits(31) for _ in range(20_000)}
    first = min(uppers)
    values = sorted({u << 32 | 7 for u in uppers} | {(first ^ 0b11) << 32 | 7})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    found = {r.node: r.root for r in connected_components(links).collect()}
    pair = {first << 32 | 7, (first ^ 0b11) << 32 | 7}
    assert pair <= set(found) and {found[v] for v in pair} == {min(pair)}
    flips = [1 << a for a in range(32, 63)] + [1 << a | 1 << b for a in range(32, 63) for b in range(32, a)]
    known = set(values)
    assert set(found) == {v for v in values if any(v ^ flip in known for flip in flips)}
