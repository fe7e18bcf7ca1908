"""Groups of embeddings that one link joins. All vectors are made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from maskscope.llm import neighbours

VECTORS = "vec_id long, embedding array<double>, label int, node int, root string"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_one_link_between_dense_groups_is_found(spark, seed):
    """Both ends of the link have more and nearer neighbours in their own group than a list holds."""
    rng = np.random.default_rng(seed)
    angles = np.radians(np.concatenate([[8.0], rng.uniform(0, 6, 24), [28.7], rng.uniform(30.7, 36.7, 24)]))
    vectors = np.column_stack([np.cos(angles), np.sin(angles), rng.normal(0, 0.002, (50, 6))])
    others = rng.standard_normal((900, 8))
    order = rng.permutation(950)
    rows = [(int(i), v.tolist(), 1, 0, "x") for i, v in zip(order, np.concatenate([vectors, others]))]
    unit = np.array([v for _, v, *_ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= neighbours.MIN_COSINE
    assert linked[:25, 25:50].sum() == 1
    found = {r["vec_id"]: r for r in neighbours.link_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert [found[i]["n_links"] for i, *_ in rows] == (linked.sum(1) - 1).tolist()
    assert len({found[i]["component_id"] for i, *_ in rows[:50]}) == 1


def test_too_few_links_found_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "group_recall", lambda placed, truth: 0.5)
    with pytest.raises(RuntimeError, match="50.0%"):
        neighbours.link_vectors(spark.createDataFrame([(1, [1.0], 1, 0, "x")], VECTORS))
