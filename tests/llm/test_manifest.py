"""The Merkle manifest against trees built in memory; all rows are made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from maskscope.llm import manifest
from maskscope.llm.ranks import ranked


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top over ``nodes``, and each one's siblings from the leaf up."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
    top, above = tree([digest(*run) for run in runs])
    return top, [[("".join(run[:i]), "".join(run[i + 1 :])), *above[r]] for r, run in enumerate(runs) for i in range(len(run))]


def brute_force(rows: list[tuple]) -> dict:
    names = sorted({s for _, s, _, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {n: sorted((r for r in rows if r[1] == n), key=lambda r: r[0]) for n in names}
    trees = {n: tree([r[2] for r in rs]) for n, rs in groups.items()}
    root, above = tree([trees[n][0] for n in names])
    out = {}
    for name, up in zip(names, above):
        for (doc, _, leaf, received), path in zip(groups[name], trees[name][1]):
            for before, after in path + up:
                received = digest(before, received, after)
            proof = digest(*(a + b for a, b in path + up))
            out[doc] = (leaf, trees[name][0], root, proof, received, received == root)
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 1}, {"a": 17, "b": 300, None: 3, "é": 1}, {f"s{i}": 2 for i in range(20)}])
def test_proofs_equal_trees_in_memory(spark, sizes):
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            doc = len(rows) * 7 % 10_007
            leaf = digest(str(doc))
            rows.append((doc, source, leaf, digest("altered") if doc % 5 == 0 else leaf))
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, leaf string, received string, tree string, rank int")
    found = {r["doc_id"]: tuple(r)[1:] for r in manifest.verify(table.repartition(5)).collect()}
    assert found == brute_force(rows)


def test_only_requested_leaves_are_followed(spark):
    leaves = spark.range(1000).select(F.lit("t").alias("tree"), F.col("id").alias("rank"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    forest = manifest.grow(leaves)
    start = forest.tops.select("tree", F.array().cast("array<struct<before: string, after: string>>").alias("path"))
    found = manifest.descend(forest, start, leaves.where("rank in (3, 5, 999)")).collect()
    assert sorted(r["run"] for r in found) == [0, 62]
    assert {len(r["children"]) for r in found} == {16, 8}


def test_repeated_rows_nulls_and_empty_table(spark):
    row = (1, "a", digest("1"), digest("1"))
    table = spark.createDataFrame([row, row, (None, "a", digest("2"), None)], "doc_id long, source string, leaf string, received string")
    assert sorted((r["doc_id"] or 0, r["verified"]) for r in manifest.verify(table).na.fill(False).collect()) == [(0, False), (1, True), (1, True)]
    assert manifest.verify(table.where("false")).count() == 0


def test_leaf_digest_tells_nulls_and_borders_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "c"), ("-", "c"), ("é", None)]
    found = spark.createDataFrame(rows, "a string, b string").select(manifest.leaf_digest(F.col("a"), F.col("b"))).collect()
    want = [digest("2:ab1:c"), digest("1:a2:bc"), digest("-1:c"), digest("1:-1:c"), digest("2:é-")]
    assert [r[0] for r in found] == want


def test_ranks_run_through_groups_that_span_tasks(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 == 0, "b").when(F.col("id") % 999 != 1, "a").alias("g"), (F.col("id") * 37 % 5000).alias("x"))
    found = ranked(rows.repartition(7), "g", ["x"]).collect()
    for group in "ab":
        here = sorted((r["x"], r["rank"]) for r in found if r["g"] == group)
        assert [rank for _, rank in here] == list(range(len(here)))
