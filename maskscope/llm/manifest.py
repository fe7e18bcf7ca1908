"""A Merkle manifest of a dataset, and proofs that a row belongs to it.

Every row is a leaf, hashed over its columns. Within a group (a source) the
leaves ascend by id and every ``FAN_OUT`` consecutive nodes become one, until
one is left; the groups' nodes become one in the same way. The manifest stores a
record per inner node: its digest and those of its children.

A proof lists the siblings that are needed to compute the manifest's root from a leaf.
Requests for proofs descend together from the root: at each level, a node that
leads to a requested leaf is looked up by its digest, the digits of the leaf's
rank name the child to go on with, and the other children are kept as a segment
of the path. A node is visited once for all leaves below it, so the levels near
the root are no hot keys. Read backwards, the segments are the proof.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskscope.llm.ranks import ranked
from maskscope.sources.session import new_run_folder, stored

FAN_OUT_BITS = 4  # 16 children a node
_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row: each value with its length in bytes, so that none can pass for another row's."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _levels(count: int) -> int:
    """Levels of inner nodes over ``count`` leaves."""
    levels = 0
    while count > 1:
        count, levels = -(-count >> FAN_OUT_BITS), levels + 1
    return levels


@dataclass(frozen=True)
class Forest:
    """One tree per ``tree`` name: ``tops`` (tree, height, digest) and the records of each height from 1 on."""

    tops: DataFrame
    records: dict[int, DataFrame]


def grow(leaves: DataFrame) -> Forest:
    """Build the tree of each ``tree`` over its leaves (tree, rank, digest), ranked from 0 without gaps."""
    spark = leaves.sparkSession
    folder = new_run_folder(spark, "manifest")
    sizes = stored(spark, leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("nodes")), "manifest-sizes")
    most = sizes.agg(F.max("nodes")).first()[0] or 0
    records: dict[int, DataFrame] = {}
    nodes = leaves.select("tree", "rank", "digest")
    tops = nodes.join(sizes.where("nodes = 1"), "tree").select("tree", F.lit(0).alias("height"), "digest")
    for height in range(1, _levels(most) + 1):
        if height == 1:
            nodes = nodes.join(sizes.where("nodes > 1"), "tree")
        runs = nodes.groupBy("tree", "nodes", F.shiftright("rank", FAN_OUT_BITS).alias("run")).agg(
            F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children")
        )
        above = F.ceil(F.col("nodes") / (1 << FAN_OUT_BITS))
        path = f"{folder}/height-{height}"
        runs.select(
            "tree", above.alias("nodes"), F.col("run").alias("rank"), F.sha2(F.array_join("children", ""), 256).alias("digest"), "children"
        ).write.parquet(path)
        records[height] = spark.read.parquet(path)
        tops = tops.unionByName(records[height].where("nodes = 1").select("tree", F.lit(height).alias("height"), "digest"))
        nodes = records[height].where("nodes > 1").select("tree", "nodes", "rank", "digest")
    return Forest(tops, records)


def descend(forest: Forest, starts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Follow requests from the tops of trees to the runs that hold their leaves.

    ``starts`` has (tree, path) and more columns to carry; ``wanted`` has the
    (tree, rank) of the requested leaves. Returns, per run of leaves with a
    request, its ``tree``, ``run`` (rank of its first leaf / 16), the ``children`` digests and
    the ``path`` from the top to it. A tree of one leaf has a run without children.
    """
    runs = wanted.select("tree", F.shiftright("rank", FAN_OUT_BITS).alias("run")).distinct()
    runs = stored(starts.sparkSession, runs, "manifest-requests")
    entering = starts.join(forest.tops, "tree").withColumn("at", F.lit(0).cast("long"))
    carried = [c for c in starts.columns if c != "path"]
    single = entering.where("height = 0").select(*carried, "path", F.col("at").alias("run"), F.lit(None).cast("array<string>").alias("children"))
    front = None
    for height in sorted(forest.records, reverse=True):
        here = entering.where(F.col("height") == height).select(*carried, "path", "at", "digest")
        front = here if front is None else front.unionByName(here)
        # Equal subtrees have one digest; one record stands for all.
        known = forest.records[height].groupBy("digest").agg(F.first("children").alias("children"))
        found = front.join(known, "digest")
        if height == 1:
            return single.unionByName(found.select(*carried, "path", F.col("at").alias("run"), "children")).join(runs, ["tree", "run"], "left_semi")
        opened = found.select(*carried, "path", "at", "children", F.posexplode("children").alias("digit", "digest"))
        front = opened.select(
            *carried,
            F.array_append("path", siblings("children", F.col("digit"))).alias("path"),
            (F.shiftleft("at", FAN_OUT_BITS) + F.col("digit")).alias("at"),
            "digest",
        )
        on_the_way = runs.select("tree", F.shiftright("run", FAN_OUT_BITS * (height - 2)).alias("at")).distinct()
        front = front.join(on_the_way, ["tree", "at"], "left_semi")
    return single.join(runs, ["tree", "run"], "left_semi")


def siblings(children: str, digit: Column) -> Column:
    """The children before and after the one at ``digit``, each as one text."""
    rest = F.greatest(F.size(children) - digit - 1, F.lit(0))
    return F.struct(
        F.array_join(F.slice(children, 1, digit), "").alias("before"), F.array_join(F.slice(children, digit + 2, rest), "").alias("after")
    )


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path, listed from the root down."""
    return F.aggregate(F.reverse(path), leaf, lambda node, at: F.sha2(F.concat(at["before"], node, at["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest for all siblings of a path, level by level from the leaf up."""
    return F.sha2(F.array_join(F.transform(F.reverse(path), lambda at: F.concat(at["before"], at["after"])), ""), 256)


def proven(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the siblings from the root down to each leaf.

    ``leaves`` has (doc_id, source, leaf) and more columns to carry. A null
    source is a source of its own, before all others; within a source, rows
    ascend by doc_id, a null one first, and repeated ids by their digests.
    """
    spark = leaves.sparkSession
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    placed = stored(spark, ranked(named, "tree", ["doc_id", "leaf"]), "manifest-leaves")
    trees = grow(placed.withColumnRenamed("leaf", "digest"))
    groups = ranked(trees.tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "tree", ["name"])
    groups = stored(spark, groups, "manifest-sources")
    whole = grow(groups)
    start = whole.tops.select("tree", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    above = descend(whole, start, groups)
    at_group = groups.withColumn("run", F.shiftright("rank", FAN_OUT_BITS)).withColumnRenamed("digest", "subroot")
    starts = above.join(at_group, ["tree", "run"]).select(F.col("name").alias("tree"), "subroot", "root", _step().alias("path"))
    found = descend(trees, starts, placed)
    placed = placed.withColumn("run", F.shiftright("rank", FAN_OUT_BITS))
    return placed.join(found, ["tree", "run"]).select(*leaves.columns, "subroot", "root", _step().alias("path"))


def _step() -> Column:
    """The path to a run with the step to the leaf at ``rank``; a tree's only leaf is its top, no step away."""
    digit = F.col("rank").bitwiseAND((1 << FAN_OUT_BITS) - 1).cast("int")
    return F.when(F.col("children").isNull(), F.col("path")).otherwise(F.array_append("path", siblings("children", digit)))


def verify(leaves: DataFrame) -> DataFrame:
    """Whether the row that someone received is the one the manifest was made from.

    ``leaves`` has doc_id, source, leaf (the digest of the original row) and
    received (that of the copy). The received digest is folded with the
    original siblings; the copy is genuine if that gives the root. Other columns
    are ignored; an empty table has no root and no rows.
    """
    found = proven(leaves.select("doc_id", "source", "leaf", "received")).withColumn("folded_root", fold(F.col("received"), F.col("path")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
