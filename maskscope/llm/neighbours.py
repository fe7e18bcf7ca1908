"""Embedding near-duplicates by NN-descent.

Equal vectors are merged first. Random hyperplanes then deal the rest into
small blocks, several times over, and comparing each block in full gives every
vector a first list of neighbours. Each round of NN-descent compares the
neighbours of every vector with each other and keeps the best, until the lists
hold nearly all links that a brute-force audit of some vectors finds. A list
that is full of links is saturated: it is enlarged to the vector's whole group,
compared tile by tile, and only counts leave a tile. A saturated list can hide a
link to another group, since nearer vectors of the own group fill it. So such
vectors get a second list, of the nearest outside their group, found in the same
way. Groups that this links are merged, and the search is repeated until it finds nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskscope.llm.text import checkpointed, read_table
from maskscope.operators.components import connected_components

MIN_COSINE = 0.93
LIST_SIZE = 10
BLOCK_ROWS = 256
DEALS = 4  # times the vectors are dealt into blocks
TILE_ROWS = 1024
AUDITED = 200  # vectors compared with all others of their label, at most
TARGET_RECALL = 0.99
MAX_ROUNDS = 8
OUTER_ROUNDS = 3  # rounds of descent for the nearest vectors of other groups

_PAIRS = "node long, other long, cosine double"


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    """The vectors of a column as rows of length one, in double precision."""
    flat = pa.concat_arrays(table.column(column).chunks).flatten().to_numpy(zero_copy_only=False)
    rows = flat.astype(np.float64).reshape(table.num_rows, -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pairs(nodes: np.ndarray, others: np.ndarray, cosines: np.ndarray) -> pa.Table:
    return pa.table({"node": nodes, "other": others, "cosine": cosines})


_SAME = -2.0  # stands for the cosine of two vectors of one group


def _outer_cosines(table: pa.Table, vectors: np.ndarray) -> np.ndarray:
    """Cosines of all pairs of different groups."""
    roots = table.column("root").to_numpy()
    cosines = vectors @ vectors.T
    cosines[roots[:, None] == roots[None, :]] = _SAME
    return cosines


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: neither null nor zero, all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(pairs: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """The lists: the ``size`` nearest others of every node."""
    order = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    # The same pair's cosine can differ in its last digit from block to block.
    pairs = pairs.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).drop("rank")


def first_lists(nodes: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Lists from blocks of vectors on the same side of random hyperplanes, and links that bridge each block.

    Vectors with one ``root`` are not neighbours; at the start, each is its own.
    """
    planes = max(0, math.ceil(math.log2(max(n, 1) / BLOCK_ROWS)))

    def sides(table: pa.Table) -> np.ndarray:
        vectors = _matrix(table, "vector")
        drawn = np.random.default_rng(7).standard_normal((vectors.shape[1], DEALS, planes))
        return (np.tensordot(vectors, drawn, 1) > 0) @ (1 << np.arange(planes))

    def deal(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            dims = np.diff(batch.column(2).offsets.to_numpy())
            for size in np.unique(dims):
                part = table.filter(pa.array(dims == size))
                for i, side in enumerate(sides(part).T):
                    out = part.append_column("deal", pa.array(np.full(len(side), i)))
                    yield from out.append_column("side", pa.array(side.astype(np.int64))).to_batches()

    kind = nodes.schema["label"].dataType.simpleString()
    vector = nodes.schema["vector"].dataType.simpleString()
    dealt = checkpointed(
        nodes.select("node", "label", "vector", "root").mapInArrow(
            deal, f"node long, label {kind}, vector {vector}, root long, deal long, side long"
        )
    )
    cell = ["label", "dims", "deal", "side"]
    dealt = dealt.withColumn("dims", F.size("vector"))
    # A crowded cell is cut into blocks at random, anew for each deal.
    crowd = dealt.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    blocks = dealt.join(crowd, cell).withColumn("block", F.pmod(F.xxhash64("node", "deal"), F.col("blocks")))

    def compare(table: pa.Table) -> pa.Table:
        ids, vectors = table.column("node").to_numpy(), _matrix(table, "vector")
        cosines = _outer_cosines(table, vectors)
        k = min(LIST_SIZE, len(ids) - 1)
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), np.int64)
        row = np.repeat(np.arange(len(ids)), k)
        near = near.ravel()
        # Beside its nearest, each vector is tied to the first one of the block it links with.
        linked = cosines >= MIN_COSINE
        tied = np.flatnonzero(linked.any(axis=1))
        first = linked[tied].argmax(axis=1)
        row, near = np.concatenate([row, tied]), np.concatenate([near, first])
        outside = cosines[row, near] > _SAME
        return _pairs(ids[row[outside]], ids[near[outside]], cosines[row, near][outside])

    found = checkpointed(blocks.select("node", "vector", "root", *cell, "block").groupBy(*cell, "block").applyInArrow(compare, _PAIRS))
    return _best(found), found.where(F.col("cosine") >= MIN_COSINE)


def descend(lists: DataFrame, nodes: DataFrame, inner: DataFrame | None = None) -> DataFrame:
    """One round: compare the neighbours of every node with each other and keep each node's best.

    ``inner`` has lists of neighbours inside the own group, which lead on to their neighbours outside.
    """
    worst = lists.groupBy("node").agg(
        F.when(F.count(F.lit(1)) >= LIST_SIZE, F.min("cosine")).otherwise(F.lit(-2.0)).alias("worst")
    )
    known = nodes.join(worst, "node", "left").select("node", "vector", "root", F.coalesce("worst", F.lit(-2.0)).alias("worst"))
    steps = lists if inner is None else lists.unionByName(inner)
    around = steps.select(F.col("node").alias("centre"), F.col("other").alias("node"))
    around = around.unionByName(nodes.select(F.col("node").alias("centre"), "node")).join(known, "node")

    def compare(table: pa.Table) -> pa.Table:
        ids, vectors = table.column("node").to_numpy(), _matrix(table, "vector")
        cosines = _outer_cosines(table, vectors)
        row, near = np.nonzero(cosines > np.maximum(table.column("worst").to_numpy(), _SAME)[:, None])
        return _pairs(ids[row], ids[near], cosines[row, near])

    return _best(lists.unionByName(around.groupBy("centre").applyInArrow(compare, _PAIRS)))


def audit(nodes: DataFrame, n: int) -> DataFrame:
    """(node, other): brute-force links of at most about ``AUDITED`` vectors, spread evenly over all."""
    step = max(1, n // AUDITED)
    asked = nodes.where(F.pmod(F.xxhash64("node"), F.lit(step)) == 0).select("node", "label", "vector").toArrow()
    by_kind: dict[tuple, list[int]] = {}
    for i, (label, vector) in enumerate(zip(asked.column("label").to_pylist(), asked.column("vector"))):
        by_kind.setdefault((label, len(vector)), []).append(i)
    groups = {key: (asked.column("node").to_numpy()[at], _matrix(asked.take(at), "vector")) for key, at in by_kind.items()}

    def compare(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = list(zip(table.column("label").to_pylist(), np.diff(batch.column(2).offsets.to_numpy()).tolist()))
            for key in set(keys) & set(groups):
                part = table.filter(pa.array([k == key for k in keys]))
                ids, vectors = groups[key]
                others = part.column("node").to_numpy()
                row, near = np.nonzero(vectors @ _matrix(part, "vector").T >= MIN_COSINE)
                apart = ids[row] != others[near]
                yield from pa.table({"node": ids[row][apart], "other": others[near][apart]}).to_batches()

    return checkpointed(nodes.select("node", "label", "vector").mapInArrow(compare, "node long, other long"))


def recall(lists: DataFrame, truth: DataFrame) -> float:
    """Share of the audited vectors' links that their lists hold, of those that fit."""
    wanted = truth.groupBy("node").agg(F.least(F.count(F.lit(1)), F.lit(LIST_SIZE)).alias("n"))
    links = lists.where(F.col("cosine") >= MIN_COSINE).groupBy("node").agg(F.count(F.lit(1)).alias("found"))
    row = wanted.join(links, "node", "left").agg(F.sum("found").alias("found"), F.sum("n").alias("n")).first()
    return (row["found"] or 0) / row["n"] if row["n"] else 1.0


def outer_links(nodes: DataFrame, inner: DataFrame) -> DataFrame:
    """(node, other): links between different groups of ``nodes`` (node, label, vector, root); ``inner`` has their usual lists."""
    lists, bridges = first_lists(nodes, nodes.count())
    among = inner.join(nodes.select("node"), "node", "left_semi").join(nodes.select(F.col("node").alias("other")), "other", "left_semi")
    among = checkpointed(among.select("node", "other", "cosine"))
    for _ in range(OUTER_ROUNDS):
        lists = checkpointed(descend(lists, nodes, among))
    return checkpointed(lists.where(F.col("cosine") >= MIN_COSINE).unionByName(bridges).select("node", "other").distinct())


def group_recall(placed: DataFrame, truth: DataFrame) -> float:
    """Share of the audited vectors' links whose two ends are in one group."""
    here, there = (placed.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("node", "other"))
    row = truth.join(here, "node").join(there, "other").agg(F.count_if(F.col("node_root") == F.col("other_root")), F.count(F.lit(1))).first()
    return row[0] / row[1] if row[1] else 1.0


def _full_counts(saturated: DataFrame, members: DataFrame) -> DataFrame:
    """(node, links) of saturated nodes against all ``members`` (node, root, vector, copies) of their group."""
    tiles = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("tiles"))
    members = members.join(tiles, "root").withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    asking = members.join(saturated, "node", "left_semi")
    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    asking = asking.select("root", F.col("tile").alias("row_tile"), every.alias("column_tile"), "node", "vector")
    answering = members.select("root", every.alias("row_tile"), F.col("tile").alias("column_tile"), "node", "vector", "copies")
    answering = answering.toDF(*answering.columns)  # columns of its own, since both sides stem from one table
    cell = ["root", "row_tile", "column_tile"]

    def count(asked: pa.Table, others: pa.Table) -> pa.Table:
        if not asked.num_rows or not others.num_rows:
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        linked = _matrix(asked, "vector") @ _matrix(others, "vector").T >= MIN_COSINE
        ids, across = asked.column("node").to_numpy(), others.column("node").to_numpy()
        linked &= ids[:, None] != across[None, :]
        return pa.table({"node": ids, "links": linked @ others.column("copies").to_numpy()})

    tiled = asking.groupBy(*cell).cogroup(answering.groupBy(*cell)).applyInArrow(count, "node long, links long")
    return tiled.groupBy("node").agg(F.sum("links").alias("links"))


def link_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, label, embedding).

    Vectors link at a cosine of at least ``MIN_COSINE`` if their labels are
    equal and not null. Vectors that are null or zero, or hold null or
    non-finite components, link with nothing, as do vectors of different
    length. Repeated rows are vectors of their own and link with each other.
    ``component_id`` is the smallest id reachable by links; a row with a null
    id is kept only if nothing it links with has an id.
    """
    good = F.col("label").isNotNull() & usable(F.col("embedding"))
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"), good.alias("good"))
    classes = rows.where("good").groupBy("label", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    nodes = checkpointed(classes.withColumn("node", F.monotonically_increasing_id()).withColumn("root", F.col("node")))
    n = nodes.count()
    lists, bridges = first_lists(nodes, n)
    truth = audit(nodes, n)
    for _ in range(MAX_ROUNDS):
        lists = checkpointed(descend(lists, nodes))
        if recall(lists, truth) >= TARGET_RECALL:
            break

    near = lists.where(F.col("cosine") >= MIN_COSINE).select("node", "other")
    saturated = checkpointed(near.groupBy("node").count().where(F.col("count") >= LIST_SIZE).select("node"))
    links = near.unionByName(bridges.select("node", "other"))
    while True:
        links = checkpointed(links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct())
        roots = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
        placed = checkpointed(nodes.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
        # A link is missed only if nearer ones fill the lists of both its ends.
        found = outer_links(placed.join(saturated, "node", "left_semi"), lists)
        if found.isEmpty():
            break
        links = links.unionByName(found)
    reached = group_recall(placed, truth)
    if reached < TARGET_RECALL:
        raise RuntimeError(f"only {reached:.1%} of the audited links were found; more deals or longer lists are needed")
    crowded = placed.join(saturated, "node", "left_semi").select("root").distinct()
    full = _full_counts(saturated, placed.join(crowded, "root", "left_semi").select("node", "root", "vector", "copies"))
    listed = links.join(nodes.select(F.col("node").alias("other"), "copies"), "other").groupBy("node").agg(
        F.sum("copies").alias("listed")
    )
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    counted = (
        placed.join(smallest, "root")
        .join(full, "node", "left")
        .join(listed, "node", "left")
        .select(
            "label",
            "vector",
            "component_id",
            (F.coalesce("links", "listed", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    joined = rows.where("good").join(counted, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT good").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding."""
    return link_vectors(read_table(spark, root, "embeddings"))
