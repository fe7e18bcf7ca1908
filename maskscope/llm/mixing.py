"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all ways of repeating or
leaving out its documents that reach the target, entropy balancing changes the
documents' weights least (in relative entropy), which makes the rate of a
document ``exp(tilt * size)``, here with at most two copies. The tilts solve a
convex dual problem; each Newton step is one aggregation over the counts of
(source, size). Rates are then rounded into whole copies so that the rounding
errors of a source cancel from its longest documents to its shortest.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskscope.llm.text import checkpointed, read_table

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in order, repeating
TOTAL_SHARE = 1.5  # of all words
MAX_COPIES = 2
TOLERANCE = 1e-6  # relative error of a source's words before rounding
MAX_STEPS = 100
DOCS_PER_SLICE = 100_000  # documents of equal source and size that one task ranks


def target_words(sizes: list[int]) -> list[float]:
    """Words each source should give; sources are in order, and none gives more than ``MAX_COPIES`` times its size."""
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))]
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), TOTAL_SHARE * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > MAX_COPIES * sizes[i]}
        for i in full or open_:
            targets[i] = float(MAX_COPIES * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        open_ -= full
        left -= sum(targets[i] for i in full)
    return targets


def n_words() -> Column:
    """Number of words of the text, counted where a word begins."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _tilts(counts: DataFrame, sizes: list[int], targets: list[float], longest: list[int]) -> list[float]:
    """The tilt of each source, per word of document size.

    Newton steps on the dual, each one aggregation over ``counts``
    (source_no, size, n). A step that leaves the interval known to hold the
    answer is replaced by the interval's middle. Sources that give all they
    can have no finite tilt and need no search.
    """
    top = math.log(MAX_COPIES)
    tilts = [math.inf] * len(sizes)
    open_ = {i for i, size in enumerate(sizes) if targets[i] < MAX_COPIES * size}
    # At these ends, next to no word is taken and every word is doubled.
    low, high = {i: -60.0 for i in open_}, {i: top for i in open_}
    for i in open_:
        tilts[i] = min(top, math.log(targets[i] / sizes[i])) / longest[i]
    for _ in range(MAX_STEPS):
        if not open_:
            break
        now = F.create_map(*[F.lit(x) for i in sorted(open_) for x in (i, tilts[i])])
        power = F.element_at(now, F.col("source_no")) * F.col("size")
        words = F.exp(F.least(power, F.lit(top))) * F.col("size") * F.col("n")
        found = counts.where(F.col("source_no").isin(sorted(open_))).groupBy("source_no").agg(
            F.sum(words).alias("words"), F.sum(F.when(power < top, words * F.col("size"))).alias("slope")
        )
        for i, total, slope in found.collect():
            if abs(total - targets[i]) <= TOLERANCE * targets[i]:
                open_.discard(i)
                continue
            (high if total > targets[i] else low)[i] = tilts[i]
            step = tilts[i] - math.log(total / targets[i]) * total / slope if slope and total else math.nan
            tilts[i] = step if low[i] < step < high[i] else (low[i] + high[i]) / 2
    return tilts


def _round_copies(cells: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each cell of equal documents of one source, from the longest to the shortest.

    What rounding leaves over, up to half a document, goes to the next cell;
    more than that, after very long documents, is spread over all that follow.
    """
    cells = cells.sort_values(["size", "slice"], ascending=[False, True], kind="stable")
    planned = cells["n"] * cells["rate"] * cells["size"]
    over, left, out = 0.0, float(planned.sum()), []
    for size, n, words in zip(cells["size"], cells["n"], planned):
        near = min(max(over, -size / 2), size / 2)
        copies = min(max(round((words + near + (over - near) * words / left) / size), 0), MAX_COPIES * n)
        over += words - copies * size
        left = max(left - words, 1e-9)
        out.append(copies)
    return cells.assign(copies=out)[["source_no", "size", "slice", "n", "copies"]]


def mixed_copies(docs: DataFrame, carry: list[str]) -> DataFrame:
    """(doc struct of the ``carry`` columns, size, source_size, target, copies) for every row of ``docs``.

    Sources are ordered by code point, null last, and are few enough to list
    on the driver: they are the recipe of the mixture. A null or empty text
    has size 0 and gets no copies. Rows that are equal in every way are told
    apart only by their number. Reruns on the same rows give the same copies.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(*carry).alias("doc"), "source", n_words().alias("size"), F.xxhash64("doc_id", "text").alias("tie")
    )
    counts = checkpointed(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words"), F.max("size").alias("longest"))
    listed = sorted(totals.collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["words"] for r in listed]
    targets = target_words(sizes)
    recipe = spark.createDataFrame(
        [(i, r["source"], sizes[i], targets[i]) for i, r in enumerate(listed)],
        "source_no int, source string, source_size long, target double",
    )
    same_source = counts["source"].eqNullSafe(recipe["source"])
    numbered = checkpointed(counts.join(F.broadcast(recipe), same_source).select("source_no", "size", "n"))
    tilts = _tilts(numbered.where("size > 0"), sizes, targets, [r["longest"] for r in listed])
    table = spark.createDataFrame(list(enumerate(tilts)), "source_no int, tilt double")

    # Documents of equal source and size are ranked in slices, so that no task ranks them all.
    most = numbered.agg(F.max("n")).first()[0] or 0
    part = F.pmod("tie", F.lit(most // DOCS_PER_SLICE + 1)).alias("slice")
    rows = rows.join(F.broadcast(recipe), rows["source"].eqNullSafe(recipe["source"])).select(
        "doc", "source_no", "size", "source_size", "target", "tie", part
    )
    rate = F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(math.log(MAX_COPIES))))
    cells = (
        rows.where("size > 0")
        .groupBy("source_no", "size", "slice")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(table), "source_no")
        .select("source_no", "size", "slice", "n", rate.alias("rate"))
        .groupBy("source_no")
        .applyInPandas(_round_copies, "source_no int, size long, slice long, n long, copies long")
    )
    cell = ["source_no", "size", "slice"]
    rank = F.row_number().over(Window.partitionBy(*cell).orderBy("tie"))
    extra = (rank <= F.col("copies") % F.col("n")).cast("long")
    return (
        rows.join(checkpointed(cells), cell, "left")
        .withColumn("copies", F.coalesce(F.floor(F.col("copies") / F.col("n")) + extra, F.lit(0)).cast("int"))
        .select("doc", "size", "source_size", "target", "copies")
    )


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mixture takes from every document, beside its source's target."""
    docs = read_table(spark, root, "documents")
    return mixed_copies(docs, ["doc_id"]).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` in the mixture: each row as often as the mixture repeats it, with its columns unchanged."""
    mixed = mixed_copies(docs, docs.columns).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
