"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskscope.sources.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the smallest node reachable.

    Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond"): each step hangs a node's neighbours
    on the smallest of them, so paths shorten by half or more per round and a
    hub never gathers its neighbours in one place. Every round is written to
    the shared checkpoint folder. Links with a NULL end and links of a node to
    itself are passed over.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    pairs, before = pairs.distinct().checkpoint(), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return pairs.unionByName(pairs.select(F.col("root").alias("node"), "root").distinct())
        before = state
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = (
            both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        ).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        hung = large.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        pairs = hung.unionByName(least.select("node", F.col("least").alias("root"))).distinct().checkpoint()
