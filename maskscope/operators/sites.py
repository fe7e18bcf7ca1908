"""Publisher site lookup: names, conflicts, unknown ids and name clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskscope.functions.flags import masked_flag
from maskscope.operators.components import connected_components
from maskscope.operators.reports import distinct_site_names


def site_names(site_lookup: DataFrame) -> DataFrame:
    """Distinct (site_id, site) pairs, NULL names included as a value."""
    return distinct_site_names(site_lookup)


def site_name_conflicts(site_lookup: DataFrame) -> DataFrame:
    """Site ids carrying two or more distinct non-NULL names, names sorted."""
    return (
        site_lookup.where(F.col("site").isNotNull())
        .groupBy("site_id")
        .agg(F.array_sort(F.collect_set("site")).alias("names"))
        .select("site_id", "names", F.size("names").cast("bigint").alias("n_names"))
        .where(F.col("n_names") >= 2)
    )


def shared_site_names(site_lookup: DataFrame) -> DataFrame:
    """Non-NULL site names used by two or more site ids, ids sorted."""
    return (
        site_lookup.where(F.col("site").isNotNull())
        .groupBy("site")
        .agg(F.array_sort(F.collect_set("site_id")).alias("site_ids"))
        .select("site", "site_ids", F.size("site_ids").cast("bigint").alias("n_ids"))
        .where(F.col("n_ids") >= 2)
    )


def unknown_sites(impressions: DataFrame, clicks: DataFrame, site_lookup: DataFrame) -> DataFrame:
    """Site ids with traffic but no non-NULL name in the lookup, by volume.

    Traffic is aggregated per site id on each side first (map-side partial
    aggregation absorbs a hot site), then anti-joined with the named ids.
    """

    def per_site(df: DataFrame, kind: str) -> DataFrame:
        return (
            df.where(F.col("site_id").isNotNull())
            .select("site_id", masked_flag().alias("is_masked"))
            .groupBy("site_id")
            .agg(F.count(F.lit(1)).alias(kind), F.count_if("is_masked").alias("masked"))
        )

    traffic = (
        per_site(impressions, "impressions")
        .withColumn("clicks", F.lit(0).cast("bigint"))
        .unionByName(per_site(clicks, "clicks").withColumn("impressions", F.lit(0).cast("bigint")))
        .groupBy("site_id")
        .agg(
            F.sum("impressions").cast("bigint").alias("impressions"),
            F.sum("clicks").cast("bigint").alias("clicks"),
            F.sum("masked").cast("bigint").alias("masked"),
        )
    )
    named = site_lookup.where(F.col("site").isNotNull()).select("site_id").distinct()
    return (
        traffic.join(named, "site_id", "left_anti")
        .select("site_id", "impressions", "clicks", "masked")
        .orderBy(F.desc(F.col("impressions") + F.col("clicks")), "site_id")
    )


def publisher_clusters(site_lookup: DataFrame) -> DataFrame:
    """Site ids linked by a shared name (trimmed, lower-cased), directly or over other ids, as one cluster.

    Each id of a name is linked to the name's least id, so a common name makes no pairs.
    """
    names = site_lookup.where(F.col("site").isNotNull()).select("site_id", F.lower(F.trim("site")).alias("name_key")).distinct()
    least = names.groupBy("name_key").agg(F.min("site_id").alias("a"), F.max("site_id").alias("last")).where("a <> last")
    roots = connected_components(names.join(least, "name_key").select("a", F.col("site_id").alias("b")))
    ids = site_lookup.select("site_id").distinct()
    labels = ids.join(roots, ids["site_id"] == roots["node"], "left").select("site_id", F.coalesce("root", "site_id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("site_id", "cluster_id", "cluster_size")


def merge_site_snapshot(store: DataFrame | None, snapshot: DataFrame, snapshot_date) -> DataFrame:
    """Merge one dated snapshot of the lookup into a store keyed by (site_id, site).

    Pairs seen before keep their first_seen; pairs in the snapshot get
    last_seen = the snapshot date; in_latest marks pairs of this snapshot.
    NULL names are a key value (compared null-safely). Snapshots are merged
    in date order; merging the same snapshot again changes nothing.
    """
    day = F.lit(snapshot_date).cast("date")
    snap = snapshot.select("site_id", "site").distinct().withColumn("seen", F.lit(True))
    if store is None:
        return snap.select(
            "site_id", "site", day.alias("first_seen"), day.alias("last_seen"), F.lit(True).alias("in_latest")
        )
    s = store.alias("s")
    n = snap.alias("n")
    cond = (F.col("s.site_id") == F.col("n.site_id")) & F.col("s.site").eqNullSafe(F.col("n.site"))
    joined = s.join(n, cond, "full_outer")
    in_snap = F.col("n.seen").isNotNull()
    return joined.select(
        F.coalesce("s.site_id", "n.site_id").alias("site_id"),
        F.when(in_snap, F.col("n.site")).otherwise(F.col("s.site")).alias("site"),
        F.when(in_snap, F.least(F.coalesce("s.first_seen", day), day)).otherwise(F.col("s.first_seen")).alias(
            "first_seen"
        ),
        F.when(in_snap, F.greatest(F.coalesce("s.last_seen", day), day)).otherwise(F.col("s.last_seen")).alias(
            "last_seen"
        ),
        in_snap.alias("in_latest"),
    )
