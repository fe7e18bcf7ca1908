"""User-level audits: distinct users, frequency, attribution, top sites, click-through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskscope.functions.flags import masked_flag
from maskscope.functions.ratios import ratio
from maskscope.operators.breakdowns import per_table
from maskscope.operators.quality import first_arrivals


def distinct_users_by_table(events: dict[str, DataFrame]) -> DataFrame:
    """Exact distinct user ids (all, and masked) and rows per client and table.

    Rows are first reduced to one per (client, user id) with their row count,
    then counted, which avoids the row expansion of two distinct aggregates.
    """

    def build(name: str, df: DataFrame) -> DataFrame:
        per_user = df.groupBy("client_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
        return per_user.groupBy("client_id").agg(
            F.count("user_id").alias("users"),
            F.count_if(masked_flag()).alias("masked_users"),
            F.sum("n").cast("bigint").alias("rows"),
        ).select("client_id", F.lit(name).alias("source_table"), "users", "masked_users", "rows")

    return per_table(events, build)


def approx_distinct_users(events: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and masked users per client and table."""

    def build(name: str, df: DataFrame) -> DataFrame:
        uid = F.col("user_id")
        return df.groupBy("client_id").agg(
            F.approx_count_distinct(uid, rsd).cast("double").alias("users_est"),
            F.approx_count_distinct(F.when(masked_flag(), uid), rsd).cast("double").alias("masked_users_est"),
        ).select("client_id", F.lit(name).alias("source_table"), "users_est", "masked_users_est")

    return per_table(events, build)


def frequency_band(n):
    return (
        F.when(n <= 1, "1")
        .when(n <= 5, "2-5")
        .when(n <= 20, "6-20")
        .when(n <= 100, "21-100")
        .otherwise("101+")
    )


def user_frequency(events: dict[str, DataFrame]) -> DataFrame:
    """Distribution of events per identified user, per table, masked status and band."""

    def build(name: str, df: DataFrame) -> DataFrame:
        uid = F.col("user_id")
        per_user = (
            df.where(uid.isNotNull() & (uid != ""))
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        return per_user.groupBy(
            F.lit(name).alias("source_table"),
            masked_flag().alias("masked"),
            frequency_band(F.col("n")).alias("band"),
        ).agg(F.count(F.lit(1)).alias("users"), F.sum("n").cast("bigint").alias("events"))

    return per_table(events, build)


def top_publishers_masked(impressions: DataFrame, k: int = 10) -> DataFrame:
    """Per client, the ``k`` sites with the most masked impressions (ties by site id).

    The per-site aggregate is reduced before ranking; the rank filter lets
    Spark apply a per-group limit below the window.
    """
    per_site = (
        impressions.where(F.col("site_id").isNotNull())
        .select("client_id", "site_id", masked_flag().alias("m"))
        .groupBy("client_id", "site_id")
        .agg(F.count_if("m").alias("masked"), F.count(F.lit(1)).alias("impressions"))
        .where(F.col("masked") > 0)
    )
    w = Window.partitionBy("client_id").orderBy(F.desc("masked"), F.asc("site_id"))
    return (
        per_site.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("client_id", F.col("rank").cast("int").alias("rank"), "site_id", "masked", "impressions")
    )


def click_through_by_site(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Click-through rate per site for masked and unmasked traffic (NULL without impressions)."""

    def side(df: DataFrame, is_imp: bool) -> DataFrame:
        return df.where(F.col("site_id").isNotNull()).select(
            "site_id",
            masked_flag().alias("masked"),
            F.lit(1 if is_imp else 0).alias("imp"),
            F.lit(0 if is_imp else 1).alias("clk"),
        )

    return (
        side(impressions, True)
        .unionByName(side(clicks, False))
        .groupBy("site_id", "masked")
        .agg(F.sum("imp").cast("bigint").alias("impressions"), F.sum("clk").cast("bigint").alias("clicks"))
        .withColumn("ctr", F.try_divide(F.col("clicks"), F.col("impressions")))
    )


ATTRIBUTION_DAYS = 30


def attributable_conversions(conversions: DataFrame, clicks: DataFrame, days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Share of conversions with a click of the same client and user in the preceding ``days``.

    Conversions are distinct event ids among rows with a time and a user id,
    each taken from its earliest arrival. A conversion at time t is attributable when some click has time in
    [t - days, t]. Time is cut into buckets of ``days``: such a click lies in
    t's bucket (then the bucket's earliest click is <= t) or in the bucket
    before (then that bucket's latest click is >= t - days). Clicks are thus
    reduced, per (client, user, bucket), to the bucket's earliest click and
    the previous bucket's latest click by one map-side aggregate, and every
    conversion meets at most one of those rows: no
    click-conversion pairs are formed, so a heavy cookie costs linear work.
    """
    span = days * 86_400_000_000
    conv = first_arrivals(
        conversions.where(F.col("time").isNotNull() & F.col("user_id").isNotNull()),
        ["client_id", "user_id", "time"],
    )
    conv = conv.select(
        "client_id",
        "user_id",
        F.unix_micros("time").alias("t"),
    ).withColumn("bucket", F.floor(F.col("t") / F.lit(span)))
    # Each click counts toward its own bucket (earliest click) and the next one
    # (latest click of the bucket before), so one aggregate over one scan of
    # the clicks gives both per (client, user, bucket).
    t = F.unix_micros("time")
    b = F.floor(t / F.lit(span))
    click_buckets = (
        clicks.where(F.col("time").isNotNull() & F.col("user_id").isNotNull())
        .select(
            "client_id",
            "user_id",
            F.inline(
                F.array(
                    F.struct(b.alias("bucket"), t.alias("first_t"), F.lit(None).cast("long").alias("prev_last_t")),
                    F.struct((b + 1).alias("bucket"), F.lit(None).cast("long").alias("first_t"), t.alias("prev_last_t")),
                )
            ),
        )
        .groupBy("client_id", "user_id", "bucket")
        .agg(F.min("first_t").alias("first_t"), F.max("prev_last_t").alias("prev_last_t"))
    )
    joined = conv.join(click_buckets, ["client_id", "user_id", "bucket"], "left")
    attributable = F.coalesce(
        (F.col("first_t") <= F.col("t")) | (F.col("prev_last_t") >= F.col("t") - F.lit(span)), F.lit(False)
    )
    return (
        joined.select("client_id", masked_flag().alias("masked"), attributable.alias("attributable"))
        .groupBy("client_id", "masked")
        .agg(F.count(F.lit(1)).alias("conversions"), F.count_if("attributable").alias("attributable"))
        .withColumn("share", ratio("attributable", "conversions"))
    )
