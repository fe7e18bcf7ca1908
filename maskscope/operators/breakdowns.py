"""Masked-id rates over the raw logs, without channel rules or a date window.

Each breakdown is one grouped aggregate of algebraic counters (row counts and
``count_if``), so Spark combines them map-side: a hot site, page or crawler
cookie is reduced to one partial row per task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskscope.functions.flags import BUCKETS, bucket_flags, masked_flag, utc_date, utc_hour
from maskscope.functions.ratios import ratio


def masked_counts(df: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """``events``, ``masked`` and ``masked_rate`` per group of computed keys."""
    return (
        df.select(*[c.alias(k) for k, c in keys.items()], masked_flag().alias("is_masked"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("events"), F.count_if("is_masked").alias("masked"))
        .withColumn("masked_rate", ratio("masked", "events"))
    )


def per_table(events: dict[str, DataFrame], build) -> DataFrame:
    """Apply ``build(name, df)`` to each event table and stack the results."""
    return reduce(DataFrame.unionByName, [build(name, df) for name, df in events.items()])


def masked_rate_by_client_table(events: dict[str, DataFrame]) -> DataFrame:
    return per_table(
        events,
        lambda name, df: masked_counts(df, {"client_id": F.col("client_id"), "source_table": F.lit(name)}),
    ).select("client_id", "source_table", "events", "masked", "masked_rate")


def masked_rate_by_day(events: dict[str, DataFrame]) -> DataFrame:
    return per_table(
        events,
        lambda name, df: masked_counts(
            df.where(F.col("time").isNotNull()),
            {"source_table": F.lit(name), "event_date": utc_date("time")},
        ),
    )


def masked_rate_by_hour_of_day(events: dict[str, DataFrame]) -> DataFrame:
    return per_table(
        events,
        lambda name, df: masked_counts(
            df.where(F.col("time").isNotNull()),
            {"source_table": F.lit(name), "hour": utc_hour("time")},
        ),
    )


def masked_rate_by_browser_bucket(events: dict[str, DataFrame]) -> DataFrame:
    """All nine buckets per table, also when empty, with each bucket's share of the table.

    One global aggregate per table (it always yields a row) computes the table
    total and two counters per bucket; the nine buckets are then unpivoted.
    """

    def build(name: str, df: DataFrame) -> DataFrame:
        flags = bucket_flags()
        m = masked_flag()
        aggs = [F.count(F.lit(1)).alias("rows")]
        for b in BUCKETS:
            aggs += [F.count_if(flags[b]).alias(f"{b}_n"), F.count_if(flags[b] & m).alias(f"{b}_m")]
        wide = df.agg(*aggs)
        slots = F.array(
            *[
                F.struct(F.lit(b).alias("bucket"), F.col(f"{b}_n").alias("events"), F.col(f"{b}_m").alias("masked"))
                for b in BUCKETS
            ]
        )
        return wide.select(F.lit(name).alias("source_table"), "rows", F.inline(slots))

    return per_table(events, build).select(
        "source_table",
        "bucket",
        "events",
        "masked",
        ratio("events", "rows").alias("share"),
        ratio("masked", "events").alias("masked_rate"),
    )


def country_key(code: str | Column = "country_code") -> Column:
    """Upper-cased, trimmed country code; NULL or empty becomes ``UNKNOWN``."""
    c = F.upper(F.trim(F.col(code) if isinstance(code, str) else code))
    return F.when(c.isNull() | (c == ""), F.lit("UNKNOWN")).otherwise(c)


# Scheme, optional user info, then the host up to the port, path, query or fragment.
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def url_host_key(url: str | Column) -> Column:
    """Lower-cased host of a URL; NULL, blank or unparseable URLs become ``UNKNOWN``."""
    host = F.lower(F.regexp_extract(F.col(url) if isinstance(url, str) else url, URL_HOST_PATTERN, 1))
    return F.when(host.isNull() | (host == ""), F.lit("UNKNOWN")).otherwise(host)


def masked_rate_by_country(impressions: DataFrame) -> DataFrame:
    return masked_counts(impressions, {"country": country_key()})


def masked_rate_by_campaign(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    return per_table(
        {"impression_log": impressions, "click_log": clicks},
        lambda name, df: masked_counts(
            df,
            {"client_id": F.col("client_id"), "campaign_id": F.col("campaign_id"), "source_table": F.lit(name)},
        ),
    )


def masked_rate_by_creative_size(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    return per_table(
        {"impression_log": impressions, "click_log": clicks},
        lambda name, df: masked_counts(
            df, {"source_table": F.lit(name), "creative_size_id": F.col("creative_size_id")}
        ),
    )


def masked_rate_by_placement(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per client, placement (NULL a group) and table: which ad slots lose cookie ids."""
    return per_table(
        {"impression_log": impressions, "click_log": clicks},
        lambda name, df: masked_counts(
            df,
            {"client_id": F.col("client_id"), "placement_id": F.col("placement_id"), "source_table": F.lit(name)},
        ),
    )


def masked_rate_by_referrer_host(impressions: DataFrame, page_visits: DataFrame) -> DataFrame:
    """Per referring host and table: which traffic sources arrive without a cookie id."""
    return per_table(
        {"impression_log": impressions, "page_visit_log": page_visits},
        lambda name, df: masked_counts(
            df, {"source_table": F.lit(name), "referrer_host": url_host_key("referrer_url")}
        ),
    )


def masked_rate_by_page(page_visits: DataFrame) -> DataFrame:
    return masked_counts(page_visits, {"client_id": F.col("client_id"), "page_id": F.col("page_id")})


def masked_rate_by_activity_type(conversions: DataFrame) -> DataFrame:
    return masked_counts(conversions, {"client_id": F.col("client_id"), "activity": F.col("activity_type")})


def masked_rate_by_site(impressions: DataFrame, clicks: DataFrame, site_lookup: DataFrame) -> DataFrame:
    """Per site id (NULL a group): traffic, masked traffic and the id's sorted names."""

    def side(df: DataFrame, kind: str) -> DataFrame:
        m = masked_flag()
        is_imp = F.lit(kind == "impression")
        return df.select(
            "site_id",
            F.when(is_imp, 1).otherwise(0).alias("imp"),
            F.when(~is_imp, 1).otherwise(0).alias("clk"),
            F.when(is_imp & m, 1).otherwise(0).alias("imp_m"),
            F.when(~is_imp & m, 1).otherwise(0).alias("clk_m"),
        )

    traffic = (
        side(impressions, "impression")
        .unionByName(side(clicks, "click"))
        .groupBy("site_id")
        .agg(
            F.sum("imp").cast("bigint").alias("impressions"),
            F.sum("clk").cast("bigint").alias("clicks"),
            F.sum("imp_m").cast("bigint").alias("masked_impressions"),
            F.sum("clk_m").cast("bigint").alias("masked_clicks"),
        )
    )
    names = (
        site_lookup.where(F.col("site").isNotNull())
        .groupBy("site_id")
        .agg(F.array_sort(F.collect_set("site")).alias("site_names"))
    )
    return traffic.join(names, "site_id", "left").select(
        "site_id",
        F.coalesce("site_names", F.array().cast("array<string>")).alias("site_names"),
        "impressions",
        "clicks",
        "masked_impressions",
        "masked_clicks",
        ratio(
            F.col("masked_impressions") + F.col("masked_clicks"), F.col("impressions") + F.col("clicks")
        ).alias("masked_rate"),
    )


UNASSIGNED_REGION = "UNASSIGNED"


def client_regions(infra: DataFrame, servers: DataFrame) -> DataFrame:
    """Each client with each distinct region of its registered servers (NULL → UNASSIGNED)."""
    return (
        infra.join(servers.select("server_id", "region"), "server_id")
        .select("client_id", F.coalesce("region", F.lit(UNASSIGNED_REGION)).alias("region"))
        .distinct()
    )


def masked_share_by_region(events: dict[str, DataFrame], infra: DataFrame, servers: DataFrame) -> DataFrame:
    """Masked rate per reporting region and event table.

    Events are first reduced to one row per (client, table); only those rows
    meet the small client-to-region mapping, so a client in two regions
    duplicates a counter row, not its events.
    """
    per_client = per_table(
        events,
        lambda name, df: masked_counts(df, {"client_id": F.col("client_id"), "source_table": F.lit(name)}),
    )
    return (
        per_client.join(client_regions(infra, servers), "client_id", "left")
        .withColumn("region", F.coalesce("region", F.lit(UNASSIGNED_REGION)))
        .groupBy("region", "source_table")
        .agg(F.sum("events").cast("bigint").alias("events"), F.sum("masked").cast("bigint").alias("masked"))
        .withColumn("masked_rate", ratio("masked", "events"))
    )
