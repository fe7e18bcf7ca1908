"""Jobs for the rule-free masked-rate breakdowns of the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maskscope.operators import breakdowns as B
from maskscope.sources.tables import table_source


def masked_rate_by_client_table(spark: SparkSession, root: str | None) -> DataFrame:
    """Masked-id rate per client and event table over the whole log."""
    return B.masked_rate_by_client_table(table_source(spark, root).events())


def masked_rate_by_day(spark: SparkSession, root: str | None) -> DataFrame:
    """Daily (UTC) masked-id rate per event table."""
    return B.masked_rate_by_day(table_source(spark, root).events())


def masked_rate_by_hour_of_day(spark: SparkSession, root: str | None) -> DataFrame:
    """Masked-id rate by UTC hour of day per event table."""
    return B.masked_rate_by_hour_of_day(table_source(spark, root).events())


def masked_rate_by_browser_bucket(spark: SparkSession, root: str | None) -> DataFrame:
    """Masked-id rate and traffic share of each browser bucket per event table."""
    return B.masked_rate_by_browser_bucket(table_source(spark, root).events())


def masked_rate_by_country(spark: SparkSession, root: str | None) -> DataFrame:
    """Masked-id rate per visitor country on impressions."""
    return B.masked_rate_by_country(table_source(spark, root).read("impression_log"))


def masked_rate_by_campaign(spark: SparkSession, root: str | None) -> DataFrame:
    """Masked-id rate per client and campaign on impressions and clicks."""
    src = table_source(spark, root)
    return B.masked_rate_by_campaign(src.read("impression_log"), src.read("click_log"))


def masked_rate_by_site(spark: SparkSession, root: str | None) -> DataFrame:
    """Masked-id rate per publisher site across impressions and clicks, with names."""
    src = table_source(spark, root)
    return B.masked_rate_by_site(src.read("impression_log"), src.read("click_log"), src.site_lookup())


def masked_rate_by_creative_size(spark: SparkSession, root: str | None) -> DataFrame:
    """Masked-id rate per creative size on impressions and clicks."""
    src = table_source(spark, root)
    return B.masked_rate_by_creative_size(src.read("impression_log"), src.read("click_log"))


def masked_rate_by_placement(spark: SparkSession, root: str | None) -> DataFrame:
    """Masked-id rate per client and placement on impressions and clicks."""
    src = table_source(spark, root)
    return B.masked_rate_by_placement(src.read("impression_log"), src.read("click_log"))


def masked_rate_by_referrer_host(spark: SparkSession, root: str | None) -> DataFrame:
    """Masked-id rate per referring host of impressions and page visits."""
    src = table_source(spark, root)
    return B.masked_rate_by_referrer_host(src.read("impression_log"), src.read("page_visit_log"))


def masked_rate_by_page(spark: SparkSession, root: str | None) -> DataFrame:
    """Masked-id rate per client and advertiser page on hosted-tag visits."""
    return B.masked_rate_by_page(table_source(spark, root).read("page_visit_log"))


def masked_rate_by_activity_type(spark: SparkSession, root: str | None) -> DataFrame:
    """Masked-id rate per client and conversion activity as written."""
    return B.masked_rate_by_activity_type(table_source(spark, root).read("conversion_log"))


def masked_share_by_region(spark: SparkSession, root: str | None) -> DataFrame:
    """Masked-id rate per reporting region and event table."""
    src = table_source(spark, root)
    return B.masked_share_by_region(src.events(), src.advertiser_infra(), src.infra_server())
