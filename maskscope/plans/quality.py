"""Jobs for data-quality, user-level and registry audits of the pixel logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maskscope.operators import clients as C
from maskscope.operators import quality as Q
from maskscope.operators import sites as S
from maskscope.operators import users as U
from maskscope.sources.tables import table_source


def null_profile(spark: SparkSession, root: str | None) -> DataFrame:
    """NULL and blank counts for every column of every event table."""
    return Q.null_profile(table_source(spark, root).events())


def duplicate_events(spark: SparkSession, root: str | None) -> DataFrame:
    """Exact repeats, replays and repeated ids per event table."""
    return Q.duplicate_events(table_source(spark, root).events())


def late_arrivals(spark: SparkSession, root: str | None) -> DataFrame:
    """Rows per event table, UTC event date and lateness band."""
    return Q.late_arrivals(table_source(spark, root).events())


def user_id_format_audit(spark: SparkSession, root: str | None) -> DataFrame:
    """Rows and distinct ids per event table and user-id format class."""
    return Q.user_id_format_audit(table_source(spark, root).events())


def traffic_gaps(spark: SparkSession, root: str | None) -> DataFrame:
    """Days without traffic inside each client's active span per event table."""
    return Q.traffic_gaps(table_source(spark, root).events())


def orphan_clicks(spark: SparkSession, root: str | None) -> DataFrame:
    """Clicks whose recorded impression is missing from the impression log, per client."""
    src = table_source(spark, root)
    return Q.orphan_clicks(src.read("click_log"), src.read("impression_log"))


def order_double_reports(spark: SparkSession, root: str | None) -> DataFrame:
    """Orders reported by two or more distinct conversion events."""
    return Q.order_double_reports(table_source(spark, root).read("conversion_log"))


def revenue_anomalies(spark: SparkSession, root: str | None) -> DataFrame:
    """Purchases with NULL or negative revenue per client and activity spelling."""
    return Q.revenue_anomalies(table_source(spark, root).read("conversion_log"))


def registry_gaps(spark: SparkSession, root: str | None) -> DataFrame:
    """Clients with events or rules that have no resolvable reporting server."""
    src = table_source(spark, root)
    return Q.registry_gaps(src.events(), src.rules(), src.advertiser(), src.advertiser_infra(), src.infra_server())


def client_code_collisions(spark: SparkSession, root: str | None) -> DataFrame:
    """Client codes that collide when lower-cased and trimmed, or carry spaces."""
    return C.client_code_collisions(table_source(spark, root).advertiser())


def client_registry(spark: SparkSession, root: str | None) -> DataFrame:
    """Every client with each registered reporting server it is assigned to."""
    src = table_source(spark, root)
    return C.client_registry(src.advertiser(), src.advertiser_infra(), src.infra_server())


def client_resolve(spark: SparkSession, root: str | None, client_code: str = "velsys1") -> DataFrame:
    """The client a code names and the reporting server hosting it (at most one row)."""
    src = table_source(spark, root)
    return C.resolve_client(src.advertiser(), src.advertiser_infra(), src.infra_server(), client_code)


def site_names(spark: SparkSession, root: str | None) -> DataFrame:
    """Distinct (site id, name) pairs of the publisher lookup."""
    return S.site_names(table_source(spark, root).site_lookup())


def site_name_conflicts(spark: SparkSession, root: str | None) -> DataFrame:
    """Site ids with more than one name."""
    return S.site_name_conflicts(table_source(spark, root).site_lookup())


def shared_site_names(spark: SparkSession, root: str | None) -> DataFrame:
    """Site names used by more than one site id."""
    return S.shared_site_names(table_source(spark, root).site_lookup())


def unknown_sites(spark: SparkSession, root: str | None) -> DataFrame:
    """Site ids with display traffic but no name in the lookup."""
    src = table_source(spark, root)
    return S.unknown_sites(src.read("impression_log"), src.read("click_log"), src.site_lookup())


def distinct_users_by_table(spark: SparkSession, root: str | None) -> DataFrame:
    """Exact distinct user ids, masked and not, per client and event table."""
    return U.distinct_users_by_table(table_source(spark, root).events())


def approx_distinct_users(spark: SparkSession, root: str | None) -> DataFrame:
    """Approximate distinct user ids per client and event table."""
    return U.approx_distinct_users(table_source(spark, root).events())


def user_frequency(spark: SparkSession, root: str | None) -> DataFrame:
    """Distribution of events per identified user."""
    return U.user_frequency(table_source(spark, root).events())


def top_publishers_masked(spark: SparkSession, root: str | None) -> DataFrame:
    """Per client, the ten sites with the most masked impressions."""
    return U.top_publishers_masked(table_source(spark, root).read("impression_log"))


def click_through_by_site(spark: SparkSession, root: str | None) -> DataFrame:
    """Click-through rate per site for masked and unmasked traffic."""
    src = table_source(spark, root)
    return U.click_through_by_site(src.read("impression_log"), src.read("click_log"))


def attributable_conversions(spark: SparkSession, root: str | None) -> DataFrame:
    """Share of conversions with a click of the same user in the 30 days before."""
    src = table_source(spark, root)
    return U.attributable_conversions(src.read("conversion_log"), src.read("click_log"))


def publisher_clusters(spark: SparkSession, root: str | None) -> DataFrame:
    """Site ids grouped into clusters linked, transitively, by shared names."""
    return S.publisher_clusters(table_source(spark, root).site_lookup())
