"""The four masked-id reports, rolled up from the counts table.

The counts table holds one row per rule and dimension value, so every report
here works on small, already-aggregated data. Share denominators are computed
from the counts before any name lookup, so a site id with two names counts in
full under both without changing the denominator.

``by`` names more columns of the counts table to report on separately, e.g. the
client; they come first in the report. A broadcast denominator has a row per
rule table and value of ``by``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskscope.functions.ratios import BUCKET_RATIO_COLUMNS, bucket_ratios, ratio, summed_counters

UNKNOWN_SITE = "Unknown"


_LEADING = {
    "overview": "source_table string, total bigint, masked_rate double",
    "channel_overview": "source_table string, channel string, total bigint, channel_share double, masked_rate double, masked_share double",
    "publisher_impressions": "site string, total bigint, publisher_share double, masked_rate double, masked_share double",
    "publisher_clicks": "site string, total bigint, publisher_share double, masked_rate double, masked_share double",
}


def report_schema(name: str, by: str) -> str:
    """Columns of a written report with its ``by`` columns, to read it back even if it has no rows."""
    return ", ".join([_LEADING[name], *[f"{c} double" for c in BUCKET_RATIO_COLUMNS], by])


def table_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counted events per ``source_table`` spelling: the channel-share denominator."""
    return counts.groupBy(*by, "source_table").agg(F.sum("total").cast("bigint").alias("total"))


def display_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counted ``Display`` events per lower-cased table: the publisher-share denominator."""
    return (
        counts.where(F.col("channel_type") == "Display")
        .groupBy(*by, F.lower("source_table").alias("source_table"))
        .agg(F.sum("total").cast("bigint").alias("total"))
    )


def rollup(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum the 20 counters of the counts rows in each group of ``keys``."""
    return counts.groupBy(*keys).agg(*summed_counters())


def overview_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Volume, masked rate and browser mix per event table, table name descending."""
    return overview_by(counts, *by, "source_table").orderBy(*by, F.desc("source_table"))


def channel_overview_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Masked rate and browser mix per (table, channel), with shares of the table.

    Channels of the same name but different channel types merge. The
    denominator is the table's total over all its rules.
    """
    totals = table_totals(counts, by).withColumnRenamed("total", "table_total")
    # One row per table spelling: bounded by the number of rules.
    return (
        rollup(counts, *by, "source_table", "channel")
        .join(F.broadcast(totals), [*by, "source_table"])
        .select(
            *by,
            "source_table",
            "channel",
            "total",
            ratio("total", "table_total").alias("channel_share"),
            ratio("masked", "total").alias("masked_rate"),
            ratio("masked", "table_total").alias("masked_share"),
            *bucket_ratios(),
        )
        .orderBy(*by, F.desc("source_table"), F.desc("total"), F.asc("channel"))
    )


def distinct_site_names(site_lookup: DataFrame) -> DataFrame:
    """Distinct (site_id, site) pairs; an id with two names keeps both."""
    return site_lookup.select("site_id", "site").distinct()


def publisher_report(counts: DataFrame, site_lookup: DataFrame, table: str, by: Sequence[str] = ()) -> DataFrame:
    """Masked rate and browser mix per publisher site for ``Display`` rules of one table.

    ``table`` is matched against the lower-cased ``source_table``. Each counted
    event takes every distinct name of its site id; ids without a name, NULL
    ids and NULL names become ``Unknown``, merging with a site really named so.
    """
    display = counts.where(F.col("channel_type") == "Display").withColumn(
        "table_key", F.lower("source_table")
    ).where(F.col("table_key") == table.lower())
    per_site_id = rollup(display, *by, "table_key", "dimension_id")
    # One row per lower-cased table name with Display rules: bounded by the rules.
    denominator = display_totals(counts, by).select(
        *by, F.col("source_table").alias("table_key"), F.col("total").alias("display_total")
    )
    names = distinct_site_names(site_lookup).select(
        F.col("site_id").cast("string").alias("dimension_id"), "site"
    )
    named = per_site_id.join(names, "dimension_id", "left").withColumn(
        "site", F.coalesce(F.col("site"), F.lit(UNKNOWN_SITE))
    )
    return (
        rollup(named, *by, "table_key", "site")
        .join(F.broadcast(denominator), [*by, "table_key"])
        .select(
            *by,
            "site",
            "total",
            ratio("total", "display_total").alias("publisher_share"),
            ratio("masked", "total").alias("masked_rate"),
            ratio("masked", "display_total").alias("masked_share"),
            *bucket_ratios(),
        )
        .orderBy(*by, F.desc("publisher_share"), F.asc("site"))
    )


def publisher_impressions_report(counts: DataFrame, site_lookup: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return publisher_report(counts, site_lookup, "impression_log", by)


def publisher_clicks_report(counts: DataFrame, site_lookup: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return publisher_report(counts, site_lookup, "click_log", by)


def all_reports(counts: DataFrame, site_lookup: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The four reports of a counts table by name."""
    return {
        "overview": overview_report(counts, by),
        "channel_overview": channel_overview_report(counts, by),
        "publisher_impressions": publisher_impressions_report(counts, site_lookup, by),
        "publisher_clicks": publisher_clicks_report(counts, site_lookup, by),
    }


def overview_by(counts: DataFrame, *keys: str) -> DataFrame:
    """The overview columns (total, masked rate, bucket ratios) per group of ``keys``."""
    return rollup(counts, *keys).select(
        *keys,
        "total",
        ratio("masked", "total").alias("masked_rate"),
        *bucket_ratios(),
    )
