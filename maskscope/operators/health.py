"""One health scorecard per client, from two passes over each event table.

Every per-row signal (masked, late, not covered by a rule) is a boolean column
of the same projection, so each event table is scanned once for all of them and
reduced per client and day (and site, where sites are checked) before any
shuffle. The days also give the traffic gaps. Only duplicates need a second
grouping, on (client, event id), pre-aggregated before its shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskscope.functions.flags import MICROS_PER_DAY, masked_flag, utc_date
from maskscope.functions.ratios import ratio
from maskscope.operators.coverage import usable_rules
from maskscope.operators.rules import Rule

# Tables whose site ids name publishers (display traffic).
SITE_TABLES = ("impression_log", "click_log")


def _covered(rules: Sequence[Rule], table: str) -> Column:
    """True when some usable rule of the row's own client counts the row."""
    by_client: dict[int, list[Column]] = {}
    for r in rules:
        if r.table == table:
            by_client.setdefault(r.client_id, []).append(F.coalesce(F.expr(r.filter_expr), F.lit(False)))
    if not by_client:
        return F.lit(False)
    expr = None
    for client, preds in sorted(by_client.items()):
        cond = F.col("client_id") == F.lit(client)
        hit = reduce(operator.or_, preds)
        expr = F.when(cond, hit) if expr is None else expr.when(cond, hit)
    return expr.otherwise(F.lit(False))


def client_scorecard(
    events: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    site_lookup: DataFrame,
    advertiser: DataFrame,
) -> DataFrame:
    """Per client: volume, masked rate, rule coverage, lateness, duplicates and unknown sites."""
    usable = usable_rules(rules, events)
    named = site_lookup.where(F.col("site").isNotNull()).select("site_id").distinct().withColumn("named", F.lit(True))
    parts = []
    dup_parts = []
    for name, df in events.items():
        display = name in SITE_TABLES
        late = (F.unix_micros("ingest_time") - F.unix_micros("time")) >= F.lit(MICROS_PER_DAY)
        counted = (
            df.select(
                "client_id",
                *(["site_id"] if display else []),
                masked_flag().alias("m"),
                utc_date("time").alias("day"),
                F.coalesce(late, F.lit(False)).alias("late"),
                F.col("time").isNull().alias("no_time"),
                (~_covered(usable, name)).alias("uncovered"),
            )
            .groupBy("client_id", "day", *(["site_id"] if display else []))
            .agg(
                F.count(F.lit(1)).alias("events"),
                F.count_if("m").alias("masked"),
                F.count_if("late").alias("late_rows"),
                F.count_if("no_time").alias("null_time_rows"),
                F.count_if("uncovered").alias("uncovered_events"),
            )
        )
        display_events = unknown_site_events = F.lit(0).cast("bigint")
        if display:
            # Sites are looked up after counting, so a busy site is one row here.
            counted = counted.join(named, "site_id", "left")
            display_events = F.col("events")
            unknown_site_events = F.when(F.col("named").isNull(), F.col("events")).otherwise(0)
        parts.append(
            counted.select(
                "client_id",
                F.lit(name).alias("source_table"),
                "day",
                "events",
                "masked",
                "late_rows",
                "null_time_rows",
                "uncovered_events",
                display_events.alias("display_events"),
                unknown_site_events.alias("unknown_site_events"),
            )
        )
        # Rows beyond the first per event id; pre-aggregated per id before the sum.
        dup_parts.append(
            df.groupBy("client_id", "event_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("client_id")
            .agg(F.sum(F.col("n") - 1).cast("bigint").alias("duplicate_rows"))
        )
    counters = ["events", "masked", "late_rows", "null_time_rows", "display_events", "unknown_site_events", "uncovered_events"]
    # Days between a table's first and last day of a client's traffic, less those with traffic.
    span = F.date_diff(F.max("day"), F.min("day")) + 1
    per_client = (
        reduce(DataFrame.unionByName, parts)
        .groupBy("client_id", "source_table")
        .agg(*[F.sum(c).alias(c) for c in counters], (span - F.count_distinct("day")).alias("gap_days"))
        .groupBy("client_id")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in [*counters, "gap_days"]])
    )
    dups = reduce(DataFrame.unionByName, dup_parts).groupBy("client_id").agg(
        F.sum("duplicate_rows").cast("bigint").alias("duplicate_rows")
    )
    rule_stats = _rule_stats(rules, usable, advertiser)

    # Every registered client and every client with events; the per-client
    # counters are used once, so each event table is scanned once for them.
    out = (
        advertiser.select("client_id", "client_code", "client_name")
        .join(per_client, "client_id", "full")
        .join(dups, "client_id", "left")
        .join(rule_stats, "client_id", "left")
    )
    filled = out.select(
        "client_id",
        "client_code",
        "client_name",
        *[_zero(c) for c in counters + ["duplicate_rows", "gap_days", "active_rules", "unusable_rules"]],
    )
    return filled.select(
        "*",
        ratio("masked", "events").alias("masked_rate"),
        ratio("uncovered_events", "events").alias("uncovered_share"),
        ratio("late_rows", "events").alias("late_share"),
        ratio("duplicate_rows", "events").alias("duplicate_share"),
        ratio("unknown_site_events", "display_events").alias("unknown_site_share"),
    ).orderBy("client_id")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _rule_stats(rules: Sequence[Rule], usable: Sequence[Rule], advertiser: DataFrame) -> DataFrame:
    """Rules that count per client, and active-or-not rules that cannot."""
    spark = advertiser.sparkSession
    ok = {r.rule_id for r in usable}
    stats: dict[int, list[int]] = {}
    for r in rules:
        s = stats.setdefault(r.client_id, [0, 0])
        s[0 if r.rule_id in ok else 1] += 1
    return spark.createDataFrame(
        [(c, a, b) for c, (a, b) in sorted(stats.items())],
        "client_id bigint, active_rules bigint, unusable_rules bigint",
    )
