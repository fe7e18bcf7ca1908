"""Cookie ids over time: how long they live, which belong to one person, which are machines.

One id can make a large part of all events. Every job first reduces events to
distinct values or counts within each task, so a busy id crosses the network as
a few rows per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskscope.functions.flags import MICROS_PER_DAY, MICROS_PER_HOUR, bucket_names, masked_flag
from maskscope.functions.ratios import ratio
from maskscope.operators.components import connected_components
from maskscope.operators.counts import DateWindow
from maskscope.sources.session import stored

AGENT_TOKENS = ("bot", "crawler", "spider", "headless", "curl")
ACTIVE_HOURS = 12
MONDAY = 3  # days from Monday to 1 January 1970


def has_id(user_id: str = "user_id") -> Column:
    """True for an id that is neither NULL nor empty; masked ones count."""
    return F.coalesce(F.col(user_id) != "", F.lit(False))


def _distinct_periods(events: Mapping[str, DataFrame], period: Column) -> DataFrame:
    """Distinct (user_id, period) over all event tables; rows without an id or a time are left out."""
    parts = [
        df.where(has_id() & F.col("time").isNotNull()).select("user_id", period.alias("period")).distinct()
        for df in events.values()
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


# ------------------------------------------------------------------ lifetime


def cookie_lifetime_cohorts(events: Mapping[str, DataFrame]) -> DataFrame:
    """Ids by the week they are first seen in, and how many are seen again in each later week.

    Weeks begin on Monday, 00:00 UTC. Masked ids are cohorts of their own.
    """
    week = F.floor((F.floor(F.unix_micros("time") / F.lit(MICROS_PER_DAY)) + MONDAY) / 7)
    # An id has one row per week at most, so its window stays small.
    first = F.min("period").over(Window.partitionBy("user_id"))
    counts = (
        _distinct_periods(events, week)
        .select(masked_flag().alias("masked"), first.alias("first"), "period")
        .groupBy("masked", "first", (F.col("period") - F.col("first")).cast("int").alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("ids"))
    )
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("ids"))).over(Window.partitionBy("masked", "first"))
    return counts.select(
        "masked",
        F.date_from_unix_date((F.col("first") * 7 - MONDAY).cast("int")).alias("first_week"),
        "weeks_later",
        "ids",
        (F.col("ids") / cohort).alias("share"),
    )


# ------------------------------------------------------------------- persons


def cookie_identity_clusters(conversions: DataFrame) -> DataFrame:
    """Ids that share an order, directly or over other ids, as one person, with the least unmasked id among them.

    Each id of an order is linked to the order's least id, so an order that many
    ids report makes no pairs.
    """
    rows = conversions.where(has_id()).select("client_id", "order_ref", "user_id").distinct()
    rows = stored(conversions.sparkSession, rows, "order-ids")
    orders = rows.where(has_id("order_ref") & F.col("client_id").isNotNull())
    least = orders.groupBy("client_id", "order_ref").agg(F.min("user_id").alias("a"), F.max("user_id").alias("last"))
    links = orders.join(least.where("a <> last"), ["client_id", "order_ref"]).select("a", F.col("user_id").alias("b"))
    persons = connected_components(links)
    ids = rows.select("user_id").distinct()
    placed = ids.join(persons, ids["user_id"] == persons["node"], "left").select(
        "user_id", F.coalesce("root", "user_id").alias("person_id")
    )
    about = placed.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(masked_flag()).alias("masked_ids"),
        F.min(F.when(~masked_flag(), F.col("user_id"))).alias("known_id"),
    )
    return placed.join(about, "person_id").select("user_id", "person_id", "ids", "masked_ids", "known_id")


# ------------------------------------------------------------------ machines


def tireless_ids(events: Mapping[str, DataFrame], hours: int = ACTIVE_HOURS) -> DataFrame:
    """Ids with events in at least ``hours`` different UTC hours of one UTC date, over all tables together."""
    hour = F.floor(F.unix_micros("time") / F.lit(MICROS_PER_HOUR))
    per_day = _distinct_periods(events, hour).groupBy("user_id", F.floor(F.col("period") / 24).alias("day"))
    return per_day.agg(F.count(F.lit(1)).alias("hours")).where(F.col("hours") >= hours).select("user_id").distinct()


def invalid_reasons(events: DataFrame, tireless: DataFrame, tokens: Sequence[str] = AGENT_TOKENS) -> DataFrame:
    """``events`` with an array ``reasons``: 'agent' for a browser string that names a machine, 'activity' for a tireless id.

    People's events have an empty array. Rows without an id match none; they
    are spread over all tasks, since they can be many.
    """
    agent = F.lower("browser_version")
    named = reduce(Column.__or__, [agent.contains(token) for token in tokens])
    spread = F.concat(F.lit("\0"), F.xxhash64("event_id", "ingest_time").cast("string"))
    found = tireless.select(F.col("user_id").alias("tireless_id"))
    reasons = F.array(F.when(named, F.lit("agent")), F.when(F.col("tireless_id").isNotNull(), F.lit("activity")))
    joined = events.join(found, F.coalesce("user_id", spread) == F.col("tireless_id"), "left")
    return joined.select(*[events[c] for c in events.columns], F.array_compact(reasons).alias("reasons"))


def invalid_traffic_counts(judged: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, invalid rows by reason, and the masked rate with and without them, per client and event table."""
    valid = F.size("reasons") == 0
    parts = [
        df.groupBy("client_id").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.array_contains("reasons", "agent")).alias("by_agent"),
            F.count_if(F.array_contains("reasons", "activity")).alias("by_activity"),
            F.count_if(~valid).alias("invalid"),
            F.count_if(masked_flag()).alias("masked"),
            F.count_if(masked_flag() & valid).alias("valid_masked"),
        ).withColumn("source_table", F.lit(name))
        for name, df in judged.items()
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "client_id",
        "source_table",
        "events",
        "by_agent",
        "by_activity",
        "invalid",
        ratio("masked", "events").alias("masked_rate"),
        ratio("valid_masked", F.col("events") - F.col("invalid")).alias("valid_masked_rate"),
    )


# ------------------------------------------------------------ causes of change


def masked_rate_change_drivers(events: Mapping[str, DataFrame], before: DateWindow, now: DateWindow) -> DataFrame:
    """The change of each client's masked rate between two windows, split by browser and by site.

    A segment's ``mix_effect`` comes from its share of the traffic, its
    ``rate_effect`` from masking within it. The effects of a dimension sum to
    the whole change. Clients without events in both windows have no rows.
    """
    counters = ("events_before", "masked_before", "events_now", "masked_now")
    dimensions = F.array(
        F.struct(F.lit("browser").alias("dimension"), F.concat_ws("+", bucket_names()).alias("segment")),
        F.struct(F.lit("site").alias("dimension"), F.col("site_id").cast("string").alias("segment")),
    )
    parts = [
        df.where(before.holds(df) | now.holds(df))
        .select(
            "client_id",
            F.lit(name).alias("source_table"),
            before.condition().alias("was"),
            now.condition().alias("is"),
            masked_flag().alias("m"),
            F.inline(dimensions),
        )
        .groupBy("client_id", "source_table", "dimension", "segment")
        .agg(*[F.count_if(c).alias(n) for n, c in zip(counters, (F.col("was"), F.col("was") & F.col("m"), F.col("is"), F.col("is") & F.col("m")))])
        for name, df in events.items()
    ]
    united = reduce(DataFrame.unionByName, parts)
    # Written once: the totals and the segments both read the counts.
    counts = stored(united.sparkSession, united, "segment-counts")
    totals = (
        counts.where("dimension = 'browser'")
        .groupBy("client_id", "source_table")
        .agg(*[F.sum(c).alias(f"all_{c}") for c in counters])
        .where("all_events_before > 0 AND all_events_now > 0")
    )
    rates = counts.join(totals, ["client_id", "source_table"]).select(
        "*",
        *[(F.col(f"events_{w}") / F.col(f"all_events_{w}")).alias(f"share_{w}") for w in ("before", "now")],
        *[(F.col(f"all_masked_{w}") / F.col(f"all_events_{w}")).alias(f"all_rate_{w}") for w in ("before", "now")],
        *[
            F.coalesce(F.try_divide(f"masked_{w}", f"events_{w}"), F.try_divide(f"masked_{o}", f"events_{o}")).alias(f"rate_{w}")
            for w, o in (("before", "now"), ("now", "before"))
        ],
    )
    return rates.select(
        "client_id",
        "source_table",
        "dimension",
        "segment",
        *counters,
        F.expr("(share_now - share_before) * (rate_before + rate_now - all_rate_before - all_rate_now) / 2").alias("mix_effect"),
        F.expr("(rate_now - rate_before) * (share_before + share_now) / 2").alias("rate_effect"),
    )
