"""Data-quality audits of the pixel logs: nulls, repeats, lateness, id formats, gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskscope.functions.definitions import MASK_PREFIX
from maskscope.functions.flags import is_blank, utc_date
from maskscope.functions.ratios import ratio
from maskscope.operators.breakdowns import per_table


def null_profile(events: dict[str, DataFrame]) -> DataFrame:
    """NULL and blank counts for every column of every event table.

    One global aggregate per table (two counters per column, one scan) is
    unpivoted to one row per column.
    """

    def build(name: str, df: DataFrame) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("rows")]
        slots = []
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            if isinstance(field.dataType, T.StringType):
                aggs.append(F.count_if(c.isNotNull() & is_blank(c)).alias(f"b{i}"))
                blank = F.col(f"b{i}")
            else:
                blank = F.lit(0).cast("bigint")
            slots.append(
                F.struct(F.lit(field.name).alias("column_name"), F.col(f"n{i}").alias("nulls"), blank.alias("blanks"))
            )
        return df.agg(*aggs).select(F.lit(name).alias("source_table"), "rows", F.inline(F.array(*slots)))

    return per_table(events, build).select(
        "source_table", "column_name", "rows", "nulls", "blanks", ratio("nulls", "rows").alias("null_rate")
    )


def duplicate_events(events: dict[str, DataFrame]) -> DataFrame:
    """How much each table is inflated by exact repeats and by replays.

    Three chained aggregates: distinct full rows, then distinct rows without
    ``ingest_time``, then event ids. Each level carries counts up, so the
    final per-table figures come from one plan. Rows are dealt out by event id
    first, which serves all three levels, so each row is shuffled once.
    """

    def build(name: str, df: DataFrame) -> DataFrame:
        content = [c for c in df.columns if c != "ingest_time"]
        full = df.repartition("event_id").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        by_content = full.groupBy(*content).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("full_rows")
        )
        by_id = by_content.groupBy("event_id").agg(
            F.sum("n").alias("n"),
            F.sum("full_rows").alias("full_rows"),
            F.count(F.lit(1)).alias("content_rows"),
        )
        return by_id.agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_events"),
            F.sum("full_rows").cast("bigint").alias("distinct_full"),
            F.sum("content_rows").cast("bigint").alias("distinct_content"),
            F.count_if(F.col("n") > 1).alias("ids_repeated"),
        ).select(
            F.lit(name).alias("source_table"),
            F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
            "distinct_events",
            (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_full", F.lit(0))).cast("bigint").alias("exact_repeats"),
            (F.coalesce("distinct_full", F.lit(0)) - F.coalesce("distinct_content", F.lit(0))).cast("bigint").alias("replays"),
            "ids_repeated",
        )

    return per_table(events, build)


def lateness_band(delay_micros) -> "F.Column":
    """Arrival delay band: negative, on_time (< 1 h), hours (1-24 h), days (>= 24 h)."""
    hour = 3_600_000_000
    return (
        F.when(delay_micros < 0, "negative")
        .when(delay_micros < hour, "on_time")
        .when(delay_micros < 24 * hour, "hours")
        .otherwise("days")
    )


def late_arrivals(events: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, UTC event date and lateness band."""

    def build(name: str, df: DataFrame) -> DataFrame:
        delay = F.unix_micros("ingest_time") - F.unix_micros("time")
        return (
            df.where(F.col("time").isNotNull())
            .select(F.lit(name).alias("source_table"), utc_date("time").alias("event_date"), lateness_band(delay).alias("band"))
            .groupBy("source_table", "event_date", "band")
            .agg(F.count(F.lit(1)).alias("rows"))
        )

    return per_table(events, build)


def user_id_class():
    """Format class of a user id; the first that applies wins."""
    u = F.col("user_id")
    return (
        F.when(u.isNull(), "null")
        .when(is_blank(u), "empty")
        .when(u.startswith(MASK_PREFIX), "masked")
        .when(F.lower(F.trim(u)).startswith(MASK_PREFIX), "masked_near_miss")
        .when(u.startswith("00-"), "zero_prefix")
        .when(u.rlike(r"^[0-9]+-[0-9A-Fa-f]+\z"), "standard")
        .otherwise("other")
    )


def user_id_format_audit(events: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct ids per table and user-id format class."""

    def build(name: str, df: DataFrame) -> DataFrame:
        per_id = df.select(user_id_class().alias("class"), "user_id").groupBy("class", "user_id").agg(
            F.count(F.lit(1)).alias("n")
        )
        return per_id.groupBy("class").agg(
            F.sum("n").cast("bigint").alias("rows"), F.count("user_id").alias("distinct_ids")
        ).select(F.lit(name).alias("source_table"), "class", "rows", "distinct_ids")

    return per_table(events, build)


def traffic_gaps(events: dict[str, DataFrame]) -> DataFrame:
    """Days without rows between a client's first and last day of traffic in a table.

    The distinct (client, day) pairs are formed once; each day is paired with
    the client's next day of traffic, and the days strictly between them are
    the gaps. One branch per table, so each table is scanned once; the window
    holds one client's days of traffic, whose number follows the time span.
    """

    def build(name: str, df: DataFrame) -> DataFrame:
        days = (
            df.where(F.col("time").isNotNull())
            .select("client_id", utc_date("time").alias("d"))
            .distinct()
        )
        following = F.lead("d").over(Window.partitionBy("client_id").orderBy("d"))
        return (
            days.withColumn("next_d", following)
            .where(F.col("next_d") > F.date_add("d", 1))
            .select(
                "client_id",
                F.lit(name).alias("source_table"),
                F.explode(F.sequence(F.date_add("d", 1), F.date_sub("next_d", 1))).alias("gap_date"),
            )
        )

    return per_table(events, build)


def orphan_clicks(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Per client, distinct clicks whose recorded impression id is not in the impression log."""
    with_imp = clicks.where(F.col("impression_event_id").isNotNull()).select(
        "client_id", "event_id", "impression_event_id"
    )
    known = impressions.select(F.col("event_id").alias("impression_event_id")).distinct().withColumn(
        "known", F.lit(True)
    )
    flagged = with_imp.join(known, "impression_event_id", "left").select(
        "client_id", "event_id", F.col("known").isNull().alias("orphan")
    )
    per_click = flagged.groupBy("client_id", "event_id").agg(F.max(F.col("orphan").cast("int")).alias("orphan"))
    return (
        per_click.groupBy("client_id")
        .agg(F.sum("orphan").cast("bigint").alias("orphan_clicks"), F.count(F.lit(1)).alias("clicks"))
        .where(F.col("orphan_clicks") > 0)
    )


def first_arrivals(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per event id: the chosen columns of its earliest-arriving row.

    Ties on ``ingest_time`` are broken by the chosen columns themselves, so
    the pick is deterministic. Rows are dealt out by event id before they are
    grouped, so they are sorted once instead of on both sides of the shuffle.
    """
    row = F.struct(*[F.col(c) for c in columns])
    needed = df.select(*dict.fromkeys(["event_id", "ingest_time", *columns])).repartition("event_id")
    picked = needed.groupBy("event_id").agg(
        F.min_by(row, F.struct(F.col("ingest_time"), row)).alias("row")
    )
    return picked.select("event_id", *[F.col(f"row.{c}").alias(c) for c in columns])


def order_double_reports(conversions: DataFrame) -> DataFrame:
    """Orders reported by two or more distinct conversion events, with their revenue."""
    rows = conversions.where(F.col("order_ref").isNotNull())
    per_event = rows.groupBy("client_id", "order_ref", "event_id").agg(
        F.min_by(F.col("revenue"), F.col("ingest_time")).alias("revenue")
    )
    return (
        per_event.groupBy("client_id", "order_ref")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum(F.coalesce("revenue", F.lit(0.0))).alias("revenue_sum"),
        )
        .where(F.col("events") >= 2)
    )


def revenue_anomalies(conversions: DataFrame) -> DataFrame:
    """Purchases with missing or negative revenue per client and activity spelling."""
    purchases = conversions.where(F.lower(F.trim("activity_type")) == "purchase")
    rev = F.col("revenue")
    return purchases.groupBy("client_id", "activity_type").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(rev.isNull()).alias("null_revenue"),
        F.count_if(rev < 0).alias("negative_revenue"),
        F.coalesce(F.sum(F.when(rev < 0, rev)), F.lit(0.0)).alias("negative_sum"),
    )


def event_counts_by_client(events: dict[str, DataFrame]) -> DataFrame:
    """Rows per client over all event tables."""
    return (
        reduce(DataFrame.unionByName, [df.select("client_id") for df in events.values()])
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def registry_gaps(
    events: dict[str, DataFrame],
    rules: DataFrame,
    advertiser: DataFrame,
    infra: DataFrame,
    servers: DataFrame,
) -> DataFrame:
    """Clients with events or rules that cannot be resolved to a reporting server."""
    counts = event_counts_by_client(events)
    # Clients with events, rules or both; the event counts are used once, so
    # each event table is scanned once.
    rule_clients = rules.select(F.col("client_id").cast("bigint").alias("client_id")).distinct()
    clients = counts.join(rule_clients, "client_id", "full").select("client_id", "events")
    has_client = advertiser.select("client_id").distinct().withColumn("has_client", F.lit(True))
    has_infra = infra.select("client_id").distinct().withColumn("has_infra", F.lit(True))
    resolved = (
        infra.join(servers.select("server_id"), "server_id")
        .select("client_id")
        .distinct()
        .withColumn("resolved", F.lit(True))
    )
    joined = (
        clients.join(has_client, "client_id", "left")
        .join(has_infra, "client_id", "left")
        .join(resolved, "client_id", "left")
    )
    reason = (
        F.when(F.col("has_client").isNull(), "no_client")
        .when(F.col("has_infra").isNull(), "no_infra")
        .otherwise("unknown_server")
    )
    return joined.where(
        F.col("has_client").isNull() | F.col("resolved").isNull()
    ).select("client_id", reason.alias("reason"), F.coalesce("events", F.lit(0).cast("bigint")).alias("events"))
