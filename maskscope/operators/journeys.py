"""What happens to users from the first impression to the conversion.

One crawler cookie can make a large part of all events. No job here gathers a
user's events in one place or pairs them with each other: they are first summed
up per hour, so a user has at most as many rows as there are hours.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskscope.functions.flags import MICROS_PER_DAY, MICROS_PER_HOUR, masked_flag
from maskscope.functions.ratios import ratio
from maskscope.operators.counts import DateWindow, matched_events
from maskscope.operators.rules import Rule
from maskscope.sources.session import stored
from maskscope.sources.tables import EVENT_TABLES

USER = ["client_id", "user_id"]
CREDIT_DAYS = 30


def identifiable(user_id: str = "user_id") -> Column:
    """True for an id that tells one user from another: not NULL, empty or masked."""
    return F.coalesce(F.col(user_id) != "", F.lit(False)) & ~masked_flag(user_id)


def _hour(micros: str) -> Column:
    return F.floor(F.col(micros) / F.lit(MICROS_PER_HOUR))


# -------------------------------------------------------------- attribution


def latest_touches(conversions: DataFrame, touches: DataFrame, days: int = CREDIT_DAYS) -> DataFrame:
    """``conversions`` with ``channels``: those of the user's latest touch up to ``days`` before, NULL without one.

    Both have client_id, user_id and ``t`` in microseconds; ``touches`` has an
    array ``channels``, one row per user and time. A touch at the time of the
    conversion counts. Within an hour, conversions and touches are put in one
    order; for earlier hours the latest touch of each is enough.
    """
    users = conversions.select(*USER).distinct()
    empty = F.lit(None).cast(touches.schema["channels"].dataType)
    rows = touches.join(users, USER, "left_semi").select(*USER, "t", "channels", F.lit(False).alias("converts")).unionByName(
        conversions.select("*", empty.alias("channels"), F.lit(True).alias("converts")), allowMissingColumns=True
    )
    rows = stored(conversions.sparkSession, rows.withColumn("hour", _hour("t")), "touches")
    touch = F.when(~F.col("converts"), F.struct("t", "channels"))
    in_order = Window.partitionBy(*USER, "hour").orderBy("t", "converts").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("same_hour", F.last(touch, ignorenulls=True).over(in_order)).where("converts")
    earlier = Window.partitionBy(*USER).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max_by(touch, F.when(~F.col("converts"), F.col("t")))
    hours = rows.groupBy(*USER, "hour").agg(latest.alias("latest"))
    hours = hours.select(*USER, "hour", F.last("latest", ignorenulls=True).over(earlier).alias("before"))
    touched = F.coalesce("same_hour", "before")
    recent = touched["t"] >= F.col("t") - F.lit(days * MICROS_PER_DAY)
    return found.join(hours, [*USER, "hour"]).select(*conversions.columns, F.when(recent, touched["channels"]).alias("channels"))


def channel_attribution(events: Mapping[str, DataFrame], rules: Sequence[Rule], days: int = CREDIT_DAYS) -> DataFrame:
    """Conversions and revenue per client, outcome and the channel that last reached the user.

    A touch is an impression or click that a rule counts. Channels tied at the
    latest time share the conversion. Repeated conversion rows count once.
    """
    micros = F.unix_micros("time").alias("t")
    conversions = events["conversion_log"].select("client_id", "event_id", "user_id", "time", "revenue").distinct()
    conversions = conversions.select("client_id", "user_id", micros, "revenue")
    no_id = F.coalesce(F.col("user_id") == "", F.lit(True))
    lost = F.when(no_id, "no_id").when(masked_flag(), "masked").when(F.col("t").isNull(), "no_touch")
    seen = {t: events[t].where(identifiable()) for t in ("impression_log", "click_log")}
    touches = matched_events(seen, rules, {"user_id": F.col("user_id"), "t": micros})
    touches = touches.groupBy(*USER, "t").agg(F.collect_set(F.struct("channel_type", "channel")).alias("channels"))
    credited = latest_touches(conversions.where(lost.isNull()), touches, days)
    nobody = F.array(F.struct(F.lit(None).cast("string").alias("channel_type"), F.lit(None).cast("string").alias("channel")))
    credited = credited.select(
        "client_id",
        F.when(F.col("channels").isNull(), "no_touch").otherwise("credited").alias("outcome"),
        "revenue",
        (F.lit(1.0) / F.coalesce(F.size("channels"), F.lit(1))).alias("part"),
        F.inline(F.coalesce("channels", nobody)),
    )
    others = conversions.where(lost.isNotNull()).select("client_id", lost.alias("outcome"), "revenue", F.lit(1.0).alias("part"))
    return (
        credited.unionByName(others, allowMissingColumns=True)
        .groupBy("client_id", "outcome", "channel_type", "channel")
        .agg(F.sum("part").alias("conversions"), F.sum(F.coalesce("revenue", F.lit(0.0)) * F.col("part")).alias("revenue"))
    )


# ------------------------------------------------------------------- funnel


def first_since(events: DataFrame, since: DataFrame) -> DataFrame:
    """Each user's first event at or after a time of their own: (client_id, user_id, t); users without one drop out.

    In the hour of that time every event is looked at; after it, the first event of each hour is enough.
    """
    start = since.select(*USER, F.col("t").alias("since"), _hour("t").alias("start_hour"))
    rows = events.withColumn("hour", _hour("t"))
    same = rows.join(start.withColumnRenamed("start_hour", "hour"), [*USER, "hour"]).where("t >= since").select(*USER, "t")
    hours = rows.groupBy(*USER, "hour").agg(F.min("t").alias("t"))
    later = hours.join(start, USER).where("hour > start_hour").select(*USER, "t")
    return same.unionByName(later).groupBy(*USER).agg(F.min("t").alias("t"))


def user_funnel(events: Mapping[str, DataFrame], window: DateWindow, stages: Sequence[str] = EVENT_TABLES) -> DataFrame:
    """Users per client who go on from stage to stage, each an event table, in the order of time.

    Taking the first possible event at each stage leaves most room for the
    next, so a user reaches a stage exactly if that leads there.
    """
    reached, counts = None, []
    for number, table in enumerate(stages, 1):
        rows = events[table].where(window.holds(events[table]) & identifiable()).select(*USER, F.unix_micros("time").alias("t"))
        reached = rows.groupBy(*USER).agg(F.min("t").alias("t")) if reached is None else first_since(rows, reached)
        # Read by its own count and by the next stage.
        reached = stored(reached.sparkSession, reached, "funnel-stage")
        counts.append(reached.groupBy("client_id").agg(F.count(F.lit(1)).alias("users")).withColumn("stage", F.lit(number)))
    first = counts[0].select("client_id", F.col("users").alias("starters"), F.explode(F.sequence(F.lit(1), F.lit(len(stages)))).alias("stage"))
    found = first.join(reduce(DataFrame.unionByName, counts), ["client_id", "stage"], "left")
    users = F.coalesce("users", F.lit(0)).cast("bigint")
    return found.select("client_id", "stage", users.alias("users"), ratio(users, "starters").alias("share"))


# ------------------------------------------------------------ shared reach


def channel_reach_overlap(events: Mapping[str, DataFrame], rules: Sequence[Rule], window: DateWindow) -> DataFrame:
    """For each two channels of a client, the users that each and both reach.

    A user becomes one set of channels, and users with equal sets are counted
    before a set is spelled out in pairs. Pairs without a common user follow
    from the list of channels, which is as short as the rule sheet.
    """
    known = {name: df.where(identifiable()) for name, df in events.items()}
    reach = matched_events(known, rules, {"user_id": F.col("user_id")}, window, ("channel",)).distinct()
    sets = reach.groupBy(*USER).agg(F.array_sort(F.collect_set("channel")).alias("channels"))
    sets = sets.groupBy("client_id", "channels").agg(F.count(F.lit(1)).alias("users"))
    sets = stored(sets.sparkSession, sets, "channel-sets")
    single = sets.select("client_id", F.explode("channels").alias("channel"), "users").groupBy("client_id", "channel").agg(F.sum("users").alias("users"))
    both = (
        sets.select("client_id", "users", "channels", F.explode("channels").alias("channel_a"))
        .select("client_id", "users", "channel_a", F.explode(F.filter("channels", lambda c: c > F.col("channel_a"))).alias("channel_b"))
        .groupBy("client_id", "channel_a", "channel_b")
        .agg(F.sum("users").alias("users_both"))
    )
    a, b = (single.select("client_id", F.col("channel").alias(f"channel_{x}"), F.col("users").alias(f"users_{x}")) for x in "ab")
    pairs = a.join(b, "client_id").where("channel_a < channel_b").join(both, ["client_id", "channel_a", "channel_b"], "left")
    shared = F.coalesce("users_both", F.lit(0)).cast("bigint")
    return pairs.select(
        "client_id", "channel_a", "channel_b", "users_a", "users_b", shared.alias("users_both"), ratio(shared, F.least("users_a", "users_b")).alias("overlap")
    )


# ---------------------------------------------------------- identity at the click


def click_identity_loss(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """How the cookie id of a click compares with each id its impression was logged under, per client.

    Outcomes: no_impression, no_id, masked_both, lost (masked at the click
    only), regained (at the impression only), same, changed.
    """
    clicked = clicks.where("impression_event_id IS NOT NULL").select("client_id", "event_id", "user_id", "impression_event_id").distinct()
    served = impressions.select(F.col("event_id").alias("impression_event_id"), F.col("user_id").alias("served_id"), F.lit(True).alias("served")).distinct()
    then, now = masked_flag("served_id"), masked_flag("user_id")
    outcome = (
        F.when(F.col("served").isNull(), "no_impression")
        .when(F.coalesce(F.col("user_id") == "", F.lit(True)) | F.coalesce(F.col("served_id") == "", F.lit(True)), "no_id")
        .when(then & now, "masked_both")
        .when(now, "lost")
        .when(then, "regained")
        .when(F.col("user_id") == F.col("served_id"), "same")
        .otherwise("changed")
    )
    found = clicked.join(served, "impression_event_id", "left").groupBy("client_id", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("comparisons"))
    # At most seven rows a client by now.
    return found.withColumn("share", ratio("comparisons", F.sum("comparisons").over(Window.partitionBy("client_id"))))
