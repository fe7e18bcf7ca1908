"""Jobs that follow users over several event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maskscope.operators import journeys as J
from maskscope.operators.counts import DateWindow
from maskscope.operators.rules import collect_rules
from maskscope.plans.reports import DEFAULT_END, DEFAULT_START
from maskscope.sources.tables import table_source


def channel_attribution(spark: SparkSession, root: str | None) -> DataFrame:
    """Every conversion credited to the channel that last reached the user, with what masked ids leave without credit."""
    src = table_source(spark, root)
    return J.channel_attribution(src.events(), collect_rules(src.rules()))


def user_funnel(spark: SparkSession, root: str | None, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Users of each client who go on from an impression to a click, a page visit and a conversion."""
    return J.user_funnel(table_source(spark, root).events(), DateWindow.of(start, end))


def channel_reach_overlap(spark: SparkSession, root: str | None, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Users that every two channels of a client both reach."""
    src = table_source(spark, root)
    return J.channel_reach_overlap(src.events(), collect_rules(src.rules()), DateWindow.of(start, end))


def click_identity_loss(spark: SparkSession, root: str | None) -> DataFrame:
    """Whether the cookie id survives from the served impression to its click."""
    src = table_source(spark, root)
    return J.click_identity_loss(src.read("click_log"), src.read("impression_log"))
