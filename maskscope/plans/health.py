"""The per-client pixel health scorecard job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maskscope.operators.health import client_scorecard
from maskscope.operators.rules import collect_rules
from maskscope.sources.tables import table_source


def pixel_health_summary(spark: SparkSession, root: str | None) -> DataFrame:
    """One scorecard row per client: masked rate, rule coverage, lateness, duplicates, unknown sites."""
    src = table_source(spark, root)
    return client_scorecard(src.events(), collect_rules(src.rules()), src.site_lookup(), src.advertiser())
