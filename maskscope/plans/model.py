"""Model jobs: learnt estimates over the pixel logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maskscope.operators.propensity import masked_propensity
from maskscope.sources.tables import table_source


def masked_propensity_model(spark: SparkSession, root: str | None) -> DataFrame:
    """Probability that an impression carries a masked id, per bucket set, country and hour."""
    return masked_propensity(table_source(spark, root).read("impression_log"))
