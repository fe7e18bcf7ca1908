"""Approximate answers for dashboards: sampling, heavy hitters and rate quantiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskscope.functions.flags import masked_flag
from maskscope.functions.ratios import ratio
from maskscope.operators.breakdowns import per_table
from maskscope.sources.session import stored


def approx_masked_rate_sample(events: dict[str, DataFrame], fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Masked rate and row count per table estimated from a Bernoulli sample of rows.

    Each row enters the sample independently with probability ``fraction``;
    only sampled rows are aggregated.
    """

    def build(name: str, df: DataFrame) -> DataFrame:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed).agg(
            F.count(F.lit(1)).alias("sample_rows"), F.count_if(masked_flag()).alias("masked")
        ).select(
            F.lit(name).alias("source_table"),
            "sample_rows",
            ratio("masked", "sample_rows").alias("masked_rate_est"),
            (F.col("sample_rows") / F.lit(fraction)).alias("rows_est"),
        )

    return per_table(events, build)


def approx_top_browsers(events: dict[str, DataFrame], share: float = 0.01) -> DataFrame:
    """Browser strings carrying at least ``share`` of all event rows, with their row counts.

    Counts are exact (a grouped count per string, combined map-side), which
    is within any error allowance. They are stored, so that the total row
    count comes from them instead of from a second scan of the logs.
    """
    cols = [df.select("browser_version") for df in events.values()]
    stacked = reduce(DataFrame.unionByName, cols)
    grouped = stacked.groupBy("browser_version").agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    counts = stored(stacked.sparkSession, grouped, "browser-counts")
    n = counts.agg(F.sum("est_rows")).first()[0] or 0
    return counts.where(F.col("browser_version").isNotNull() & (F.col("est_rows") >= F.lit(share * n)))


def approx_site_rate_quantiles(
    impressions: DataFrame, quantiles=(0.5, 0.9, 0.99), min_rows: int = 100, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of per-site masked rates over sites with ``min_rows`` impressions."""
    rates = (
        impressions.where(F.col("site_id").isNotNull())
        .select("site_id", masked_flag().alias("m"))
        .groupBy("site_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("m").alias("masked"))
        .where(F.col("rows") >= min_rows)
        .select(ratio("masked", "rows").alias("rate"))
    )
    qs = list(quantiles)
    return rates.agg(F.percentile_approx("rate", qs, accuracy).alias("values")).select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("values").alias("value"))
        )
    )
