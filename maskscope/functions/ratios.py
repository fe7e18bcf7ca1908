"""Counters and the ratios derived from them.

Reports never average ratios: they sum counters over the rows of a group and
divide once. An undefined ratio (a zero denominator) is reported as 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from maskscope.functions.flags import BUCKETS

# Names of the 20 counters of the counts table, in column order.
COUNTER_COLUMNS: tuple[str, ...] = ("total", "masked") + tuple(
    name for b in BUCKETS for name in (b, f"{b}_masked")
)

# Names of the 18 per-bucket ratio columns that end every report.
BUCKET_RATIO_COLUMNS: tuple[str, ...] = tuple(
    name for b in BUCKETS for name in (f"{b}_share", f"{b}_masked_rate")
)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is zero."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.coalesce(F.try_divide(n, d), F.lit(0.0))


def counter_aggregates(suffix: str = "") -> list[Column]:
    """The 20 counters over rows that carry a boolean masked flag and bucket flags.

    ``suffix`` ends the names of the flags and of the counters made from them.

    ``total`` is ``count(*)``; the others are ``count_if`` of a flag, so every
    counter is an algebraic aggregate that Spark combines map-side before the
    shuffle.
    """
    m = F.col(f"is_masked{suffix}")
    aggs = [F.count(F.lit(1)).alias(f"total{suffix}"), F.count_if(m).alias(f"masked{suffix}")]
    for b in BUCKETS:
        flag = F.col(f"b_{b}{suffix}")
        aggs.append(F.count_if(flag).alias(f"{b}{suffix}"))
        aggs.append(F.count_if(flag & m).alias(f"{b}_masked{suffix}"))
    return aggs


def summed_counters() -> list[Column]:
    """Sums of the 20 counters, for rolling counts rows up to coarser groups."""
    return [F.sum(c).cast("bigint").alias(c) for c in COUNTER_COLUMNS]


def bucket_ratios() -> list[Column]:
    """The 18 bucket ratios over summed counters: share of total, then masked rate."""
    cols = []
    for b in BUCKETS:
        cols.append(ratio(b, "total").alias(f"{b}_share"))
        cols.append(ratio(f"{b}_masked", b).alias(f"{b}_masked_rate"))
    return cols
