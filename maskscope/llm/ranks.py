"""Ranks within groups of any size.

A window function gathers each group in one task. Here rows are dealt out by
range instead, so a group spans as many tasks as it needs; a row's rank is its
place in its task plus the group's rows in the tasks before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskscope.sources.session import stored


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, counted from 0 within each ``group`` by ``order``.

    Nulls come first and form a group of their own only if ``group`` is filled
    beforehand: rows with a null group are left out. Rows equal in all of
    ``order`` are ranked in any sequence, so name enough columns.
    """
    keys = [group, *order]
    laid = rows.where(F.col(group).isNotNull()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Places depend on how Spark cuts the ranges, so they are written down once.
    laid = stored(rows.sparkSession, laid.withColumn("place", F.monotonically_increasing_id()), "ranks")
    task = F.shiftright("place", 33)
    runs = laid.groupBy(group, task.alias("task")).agg(F.min("place").alias("first_place"), F.count(F.lit(1)).alias("rows_here"))
    before = F.sum("rows_here").over(Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(group, "task", (F.coalesce(before, F.lit(0)) - F.col("first_place")).alias("shift"))
    return laid.withColumn("task", task).join(runs, [group, "task"]).withColumn("rank", F.col("place") + F.col("shift")).drop("task", "shift", "place")
