"""Erase the events of users who asked for it from every event table, and prove that none is left."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.sources.session import new_run_folder, stored
from maskscope.sources.tables import TableSource, table_source


class ErasureError(RuntimeError):
    """A written copy still holds events of a user who asked for erasure."""


def requested_rows(events: DataFrame, requests: DataFrame, how: str) -> DataFrame:
    """Events of requested users (``left_semi``) or of all others (``left_anti``).

    Ids must be identical, case and spaces included. Rows without an id never
    match; they are spread over all tasks, since they can be many.
    """
    spread = F.concat(F.lit("\0"), F.xxhash64("event_id", "ingest_time").cast("string"))
    asked = requests.select(F.col("user_id").alias("asked_id"))
    same = (F.coalesce("user_id", spread) == F.col("asked_id")) & F.col("user_id").isNotNull()
    return events.join(asked, same, how)


def erase_users(spark: SparkSession, source: str | TableSource | None, requests: DataFrame, output_root: str) -> dict[str, str]:
    """Write every event table without the rows of the requested users; the given tables stay as they are.

    ``requests`` has a column ``user_id``; a NULL one asks for nothing. Also written is ``receipts``,
    with the rows erased per requested id and event table, 0 where there were
    none. The copies are read back, and an id found there raises
    ``ErasureError`` before any receipt is written. Returns dataset name to path.
    """
    out = output_root.rstrip("/")
    asked = stored(spark, requests.select("user_id").where("user_id IS NOT NULL").distinct(), "erasure-requests")
    paths, erased = {}, []
    for name, events in table_source(spark, source).events().items():
        paths[name] = f"{out}/{name}"
        requested_rows(events, asked, "left_anti").write.mode("overwrite").parquet(paths[name])
        left = spark.read.schema(events.schema).parquet(paths[name])
        if not requested_rows(left, asked, "left_semi").isEmpty():
            raise ErasureError(f"{paths[name]} still holds events of requested users")
        # Summed up per id before they meet the requests, so a busy id is one row a task.
        counts = events.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count(F.lit(1)).alias("rows_erased"))
        found = asked.join(counts, "user_id", "left")
        erased.append(found.select("user_id", F.lit(name).alias("source_table"), F.coalesce("rows_erased", F.lit(0)).cast("bigint").alias("rows_erased")))
    paths["receipts"] = f"{out}/receipts"
    per_id = reduce(DataFrame.unionByName, erased).groupBy("user_id").agg(
        F.sum("rows_erased").cast("bigint").alias("rows_erased"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("source_table", "rows_erased")))).alias("by_table"),
    )
    per_id.write.mode("overwrite").parquet(paths["receipts"])
    return paths


def user_erasure(spark: SparkSession, source: str | TableSource | None, requests: DataFrame, output_root: str | None = None) -> DataFrame:
    """Erase the requested users and return, per event table, the rows before, erased and left, and the users erased."""
    src = table_source(spark, source)
    paths = erase_users(spark, src, requests, output_root or new_run_folder(spark, "erased"))
    receipts = spark.read.parquet(paths["receipts"])
    erased = receipts.select(F.explode("by_table").alias("source_table", "n")).groupBy("source_table").agg(
        F.sum("n").cast("bigint").alias("rows_erased"), F.count_if(F.col("n") > 0).alias("users_erased")
    )
    counts = []
    for name, events in src.events().items():
        left = spark.read.schema(events.schema).parquet(paths[name]).select(F.lit(0).alias("before"), F.lit(1).alias("after"))
        both = events.select(F.lit(1).alias("before"), F.lit(0).alias("after")).unionByName(left)
        counts.append(both.agg(F.coalesce(F.sum("before"), F.lit(0)).alias("rows_in"), F.coalesce(F.sum("after"), F.lit(0)).alias("rows_left")).withColumn("source_table", F.lit(name)))
    found = reduce(DataFrame.unionByName, counts).join(erased, "source_table", "left")
    columns = ("rows_in", "rows_erased", "rows_left", "users_erased")
    return found.select("source_table", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in columns])
