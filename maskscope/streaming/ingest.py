"""Land newly arriving event files into date-partitioned tables, exactly once.

Each table's folder is read as a file stream under its declared schema and
written by Spark's file sink, partitioned by the UTC date of ``time`` (rows
without a time land in the NULL-date partition). The sink records every
committed batch in the table's ``_spark_metadata`` log and the checkpoint
records every processed file, so after a stop and restart no file is
skipped or landed twice, and readers of the table see committed files only.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.functions.flags import utc_date
from maskscope.streaming.sources import event_stream, run_all_to_end


def land_streams(
    spark: SparkSession, folders: Mapping[str, str], landing_root: str, files_per_trigger: int | None = None
) -> dict[str, str]:
    """Append the files present in each table's folder to its landing copy, all tables at once; returns the copies' paths."""
    root = landing_root.rstrip("/")
    paths = {table: f"{root}/tables/{table}" for table in folders}
    writers = {
        f"ingest_{table}": event_stream(spark, folder, table, files_per_trigger)
        .withColumn("event_date", utc_date("time"))
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", paths[table])
        .option("checkpointLocation", f"{root}/checkpoints/{table}")
        for table, folder in folders.items()
    }
    run_all_to_end(writers)
    return paths


def landed_rows(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Rows per landed table and event date, read through the sink's commit log."""
    parts = [
        spark.read.parquet(p)
        .groupBy(F.col("event_date").cast("date").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("source_table"), "event_date", "rows")
        for t, p in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)
