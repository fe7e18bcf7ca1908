"""Jobs on cookie ids: their lifetime, the persons behind them, machines among them, and why masking changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.operators import identity as I
from maskscope.operators.counts import DateWindow
from maskscope.sources.session import new_run_folder, stored
from maskscope.sources.tables import TableSource, table_source

BEFORE = ("2024-03-01", "2024-03-31")
NOW = ("2024-04-01", "2024-04-30")


def cookie_lifetime_cohorts(spark: SparkSession, root: str | TableSource | None) -> DataFrame:
    """Of the ids first seen in a week, how many are seen again in each later week."""
    return I.cookie_lifetime_cohorts(table_source(spark, root).events())


def cookie_identity_clusters(spark: SparkSession, root: str | TableSource | None) -> DataFrame:
    """The person behind every converting id, and the known id behind a masked one."""
    return I.cookie_identity_clusters(table_source(spark, root).read("conversion_log"))


def masked_rate_change_drivers(spark: SparkSession, root: str | TableSource | None, before=BEFORE, now=NOW) -> DataFrame:
    """How far other traffic, and masking within the same traffic, moved each client's masked rate."""
    return I.masked_rate_change_drivers(table_source(spark, root).events(), DateWindow.of(*before), DateWindow.of(*now))


def split_traffic(
    spark: SparkSession,
    source: str | TableSource | None,
    output_root: str,
    tokens: Sequence[str] = I.AGENT_TOKENS,
    hours: int = I.ACTIVE_HOURS,
) -> dict[str, DataFrame]:
    """Write every event table with invalid events set apart, and return the copies by name.

    A copy has a folder ``invalid=false`` with the events of people and a
    folder ``invalid=true`` with those of machines and the ``reasons``. Each
    table is written in one pass; the given tables stay as they are.
    """
    events = table_source(spark, source).events()
    tireless = stored(spark, I.tireless_ids(events, hours), "tireless-ids")
    copies = {}
    for name, df in events.items():
        path = f"{output_root.rstrip('/')}/{name}"
        judged = I.invalid_reasons(df, tireless, tokens).withColumn("invalid", F.size("reasons") > 0)
        judged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("invalid").parquet(path)
        copies[name] = spark.read.schema(judged.schema).parquet(path)
    return copies


def people_only(spark: SparkSession, copies: dict[str, DataFrame]) -> TableSource:
    """The copies of ``split_traffic`` without invalid events, as event tables for any job that needs no other table."""
    return TableSource(spark, tables={name: df.where("NOT invalid").drop("reasons", "invalid") for name, df in copies.items()})


def invalid_traffic_report(spark: SparkSession, root: str | TableSource | None, output_root: str | None = None) -> DataFrame:
    """Events of machines per client and event table, and the masked rate with and without them."""
    return I.invalid_traffic_counts(split_traffic(spark, root, output_root or new_run_folder(spark, "traffic")))
