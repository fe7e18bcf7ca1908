"""One report run over event stores in several regions.

Clients are hosted by reporting servers, and each region keeps the events of
its own. A client is counted from the store of its region alone; the rules,
the registry and the site lookup are common to all.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.operators import reports as rep
from maskscope.operators.clients import client_registry
from maskscope.operators.counts import DateWindow, count_by_rules
from maskscope.operators.rules import collect_rules, rule_problems
from maskscope.plans.reports import DEFAULT_END, DEFAULT_START
from maskscope.sources.session import new_run_folder
from maskscope.sources.tables import TableSource, table_source

BY_CLIENT = ("client_id", "region")


def client_regions(source: TableSource) -> DataFrame:
    """Every client with rules and the region of its server with the lowest id, NULL without one.

    ``is_hosted`` tells a client without a registered server from one whose
    server has no region.
    """
    registry = client_registry(source.advertiser(), source.advertiser_infra(), source.infra_server())
    # Of several servers, the lowest id decides, even if its region is NULL.
    home = registry.groupBy("client_id").agg(F.min(F.struct("server_id", "region"))["region"].alias("region"), F.lit(True).alias("is_hosted"))
    return (
        source.rules().select("client_id").distinct().join(home, "client_id", "left").withColumn("is_hosted", F.coalesce("is_hosted", F.lit(False)))
    )


def run_regional_reports(
    spark: SparkSession,
    source: str | TableSource | None,
    stores: Mapping[str, Mapping[str, DataFrame]],
    output_root: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> dict[str, str]:
    """Write the four reports of all clients, each counted from its own region's events.

    ``stores`` maps a region, by its exact name, to the event tables kept
    there. Reports lie in a folder per client and are replaced as a whole by a rerun.
    Two more datasets name what is missing: ``clients_without_store`` (client
    and reason: ``not_hosted``, ``no_region`` or ``no_store``) and
    ``skipped_rules`` (client, rule and status; blank lines of the sheet are
    ``inactive``). Returns dataset name to path.
    """
    if not stores:
        raise ValueError("no region has a store")
    src = table_source(spark, source)
    out, window = output_root.rstrip("/"), DateWindow.of(start, end)
    regions = {int(r["client_id"]): r for r in client_regions(src).collect()}
    rules = collect_rules(src.rules())
    problems = rule_problems(rules, dict(next(iter(stores.values()))))
    parts = []
    for region, events in sorted(stores.items()):
        own = [r for r in rules if r.rule_id not in problems and regions[r.client_id]["region"] == region]
        parts.append(count_by_rules(events, own, window).withColumn("region", F.lit(region)))
    paths = {name: f"{out}/{name}" for name in ("_counts", "clients_without_store", "skipped_rules")}
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(paths["_counts"])
    counts = spark.read.parquet(paths.pop("_counts"))
    for name, report in rep.all_reports(counts, src.site_lookup(), BY_CLIENT).items():
        paths[name] = f"{out}/{name}"
        report.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*BY_CLIENT).parquet(paths[name])

    def reason(row) -> str:
        return "not_hosted" if not row["is_hosted"] else "no_region" if row["region"] is None else "no_store"

    without = [(c, row["region"], reason(row)) for c, row in sorted(regions.items()) if row["region"] not in stores]
    skipped = [(r.client_id, r.rule_id, problems[r.rule_id]) for r in rules if r.rule_id in problems]
    lists = {
        "clients_without_store": spark.createDataFrame(without, "client_id bigint, region string, reason string"),
        "skipped_rules": spark.createDataFrame(skipped, "client_id bigint, rule_id int, status string"),
    }
    for name, listed in lists.items():
        listed.coalesce(1).write.mode("overwrite").parquet(paths[name])
    return paths


def regional_report_run(
    spark: SparkSession,
    source: str | TableSource | None,
    stores: Mapping[str, Mapping[str, DataFrame]],
    start=DEFAULT_START,
    end=DEFAULT_END,
    output_root=None,
) -> DataFrame:
    """The channel overview of the clients of all regions, as written."""
    paths = run_regional_reports(spark, source, stores, output_root or new_run_folder(spark, "regional"), start, end)
    written = spark.read.schema(rep.report_schema("channel_overview", "client_id bigint, region string")).parquet(paths["channel_overview"])
    return written.select(*BY_CLIENT, *[c for c in written.columns if c not in BY_CLIENT])
