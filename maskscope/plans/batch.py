"""Batch jobs over many clients or periods, each reading every event table once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.functions.definitions import BROWSER_TOKENS, DIMENSION_COLUMNS, MASK_PREFIX, STANDARD, Definitions
from maskscope.functions.flags import utc_date
from maskscope.functions.ratios import ratio
from maskscope.operators.counts import DateWindow, count_by_rules
from maskscope.operators.impact import definition_impact
from maskscope.operators.reports import overview_by
from maskscope.operators.rules import collect_rules, rule_problems
from maskscope.plans.reports import DEFAULT_CLIENT, DEFAULT_END, DEFAULT_START, client_rules
from maskscope.sources.session import new_run_folder
from maskscope.sources.tables import TableSource, table_source

IMPACT_SCHEMA = (
    "client_id bigint, source_table string, bucket string, events_now bigint, masked_now bigint, masked_rate_now double, "
    "events_proposed bigint, masked_proposed bigint, masked_rate_proposed double"
)


def _all_rules(src: TableSource):
    """Every client's rules, split into countable ones and (client, rule, status) of the rest."""
    rules = collect_rules(src.rules())
    problems = rule_problems(rules, src.events())
    countable = [r for r in rules if r.rule_id not in problems]
    skipped = [(r.client_id, r.rule_id, problems[r.rule_id]) for r in rules if r.rule_id in problems]
    return countable, skipped


def _write_skipped(spark: SparkSession, skipped: list, output_root: str) -> None:
    listed = spark.createDataFrame(skipped, "client_id bigint, rule_id int, status string")
    listed.coalesce(1).write.mode("overwrite").parquet(f"{output_root.rstrip('/')}/skipped_rules")


def run_all_clients(
    spark: SparkSession, root: str | None, output_root: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> dict[str, str]:
    """Overview of every client with rules in one pass per event table.

    Rules that cannot be counted are skipped and written, with their status,
    to ``skipped_rules``; the overview is written partitioned by client, one
    folder per client. Reruns overwrite.
    """
    src = table_source(spark, root)
    countable, skipped = _all_rules(src)
    out = output_root.rstrip("/")
    _write_skipped(spark, skipped, out)
    counts = count_by_rules(src.events(), countable, DateWindow.of(start, end), by_dimension=False)
    overview_by(counts, "client_id", "source_table").write.mode("overwrite").partitionBy("client_id").parquet(
        f"{out}/overview"
    )
    return {"overview": f"{out}/overview", "skipped_rules": f"{out}/skipped_rules"}


def masked_report_all_clients(
    spark: SparkSession, root: str | None, start=DEFAULT_START, end=DEFAULT_END, output_root=None
) -> DataFrame:
    """The masked-id overview of every client with rules, as written."""
    paths = run_all_clients(spark, root, output_root or new_run_folder(spark, "all-clients"), start, end)
    written = spark.read.parquet(paths["overview"])
    cols = [c for c in written.columns if c != "client_id"]
    return written.select(F.col("client_id").cast("bigint"), *cols)


def run_monthly_overview(spark: SparkSession, root: str | None, output_root: str) -> str:
    """Overview of every client per UTC calendar month, written by client and month.

    One pass per event table groups counts by month as well as rule, so a
    month's figures use only that month's events. A rerun replaces the whole
    overview. Rules that cannot be counted are written to ``skipped_rules``.
    """
    src = table_source(spark, root)
    countable, skipped = _all_rules(src)
    _write_skipped(spark, skipped, output_root)
    counts = count_by_rules(src.events(), countable, None, keys={"month": F.trunc(utc_date("time"), "month")}, by_dimension=False)
    path = f"{output_root.rstrip('/')}/monthly_overview"
    (
        overview_by(counts, "client_id", "month", "source_table")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("client_id", "month")
        .parquet(path)
    )
    return path


def monthly_overview_all_clients(spark: SparkSession, root: str | None, output_root=None) -> DataFrame:
    """The masked-id overview for every client and calendar month, as written."""
    path = run_monthly_overview(spark, root, output_root or new_run_folder(spark, "monthly"))
    written = spark.read.parquet(path)
    cols = [c for c in written.columns if c not in ("client_id", "month")]
    return written.select(F.col("client_id").cast("bigint"), F.col("month").cast("date"), *cols)


# A proposal to judge: masked ids with one more zero, newer names of browsers, and a channel type of its own for social media.
PROPOSED = Definitions(
    mask_prefixes=(MASK_PREFIX, "00-"),
    browser_tokens={
        **BROWSER_TOKENS,
        "chrome": (*BROWSER_TOKENS["chrome"], "chromium", "crios"),
        "microsoft_ie": (*BROWSER_TOKENS["microsoft_ie"], "ie 11"),
        "yandex": (*BROWSER_TOKENS["yandex"], "yabrowser"),
    },
    dimension_columns={**DIMENSION_COLUMNS, "Social": "creative_size_id"},
)


def definition_change_impact(
    spark: SparkSession,
    root: str | None,
    now: Definitions = STANDARD,
    proposed: Definitions = PROPOSED,
    start=DEFAULT_START,
    end=DEFAULT_END,
) -> DataFrame:
    """Every client's events and masked events under the definitions in use and under proposed ones."""
    src = table_source(spark, root)
    sheet = src.rules()
    events = src.events()
    rules = [[r for r in collect_rules(sheet, definitions=d) if r.active] for d in (now, proposed)]
    found = definition_impact(events, *rules, DateWindow.of(start, end), now, proposed)
    if found is None:
        return spark.createDataFrame([], IMPACT_SCHEMA)
    return found


def window_comparison(
    spark: SparkSession, root: str | None, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Each channel's masked rate in the window against the equally long window before.

    Both windows are counted in one pass: the filter spans both and a period
    key says which one a row belongs to.
    """
    src = table_source(spark, root)
    _, rules = client_rules(src, client_code)
    now = DateWindow.of(start, end)
    before = now.previous()
    span = DateWindow(before.start, now.end)
    period = F.when(now.condition(), F.lit("now")).otherwise(F.lit("before"))
    counts = count_by_rules(src.events(), rules, span, keys={"period": period}, full=False, by_dimension=False)

    def part(name: str):
        sel = F.col("period") == name
        return [
            F.coalesce(F.sum(F.when(sel, F.col("total"))), F.lit(0)).cast("bigint").alias(f"total_{name}"),
            F.coalesce(F.sum(F.when(sel, F.col("masked"))), F.lit(0)).cast("bigint").alias(f"masked_{name}"),
        ]

    per_channel = counts.groupBy("source_table", "channel").agg(*part("before"), *part("now"))
    return per_channel.select(
        "source_table",
        "channel",
        "total_before",
        ratio("masked_before", "total_before").alias("masked_rate_before"),
        "total_now",
        ratio("masked_now", "total_now").alias("masked_rate_now"),
        (ratio("masked_now", "total_now") - ratio("masked_before", "total_before")).alias("delta"),
    )


def channel_trend_weekly(spark: SparkSession, root: str | None, client_code=DEFAULT_CLIENT) -> DataFrame:
    """Weekly (ISO weeks, Monday start) masked rate per channel over all dates."""
    src = table_source(spark, root)
    _, rules = client_rules(src, client_code)
    counts = count_by_rules(src.events(), rules, None, keys={"week": F.trunc(utc_date("time"), "week")}, full=False, by_dimension=False)
    return (
        counts.groupBy("source_table", "channel", "week")
        .agg(F.sum("total").cast("bigint").alias("total"), F.sum("masked").cast("bigint").alias("masked"))
        .withColumn("masked_rate", ratio("masked", "total"))
    )
