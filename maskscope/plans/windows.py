"""Reports for any date windows, made from stored daily counts instead of the event logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.functions.ratios import COUNTER_COLUMNS
from maskscope.operators import reports as rep
from maskscope.operators.counts import DateWindow, attach_labels
from maskscope.operators.rules import collect_rules
from maskscope.sources.session import new_run_folder, stored
from maskscope.sources.tables import TableSource, table_source

BY_WINDOW = ("client_id", "window_start", "window_end")
DEFAULT_WINDOWS = (("2024-03-01", "2024-03-31"), ("2024-03-08", "2024-04-08"), ("2024-04-15", "2024-04-21"))


def window_counts(daily: DataFrame, windows: Sequence[DateWindow]) -> DataFrame:
    """Counts per rule, dimension value and window from counts per day; windows can overlap.

    ``daily`` has event_date, rule_id, dimension_id and the 20 counters. It is
    read once, and only the dates from the first window's start to the last one's end.
    """
    span = DateWindow(min(w.start for w in windows), max(w.end for w in windows))
    inside = [
        F.when(
            F.col("event_date").between(F.lit(w.start), F.lit(w.end)),
            F.struct(F.lit(w.start).alias("window_start"), F.lit(w.end).alias("window_end")),
        )
        for w in sorted(set(windows), key=lambda w: (w.start, w.end))
    ]
    return (
        daily.where(F.col("event_date").between(F.lit(span.start), F.lit(span.end)))
        .select("rule_id", "dimension_id", *COUNTER_COLUMNS, F.inline(F.array_compact(F.array(*inside))))
        .groupBy("rule_id", "dimension_id", "window_start", "window_end")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTER_COLUMNS])
    )


def run_window_reports(
    spark: SparkSession, source: str | TableSource | None, daily: DataFrame, windows: Sequence[DateWindow], output_root: str
) -> dict[str, str]:
    """Write the four reports of all clients for each window; a rerun replaces them. Returns report name to path.

    ``source`` gives the rule sheet and the site lookup; no event table is
    read. A window's report equals the one made from the logs, as far as the
    daily counts are up to date. Counts of rules that have left the sheet are
    passed over. Reports lie in a folder per client and window.
    """
    src = table_source(spark, source)
    rules = [r for r in collect_rules(src.rules()) if r.active]
    counts = attach_labels(window_counts(daily, windows), rules, BY_WINDOW[1:])
    # Written once: every report reads the counts, some of them twice.
    counts = stored(spark, counts, "window-counts")
    paths = {}
    for name, report in rep.all_reports(counts, src.site_lookup(), BY_WINDOW).items():
        paths[name] = f"{output_root.rstrip('/')}/{name}"
        report.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*BY_WINDOW).parquet(paths[name])
    return paths


def stored_counts_reports(
    spark: SparkSession, source: str | TableSource | None, daily: DataFrame, windows=DEFAULT_WINDOWS, output_root=None
) -> DataFrame:
    """The publisher report on display impressions for every client and window, as written."""
    chosen = [DateWindow.of(start, end) for start, end in windows]
    paths = run_window_reports(spark, source, daily, chosen, output_root or new_run_folder(spark, "window-reports"))
    written = spark.read.schema(rep.report_schema("publisher_impressions", "client_id bigint, window_start date, window_end date"))
    found = written.parquet(paths["publisher_impressions"])
    return found.select(*BY_WINDOW, *[c for c in found.columns if c not in BY_WINDOW])
