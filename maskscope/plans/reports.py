"""Report jobs: from a client code and a date window to the counts and four reports.

Each job takes the Spark session and the root of the tables, plus its run
parameters; the defaults describe one client and a 32-day window. Only the
client's rule sheet rows and single scalars (the resolved client id) reach the
driver; event rows stay on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskscope.functions.definitions import STANDARD, Definitions
from maskscope.functions.ratios import COUNTER_COLUMNS
from maskscope.operators import reports as rep
from maskscope.operators.clients import code_matches, resolve_client
from maskscope.operators.counts import DateWindow, count_by_rules
from maskscope.operators.presentation import present_report
from maskscope.operators.rules import (
    InvalidRulesError,
    Rule,
    as_rules,
    collect_rules,
    rule_problems,
    rule_rows,
)
from maskscope.sources.rule_sheet import read_rule_sheet
from maskscope.sources.session import new_run_folder
from maskscope.sources.tables import TableSource, table_source

DEFAULT_CLIENT = "hadsys1"
DEFAULT_START = "2024-03-08"
DEFAULT_END = "2024-04-08"

COUNTS_COLUMNS = (
    "rule_id",
    "pixel_type",
    "channel_type",
    "channel",
    "source_table",
    "dimension_id",
) + COUNTER_COLUMNS

REPORT_NAMES = ("overview", "channel_overview", "publisher_impressions", "publisher_clicks")


def client_rules(src: TableSource, client_code: str) -> tuple[int | None, list[Rule]]:
    """The client id a code names in the advertiser table (lowest if several) and its rules.

    One small job: the lowest matching id (a single row, broadcast) is joined
    to the rule sheet, so the id and its rules reach the driver together.
    """
    chosen = src.advertiser().where(code_matches(client_code)).agg(F.min("client_id").alias("client_id"))
    rows = chosen.join(rule_rows(src.rules()), "client_id", "left").collect()
    if not rows or rows[0]["client_id"] is None:
        return None, []
    return int(rows[0]["client_id"]), as_rules(r for r in rows if r["rule_id"] is not None)


def _displays(table: str | None = None) -> Callable[[Rule], bool]:
    """Picks display rules, of one event table if given."""
    return lambda r: r.channel_type == "Display" and table in (None, r.table)


def client_counts(
    spark: SparkSession,
    root: str | None,
    client_code: str = DEFAULT_CLIENT,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    wanted: Callable[[Rule], bool] = bool,
    by_dimension: bool = True,
) -> DataFrame:
    """The counts table of one client and window, with all label and counter columns.

    Only ``wanted`` rules are counted, so tables that a report doesn't need
    are not read.
    """
    src = table_source(spark, root)
    _, rules = client_rules(src, client_code)
    chosen = [r for r in rules if wanted(r)]
    return count_by_rules(src.events(), chosen, DateWindow.of(start, end), by_dimension=by_dimension)


def stored_counts(
    spark: SparkSession,
    root: str | None,
    client_code: str = DEFAULT_CLIENT,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    wanted: Callable[[Rule], bool] = bool,
    by_dimension: bool = True,
) -> DataFrame:
    """The counts table written once under the shared scratch folder and read back.

    Reports that need a denominator (a table's or all display events) read the
    counts twice. Left as one plan, column pruning makes the two branches'
    aggregates differ, so Spark cannot reuse the shuffle and scans every event
    table twice; the small stored copy is scanned twice instead. It also cuts
    the lineage, so a lost executor does not send the reports back to the logs.
    """
    path = f"{new_run_folder(spark, 'counts')}"
    counts = client_counts(spark, root, client_code, start, end, wanted, by_dimension)
    counts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rule_counts(spark, root, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Events and masked events per rule and dimension value, with bucket counters."""
    return client_counts(spark, root, client_code, start, end).select(*COUNTS_COLUMNS)


def overview_report(spark, root, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Volume, masked rate and browser mix per event table."""
    return rep.overview_report(client_counts(spark, root, client_code, start, end, by_dimension=False))


def channel_overview_report(
    spark, root, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Masked rate and browser mix per event table and channel, with channel shares."""
    return rep.channel_overview_report(stored_counts(spark, root, client_code, start, end, by_dimension=False))


def publisher_impressions_report(
    spark, root, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Masked rate and browser mix per publisher site for display impressions."""
    counts = stored_counts(spark, root, client_code, start, end, _displays("impression_log"))
    return rep.publisher_impressions_report(counts, table_source(spark, root).site_lookup())


def publisher_clicks_report(
    spark, root, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Masked rate and browser mix per publisher site for display clicks."""
    counts = stored_counts(spark, root, client_code, start, end, _displays("click_log"))
    return rep.publisher_clicks_report(counts, table_source(spark, root).site_lookup())


def overview_report_presented(
    spark, root, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """The overview as people read it: labelled columns, grouped counts, whole percents."""
    return present_report(overview_report(spark, root, client_code, start, end), "overview")


def channel_overview_report_presented(
    spark, root, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """The channel overview as people read it."""
    return present_report(channel_overview_report(spark, root, client_code, start, end), "channel_overview")


def publisher_impressions_report_presented(
    spark, root, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """The publisher report for display impressions as people read it."""
    return present_report(publisher_impressions_report(spark, root, client_code, start, end), "publisher_impressions")


def publisher_clicks_report_presented(
    spark, root, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """The publisher report for display clicks as people read it."""
    return present_report(publisher_clicks_report(spark, root, client_code, start, end), "publisher_clicks")


def table_totals(spark, root, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Counted events per event table spelling."""
    return rep.table_totals(client_counts(spark, root, client_code, start, end, by_dimension=False))


def display_totals(spark, root, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Counted display events per lower-cased event table."""
    return rep.display_totals(client_counts(spark, root, client_code, start, end, _displays(), by_dimension=False))


def report_folder_name(client_name: str | None, client_id: int, window: DateWindow) -> str:
    """Folder name for one run's reports: client name, id (names can be equal) and window."""
    slug = re.sub(r"[\W_]+", "_", client_name or "").strip("_") or "unnamed"
    return f"masked_report_{slug}_{client_id}_{window.start.isoformat()}_{window.end.isoformat()}"


def run_masked_report(
    spark: SparkSession,
    root: str | TableSource | None,
    output_root: str,
    client_code: str = DEFAULT_CLIENT,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    fmt: str = "parquet",
    presented: bool = False,
    on_invalid: str = "fail",
    hosted_only: bool = False,
    definitions: Definitions = STANDARD,
) -> dict[str, str]:
    """Count one client's rules over the window and write the four reports.

    Fails before any event is read when no registered client matches the code,
    or when any of the client's rules cannot be counted; blank lines of the
    sheet (status ``inactive``) are passed over. With
    ``on_invalid="skip"`` the other rules are counted, and those left out are
    listed with their status in a fifth dataset, ``skipped_rules``. Where
    clients share a code, the lowest client id is meant, as in every report;
    with ``hosted_only``, the lowest that has a reporting server. The counts table is
    written once under the run folder and the four reports are derived from
    that copy, so each event table is scanned exactly once. Rerunning with the
    same arguments overwrites the same folders. Returns report name to path.

    ``fmt`` is ``"parquet"`` or ``"csv"`` (with a header line); ``presented``
    writes the labelled, formatted form of each report instead of raw values.
    The overviews are written as one file, all reports in report order.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unknown report format {fmt!r}")
    if on_invalid not in ("fail", "skip"):
        raise ValueError(f"on_invalid is 'fail' or 'skip', not {on_invalid!r}")
    src = table_source(spark, root)
    window = DateWindow.of(start, end)
    client = resolve_client(src.advertiser(), src.advertiser_infra(), src.infra_server(), client_code).first()
    if client is None:
        raise LookupError(f"no registered client with a reporting server matches code {client_code!r}")
    if not hosted_only:
        client = src.advertiser().where(code_matches(client_code)).orderBy("client_id").first()
    rules = [r for r in collect_rules(src.rules(), [int(client["client_id"])], definitions) if r.status != "inactive"]
    events = src.events()
    problems = rule_problems(rules, events, definitions)
    if problems and on_invalid == "fail":
        raise InvalidRulesError(problems)
    rules = [r for r in rules if r.rule_id not in problems]

    folder = f"{output_root.rstrip('/')}/{report_folder_name(client['client_name'], client['client_id'], window)}"
    counts_path = f"{folder}/_counts"
    count_by_rules(events, rules, window, definitions=definitions).write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    lookup = src.site_lookup()
    paths = {}
    for name, df in rep.all_reports(counts, lookup).items():
        path = f"{folder}/{name}"
        out = present_report(df, name) if presented else df
        # The overviews have a row per table or channel; publishers have no bound.
        writer = (out.coalesce(1) if name.endswith("overview") else out).write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", "true").csv(path)
        else:
            writer.parquet(path)
        paths[name] = path
    if on_invalid == "skip":
        paths["skipped_rules"] = f"{folder}/skipped_rules"
        listed = spark.createDataFrame(sorted(problems.items()), "rule_id int, status string").coalesce(1)
        listed.write.mode("overwrite").option("header", "true").format(fmt).save(paths["skipped_rules"])
    return paths


def masked_report_run(
    spark, root, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END, output_root=None
) -> DataFrame:
    """Run the full report for one client and window; return the overview rows as written."""
    out = output_root or new_run_folder(spark, "reports")
    paths = run_masked_report(spark, root, out, client_code, start, end)
    return spark.read.parquet(paths["overview"]).orderBy(F.desc("source_table"))


def rule_sheet_report_run(
    spark, root, sheet_path, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END, output_root=None
) -> DataFrame:
    """Run the full report with the rules of an exported sheet alone; return the overview rows as written.

    Rules that cannot be counted are skipped and listed by their line in the sheet.
    """
    src = table_source(spark, root)
    sheet = replace(src, tables={**src.tables, "channel_rules": read_rule_sheet(spark, sheet_path)})
    out = output_root or new_run_folder(spark, "reports")
    paths = run_masked_report(spark, sheet, out, client_code, start, end, on_invalid="skip", hosted_only=True)
    return spark.read.parquet(paths["overview"]).orderBy(F.desc("source_table"))


def report_export(
    spark, root, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END, output_root=None
) -> DataFrame:
    """Write the four reports of one run and count the rows read back from each."""
    out = output_root or new_run_folder(spark, "export")
    paths = run_masked_report(spark, root, out, client_code, start, end)
    parts = [
        spark.read.parquet(paths[name]).groupBy().count().select(
            F.lit(name).alias("report"), F.col("count").cast("bigint").alias("rows")
        )
        for name in REPORT_NAMES
    ]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df
