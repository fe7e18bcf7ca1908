"""Full report runs from supplied tables: unknown clients, rules that cannot be counted, imported sheets."""

from __future__ import annotations

import pytest
from helpers import events_frame

from maskscope.operators.rules import InvalidRulesError
from maskscope.plans import reports
from maskscope.sources.tables import EVENT_TABLES, TableSource

WINDOW = ("2024-03-08", "2024-03-09")
RULES = "rule_id int, client_id bigint, pixel_type string, channel_type string, channel string, source_table string, filter_expr string"


@pytest.fixture(scope="module")
def source(spark):
    # A made-up client with one good rule, one broken filter, one without a label and one blank line.
    rows = [dict(time="2024-03-08 10:00", user_id=u, site_id=1, campaign_id=c) for u, c in (("0-a", 1), ("1-b", 1), ("1-c", 2))]
    tables = {name: events_frame(spark, name, rows if name == "impression_log" else []) for name in EVENT_TABLES}
    tables["channel_rules"] = spark.createDataFrame(
        [
            (1, 1, "Impression", "Display", "Brand", "impression_log", "campaign_id = 1"),
            (2, 1, "Impression", "Display", "Brand", "impression_log", "no_such_column = 1"),
            (3, 1, "Impression", "Display", " ", "impression_log", "campaign_id = 2"),
            (4, 1, "Impression", "Display", "Brand", None, None),
        ],
        RULES,
    )
    tables["site_lookup"] = spark.createDataFrame([(1, "news")], "site_id bigint, site string")
    tables["advertiser"] = spark.createDataFrame([(1, "Acme", "acme1")], "client_id bigint, client_name string, client_code string")
    tables["advertiser_infra"] = spark.createDataFrame([(1, 5)], "client_id bigint, server_id bigint")
    tables["infra_server"] = spark.createDataFrame([(5, "US", "us-5")], "server_id bigint, region string, server_label string")
    return TableSource(spark, tables=tables)


def test_unknown_client_is_an_error(spark, source, tmp_path):
    with pytest.raises(LookupError, match="nobody"):
        reports.run_masked_report(spark, source, str(tmp_path), "nobody", *WINDOW)


def test_invalid_rules_stop_a_run_unless_skipped(spark, source, tmp_path):
    with pytest.raises(InvalidRulesError) as err:
        reports.run_masked_report(spark, source, str(tmp_path), "acme1", *WINDOW)
    assert set(err.value.problems) == {2, 3}
    for _ in range(2):  # a rerun replaces the first
        paths = reports.run_masked_report(spark, source, str(tmp_path), "acme1", *WINDOW, on_invalid="skip")
    overview = spark.read.parquet(paths["overview"]).collect()
    assert [(r["source_table"], r["total"], r["masked_rate"]) for r in overview] == [("impression_log", 2, 0.5)]
    skipped = spark.read.parquet(paths["skipped_rules"]).orderBy("rule_id").collect()
    assert [tuple(r) for r in skipped] == [(2, "invalid_filter"), (3, "missing_label")]


def test_rules_of_an_exported_sheet(spark, source, tmp_path):
    sheet = tmp_path / "sheet.csv"
    sheet.write_text(
        ",,,,Primary,,Secondary,\n"
        "Client,Pixel_Type,Channel_Type,Channel,Table,Filter,Table,Filter\n"
        "1,Impression,Display,Brand,Impression_Log,campaign_id = 2,,\n"
        "1,Impression,display,Brand,impression_log,campaign_id = 1,,\n"
    )
    rows = reports.rule_sheet_report_run(spark, source, str(sheet), "acme1", *WINDOW, str(tmp_path / "out")).collect()
    assert [(r["source_table"], r["total"]) for r in rows] == [("Impression_Log", 1)]


def test_duplicates_shuffle_each_row_once(spark, source):
    from maskscope.operators.quality import duplicate_events

    table = {"impression_log": source.read("impression_log")}
    plan = duplicate_events(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def with_tables(source: TableSource, **tables) -> TableSource:
    return TableSource(source.spark, tables={**source.tables, **tables})


def test_blank_lines_of_the_sheet_do_not_stop_a_run(spark, source, tmp_path):
    kept = with_tables(source, channel_rules=source.rules().where("rule_id IN (1, 4)"))
    rows = reports.masked_report_run(spark, kept, "acme1", *WINDOW, str(tmp_path)).collect()
    assert [(r["source_table"], r["total"]) for r in rows] == [("impression_log", 2)]


def test_a_run_and_its_overview_mean_the_same_client(spark, source, tmp_path):
    # Made up: a client without a server has the same code and a lower id.
    clients = spark.createDataFrame([(0, "Acme old", "ACME1"), (1, "Acme", "acme1")], "client_id bigint, client_name string, client_code string")
    kept = with_tables(source, advertiser=clients, channel_rules=source.rules().where("rule_id = 1"))
    assert reports.masked_report_run(spark, kept, "acme1", *WINDOW, str(tmp_path)).collect() == []
    assert reports.overview_report(spark, kept, "acme1", *WINDOW).collect() == []
    hosted = reports.run_masked_report(spark, kept, str(tmp_path), "acme1", *WINDOW, hosted_only=True)
    assert spark.read.parquet(hosted["overview"]).count() == 1


@pytest.mark.parametrize("report", [reports.overview_report, reports.channel_overview_report, reports.publisher_impressions_report])
def test_every_report_names_a_broken_filter(spark, source, report):
    with pytest.raises(InvalidRulesError, match="rule 2: invalid_filter"):
        report(spark, source, "acme1", *WINDOW)
