"""Roll-up semantics of the four reports on hand-built counts rows."""

from __future__ import annotations

import pytest

from maskscope.functions.ratios import COUNTER_COLUMNS
from maskscope.operators import reports as rep

COUNTS_SCHEMA = "rule_id int, pixel_type string, channel_type string, channel string, source_table string, " + (
    "dimension_id string, " + ", ".join(f"{c} bigint" for c in COUNTER_COLUMNS)
)


def counts_row(rule_id, ctype, channel, table, dim, total, masked, safari=0, safari_masked=0):
    values = dict.fromkeys(COUNTER_COLUMNS, 0)
    values.update(total=total, masked=masked, safari=safari, safari_masked=safari_masked)
    return (rule_id, "Impression", ctype, channel, table, dim, *[values[c] for c in COUNTER_COLUMNS])


@pytest.fixture(scope="module")
def counts(spark):
    rows = [
        counts_row(1, "Display", "Prospecting", "impression_log", "10", 60, 30, safari=20, safari_masked=5),
        counts_row(1, "Display", "Prospecting", "impression_log", "11", 20, 0),
        counts_row(2, "Display", "Retargeting", "impression_log", "12", 10, 10),
        counts_row(2, "Display", "Retargeting", "impression_log", None, 10, 5),
        # Same channel name under another type merges in the channel report.
        counts_row(3, "Paid Search", "Prospecting", "impression_log", "7", 100, 0),
        counts_row(4, "Display", "Search", "click_log", "10", 8, 2),
        counts_row(5, "Conversions", "Sales", "conversion_log", "purchase", 0, 0),
    ]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


@pytest.fixture(scope="module")
def lookup(spark):
    # Made-up publisher names: site 10 has two names, 11 and 13 share a name,
    # 12 is absent, and one site is really called Unknown.
    rows = [(10, "news.example"), (10, "News Example"), (10, "news.example"), (11, "shared"), (13, "shared"),
            (14, "Unknown"), (15, None)]
    return spark.createDataFrame(rows, "site_id bigint, site string")


def test_overview_sums_then_divides(counts):
    rows = {r["source_table"]: r for r in rep.overview_report(counts).collect()}
    imp = rows["impression_log"]
    assert imp["total"] == 200
    assert imp["masked_rate"] == pytest.approx(45 / 200)
    assert imp["safari_share"] == pytest.approx(20 / 200)
    assert imp["safari_masked_rate"] == pytest.approx(5 / 20)
    # A table with no events reports 0.0, not NULL.
    conv = rows["conversion_log"]
    assert conv["masked_rate"] == 0.0 and conv["chrome_masked_rate"] == 0.0


def test_overview_is_ordered_by_table_descending(counts):
    assert [r["source_table"] for r in rep.overview_report(counts).collect()] == [
        "impression_log",
        "conversion_log",
        "click_log",
    ]


def test_channel_shares_add_up_per_table(counts):
    rows = rep.channel_overview_report(counts).collect()
    imp = [r for r in rows if r["source_table"] == "impression_log"]
    assert sum(r["channel_share"] for r in imp) == pytest.approx(1.0)
    overview = {r["source_table"]: r for r in rep.overview_report(counts).collect()}
    assert sum(r["masked_share"] for r in imp) == pytest.approx(overview["impression_log"]["masked_rate"])
    prospecting = [r for r in imp if r["channel"] == "Prospecting"]
    assert len(prospecting) == 1 and prospecting[0]["total"] == 180
    # Ordered by table descending, then total descending.
    assert [(r["source_table"], r["total"]) for r in rows][:2] == [("impression_log", 180), ("impression_log", 20)]


def test_publisher_report_names_and_denominator(counts, lookup):
    rows = {r["site"]: r for r in rep.publisher_impressions_report(counts, lookup).collect()}
    display_total = 100  # Display impressions: 60 + 20 + 10 + 10, before any name join.
    # Site 10 counts in full under both of its names.
    assert rows["news.example"]["total"] == 60 and rows["News Example"]["total"] == 60
    assert rows["news.example"]["publisher_share"] == pytest.approx(60 / display_total)
    # Site 11 goes under its shared name; 12 (no name) and the NULL id become Unknown.
    assert rows["shared"]["total"] == 20
    assert rows["Unknown"]["total"] == 20
    assert rows["Unknown"]["masked_share"] == pytest.approx(15 / display_total)
    assert "Search" not in rows


def test_publisher_report_order(counts, lookup):
    rows = rep.publisher_impressions_report(counts, lookup).collect()
    keys = [(-r["publisher_share"], r["site"]) for r in rows]
    assert keys == sorted(keys)


def test_clicks_report_reads_click_rules_only(counts, lookup):
    rows = rep.publisher_clicks_report(counts, lookup).collect()
    assert {r["site"] for r in rows} == {"news.example", "News Example"}
    assert all(r["publisher_share"] == pytest.approx(1.0) for r in rows)


def test_display_totals_fold_case(spark):
    rows = [
        counts_row(1, "Display", "A", "Click_Log", "1", 3, 1),
        counts_row(2, "Display", "B", "click_log", "1", 5, 1),
        counts_row(3, "display", "C", "click_log", "1", 7, 1),
    ]
    df = spark.createDataFrame(rows, COUNTS_SCHEMA)
    assert {(r["source_table"], r["total"]) for r in rep.display_totals(df).collect()} == {("click_log", 8)}
    assert {(r["source_table"], r["total"]) for r in rep.table_totals(df).collect()} == {
        ("Click_Log", 3),
        ("click_log", 12),
    }
