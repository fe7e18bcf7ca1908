"""Reports from regional stores, from stored counts, and published runs. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import events_frame
from test_report_runs import RULES
from maskscope.plans import publishing, regions
from maskscope.plans.reports import REPORT_NAMES
from maskscope.sources.tables import EVENT_TABLES, TableSource

DAY = "2024-03-08 10:00"
WINDOW = ("2024-03-08", "2024-03-09")


def events_of(spark, rows: list[dict]) -> dict:
    return {t: events_frame(spark, t, rows if t == "impression_log" else []) for t in EVENT_TABLES}


@pytest.fixture(scope="module")
def config(spark):
    display = ("Impression", "Display", "Brand", "impression_log")
    rules = [(i, c, *display, "campaign_id = 1") for i, c in enumerate((1, 2, 3, 4, 5))] + [(9, 1, *display[:3], None, None), (10, 1, *display, None)]
    tables = {
        "channel_rules": spark.createDataFrame(rules, RULES),
        "advertiser": spark.createDataFrame([(c, f"Client {c}", f"c{c}") for c in range(1, 6)], "client_id bigint, client_name string, client_code string"),
        # Client 1 is hosted in both regions, 3 in none, 4 in a region without a name, 5 in one without a store.
        "advertiser_infra": spark.createDataFrame([(1, 10), (1, 20), (2, 20), (4, 30), (5, 40)], "client_id bigint, server_id bigint"),
        "infra_server": spark.createDataFrame([(20, "EMEA", "b"), (10, "US", "a"), (30, None, "c"), (40, "APAC", "d")], "server_id bigint, region string, server_label string"),
        "site_lookup": spark.createDataFrame([(1, "news")], "site_id bigint, site string"),
    }
    return TableSource(spark, tables=tables)


def test_each_client_is_counted_from_its_own_region(spark, config, tmp_path):
    us = events_of(spark, [dict(time=DAY, client_id=1, campaign_id=1, user_id="0-a", site_id=1)] * 3)
    emea = events_of(spark, [dict(time=DAY, client_id=c, campaign_id=1, site_id=2) for c in (1, 2, 2)])
    for _ in range(2):  # a rerun replaces the first
        found = regions.regional_report_run(spark, config, {"US": us, "EMEA": emea}, *WINDOW, str(tmp_path)).collect()
    assert sorted((r["client_id"], r["region"], r["total"], r["channel_share"], r["masked_rate"]) for r in found) == [
        (1, "US", 3, 1.0, 1.0),
        (2, "EMEA", 2, 1.0, 0.0),
    ]
    assert all(spark.read.parquet(f"{tmp_path}/{name}").count() == 2 for name in REPORT_NAMES[:3])
    without = spark.read.parquet(f"{tmp_path}/clients_without_store").collect()
    assert [tuple(r) for r in without] == [(3, None, "not_hosted"), (4, None, "no_region"), (5, "APAC", "no_store")]
    skipped = spark.read.parquet(f"{tmp_path}/skipped_rules").collect()
    assert sorted(tuple(r) for r in skipped) == [(1, 9, "inactive"), (1, 10, "missing_filter")]


def test_no_events_give_empty_regional_reports(spark, config, tmp_path):
    found = regions.regional_report_run(spark, config, {"US": events_of(spark, [])}, *WINDOW, str(tmp_path))
    assert found.count() == 0 and found.columns[:4] == ["client_id", "region", "source_table", "channel"]


def test_readers_keep_the_last_finished_run(spark, tmp_path):
    published = publishing.PublishedReports(spark, str(tmp_path))
    table = spark.createDataFrame([("a", 5)], "site string, total bigint")
    with pytest.raises(LookupError):
        published.read()
    with published.new_run() as run:
        run.write({name: table for name in REPORT_NAMES})
    with pytest.raises(KeyError), published.new_run() as run:
        run.write({"overview": table.union(table)})
        assert published.read()[0] == 1  # while another run is writing
        raise KeyError
    assert {r["report"]: (r["visible_run"], r["rows"], r["events"]) for r in published.summary().collect()} == {n: (1, 1, 5) for n in REPORT_NAMES}
    with published.new_run() as run:
        run.write({name: table.where("false") for name in REPORT_NAMES})
    assert published.runs() == [1, 3] and published.read()[0] == 3
    assert {(r["rows"], r["events"]) for r in published.summary().collect()} == {(0, 0)}
    assert published.read(1)[1]["overview"].count() == 1
