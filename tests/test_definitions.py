"""Counting under other definitions, and reading only the dates that a window needs."""

from __future__ import annotations

import re

import pytest
from conftest import data_dir
from helpers import events_frame, rule

from maskscope.functions.definitions import BROWSER_TOKENS, STANDARD, Definitions
from maskscope.operators.counts import DateWindow, count_by_rules
from maskscope.operators.impact import definition_impact
from maskscope.plans import batch
from maskscope.sources.tables import EVENT_TABLES

WINDOW = DateWindow.of("2024-03-08", "2024-03-09")
DAY = "2024-03-08 10:00"


@pytest.fixture(scope="module")
def events(spark):
    # Made-up ids and browsers on both sides of the two sets of definitions.
    rows = [("00-a", "Chromium"), ("0-b", "CriOS safari"), ("c", "YaBrowser"), (None, None), ("d", "IE 11 msie"), ("0-e", "")]
    found = {t: events_frame(spark, t, []) for t in EVENT_TABLES}
    found["impression_log"] = events_frame(spark, "impression_log", [dict(time=DAY, user_id=u, browser_version=b, campaign_id=1) for u, b in rows])
    return found


def test_standard_definitions_are_the_default(spark, events):
    rules = [rule(1, "impression_log", "campaign_id = 1")]
    assert count_by_rules(events, rules, WINDOW).collect() == count_by_rules(events, rules, WINDOW, definitions=STANDARD).collect()


def test_definitions_are_checked():
    with pytest.raises(ValueError, match="buckets"):
        Definitions(browser_tokens={"safari": ("safari",)})
    with pytest.raises(ValueError, match="lower case"):
        Definitions(browser_tokens={**BROWSER_TOKENS, "opera": ("OPR",)})
    with pytest.raises(ValueError, match="empty"):
        Definitions(mask_prefixes=("",))


def test_impact_counts_both_sets(events):
    display, social = rule(1, "impression_log", "campaign_id = 1"), rule(2, "Impression_Log", "user_id IS NOT NULL", "Social")
    found = definition_impact(events, [display], [display, social], WINDOW, STANDARD, batch.PROPOSED).collect()
    got = {(r["source_table"], r["bucket"]): (r["events_now"], r["masked_now"], r["events_proposed"], r["masked_proposed"]) for r in found}
    assert got[("impression_log", "all")] == (6, 2, 6, 3)
    assert got[("impression_log", "chrome")] == (0, 0, 2, 2)
    assert got[("impression_log", "others")] == (3, 1, 1, 1)
    assert got[("impression_log", "yandex")] == (0, 0, 1, 0)
    assert got[("Impression_Log", "all")] == (0, 0, 5, 3)
    assert ("impression_log", "opera") not in got


def test_impact_now_equals_the_report_of_all_clients(spark):
    root = data_dir("sf0.001")
    report = {(r["client_id"], r["source_table"]): (r["total"], round(r["masked_rate"], 9)) for r in batch.masked_report_all_clients(spark, root).collect()}
    impact = batch.definition_change_impact(spark, root)
    found = impact.where("bucket = 'all' AND events_now > 0").collect()
    assert {(r["client_id"], r["source_table"]): (r["events_now"], round(r["masked_rate_now"], 9)) for r in found} == report
    text = impact._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan") == len(EVENT_TABLES)
