"""The counts table against a brute-force count over small hand-built logs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from helpers import events_frame, rule, ts

from maskscope.functions.flags import BUCKETS
from maskscope.functions.ratios import COUNTER_COLUMNS
from pyspark.sql import functions as F

from maskscope.operators import counts
from maskscope.operators.counts import DateWindow, count_by_rules

AGENT = "Mozilla/5.0 (Linux; Android 14) Chrome/120 Mobile Safari/537"

# Made-up impressions: an inclusive last day, a NULL time, another client,
# NULL and repeated sites, repeated rows, NULL and near-miss masked ids.
IMPRESSIONS = [
    dict(time="2024-03-08 00:00", user_id="0-a", browser_version=AGENT, site_id=10, campaign_id=1, creative_size_id=7),
    dict(time="2024-03-08 05:00", user_id="0-a", browser_version=AGENT, site_id=10, campaign_id=1, creative_size_id=7),
    dict(time="2024-03-08 05:00", user_id="0-a", browser_version=AGENT, site_id=10, campaign_id=1, creative_size_id=7),
    dict(time="2024-03-09 23:59:59", user_id=" 0-b", browser_version="", site_id=None, campaign_id=2),
    dict(time="2024-03-10 00:00", user_id="u1", browser_version="Opera", site_id=11, campaign_id=2),
    dict(time="2024-03-07 23:59:59", user_id="0-c", browser_version="Opera", site_id=11, campaign_id=1),
    dict(time=None, user_id="0-d", browser_version=None, site_id=11, campaign_id=1),
    dict(time="2024-03-09 12:00", user_id=None, browser_version=None, site_id=12, campaign_id=3),
    dict(time="2024-03-09 12:00", user_id="0-e", browser_version="Safari", site_id=12, campaign_id=3, client_id=2),
]
CLICKS = [
    dict(time="2024-03-08 01:00", user_id="0-a", browser_version="Firefox", site_id=10, creative_size_id=5),
    dict(time="2024-03-09 01:00", user_id="u2", browser_version=" ", site_id=10, creative_size_id=None),
]

WINDOW = DateWindow.of("2024-03-08", "2024-03-09")

RULES = [
    rule(1, "impression_log", "campaign_id = 1"),
    # A top-level OR must stay inside the window.
    rule(2, "Impression_Log", "campaign_id = 2 OR campaign_id = 3", channel="Retargeting"),
    # The same rule twice under two ids: each counts on its own.
    rule(3, "impression_log", "campaign_id = 1"),
    rule(4, "click_log", "creative_size_id IS NULL OR creative_size_id > 0", "Paid Search", "Search", "Click"),
    # Matches nothing: no counts rows.
    rule(5, "impression_log", "campaign_id = 99"),
    # Not active: never counted.
    rule(6, "impression_log", None, status="missing_filter"),
]

DIMENSION = {"Display": "site_id", "Paid Search": "creative_size_id"}
PREDICATES = {
    1: lambda e: e.get("campaign_id") == 1,
    2: lambda e: e.get("campaign_id") in (2, 3),
    3: lambda e: e.get("campaign_id") == 1,
    4: lambda e: e.get("creative_size_id") is None or e["creative_size_id"] > 0,
    5: lambda e: False,
}


def _buckets(b):
    low = None if b is None else b.lower()
    tokens = {
        "safari": ("safari", "ios"),
        "chrome": ("chrome", "google"),
        "firefox": ("mozilla", "firefox"),
        "microsoft_ie": ("edge", "msie"),
        "opera": ("opera",),
        "yandex": ("yandex",),
        "android": ("android",),
    }
    on = {name for name, toks in tokens.items() if low is not None and any(t in low for t in toks)}
    if low is not None and not on:
        on.add("others")
    if b is None or b == "":
        on.add("no_browser")
    return on


def brute_force(tables, rules, window):
    out = {}
    for r in rules:
        if r.status != "active":
            continue
        for e in tables[r.table]:
            t = ts(e["time"]) if isinstance(e.get("time"), str) else e.get("time")
            if t is None or not (window.start <= t.date() <= window.end):
                continue
            if e.get("client_id", 1) != r.client_id or not PREDICATES[r.rule_id](e):
                continue
            dim = e.get(DIMENSION[r.channel_type])
            key = (r.rule_id, None if dim is None else str(dim))
            c = out.setdefault(key, Counter())
            masked = (e.get("user_id") or "").startswith("0-")
            c["total"] += 1
            c["masked"] += masked
            for b in _buckets(e.get("browser_version")):
                c[b] += 1
                c[f"{b}_masked"] += masked
    return {k: tuple(v[c] for c in COUNTER_COLUMNS) for k, v in out.items()}


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "impression_log": events_frame(spark, "impression_log", IMPRESSIONS),
        "click_log": events_frame(spark, "click_log", CLICKS),
    }


def _as_dict(df):
    return {(r["rule_id"], r["dimension_id"]): tuple(r[c] for c in COUNTER_COLUMNS) for r in df.collect()}


def test_counts_match_brute_force(tables):
    got = _as_dict(count_by_rules(tables, RULES, WINDOW))
    want = brute_force({"impression_log": IMPRESSIONS, "click_log": CLICKS}, RULES, WINDOW)
    assert got == want


def test_hand_computed_values(tables):
    got = _as_dict(count_by_rules(tables, RULES, WINDOW))
    # Three identical-site impressions of campaign 1 in the window, all masked,
    # each in safari, chrome, firefox and android.
    row = dict(zip(COUNTER_COLUMNS, got[(1, "10")]))
    assert row["total"] == 3 and row["masked"] == 3
    assert [row[b] for b in BUCKETS] == [3, 3, 3, 0, 0, 0, 3, 0, 0]
    # Rule 3 repeats rule 1 and keeps its own row.
    assert got[(3, "10")] == got[(1, "10")]
    # The NULL site is a group; '' is both others and no_browser; " 0-b" is not masked.
    null_site = dict(zip(COUNTER_COLUMNS, got[(2, None)]))
    assert (null_site["total"], null_site["masked"], null_site["others"], null_site["no_browser"]) == (1, 0, 1, 1)
    # The OR rule keeps to the window: campaign 2 on 2024-03-10 is out.
    assert (2, "11") not in got
    assert not any(k[0] in (5, 6) for k in got)


def test_labels_are_copied_from_the_rule(tables):
    rows = count_by_rules(tables, RULES, WINDOW).where("rule_id = 2").collect()
    assert {(r["source_table"], r["channel"], r["pixel_type"], r["channel_type"]) for r in rows} == {
        ("Impression_Log", "Retargeting", "Impression", "Display")
    }


def test_rule_order_and_partitioning_change_nothing(tables):
    base = _as_dict(count_by_rules(tables, RULES, WINDOW))
    shuffled = {k: v.repartition(3) for k, v in tables.items()}
    assert _as_dict(count_by_rules(shuffled, list(reversed(RULES)), WINDOW)) == base


def test_adjacent_windows_add_up(tables):
    whole = _as_dict(count_by_rules(tables, RULES, WINDOW))
    parts = [
        _as_dict(count_by_rules(tables, RULES, DateWindow.of(d, d)))
        for d in (dt.date(2024, 3, 8), dt.date(2024, 3, 9))
    ]
    summed = {}
    for p in parts:
        for k, v in p.items():
            summed[k] = tuple(a + b for a, b in zip(summed.get(k, (0,) * len(v)), v))
    assert summed == whole


def test_counter_invariants(tables):
    for counters in _as_dict(count_by_rules(tables, RULES, WINDOW)).values():
        row = dict(zip(COUNTER_COLUMNS, counters))
        assert sum(row[b] for b in BUCKETS) >= row["total"]
        for b in BUCKETS:
            assert row[f"{b}_masked"] <= min(row[b], row["masked"])


def test_no_rules_gives_an_empty_typed_table(tables):
    df = count_by_rules(tables, [], WINDOW)
    assert df.count() == 0
    assert dict(df.dtypes)["total"] == "bigint" and dict(df.dtypes)["rule_id"] == "int"


def test_window_rejects_reversed_dates():
    with pytest.raises(ValueError):
        DateWindow.of("2024-03-09", "2024-03-08")


def test_an_event_gets_slots_for_its_own_clients_filters_only(spark):
    filters = [counts._Filter(n, "site_id = 1", "site_id", clients) for n, clients in enumerate([(1,), (2,), (1, 2), (2,)])]
    rows = spark.createDataFrame([(1, 1), (2, 1)], "client_id long, site_id long")
    sizes = rows.select("client_id", F.size(counts._slots(filters, [1, 2], True)).alias("n")).collect()
    assert {r["client_id"]: r["n"] for r in sizes} == {1: 2, 2: 3}

