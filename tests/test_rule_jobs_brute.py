"""Rule jobs without a fixed SQL form, against brute force: one DuckDB query per rule.

The rule predicates are data, so the expected results are built here by
running each rule's predicate as its own DuckDB query over the same tables,
with no shared scan, and combining the per-rule numbers in Python.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from compare import duck_connection
from conftest import data_dir

from maskscope.plans import batch, rules as rule_jobs
from maskscope.plans.reports import DEFAULT_CLIENT, DEFAULT_END, DEFAULT_START
from maskscope.plans.rules_sql import RULE_STATUS_SQL

EVENT_TABLES = ("impression_log", "click_log", "page_visit_log", "conversion_log")
WINDOW = f"CAST(time AS DATE) BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'"
MASKED = "coalesce(user_id LIKE '0-%', false)"
LOW = "lower(browser_version)"
BUCKET_SQL = {
    "safari": f"coalesce({LOW} LIKE '%safari%' OR {LOW} LIKE '%ios%', false)",
    "chrome": f"coalesce({LOW} LIKE '%chrome%' OR {LOW} LIKE '%google%', false)",
    "firefox": f"coalesce({LOW} LIKE '%mozilla%' OR {LOW} LIKE '%firefox%', false)",
    "microsoft_ie": f"coalesce({LOW} LIKE '%edge%' OR {LOW} LIKE '%msie%', false)",
    "opera": f"coalesce({LOW} LIKE '%opera%', false)",
    "yandex": f"coalesce({LOW} LIKE '%yandex%', false)",
    "android": f"coalesce({LOW} LIKE '%android%', false)",
    "others": "coalesce(NOT regexp_matches(lower(browser_version), "
    "'safari|ios|chrome|google|mozilla|firefox|edge|msie|opera|yandex|android'), false)",
    "no_browser": "(browser_version IS NULL OR length(browser_version) = 0)",
}
COUNTERS = ["total", "masked"] + [c for b in BUCKET_SQL for c in (b, f"{b}_masked")]


def _select_counters() -> str:
    parts = ["count(*)", f"count(*) FILTER (WHERE {MASKED})"]
    for cond in BUCKET_SQL.values():
        parts += [f"count(*) FILTER (WHERE {cond})", f"count(*) FILTER (WHERE {cond} AND {MASKED})"]
    return ", ".join(parts)


def _rules(con):
    status = {r[0]: r[2] for r in con.sql(RULE_STATUS_SQL).fetchall()}
    rows = con.sql("SELECT rule_id, client_id, source_table, filter_expr, channel_type FROM channel_rules").fetchall()
    return [
        dict(rule_id=r[0], client_id=r[1], source_table=r[2], filter_expr=r[3], channel_type=r[4], status=status[r[0]])
        for r in rows
    ]


def _runs(con, table, pred) -> bool:
    try:
        con.sql(f"SELECT count(*) FROM {table} WHERE ({pred}) AND false").fetchall()
        return True
    except Exception:
        return False


def _dimension_ok(con, rule) -> bool:
    dim = {"Display": "site_id", "Paid Search": "creative_size_id", "Hosted Tag": "page_id",
           "Conversions": "activity_type"}[rule["channel_type"]]
    cols = {c[0] for c in con.sql(f"DESCRIBE {rule['source_table'].lower()}").fetchall()}
    return dim in cols


def _usable(con, rules, by_dimension=False):
    out = []
    for r in rules:
        if r["status"] != "active" or r["source_table"].lower() not in EVENT_TABLES:
            continue
        if _runs(con, r["source_table"].lower(), r["filter_expr"]) and (not by_dimension or _dimension_ok(con, r)):
            out.append(r)
    return out


def _default_client(con) -> int:
    return con.sql(f"SELECT min(client_id) FROM advertiser WHERE lower(client_code) = '{DEFAULT_CLIENT}'").fetchall()[0][0]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    root = data_dir(request.param)
    con = duck_connection(root)
    return root, con, _rules(con)


def test_all_clients_overview(spark, scale):
    root, con, rules = scale
    sums = defaultdict(lambda: [0] * len(COUNTERS))
    for r in _usable(con, rules, by_dimension=True):
        row = con.sql(
            f"SELECT {_select_counters()} FROM {r['source_table'].lower()} "
            f"WHERE client_id = {r['client_id']} AND {WINDOW} AND ({r['filter_expr']})"
        ).fetchall()[0]
        if row[0]:
            acc = sums[(r["client_id"], r["source_table"])]
            for i, v in enumerate(row):
                acc[i] += v
    got = {(r["client_id"], r["source_table"]): r.asDict() for r in batch.masked_report_all_clients(spark, root).collect()}
    assert set(got) == set(sums)
    for key, acc in sums.items():
        c = dict(zip(COUNTERS, acc))
        g = got[key]
        assert g["total"] == c["total"]
        assert math.isclose(g["masked_rate"], c["masked"] / c["total"], abs_tol=1e-12)
        for b in BUCKET_SQL:
            assert math.isclose(g[f"{b}_share"], c[b] / c["total"], abs_tol=1e-12)
            want = c[f"{b}_masked"] / c[b] if c[b] else 0.0
            assert math.isclose(g[f"{b}_masked_rate"], want, abs_tol=1e-12)


def test_dormant_rules(spark, scale):
    root, con, rules = scale
    usable = {r["rule_id"] for r in _usable(con, rules)}
    want = set()
    for r in rules:
        if r["status"] != "active":
            continue
        if r["rule_id"] not in usable:
            want.add(r["rule_id"])
            continue
        n = con.sql(
            f"SELECT count(*) FROM {r['source_table'].lower()} WHERE client_id = {r['client_id']} AND ({r['filter_expr']})"
        ).fetchall()[0][0]
        if n == 0:
            want.add(r["rule_id"])
    assert {r["rule_id"] for r in rule_jobs.dormant_rules(spark, root).collect()} == want


def test_rule_overlap_and_unmatched(spark, scale):
    root, con, rules = scale
    client = _default_client(con)
    mine = [r for r in _usable(con, rules) if r["client_id"] == client]
    want_pairs = {}
    for a in mine:
        for b in mine:
            table = a["source_table"].lower()
            if a["rule_id"] >= b["rule_id"] or table != b["source_table"].lower():
                continue
            n = con.sql(
                f"SELECT count(*) FROM {table} WHERE client_id = {client} AND {WINDOW} "
                f"AND ({a['filter_expr']}) AND ({b['filter_expr']})"
            ).fetchall()[0][0]
            if n:
                want_pairs[(a["rule_id"], b["rule_id"])] = (table, n)
    got_pairs = {
        (r["rule_a"], r["rule_b"]): (r["source_table"], r["shared"])
        for r in rule_jobs.rule_overlap(spark, root).collect()
    }
    assert got_pairs == want_pairs

    want_unmatched = {}
    for table in EVENT_TABLES:
        preds = [f"coalesce(({r['filter_expr']}), false)" for r in mine if r["source_table"].lower() == table]
        matched = " OR ".join(preds) if preds else "false"
        row = con.sql(
            f"SELECT count(*), count(*) FILTER (WHERE NOT ({matched})), "
            f"count(*) FILTER (WHERE NOT ({matched}) AND {MASKED}) FROM {table} WHERE client_id = {client} AND {WINDOW}"
        ).fetchall()[0]
        want_unmatched[table] = tuple(row)
    got = {
        r["source_table"]: (r["events"], r["unmatched"], r["unmatched_masked"])
        for r in rule_jobs.unmatched_events(spark, root).collect()
    }
    assert got == want_unmatched
