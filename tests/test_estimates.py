"""Approximate, learnt and graph jobs against exact answers within their allowed error."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from compare import duck_connection
from conftest import data_dir

from maskscope.plans import health, model, quality

ALL_EVENTS = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, * EXCLUDE ({cols}) FROM {t}"
    for t, cols in [
        ("impression_log", "creative_size_id, page_id, placement_id, campaign_id, country_code, referrer_url"),
        ("click_log", "creative_size_id, page_id, placement_id, campaign_id, impression_event_id, landing_url"),
        ("page_visit_log", "page_id, page_url, referrer_url"),
        ("conversion_log", "page_id, activity_type, revenue, quantity, order_ref"),
    ]
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    root = data_dir(request.param)
    return root, duck_connection(root)


def test_approx_distinct_users(spark, scale):
    root, con = scale
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in con.sql(
            f"SELECT client_id, source_table, count(DISTINCT user_id), "
            f"count(DISTINCT user_id) FILTER (WHERE user_id LIKE '0-%') FROM ({ALL_EVENTS}) GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r[0], r[1]): (r[2], r[3]) for r in quality.approx_distinct_users(spark, root).collect()}
    assert set(got) == set(exact)
    for k, (users, masked) in exact.items():
        assert abs(got[k][0] - users) <= 0.05 * users + 1
        assert abs(got[k][1] - masked) <= 0.05 * masked + 1


def test_publisher_clusters_against_union_find(spark, scale):
    root, con = scale
    pairs = con.sql("SELECT DISTINCT site_id, lower(trim(site)) FROM site_lookup").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(list)
    for sid, name in pairs:
        find(sid)
        if name is not None:
            by_name[name].append(sid)
    for ids in by_name.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for sid in parent:
        members[find(sid)].append(sid)
    want = {}
    for ids in members.values():
        for sid in ids:
            want[sid] = (min(ids), len(ids))
    got = {r["site_id"]: (r["cluster_id"], r["cluster_size"]) for r in quality.publisher_clusters(spark, root).collect()}
    assert got == want


def test_propensity_model_quality(spark, scale):
    root, con = scale
    exact = {
        (tuple(r[0]), r[1], r[2]): r[3]
        for r in con.sql(
            """SELECT list_filter([
                 CASE WHEN lower(browser_version) LIKE '%safari%' OR lower(browser_version) LIKE '%ios%' THEN 'safari' END,
                 CASE WHEN lower(browser_version) LIKE '%chrome%' OR lower(browser_version) LIKE '%google%' THEN 'chrome' END,
                 CASE WHEN lower(browser_version) LIKE '%mozilla%' OR lower(browser_version) LIKE '%firefox%' THEN 'firefox' END,
                 CASE WHEN lower(browser_version) LIKE '%edge%' OR lower(browser_version) LIKE '%msie%' THEN 'microsoft_ie' END,
                 CASE WHEN lower(browser_version) LIKE '%opera%' THEN 'opera' END,
                 CASE WHEN lower(browser_version) LIKE '%yandex%' THEN 'yandex' END,
                 CASE WHEN lower(browser_version) LIKE '%android%' THEN 'android' END,
                 CASE WHEN NOT regexp_matches(lower(browser_version),
                   'safari|ios|chrome|google|mozilla|firefox|edge|msie|opera|yandex|android') THEN 'others' END,
                 CASE WHEN browser_version IS NULL OR browser_version = '' THEN 'no_browser' END], lambda x: x IS NOT NULL),
               coalesce(nullif(upper(trim(country_code)), ''), 'UNKNOWN'), hour(time),
               avg(CASE WHEN user_id LIKE '0-%' THEN 1.0 ELSE 0.0 END)
             FROM impression_log WHERE user_id IS NOT NULL AND time IS NOT NULL
             GROUP BY 1, 2, 3 HAVING count(*) >= 500"""
        ).fetchall()
    }
    got = {(tuple(r["buckets"]), r["country"], r["hour"]): r["p"] for r in model.masked_propensity_model(spark, root).collect()}
    assert all(0.0 <= p <= 1.0 for p in got.values())
    for key, share in exact.items():
        assert abs(got[key] - share) <= 0.05, key


def test_health_summary_volumes(spark, scale):
    root, con = scale
    exact = {
        r[0]: (r[1], r[2])
        for r in con.sql(
            f"SELECT client_id, count(*), count(*) FILTER (WHERE user_id LIKE '0-%') FROM ({ALL_EVENTS}) GROUP BY 1"
        ).fetchall()
    }
    gaps = Counter(r["client_id"] for r in quality.traffic_gaps(spark, root).collect())
    got = {r["client_id"]: r.asDict() for r in health.pixel_health_summary(spark, root).collect()}
    assert {cid: r["gap_days"] for cid, r in got.items()} == {cid: gaps[cid] for cid in got}
    for cid, (events, masked) in exact.items():
        if cid in got:
            assert (got[cid]["events"], got[cid]["masked"]) == (events, masked)
            assert math.isclose(got[cid]["masked_rate"], masked / events)
