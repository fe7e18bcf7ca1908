"""Rule status, predicate checks, the rule-sheet CSV reader and client resolution."""

from __future__ import annotations

import pytest
from helpers import events_frame, rule

from maskscope.operators.clients import client_code_collisions, client_id_for_code, resolve_client
from maskscope.operators.rules import InvalidRulesError, collect_rules, rule_problems, rule_status

RULES_SCHEMA = (
    "rule_id int, client_id bigint, pixel_type string, channel_type string, channel string, "
    "source_table string, filter_expr string"
)

# Made-up rule sheet rows, one per status.
SHEET = [
    (1, 1, "Impression", "Display", "Prospecting", "impression_log", "campaign_id = 1", "active"),
    (2, 1, "Impression", "Display", "Prospecting", None, None, "inactive"),
    (3, 1, "Impression", "Display", "Prospecting", "  ", "campaign_id = 1", "missing_table"),
    (4, 1, "Impression", "Display", "Prospecting", "impression_log", None, "missing_filter"),
    (5, 1, "Impression", "Display", "", "impression_log", "campaign_id = 1", "missing_label"),
    (6, 1, "Impression", "display", "Prospecting", "impression_log", "campaign_id = 1", "unknown_channel_type"),
    (7, 1, "Conversion", "Conversions", "Sales'n more", "conversion_log", "revenue > 0", "active"),
]


@pytest.fixture(scope="module")
def sheet(spark):
    return spark.createDataFrame([r[:7] for r in SHEET], RULES_SCHEMA)


def test_rule_status(sheet):
    got = {r["rule_id"]: r["status"] for r in rule_status(sheet).collect()}
    assert got == {r[0]: r[7] for r in SHEET}


def test_dimension_column(sheet):
    got = {r["rule_id"]: r["dimension_column"] for r in rule_status(sheet).collect()}
    assert got[1] == "site_id" and got[7] == "activity_type" and got[6] is None


def test_collect_rules_for_one_client(sheet):
    rules = collect_rules(sheet, [1])
    assert [r.rule_id for r in rules] == [1, 2, 3, 4, 5, 6, 7]
    assert collect_rules(sheet, [2]) == []


def test_predicate_problems(spark):
    events = {"impression_log": events_frame(spark, "impression_log", [dict(time="2024-03-08 00:00")])}
    rules = [
        rule(1, "impression_log", "campaign_id = 1"),
        rule(2, "impression_log", "no_such_column = 1"),
        rule(3, "impression_log", "campaign_id + 1"),
        rule(4, "impression_log", "campaign_id = 1) OR (campaign_id = 2"),
        rule(5, "nowhere_log", "campaign_id = 1"),
        rule(6, "impression_log", None, status="missing_filter"),
        # Conversions report on activity_type, which impressions lack.
        rule(7, "impression_log", "campaign_id = 1", channel_type="Conversions"),
    ]
    assert rule_problems(rules, events) == {
        2: "invalid_filter",
        3: "invalid_filter",
        4: "invalid_filter",
        5: "unknown_table",
        6: "missing_filter",
        7: "missing_dimension",
    }


def test_invalid_rules_error_names_rules():
    err = InvalidRulesError({5: "unknown_table", 2: "invalid_filter"})
    assert "rule 2: invalid_filter" in str(err) and "rule 5: unknown_table" in str(err)


@pytest.fixture(scope="module")
def registry(spark):
    # Made-up registry: two codes differ only by case, one is padded, client 4
    # has no server row and client 5 names a server that does not exist.
    adv = spark.createDataFrame(
        [(1, "Acme", "ACME1"), (2, "Acme EU", "acme1"), (3, "Beta", " beta "), (4, "Gamma", "gam"), (5, None, "del")],
        "client_id bigint, client_name string, client_code string",
    )
    infra = spark.createDataFrame([(1, 20), (1, 10), (2, 10), (3, 30), (5, 99)], "client_id bigint, server_id bigint")
    servers = spark.createDataFrame(
        [(10, "US", "us-1"), (20, "EMEA", "eu-1"), (30, None, "x")], "server_id bigint, region string, server_label string"
    )
    return adv, infra, servers


def test_resolve_client_takes_lowest_pair(registry):
    rows = resolve_client(*registry, "Acme1").collect()
    assert [(r["client_id"], r["server_id"], r["region"]) for r in rows] == [(1, 10, "US")]


def test_resolve_client_misses(registry):
    assert resolve_client(*registry, "beta").collect() == []
    assert resolve_client(*registry, "gam").collect() == []
    assert resolve_client(*registry, "del").collect() == []
    assert resolve_client(*registry, "nobody").collect() == []


def test_client_id_for_code(registry):
    adv = registry[0]
    assert client_id_for_code(adv, "acme1") == 1
    assert client_id_for_code(adv, "GAM") == 4
    assert client_id_for_code(adv, "beta") is None


def test_client_code_collisions(registry):
    got = {r["code_key"]: (r["client_ids"], r["codes"]) for r in client_code_collisions(registry[0]).collect()}
    assert got == {"acme1": ([1, 2], ["ACME1", "acme1"]), "beta": ([3], [" beta "])}


def test_table_source_takes_supplied_frames(spark, registry, tmp_path):
    from maskscope.sources.tables import TableSource

    adv, infra, servers = registry
    src = TableSource(spark, str(tmp_path), tables={"advertiser": adv, "advertiser_infra": infra, "infra_server": servers})
    rows = resolve_client(src.advertiser(), src.advertiser_infra(), src.infra_server(), "ACME1").collect()
    assert [r["client_id"] for r in rows] == [1]


def test_client_rules_in_one_pass(spark, registry, sheet, tmp_path):
    from maskscope.plans.reports import client_rules
    from maskscope.sources.tables import TableSource

    src = TableSource(spark, str(tmp_path), tables={"advertiser": registry[0], "channel_rules": sheet})
    cid, rules = client_rules(src, "acme1")
    assert cid == 1 and [r.rule_id for r in rules] == [1, 2, 3, 4, 5, 6, 7]
    assert client_rules(src, "GAM") == (4, [])
    assert client_rules(src, "nobody") == (None, [])
