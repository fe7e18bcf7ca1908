"""Physical plans: one scan per event table, filters in the scan, pruned columns, no Python."""

from __future__ import annotations

import re

import pytest
from conftest import data_dir

from maskscope.plans import breakdowns, quality, reports
from maskscope.sources.tables import EVENT_TABLES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def scans(text: str) -> list[str]:
    return re.findall(r"Location: InMemoryFileIndex \[[^\]]*?/(\w+)\.parquet\]", text)


def test_counts_scan_each_table_once(spark, root):
    text = formatted(reports.overview_report(spark, root))
    found = scans(text)
    assert sorted(found) == sorted(set(found)), found
    assert set(found) <= set(EVENT_TABLES)


def test_window_and_client_reach_the_scan(spark, root):
    text = formatted(reports.rule_counts(spark, root))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", text)
    assert pushed and all("GreaterThanOrEqual(time" in p and "LessThan(time" in p for p in pushed)
    assert all("EqualTo(client_id" in p for p in pushed)


def test_scan_reads_only_needed_columns(spark, root):
    text = formatted(reports.overview_report(spark, root))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", text)
    assert schemas
    for s in schemas:
        assert "referrer_url" not in s and "landing_url" not in s and "ingest_time" not in s


def test_counts_aggregate_map_side(spark, root):
    text = plan_text(reports.rule_counts(spark, root))
    # A partial aggregate sits below the shuffle.
    assert re.search(r"HashAggregate\(keys=\[filter_no.*partial_count", text, re.S)


@pytest.mark.parametrize(
    "job",
    [
        reports.rule_counts,
        reports.publisher_impressions_report,
        breakdowns.masked_rate_by_day,
        breakdowns.masked_rate_by_site,
        quality.distinct_users_by_table,
        quality.duplicate_events,
        quality.late_arrivals,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plans(spark, root, job):
    text = plan_text(job(spark, root))
    assert not any(node in text for node in PYTHON_NODES)
