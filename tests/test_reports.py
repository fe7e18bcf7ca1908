"""The counts table and the four reports agree with a per-rule SQL formulation."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck_connection

from maskscope.plans import reports, reports_sql

CASES = [
    (reports.rule_counts, reports_sql.RULE_COUNTS_SQL),
    (reports.table_totals, reports_sql.TABLE_TOTALS_SQL),
    (reports.display_totals, reports_sql.DISPLAY_TOTALS_SQL),
    (reports.overview_report, reports_sql.OVERVIEW_REPORT_SQL),
    (reports.channel_overview_report, reports_sql.CHANNEL_OVERVIEW_REPORT_SQL),
    (reports.publisher_impressions_report, reports_sql.PUBLISHER_IMPRESSIONS_REPORT_SQL),
    (reports.publisher_clicks_report, reports_sql.PUBLISHER_CLICKS_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    from conftest import data_dir

    root = data_dir(scale)
    assert_same_rows(job(spark, root), duck_connection(root), sql)
