"""Stores that are kept up to date: nothing lost between runs, nothing left behind by a recount."""

from __future__ import annotations

import datetime as dt

from helpers import events_frame, rule

from maskscope.operators.counts import DateWindow, count_by_rules
from maskscope.plans.reports import report_folder_name

# Made-up impressions over three weeks, some arriving late.
ROWS = [
    dict(event_id=i, time=f"2024-03-{1 + i % 20:02d} 10:00", ingest_time=f"2024-03-{1 + i % 20 + i % 3:02d} 12:00", site_id=i % 4)
    for i in range(60)
]


def _rows(df):
    return sorted(map(str, df.select("event_date", "rule_id", "dimension_id", "total", "masked").collect()))


def test_folder_names_tell_clients_apart():
    window = DateWindow.of("2024-03-01", "2024-03-02")
    names = {report_folder_name(name, i, window) for i, name in enumerate(["東京広告", "大阪広告", None, "A/B", "A B"])}
    assert len(names) == 5 and any("東京広告" in n for n in names)


def test_many_rules_share_one_scan(spark, tmp_path):
    path = str(tmp_path / "events")
    events_frame(spark, "impression_log", ROWS).write.parquet(path)
    rules = [rule(i, "impression_log", f"event_id % 300 = {i % 290}") for i in range(300)]
    counts = count_by_rules({"impression_log": spark.read.parquet(path)}, rules, full=False, by_dimension=False)
    assert counts._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {r.rule_id: r.total for r in counts.collect()} == {i: 1 for i in range(300) if i % 290 < 60}
