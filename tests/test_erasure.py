"""Erasure of users from all event tables. All rows are made up for these tests."""

from __future__ import annotations

import pytest
from helpers import events_frame

from maskscope.plans import erasure
from maskscope.sources.tables import EVENT_TABLES, TableSource


@pytest.fixture(scope="module")
def source(spark):
    rows = [dict(event_id=i, user_id=u) for i, u in enumerate(["a", "a", "A", "a ", None, None, "b", ""])]
    rows.append(rows[0])  # a repeated row
    tables = {t: events_frame(spark, t, rows if t == "click_log" else rows[4:6] if t == "impression_log" else []) for t in EVENT_TABLES}
    return TableSource(spark, tables=tables)


def requests(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "user_id string")


def test_rows_of_requested_users_only_are_erased(spark, source, tmp_path):
    asked = requests(spark, "a", "a", "nobody", None)
    found = {r["source_table"]: tuple(r)[1:] for r in erasure.user_erasure(spark, source, asked, str(tmp_path / "1")).collect()}
    assert found == {"impression_log": (2, 0, 2, 0), "click_log": (9, 3, 6, 1), "page_visit_log": (0, 0, 0, 0), "conversion_log": (0, 0, 0, 0)}
    left = spark.read.parquet(str(tmp_path / "1" / "click_log"))
    assert left.schema == source.read("click_log").schema
    assert sorted(str(r["user_id"]) for r in left.collect()) == ["", "A", "None", "None", "a ", "b"]
    receipts = spark.read.parquet(str(tmp_path / "1" / "receipts")).collect()
    assert {r["user_id"]: (r["rows_erased"], r["by_table"]["click_log"]) for r in receipts} == {"a": (3, 3), "nobody": (0, 0)}
    copies = TableSource(spark, tables={t: spark.read.schema(source.read(t).schema).parquet(str(tmp_path / "1" / t)) for t in EVENT_TABLES})
    again = erasure.user_erasure(spark, copies, asked, str(tmp_path / "2")).collect()
    assert sum(r["rows_erased"] for r in again) == 0 and sum(r["rows_left"] for r in again) == 8


def test_no_requests_copy_everything(spark, source, tmp_path):
    found = erasure.user_erasure(spark, source, requests(spark), str(tmp_path)).collect()
    assert all(r["rows_in"] == r["rows_left"] and r["users_erased"] == 0 for r in found)


def test_a_copy_that_kept_a_user_is_an_error(spark, source, tmp_path, monkeypatch):
    kept = erasure.requested_rows
    monkeypatch.setattr(erasure, "requested_rows", lambda e, r, how: e if how == "left_anti" else kept(e, r, how))
    with pytest.raises(erasure.ErasureError, match="click_log"):
        erasure.erase_users(spark, source, requests(spark, "a"), str(tmp_path))
    assert not (tmp_path / "receipts").exists()
