"""Report presentation: unique labels, grouped counts, half-up whole percents, CSV export."""

from __future__ import annotations

import pytest

from maskscope.functions.ratios import BUCKET_RATIO_COLUMNS
from maskscope.operators.presentation import grouped_count, present_report, whole_percent


def test_whole_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(0.125,), (29 / 200,), (0.0,), (1.0,), (0.004999,), (2 / 3,)], "r double")
    assert [r[0] for r in df.select(whole_percent("r")).collect()] == ["13%", "15%", "0%", "100%", "0%", "67%"]


def test_grouped_count(spark):
    df = spark.createDataFrame([(1234567,), (0,), (999,)], "n bigint")
    assert [r[0] for r in df.select(grouped_count("n")).collect()] == ["1,234,567", "0", "999"]


@pytest.fixture(scope="module")
def overview(spark):
    cols = ["source_table string", "total bigint", "masked_rate double"] + [f"{c} double" for c in BUCKET_RATIO_COLUMNS]
    row = ("impression_log", 12345, 0.125) + tuple(0.5 for _ in BUCKET_RATIO_COLUMNS)
    return spark.createDataFrame([row], ", ".join(cols))


def test_labels_are_unique(overview):
    out = present_report(overview, "overview")
    assert len(set(out.columns)) == len(out.columns) == 21
    assert out.columns[:5] == ["Metric", "Total Count", "Masked %", "Safari Total%", "Safari Masked%"]
    assert out.columns[-1] == "No Browser Info Masked%"
    assert tuple(out.first())[:3] == ("impression_log", "12,345", "13%")


def test_unknown_report_kind(overview):
    with pytest.raises(ValueError):
        present_report(overview, "weekly")


def test_presented_csv_export_round_trip(spark, tmp_path):
    from conftest import data_dir

    from maskscope.plans import reports

    root = data_dir("sf0.001")
    paths = reports.run_masked_report(spark, root, str(tmp_path), fmt="csv", presented=True)
    back = spark.read.option("header", "true").csv(paths["overview"])
    want = reports.overview_report_presented(spark, root)
    assert back.columns == want.columns
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in want.collect()]
    # A second run replaces the files instead of adding to them.
    reports.run_masked_report(spark, root, str(tmp_path), fmt="csv", presented=True)
    assert spark.read.option("header", "true").csv(paths["overview"]).count() == want.count()
    clicks = spark.read.option("header", "true").csv(paths["publisher_clicks"])
    assert clicks.columns[:2] == ["Site", "Clicks"]
