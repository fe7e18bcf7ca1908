"""The reports as people read them: labelled columns, grouped counts, whole percents.

Stored reports keep exact counts and unrounded ratios. ``present_report``
is an optional last projection for exports meant for people: every column
gets a unique label (each bucket's pair is prefixed with the browser's name),
counts get thousands separators and ratios become whole percents, rounded
half up. Rounding goes through a decimal so that 12.5% shows as 13%, not as
the 12% a binary double and half-even rounding would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskscope.functions.flags import BUCKETS

# Display names of the browser buckets, in report order.
BUCKET_LABELS: dict[str, str] = {
    "safari": "Safari",
    "chrome": "Chrome",
    "firefox": "Firefox",
    "microsoft_ie": "Microsoft IE",
    "opera": "Opera",
    "yandex": "Yandex",
    "android": "Android",
    "others": "Others",
    "no_browser": "No Browser Info",
}

# Labels of the leading columns of each report, in column order.
LEADING_LABELS: dict[str, dict[str, str]] = {
    "overview": {"source_table": "Metric", "total": "Total Count", "masked_rate": "Masked %"},
    "channel_overview": {
        "source_table": "Metric",
        "channel": "Channel",
        "total": "Total Count",
        "channel_share": "Channel Share%",
        "masked_rate": "Masked %",
        "masked_share": "Masked Share%",
    },
    "publisher_impressions": {
        "site": "Site",
        "total": "Impressions",
        "publisher_share": "Publisher Share%",
        "masked_rate": "Masked %",
        "masked_share": "Masked Share%",
    },
    "publisher_clicks": {
        "site": "Site",
        "total": "Clicks",
        "publisher_share": "Publisher Share%",
        "masked_rate": "Masked %",
        "masked_share": "Masked Share%",
    },
}

TEXT_COLUMNS = ("source_table", "channel", "site")


def whole_percent(ratio: str | Column) -> Column:
    """A ratio as a whole percent string, half up: 0.125 -> '13%'."""
    c = F.col(ratio) if isinstance(ratio, str) else ratio
    pct = F.round(c.cast("decimal(20,12)") * F.lit(100), 0).cast("bigint")
    return F.concat(pct.cast("string"), F.lit("%"))


def grouped_count(count: str | Column) -> Column:
    """A count with thousands separators: 1234567 -> '1,234,567'."""
    c = F.col(count) if isinstance(count, str) else count
    return F.format_number(c, 0)


def present_report(report: DataFrame, kind: str) -> DataFrame:
    """Labelled, formatted copy of one of the four reports (``kind`` as in ``LEADING_LABELS``)."""
    if kind not in LEADING_LABELS:
        raise ValueError(f"unknown report {kind!r}; expected one of {sorted(LEADING_LABELS)}")
    cols = []
    for name, label in LEADING_LABELS[kind].items():
        if name in TEXT_COLUMNS:
            cols.append(F.col(name).alias(label))
        elif name == "total":
            cols.append(grouped_count(name).alias(label))
        else:
            cols.append(whole_percent(name).alias(label))
    for b in BUCKETS:
        cols.append(whole_percent(f"{b}_share").alias(f"{BUCKET_LABELS[b]} Total%"))
        cols.append(whole_percent(f"{b}_masked_rate").alias(f"{BUCKET_LABELS[b]} Masked%"))
    return report.select(*cols)
