"""Truth tables of the masked flag, the nine browser buckets and the referrer host."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from maskscope.functions.flags import BUCKETS, bucket_flags, bucket_names, masked_flag, utc_date, utc_hour
from maskscope.operators.breakdowns import url_host_key

# Browser strings and the buckets each must land in. Buckets overlap, tokens are
# bare case-insensitive substrings, and nothing is trimmed.
BROWSER_CASES = [
    ("Mozilla/5.0 (Linux; Android 14) Chrome/120 Mobile Safari/537", {"safari", "chrome", "firefox", "android"}),
    ("Safari", {"safari"}),
    ("iOS app", {"safari"}),
    ("Kiosk", {"safari"}),
    ("CriOS", {"safari"}),
    ("Chromium", {"others"}),
    ("IE 11", {"others"}),
    ("MSIE 10.0", {"microsoft_ie"}),
    ("Edge", {"microsoft_ie"}),
    ("Googlebot", {"chrome"}),
    ("FIREFOX", {"firefox"}),
    ("Opera Mini", {"opera"}),
    ("YaBrowser Yandex", {"yandex"}),
    ("curl/8.0", {"others"}),
    ("Ünïcødé браузер", {"others"}),
    (" ", {"others"}),
    ("", {"others", "no_browser"}),
    (None, {"no_browser"}),
]

# Cookie ids and whether each counts as masked: a raw prefix test on "0-".
USER_CASES = [
    ("0-abc", True),
    ("0-", True),
    ("0-abc ", True),
    (" 0-abc", False),
    ("00-abc", False),
    ("0_abc", False),
    ("abc", False),
    ("", False),
    (None, False),
]


@pytest.fixture(scope="module")
def browsers(spark):
    rows = [(i, b) for i, (b, _) in enumerate(BROWSER_CASES)]
    return spark.createDataFrame(rows, "i int, browser_version string")


def test_bucket_flags_truth_table(browsers):
    flags = bucket_flags()
    got = {r["i"]: r for r in browsers.select("i", *[c.alias(b) for b, c in flags.items()]).collect()}
    for i, (text, expected) in enumerate(BROWSER_CASES):
        on = {b for b in BUCKETS if got[i][b]}
        assert on == expected, (text, on)
        assert all(got[i][b] is not None for b in BUCKETS), text


def test_bucket_names_in_report_order(browsers):
    got = {r["i"]: r["names"] for r in browsers.select("i", bucket_names().alias("names")).collect()}
    for i, (_, expected) in enumerate(BROWSER_CASES):
        assert got[i] == [b for b in BUCKETS if b in expected]


def test_masked_flag_truth_table(spark):
    df = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(USER_CASES)], "i int, user_id string")
    got = {r["i"]: r["m"] for r in df.select("i", masked_flag().alias("m")).collect()}
    for i, (uid, expected) in enumerate(USER_CASES):
        assert got[i] is expected, uid


def test_utc_calendar_helpers_ignore_session_zone(spark):
    from helpers import ts

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(ts("2024-03-01 23:30"),), (ts("2024-03-02 00:10"),)], "t timestamp")
        rows = df.select(utc_date("t").alias("d"), utc_hour("t").alias("h")).orderBy("t").collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert [(r["d"].isoformat(), r["h"]) for r in rows] == [("2024-03-01", 23), ("2024-03-02", 0)]


def test_flags_are_builtin_expressions(browsers):
    plan = browsers.select(*bucket_flags().values(), masked_flag(F.lit("0-x"))).select(F.lit(1))._jdf
    text = plan.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


# Referrer URLs (made up for the test) and the host each groups under.
REFERRER_CASES = [
    ("https://harbordaily.example/home/0.html?utm_0=a&utm_1=b", "harbordaily.example"),
    ("HTTP://News.Example.ORG", "news.example.org"),
    ("https://user:secret@shop.example:8443/cart", "shop.example"),
    ("https://site.example?ref=x", "site.example"),
    ("https://site.example#top", "site.example"),
    ("android-app://com.example.app/path", "com.example.app"),
    ("www.example.com/page", "UNKNOWN"),
    ("/relative/path", "UNKNOWN"),
    ("https:///no-host", "UNKNOWN"),
    ("", "UNKNOWN"),
    ("   ", "UNKNOWN"),
    (None, "UNKNOWN"),
]


def test_referrer_host_key(spark):
    df = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(REFERRER_CASES)], "i INT, url STRING")
    got = dict(df.select("i", url_host_key("url").alias("host")).collect())
    assert [got[i] for i in range(len(REFERRER_CASES))] == [h for _, h in REFERRER_CASES]
