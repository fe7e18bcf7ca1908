"""Streaming jobs over small made-up arrivals, stopped and restarted mid-stream."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from helpers import events_frame, rule, ts

from maskscope.operators.counts import DateWindow, count_by_rules
from pyspark.sql import functions as F

from maskscope.streaming import aggregates, dedup, ingest, lateness
from maskscope.streaming.sources import event_streams
from maskscope.streaming.state import BatchState

# Made-up impressions in arrival order, split into three delivered chunks.
CHUNKS = [
    [
        dict(event_id=1, time="2024-03-08 10:00", ingest_time="2024-03-08 10:01", user_id="0-a", site_id=1,
             campaign_id=1, browser_version="Safari"),
        dict(event_id=2, time="2024-03-08 10:30", ingest_time="2024-03-08 10:31", user_id="u", site_id=None,
             campaign_id=1, browser_version=None),
    ],
    [
        # event 1 again, one hour later: a replay.
        dict(event_id=1, time="2024-03-08 10:00", ingest_time="2024-03-08 11:01", user_id="0-a", site_id=1,
             campaign_id=1, browser_version="Safari"),
        dict(event_id=3, time="2024-03-10 12:00", ingest_time="2024-03-10 12:00", user_id="0-b", site_id=2,
             campaign_id=2, browser_version="Chrome"),
        # More than 24 hours behind the newest time seen: late.
        dict(event_id=4, time="2024-03-09 11:00", ingest_time="2024-03-10 12:05", user_id="0-c", site_id=1,
             campaign_id=1, browser_version="Opera"),
    ],
    [
        # Within the allowance: on time, though it arrives after newer rows.
        dict(event_id=5, time="2024-03-09 13:00", ingest_time="2024-03-10 13:00", user_id="0-d", site_id=1,
             campaign_id=1, browser_version="Opera"),
        dict(event_id=6, time=None, ingest_time="2024-03-10 13:30", user_id="u", site_id=1, campaign_id=1),
        # event 1 once more, past the 48-hour memory: kept again by the dedup
        # stream, and late for the hourly stream.
        dict(event_id=1, time="2024-03-08 10:00", ingest_time="2024-03-11 12:00", user_id="0-a", site_id=1,
             campaign_id=1, browser_version="Safari"),
    ],
]

RULES = [rule(1, "impression_log", "campaign_id = 1"), rule(2, "impression_log", "campaign_id IN (1, 2)")]
WINDOW = DateWindow.of("2024-03-08", "2024-03-10")


class Feed:
    """Delivers the chunks one at a time into a folder that a stream reads."""

    def __init__(self, spark, root):
        self.spark = spark
        self.folder = str(root / "impression_log")
        self.next = 0

    def deliver(self, upto):
        while self.next < upto:
            df = events_frame(self.spark, "impression_log", CHUNKS[self.next])
            df.coalesce(1).write.parquet(f"{self.folder}/chunk={self.next}")
            self.next += 1

    @property
    def folders(self):
        return {"impression_log": self.folder}


def all_rows():
    return [r for chunk in CHUNKS for r in chunk]


def test_stream_rule_counts_survive_restart(spark, tmp_path):
    feed = Feed(spark, tmp_path / "in")
    state = str(tmp_path / "state")
    feed.deliver(1)
    aggregates.stream_rule_counts(spark, feed.folders, RULES, WINDOW, state)
    feed.deliver(3)
    got = aggregates.stream_rule_counts(spark, feed.folders, RULES, WINDOW, state)
    # Running again with nothing new changes nothing.
    again = aggregates.stream_rule_counts(spark, feed.folders, RULES, WINDOW, state)
    batch = count_by_rules({"impression_log": events_frame(spark, "impression_log", all_rows())}, RULES, WINDOW)
    cols = ["rule_id", "dimension_id", "total", "masked", "safari", "no_browser", "opera_masked"]
    want = sorted(map(tuple, batch.select(*cols).collect()), key=str)
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == want
    assert sorted(map(tuple, again.select(*cols).collect()), key=str) == want


def brute_force_lateness(rows):
    late, on_time, newest = [], [], None
    for r in sorted(rows, key=lambda r: r["ingest_time"]):
        t = ts(r["time"]) if r["time"] else None
        if t is None or (newest is not None and t < newest - (ts("2024-01-02 00:00") - ts("2024-01-01 00:00"))):
            late.append(r)
        else:
            on_time.append(r)
        if t is not None:
            newest = t if newest is None else max(newest, t)
    return late, on_time


def test_hourly_rate_and_late_rows(spark, tmp_path):
    feed = Feed(spark, tmp_path / "in")
    job = lateness.HourlyMaskedRate(spark, str(tmp_path / "hourly"))
    feed.deliver(2)
    job.run(event_streams(spark, feed.folders))
    feed.deliver(3)
    job.run(event_streams(spark, feed.folders))
    late, on_time = brute_force_lateness(all_rows())
    hours = Counter()
    masked = Counter()
    for r in on_time:
        h = ts(r["time"]).replace(minute=0, second=0)
        hours[h] += 1
        masked[h] += (r["user_id"] or "").startswith("0-")
    got = {(r["window_start"].replace(tzinfo=None), r["events"], r["masked"]) for r in job.final_hours().collect()}
    assert got == {(h.replace(tzinfo=None), n, masked[h]) for h, n in hours.items()}
    summary = job.late_rows_summary().collect()
    assert sum(r["late_rows"] for r in summary) == len(late) == 3
    assert sum(r["null_time"] for r in summary) == 1


def test_stream_dedup_remembers_48_hours(spark, tmp_path):
    feed = Feed(spark, tmp_path / "in")
    job = dedup.StreamDedup(spark, str(tmp_path / "dedup"))
    feed.deliver(2)
    job.run(event_streams(spark, feed.folders))
    feed.deliver(3)
    job.run(event_streams(spark, feed.folders))
    (row,) = job.summary().collect()
    # Eight arrivals; the replay one hour later is dropped, the one 75 hours later kept.
    assert (row["rows_in"], row["rows_kept"]) == (8, 7)
    kept_ids = Counter(r["event_id"] for r in job.kept("impression_log").collect())
    assert kept_ids[1] == 2


@pytest.mark.parametrize("allowance_hours", [24])
def test_flag_late_matches_brute_force_in_one_batch(spark, allowance_hours):
    rows = all_rows()
    df = events_frame(spark, "impression_log", rows).withColumn("source_table", F.lit("impression_log"))
    maxima = spark.createDataFrame([], lateness.MAXIMA_SCHEMA)
    flagged = lateness.flag_late(df, maxima, allowance_hours * 3_600_000_000)
    late_pairs = {(r["event_id"], r["ingest_time"].replace(tzinfo=None)) for r in flagged.where("is_late").collect()}
    late, _ = brute_force_lateness(rows)
    assert late_pairs == {(r["event_id"], ts(r["ingest_time"]).replace(tzinfo=None)) for r in late}


def test_overlapping_files_of_one_delivery_keep_arrival_order(spark, tmp_path):
    """Two tasks wrote one delivery: their files interleave in arrival time."""
    # Made-up arrivals, one a minute, each fourth one 24 hours and a bit behind the newest time.
    start = ts("2024-03-08 00:00")
    rows = []
    for i in range(40):
        arrived = start + dt.timedelta(minutes=i, seconds=i % 3)
        behind = dt.timedelta(hours=24, seconds=30 * (i % 5) - 60) if i % 4 == 3 else dt.timedelta()
        rows.append(dict(event_id=i, time=str(arrived - behind)[:19], ingest_time=str(arrived)[:19], user_id="u", site_id=1))
    folder = tmp_path / "in" / "impression_log"
    for part in (1, 0):
        events_frame(spark, "impression_log", rows[part::2]).coalesce(1).write.parquet(f"{folder}/chunk=0/part={part}")
    job = lateness.run_hourly(spark, {"impression_log": str(folder)}, str(tmp_path / "hourly"))
    late, _ = brute_force_lateness(rows)
    assert late
    assert {r["event_id"] for r in job.quarantine("impression_log").collect()} == {r["event_id"] for r in late}


def test_daily_overview_is_published_once_per_delivery(spark, tmp_path):
    feed = Feed(spark, tmp_path / "in")
    feed.deliver(3)
    state = str(tmp_path / "daily")
    got = aggregates.stream_daily_overview(spark, feed.folders, state)
    want = Counter(r["time"][:10] for r in all_rows() if r["time"])
    assert {str(r["event_date"]): r["events"] for r in got.collect()} == want
    assert BatchState(spark, f"{state}/table", aggregates.DAILY_SCHEMA)._commits() == [0]


def test_landing_takes_each_row_once_and_a_delivery_at_a_time(spark, tmp_path):
    feed = Feed(spark, tmp_path / "in")
    for delivered in (2, 3, 3):
        feed.deliver(delivered)
        paths = ingest.land_streams(spark, feed.folders, str(tmp_path / "landed"))
    assert sum(r["rows"] for r in ingest.landed_rows(spark, paths).collect()) == len(all_rows())
    batches = [p.name for p in (tmp_path / "landed/tables/impression_log/_spark_metadata").iterdir() if p.name.isdigit()]
    assert sorted(batches) == ["0", "1"]


@pytest.mark.parametrize("job", [lateness.run_hourly, dedup.run_dedup])
def test_ordered_streams_hold_no_whole_rows_in_memory(spark, tmp_path, monkeypatch, job):
    feed = Feed(spark, tmp_path / "in")
    feed.deliver(3)
    kind, held = type(spark.range(1)), []
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda df, *level: held.append(df.columns) or persist(df, *level))
    job(spark, feed.folders, str(tmp_path / "job"))
    assert held
    assert not [columns for columns in held if "referrer_url" in columns]


def test_publishing_runs_the_aggregation_once(spark, tmp_path):
    job = aggregates.PublishedAggregate(spark, str(tmp_path / "daily"), ["k"], "k string, n bigint")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    for batch_id, totals in enumerate([[("a", 1), (None, 2)], [(None, 5), ("b", 1)]]):
        job._publish(spark.createDataFrame(totals, "k string, n bigint").mapInArrow(counted, "k string, n bigint"), batch_id)
    assert {tuple(r) for r in job.current().collect()} == {("a", 1), (None, 5), ("b", 1)}
    assert read.value == 4


def test_state_of_totals_stays_small_when_the_session_shuffles_widely(spark, tmp_path):
    feed = Feed(spark, tmp_path / "in")
    feed.deliver(3)
    key = "spark.sql.shuffle.partitions"
    own, wide = spark.conf.get(key), str(aggregates.STATE_PARTITIONS + 8)
    spark.conf.set(key, wide)
    try:
        got = aggregates.stream_daily_overview(spark, feed.folders, str(tmp_path / "daily"))
        assert sum(r["events"] for r in got.collect()) == len([r for r in all_rows() if r["time"]])
        assert spark.conf.get(key) == wide
    finally:
        spark.conf.set(key, own)
    partitions = [p for p in (tmp_path / "daily/checkpoint/state/0").iterdir() if p.name.isdigit()]
    assert len(partitions) == aggregates.STATE_PARTITIONS


def test_dedup_never_broadcasts_ids(spark):
    arrivals = spark.createDataFrame([("click_log", 1, 5), ("click_log", 1, 90), ("click_log", 2, 7)], "source_table string, event_id long, _i long")
    seen = spark.createDataFrame([("click_log", 2, 1)], dedup.SEEN_SCHEMA)
    held = []
    kept = dedup.kept_arrivals(arrivals, seen, 50, 2, held)
    assert {(r["event_id"], r["_i"]) for r in kept.collect()} == {(1, 5), (1, 90)}
    assert "Broadcast" not in kept._jdf.queryExecution().toString()
    for df in held:
        df.unpersist()


def test_dedup_joins_remembered_ids_once(spark):
    arrivals = spark.createDataFrame([("click_log", 1, 5), ("click_log", 1, 90), ("click_log", 2, 7)], "source_table string, event_id long, _i long")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    seen = spark.createDataFrame([("click_log", 2, 1), ("click_log", 3, 2)], dedup.SEEN_SCHEMA).mapInArrow(counted, dedup.SEEN_SCHEMA)
    held = []
    kept = dedup.kept_arrivals(arrivals, seen, 50, 2, held)
    assert {(r["event_id"], r["_i"]) for r in kept.collect()} == {(1, 5), (1, 90)}
    assert read.value == 2
    for df in held:
        df.unpersist()


def test_dedup_counts_rows_without_id_or_arrival_but_writes_none(spark, tmp_path):
    # Made-up clicks: two without an id, a repeated one without an arrival time, a repeated whole one.
    rows = [
        dict(event_id=None, ingest_time="2024-03-08 10:00"),
        dict(event_id=None, ingest_time="2024-03-08 11:00"),
        *[dict(event_id=5, ingest_time=None)] * 2,
        *[dict(event_id=6, ingest_time="2024-03-08 12:00")] * 2,
    ]
    folder = str(tmp_path / "click_log")
    events_frame(spark, "click_log", rows).write.parquet(folder)
    job = dedup.run_dedup(spark, {"click_log": folder}, str(tmp_path / "dedup"))
    assert [tuple(r) for r in job.summary().collect()] == [("click_log", 6, 3)]
    assert [r["event_id"] for r in job.kept("click_log").collect()] == [6]


def test_only_long_delayed_rows_are_compared_with_newer_ones(spark, tmp_path, monkeypatch):
    feed = Feed(spark, tmp_path / "in")
    feed.deliver(3)
    judge, compared = lateness.judge, []
    monkeypatch.setattr(lateness, "judge", lambda rows, *rest: compared.append(rows.count()) or judge(rows, *rest))
    job = lateness.run_hourly(spark, feed.folders, str(tmp_path / "hourly"))
    late, _ = brute_force_lateness(all_rows())
    assert job.quarantine("impression_log").count() == len(late) == 3
    # Once to set late rows apart, once to count the others; a row exactly 24 hours old on arrival needs no comparison.
    assert compared == [3, 3]


def test_a_clock_ahead_makes_prompt_rows_late(spark, tmp_path):
    # Made-up clicks: the second one's clock is three days ahead; the last one has no arrival time and is left out.
    rows = [
        dict(event_id=1, time="2024-03-08 10:00", ingest_time="2024-03-08 10:00"),
        dict(event_id=2, time="2024-03-11 10:00", ingest_time="2024-03-08 10:01"),
        dict(event_id=3, time="2024-03-08 10:01", ingest_time="2024-03-08 10:02"),
        dict(event_id=4, time="2024-03-10 11:00", ingest_time="2024-03-08 10:03"),
    ]
    late, _ = brute_force_lateness(rows)
    assert [r["event_id"] for r in late] == [3]
    folder = str(tmp_path / "click_log")
    events_frame(spark, "click_log", [*rows, dict(event_id=5, time="2024-03-08 10:00", ingest_time=None)]).write.parquet(folder)
    job = lateness.run_hourly(spark, {"click_log": folder}, str(tmp_path / "hourly"))
    assert [r["event_id"] for r in job.quarantine("click_log").collect()] == [3]
    assert sum(r["events"] for r in job.final_hours().collect()) == 3
