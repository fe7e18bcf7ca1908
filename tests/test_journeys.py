"""Attribution, funnels and shared reach against brute force. All rows are made up for these tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from helpers import events_frame, rule, ts
from pyspark.sql import functions as F

from maskscope.operators import journeys
from maskscope.operators.counts import DateWindow
from maskscope.sources.tables import EVENT_TABLES

IDS = ["a", "b", "c", "crawler", "0-m", "", None]
RULES = {  # rule: table, campaign it matches, channel
    rule(1, "impression_log", "campaign_id = 1", channel="Brand"): ("impression_log", 1, "Brand"),
    rule(2, "Impression_Log", "campaign_id <= 2", channel="Reach"): ("impression_log", 2, "Reach"),
    rule(3, "click_log", "campaign_id = 1", "Paid Search", "Brand"): ("click_log", 1, "Brand"),
    rule(4, "impression_log", "campaign_id = 3", channel="Lonely"): ("impression_log", 3, "Lonely"),
    rule(5, "impression_log", None, status="missing_filter"): ("impression_log", -1, ""),
}


def matches(table: str, row: dict) -> list:
    return [r for r, (t, c, _) in RULES.items() if t == table and (row["campaign_id"] == c or (r.rule_id == 2 and row["campaign_id"] == 1))]


@pytest.fixture(scope="module")
def rows() -> dict[str, list[dict]]:
    rng = random.Random(7)
    found = {}
    for table, n in zip(EVENT_TABLES, (120, 60, 60, 50)):
        made = []
        for i in range(n):
            # Few different times, so that ties and equal hours are common.
            time = ts(f"2024-{rng.choice(['03', '03', '04'])}-{rng.randint(8, 10):02d} {rng.choice([9, 10])}:{rng.choice([0, 15, 30]):02d}")
            row = dict(event_id=i, user_id=rng.choice(IDS), time=time if rng.random() > 0.05 else None, campaign_id=rng.randint(1, 3))
            made += [row | {"revenue": rng.choice([None, 10.0])}] * rng.choice([1, 1, 2])
        found[table] = made
    return found


@pytest.fixture(scope="module")
def events(spark, rows):
    return {t: events_frame(spark, t, rs).repartition(3) for t, rs in rows.items()}


def test_attribution_equals_brute_force(events, rows):
    touches = [(r["user_id"], r["time"], m.channel_type, m.channel) for t in ("impression_log", "click_log") for r in rows[t] if r["time"] for m in matches(t, r)]
    want = defaultdict(lambda: [0.0, 0.0])
    for _, user, time, revenue in {(r["event_id"], r["user_id"], r["time"], r["revenue"]) for r in rows["conversion_log"]}:
        before = [t for t in touches if time and t[0] == user and t[1] <= time and (time - t[1]).total_seconds() <= 30 * 86400]
        if not user:
            keys = [("no_id", None, None)]
        elif user.startswith("0-"):
            keys = [("masked", None, None)]
        elif not before:
            keys = [("no_touch", None, None)]
        else:
            last = max(t[1] for t in before)
            keys = sorted({("credited", *t[2:]) for t in before if t[1] == last})
        for key in keys:
            want[key][0] += 1 / len(keys)
            want[key][1] += (revenue or 0.0) / len(keys)
    found = journeys.channel_attribution(events, list(RULES)).collect()
    got = {(r["outcome"], r["channel_type"], r["channel"]): [r["conversions"], r["revenue"]] for r in found}
    assert got.keys() == want.keys() and len(got) == len(found)
    assert all(got[k] == pytest.approx(v) for k, v in want.items())


def test_funnel_equals_every_choice_of_events(events, rows):
    window = DateWindow.of("2024-03-08", "2024-03-09")
    lo, hi = window.bounds()
    times = {t: defaultdict(set) for t in EVENT_TABLES}
    for t in EVENT_TABLES:
        for r in rows[t]:
            if r["time"] and lo <= r["time"] < hi and r["user_id"] and not r["user_id"].startswith("0-"):
                times[t][r["user_id"]].add(r["time"])
    want = [
        sum(any(list(c) == sorted(c) for c in itertools.product(*(times[t][u] for t in EVENT_TABLES[:k]))) for u in IDS[:4]) for k in (1, 2, 3, 4)
    ]
    got = journeys.user_funnel(events, window).orderBy("stage").collect()
    assert [r["users"] for r in got] == want and want[0] > 0
    assert [r["share"] for r in got] == [u / want[0] for u in want]


def test_a_stage_that_nobody_reaches_is_listed(spark):
    found = {t: events_frame(spark, t, [dict(time="2024-03-08 10:00", user_id="a")] if t != "click_log" else []) for t in EVENT_TABLES}
    got = journeys.user_funnel(found, DateWindow.of("2024-03-08", "2024-03-09")).orderBy("stage").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 1, 1.0), (2, 0, 0.0), (3, 0, 0.0), (4, 0, 0.0)]


def test_reach_overlap_equals_brute_force(events, rows):
    reached = defaultdict(set)
    lo, hi = DateWindow.of("2024-03-08", "2024-03-09").bounds()
    for table in ("impression_log", "click_log"):
        for r in rows[table]:
            if r["time"] and lo <= r["time"] < hi and r["user_id"] and not r["user_id"].startswith("0-"):
                for m in matches(table, r):
                    reached[m.channel].add(r["user_id"])
    reached = {c: u for c, u in reached.items()}
    want = {(a, b): (len(reached[a]), len(reached[b]), len(reached[a] & reached[b])) for a, b in itertools.combinations(sorted(reached), 2)}
    found = journeys.channel_reach_overlap(events, list(RULES), DateWindow.of("2024-03-08", "2024-03-09")).collect()
    assert {(r["channel_a"], r["channel_b"]): (r["users_a"], r["users_b"], r["users_both"]) for r in found} == want and len(want) == 3
    assert all(r["overlap"] == r["users_both"] / min(r["users_a"], r["users_b"]) for r in found)


def test_channels_without_a_common_user_are_listed(spark):
    made = [dict(time="2024-03-08 10:00", user_id=u, campaign_id=c) for u, c in (("a", 1), ("b", 3))]
    found = {t: events_frame(spark, t, made if t == "impression_log" else []) for t in EVENT_TABLES}
    got = journeys.channel_reach_overlap(found, list(RULES), DateWindow.of("2024-03-08", "2024-03-09")).collect()
    assert {(r["channel_a"], r["channel_b"]): r["users_both"] for r in got} == {("Brand", "Lonely"): 0, ("Brand", "Reach"): 1, ("Lonely", "Reach"): 0}


def test_click_identity_outcomes(spark):
    served = [dict(event_id=i, user_id=u) for i, u in enumerate(["a", "0-a", "0-b", "a", None, "x"])] + [dict(event_id=0, user_id="z")] * 2
    clicks = [dict(event_id=10 + i, user_id=u, impression_event_id=i) for i, u in enumerate(["a", "b", "0-c", "0-c", "d"])]
    clicks += [dict(event_id=20, user_id="a", impression_event_id=99), dict(event_id=21, user_id="a"), dict(clicks[0])]
    found = journeys.click_identity_loss(events_frame(spark, "click_log", clicks), events_frame(spark, "impression_log", served)).collect()
    got = Counter({r["outcome"]: r["comparisons"] for r in found})
    assert got == Counter(same=1, changed=1, regained=1, masked_both=1, lost=1, no_id=1, no_impression=1)
    assert sum(r["share"] for r in found) == pytest.approx(1)


def test_a_busy_cookie_makes_no_pairs(spark):
    many = spark.range(20_000).select(
        F.lit(1).cast("long").alias("client_id"), F.lit("crawler").alias("user_id"), (F.col("id") * 60_000_000).alias("t")
    )
    touches = many.withColumn("channels", F.array(F.lit("Brand")))
    assert journeys.latest_touches(many, touches).where("channels IS NOT NULL").count() == 20_000
    assert journeys.first_since(many, many.limit(1)).count() == 1
