"""Persons behind cookie ids, machines among them, and causes of a changed rate. All rows are made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from conftest import data_dir
from helpers import events_frame

from maskscope.operators import identity
from maskscope.plans import identity as jobs
from maskscope.sources.tables import EVENT_TABLES, TableSource


def persons(rows: list[dict]) -> dict[str, tuple]:
    """Brute force: merge the id sets of orders until none overlap."""
    orders = defaultdict(set)
    for i, r in enumerate(rows):
        if r["user_id"]:
            orders[(r["client_id"], r["order_ref"]) if r["order_ref"] else i].add(r["user_id"])
            orders["alone", r["user_id"]].add(r["user_id"])
    groups: list[set] = []
    for ids in orders.values():
        touching = [g for g in groups if g & ids]
        groups = [g for g in groups if not g & ids] + [ids.union(*touching)]
    return {
        u: (min(g), len(g), sum(x.startswith("0-") for x in g), min((x for x in g if not x.startswith("0-")), default=None))
        for g in groups
        for u in g
    }


def found_persons(df) -> dict[str, tuple]:
    rows = df.collect()
    out = {r.user_id: (r.person_id, r.ids, r.masked_ids, r.known_id) for r in rows}
    assert len(out) == len(rows)
    return out


def test_persons_equal_brute_force(spark):
    rng = random.Random(3)
    ids = [f"{i % 4}-{i}" for i in range(150)] + ["", None]
    rows = [
        dict(client_id=rng.randint(1, 2), user_id=rng.choice(ids), order_ref=rng.choice([f"o{rng.randint(0, 90)}", "", None]))
        for _ in range(260)
    ]
    # A chain of 60 ids over as many orders, across two clients, and one order that many ids report.
    rows += [dict(client_id=1 + i % 2, user_id=f"chain{j:02d}", order_ref=f"c{i}") for i in range(60) for j in (i, i + 1)]
    rows += [dict(client_id=1, user_id=f"0-shared{i}", order_ref="test") for i in range(200)] + rows[:20]
    want = persons(rows)
    assert found_persons(identity.cookie_identity_clusters(events_frame(spark, "conversion_log", rows).repartition(5))) == want
    assert want["chain60"][:2] == ("chain00", 61) and want["0-shared7"][1:] == (200, 200, None)
    assert identity.cookie_identity_clusters(events_frame(spark, "conversion_log", [])).count() == 0


def test_machines_are_set_apart_and_nothing_is_lost(spark, tmp_path):
    busy = [dict(time=f"2024-03-08 {h:02d}:30", user_id="busy") for h in range(12)]
    late = [dict(time=f"2024-03-{8 + h // 6:02d} {h + 12:02d}:30", user_id="two-days") for h in range(12)]
    rows = {
        "impression_log": busy[:6] + late + [dict(user_id=None, browser_version="HeadlessChrome")] * 2,
        "click_log": busy[6:] + [dict(time=None, user_id="busy", browser_version="my-Bot")],
        "page_visit_log": [dict(time="2024-05-01 10:00", user_id="busy"), dict(user_id="0-a"), dict(user_id="")],
        "conversion_log": [],
    }
    src = TableSource(spark, tables={t: events_frame(spark, t, r) for t, r in rows.items()})
    copies = jobs.split_traffic(spark, src, str(tmp_path / "split"))
    got = {r.source_table: tuple(r)[2:] for r in identity.invalid_traffic_counts(copies).collect()}
    assert got == {
        "impression_log": (20, 2, 6, 8, 0.0, 0.0),
        "click_log": (7, 1, 7, 7, 0.0, 0.0),
        "page_visit_log": (3, 0, 1, 1, pytest.approx(1 / 3), 0.5),
    }
    people = jobs.people_only(spark, copies)
    assert {t: people.read(t).count() for t in EVENT_TABLES} == dict(impression_log=12, click_log=0, page_visit_log=2, conversion_log=0)
    assert all(people.read(t).columns == src.read(t).columns for t in EVENT_TABLES)
    both = copies["click_log"].where("size(reasons) = 2").collect()
    assert [r.reasons for r in both] == [["agent", "activity"]]


def test_effects_sum_to_the_change(spark):
    sums = defaultdict(lambda: [0] * 4 + [0.0])
    for r in jobs.masked_rate_change_drivers(spark, data_dir("odd")).collect():
        total = sums[r.client_id, r.source_table, r.dimension]
        for i, v in enumerate((r.events_before, r.masked_before, r.events_now, r.masked_now, r.mix_effect + r.rate_effect)):
            total[i] += v
    assert sums
    for e0, m0, e1, m1, effect in sums.values():
        assert effect == pytest.approx(m1 / e1 - m0 / e0, abs=1e-12)
