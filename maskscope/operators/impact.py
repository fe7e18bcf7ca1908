"""What a change of definitions would do to every client's figures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskscope.functions.definitions import Definitions
from maskscope.functions.flags import BUCKETS
from maskscope.functions.ratios import ratio
from maskscope.operators.counts import DateWindow, rule_slot_counts
from maskscope.operators.rules import Rule, rules_frame

_NEW = "_new"


def definition_impact(
    events: Mapping[str, DataFrame],
    rules_now: Sequence[Rule],
    rules_proposed: Sequence[Rule],
    window: DateWindow,
    now: Definitions,
    proposed: Definitions,
) -> DataFrame | None:
    """Events and masked events per client, event table and browser bucket under two sets of definitions.

    The rules are the same sheet read under each set, which can differ in what
    is active. Each table is scanned once: a row that a rule of either set
    matches is flagged under both, and both sets of counters are summed
    together. ``bucket`` is ``all`` or a browser bucket; rows without events
    under either set are left out. None if no rule is active.
    """
    active = {r.rule_id: r for r in [*rules_now, *rules_proposed] if r.active}
    counts = rule_slot_counts(
        events, list(active.values()), window, by_dimension=False, definitions=now, compared={_NEW: proposed}
    )
    if counts is None:
        return None
    now_ids = [r.rule_id for r in rules_now if r.active]
    proposed_ids = [r.rule_id for r in rules_proposed if r.active]
    # One row per rule: small and of known size.
    labels = rules_frame(counts.sparkSession, list(active.values())).select(
        "rule_id", "client_id", "source_table", F.col("rule_id").isin(now_ids).alias("is_now"), F.col("rule_id").isin(proposed_ids).alias("is_new")
    )
    buckets = []
    for bucket in ("all", *BUCKETS):
        total, masked = ("total", "masked") if bucket == "all" else (bucket, f"{bucket}_masked")
        buckets.append(
            F.struct(
                F.lit(bucket).alias("bucket"),
                *[F.when(F.col("is_now"), F.col(c)).otherwise(0).alias(n) for c, n in ((total, "events_now"), (masked, "masked_now"))],
                *[F.when(F.col("is_new"), F.col(c + _NEW)).otherwise(0).alias(n) for c, n in ((total, "events_proposed"), (masked, "masked_proposed"))],
            )
        )
    measures = ("events_now", "masked_now", "events_proposed", "masked_proposed")
    return (
        counts.join(F.broadcast(labels), "rule_id")
        .select("client_id", "source_table", F.inline(F.array(*buckets)))
        .groupBy("client_id", "source_table", "bucket")
        .agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
        .where("events_now > 0 OR events_proposed > 0")
        .select(
            "client_id",
            "source_table",
            "bucket",
            "events_now",
            "masked_now",
            ratio("masked_now", "events_now").alias("masked_rate_now"),
            "events_proposed",
            "masked_proposed",
            ratio("masked_proposed", "events_proposed").alias("masked_rate_proposed"),
        )
    )
