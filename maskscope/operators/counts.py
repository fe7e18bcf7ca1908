"""The counts table: events and masked events per rule and dimension value.

Counting is one pass per event table for all of its rules, not one query per
rule. Each row is filtered on the date window and the client, every distinct
predicate of the row's client is evaluated once in a single projection that also
computes the masked and browser flags, and the row is exploded into one slot per
predicate it matches. A partial (map-side) aggregate then collapses slots per predicate and
dimension value before the shuffle, so a hot site or a crawler cookie shrinks
to one row per task instead of crossing the network row by row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskscope.functions.definitions import STANDARD, Definitions
from maskscope.functions.flags import BUCKETS, bucket_flags, masked_flag
from maskscope.functions.ratios import COUNTER_COLUMNS, counter_aggregates
from maskscope.operators.rules import InvalidRulesError, Rule, rule_problems, rules_frame

LABEL_COLUMNS = ("rule_id", "client_id", "pixel_type", "channel_type", "channel", "source_table")


@dataclass(frozen=True)
class DateWindow:
    """Calendar dates ``start`` to ``end``, both included, in UTC."""

    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date) -> DateWindow:
        s = dt.date.fromisoformat(start) if isinstance(start, str) else start
        e = dt.date.fromisoformat(end) if isinstance(end, str) else end
        if e < s:
            raise ValueError(f"window ends before it starts: {s} to {e}")
        return cls(s, e)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def previous(self) -> DateWindow:
        """The equally long window that ends the day before this one starts."""
        return DateWindow(self.start - dt.timedelta(days=self.days), self.start - dt.timedelta(days=1))

    def bounds(self) -> tuple[dt.datetime, dt.datetime]:
        lo = dt.datetime.combine(self.start, dt.time(), tzinfo=dt.timezone.utc)
        hi = dt.datetime.combine(self.end + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        return lo, hi

    def condition(self, ts: str = "time") -> Column:
        """A half-open timestamp range, so the filter reaches the Parquet scan.

        NULL times fail it, and the whole last day is included.
        """
        lo, hi = self.bounds()
        return (F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi))

    def holds(self, events: DataFrame) -> Column:
        """The condition for rows of ``events``, which also picks partitions.

        Landed tables have a folder per ``event_date``, the UTC date of ``time``.
        Spark can't tell that the two agree, so the dates are named as well and
        only the window's folders are listed and read.
        """
        if "event_date" not in events.columns:
            return self.condition()
        return self.condition() & F.col("event_date").between(F.lit(self.start), F.lit(self.end))


def _any(conds: list[Column]) -> Column:
    """The conditions joined by OR, as a balanced tree: a long chain would nest too deeply."""
    if len(conds) == 1:
        return conds[0]
    half = len(conds) // 2
    return _any(conds[:half]) | _any(conds[half:])


@dataclass(frozen=True)
class _Filter:
    """One distinct predicate and dimension of a table, with the clients whose rules use it."""

    number: int
    expr: str
    dimension: str
    clients: tuple[int, ...]

    def slot(self, by_dimension: bool) -> Column:
        """The filter's number and dimension value if the row matches, else NULL.

        The predicate is parsed on its own, so its text cannot reach outside it.
        """
        fields = [F.lit(self.number).alias("filter_no")]
        if by_dimension:
            fields.append(F.col(self.dimension).cast("string").alias("dimension_id"))
        return F.when(F.expr(self.expr), F.struct(*fields))


def _slots(filters: Sequence[_Filter], clients: Sequence[int], by_dimension: bool) -> Column:
    """The slots of the filters that the row's client uses; those of other clients are not evaluated."""
    own = [F.array(*[f.slot(by_dimension) for f in filters if client in f.clients]) for client in clients]
    if len(clients) == 1:
        return own[0]
    chosen = F
    for client, slots in zip(clients, own):
        chosen = chosen.when(F.col("client_id") == client, slots)
    return chosen


def _distinct_filters(rules: Sequence[Rule], definitions: Definitions) -> tuple[dict[str, list[_Filter]], list[tuple[int, int, int]]]:
    """The distinct filters per table, and which (filter, client) each rule stands for."""
    users: dict[tuple[str, str, str], list[Rule]] = {}
    for r in rules:
        users.setdefault((r.table, r.filter_expr, definitions.dimension(r.channel_type) or ""), []).append(r)
    by_table: dict[str, list[_Filter]] = {}
    uses = []
    for number, ((table, expr, dimension), rs) in enumerate(sorted(users.items())):
        by_table.setdefault(table, []).append(
            _Filter(number, expr, dimension, tuple(sorted({r.client_id for r in rs})))
        )
        uses += [(number, r.client_id, int(r.rule_id)) for r in rs]
    return by_table, uses


def _slot_rows(
    events: DataFrame,
    filters: Sequence[_Filter],
    window: DateWindow | None,
    keys: Mapping[str, Column],
    full: bool,
    require_time: bool,
    by_dimension: bool,
    sets: Mapping[str, Definitions],
) -> DataFrame:
    """One row per (event, matching filter): keys, client, filter, dimension value and the flags."""
    clients = sorted({c for f in filters for c in f.clients})
    cond = F.col("client_id").isin(*clients)
    if window is not None:
        cond = window.holds(events) & cond
    elif require_time:
        cond = F.col("time").isNotNull() & cond
    if len(clients) == 1:
        # One client's predicates can reach the scan; those of several clients
        # may fail on each other's rows and are evaluated behind a client test.
        cond = cond & _any([F.expr(f.expr) for f in filters])
    flags = {}
    for suffix, definitions in sets.items():
        flags[f"is_masked{suffix}"] = masked_flag(definitions=definitions)
        if full:
            flags |= {f"b_{name}{suffix}": c for name, c in bucket_flags(definitions=definitions).items()}
    exploded = events.where(cond).select(
        *[c.alias(k) for k, c in keys.items()],
        F.col("client_id").alias("slot_client"),
        *[c.alias(name) for name, c in flags.items()],
        F.explode(_slots(filters, clients, by_dimension)).alias("slot"),
    )
    return exploded.where(F.col("slot").isNotNull()).select(*keys.keys(), "slot_client", "slot.*", *flags)


def rule_slot_counts(
    events: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    window: DateWindow | None = None,
    keys: Mapping[str, Column] | None = None,
    full: bool = True,
    require_time: bool = True,
    by_dimension: bool = True,
    definitions: Definitions = STANDARD,
    compared: Mapping[str, Definitions] | None = None,
) -> DataFrame | None:
    """Counters per (rule_id, dimension_id, keys), without labels; None without usable rules.

    Every table is scanned once, and every distinct filter evaluated once,
    however many rules share it. The matches of all tables are stacked and
    grouped once, so the plan holds a single aggregation (which a streaming
    query requires) and a single shuffle; the counts are then given to each
    rule that uses the filter. Without ``by_dimension`` the groups don't split
    by dimension value, and ``dimension_id`` is NULL. ``compared`` names more
    sets of definitions by a suffix; their counters follow, named with it.
    """
    keys = dict(keys or {})
    sets = {"": definitions, **(compared or {})}
    usable = [r for r in rules if r.active and r.table in events]
    if not usable:
        return None
    by_table, uses = _distinct_filters(usable, definitions)
    parts = [
        _slot_rows(events[table], filters, window, keys, full, require_time, by_dimension, sets)
        for table, filters in sorted(by_table.items())
    ]
    slots = reduce(DataFrame.unionByName, parts)
    aggs = [c for suffix in sets for c in counter_aggregates(suffix)[: None if full else 2]]
    groups = ["filter_no", "slot_client", *(["dimension_id"] if by_dimension else []), *keys.keys()]
    counts = slots.groupBy(*groups).agg(*aggs)
    if not by_dimension:
        counts = counts.withColumn("dimension_id", F.lit(None).cast("string"))
    # One row per collected rule: small and of known size.
    used = F.broadcast(slots.sparkSession.createDataFrame(uses, "filter_no int, slot_client bigint, rule_id int"))
    counters = [f"{c}{suffix}" for suffix in sets for c in (COUNTER_COLUMNS if full else COUNTER_COLUMNS[:2])]
    return counts.join(used, ["filter_no", "slot_client"]).select("rule_id", "dimension_id", *keys.keys(), *counters)


def matched_events(
    events: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    keys: Mapping[str, Column],
    window: DateWindow | None = None,
    labels: Sequence[str] = ("channel_type", "channel"),
) -> DataFrame:
    """One row per event and active rule that matches it: client_id, the ``keys`` and the rule's ``labels``.

    Tables are scanned once each, as for the counts. Rows without a time are left out.
    """
    usable = [r for r in rules if r.active and r.table in events]
    by_table, uses = _distinct_filters(usable, STANDARD)
    parts = [
        _slot_rows(events[table], filters, window, keys, False, True, False, {"": STANDARD}).drop("is_masked")
        for table, filters in sorted(by_table.items())
    ]
    spark = next(iter(events.values())).sparkSession
    if not parts:
        base = next(iter(events.values())).where(F.lit(False))
        return base.select("client_id", *[c.alias(k) for k, c in keys.items()], *[F.lit(None).cast("string").alias(n) for n in labels])
    # One row per collected rule: small and of known size.
    used = spark.createDataFrame(uses, "filter_no int, slot_client bigint, rule_id int")
    named = used.join(F.broadcast(rules_frame(spark, usable).select("rule_id", *labels)), "rule_id").drop("rule_id").distinct()
    matches = reduce(DataFrame.unionByName, parts).join(F.broadcast(named), ["filter_no", "slot_client"])
    return matches.select(F.col("slot_client").alias("client_id"), *keys, *labels)


def attach_labels(counts: DataFrame, rules: Sequence[Rule], keys: Sequence[str] = (), full: bool = True) -> DataFrame:
    """Join the rule labels to unlabelled counts.

    The label table has one row per collected rule, so its size is known to
    be small and it is broadcast to the counts instead of shuffling them.
    """
    counter_cols = list(COUNTER_COLUMNS if full else COUNTER_COLUMNS[:2])
    labels = F.broadcast(rules_frame(counts.sparkSession, list(rules)).select(*LABEL_COLUMNS))
    return counts.join(labels, "rule_id").select(*LABEL_COLUMNS, "dimension_id", *keys, *counter_cols)


def count_by_rules(
    events: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    window: DateWindow | None = None,
    keys: Mapping[str, Column] | None = None,
    full: bool = True,
    require_time: bool = True,
    by_dimension: bool = True,
    definitions: Definitions = STANDARD,
) -> DataFrame:
    """Count the events of each active rule per dimension value.

    ``events`` maps lower-case table names to DataFrames; a rule counts the
    table its ``source_table`` names in any case, among the rows of its own
    client, in the window when one is given. ``keys`` adds grouping columns
    computed from raw event columns (a day, a month). An event matching two
    rules counts for both. Rules that are not active, or that name a table not
    in ``events``, count nothing; validate them first when that must fail. A
    filter that does not fit its table raises ``InvalidRulesError``, which names the rule.

    Returns the label columns, ``dimension_id``, the keys and the counters
    (all 20 with ``full``, else ``total`` and ``masked``). Without
    ``by_dimension`` there is one group per rule and ``dimension_id`` is NULL.
    """
    keys = dict(keys or {})
    try:
        counts = rule_slot_counts(events, rules, window, keys, full, require_time, by_dimension, definitions)
    except AnalysisException as err:
        # Spark's message doesn't say whose filter it is about.
        problems = rule_problems([r for r in rules if r.active and r.table in events], dict(events), definitions)
        if problems:
            raise InvalidRulesError(problems) from err
        raise
    if counts is None:
        spark = next(iter(events.values())).sparkSession
        counter_cols = list(COUNTER_COLUMNS if full else COUNTER_COLUMNS[:2])
        return _empty_counts(spark, keys, counter_cols, events)
    usable = [r for r in rules if r.active and r.table in events]
    return attach_labels(counts, usable, list(keys), full)


def _empty_counts(spark, keys, counter_cols, events) -> DataFrame:
    base = next(iter(events.values()))
    key_cols = [c.alias(k) for k, c in keys.items()]
    return base.where(F.lit(False)).select(
        F.lit(None).cast("int").alias("rule_id"),
        F.lit(None).cast("bigint").alias("client_id"),
        *[F.lit(None).cast("string").alias(c) for c in LABEL_COLUMNS[2:]],
        F.lit(None).cast("string").alias("dimension_id"),
        *key_cols,
        *[F.lit(0).cast("bigint").alias(c) for c in counter_cols],
    )
