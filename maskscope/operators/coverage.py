"""How well a client's channel rules cover its traffic, and which rules overlap or idle."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskscope.functions.flags import masked_flag
from maskscope.functions.ratios import ratio
from maskscope.operators.counts import DateWindow, count_by_rules
from maskscope.operators.rules import Rule, rule_problems


def usable_rules(rules: Sequence[Rule], events: Mapping[str, DataFrame]) -> list[Rule]:
    """Active rules that can be counted per dimension value."""
    problems = rule_problems(list(rules), dict(events))
    return [r for r in rules if r.rule_id not in problems]


def matching_rules(rules: Sequence[Rule], events: Mapping[str, DataFrame]) -> list[Rule]:
    """Active rules whose predicate runs on their table, whether or not it has the column they report on."""
    problems = rule_problems(list(rules), dict(events))
    return [r for r in rules if problems.get(r.rule_id) in (None, "missing_dimension")]


def predicate_check(spark: SparkSession, rules: Sequence[Rule], events: Mapping[str, DataFrame]) -> DataFrame:
    """Active rules that cannot run: ``unknown_table`` first, then ``invalid_filter``.

    Only the analyser runs (on the driver, no job); the result is as small as
    the rule sheet.
    """
    active = [r for r in rules if r.active]
    problems = rule_problems(active, dict(events))
    reasons = ("unknown_table", "invalid_filter")
    rows = [(r.rule_id, r.client_id, problems[r.rule_id]) for r in active if problems.get(r.rule_id) in reasons]
    schema = T.StructType(
        [
            T.StructField("rule_id", T.IntegerType()),
            T.StructField("client_id", T.LongType()),
            T.StructField("reason", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _predicate(rule: Rule) -> Column:
    return F.coalesce(F.expr(rule.filter_expr), F.lit(False))


def _client_rows(df: DataFrame, client_id: int, window: DateWindow | None) -> DataFrame:
    cond = F.col("client_id") == F.lit(client_id)
    if window is not None:
        cond = window.condition() & cond
    return df.where(cond)


def unmatched_events(
    events: Mapping[str, DataFrame], rules: Sequence[Rule], client_id: int, window: DateWindow | None
) -> DataFrame:
    """Per event table (all of them): the client's rows that no usable rule counts."""
    usable = matching_rules([r for r in rules if r.client_id == client_id], events)
    parts = []
    for name, df in events.items():
        preds = [_predicate(r) for r in usable if r.table == name]
        matched = reduce(operator.or_, preds) if preds else F.lit(False)
        unmatched = ~matched
        parts.append(
            _client_rows(df, client_id, window)
            .agg(
                F.count(F.lit(1)).alias("events"),
                F.count_if(unmatched).alias("unmatched"),
                F.count_if(unmatched & masked_flag()).alias("unmatched_masked"),
            )
            .select(F.lit(name).alias("source_table"), "events", "unmatched", "unmatched_masked")
        )
    return reduce(DataFrame.unionByName, parts).withColumn("unmatched_share", ratio("unmatched", "events"))


def _pairs_of_sets(sets: DataFrame) -> DataFrame:
    """Expand each distinct sorted rule-id set into its (a < b) pairs, weighted by rows.

    Rows are grouped by the exact set of rules they match before pairs are
    formed, so pairs are generated once per distinct set, not once per row.
    """
    pairs = F.expr(
        "flatten(transform(sequence(1, size(ids) - 1), "
        "i -> transform(slice(ids, i + 1, size(ids) - i), b -> named_struct('rule_a', ids[i - 1], 'rule_b', b))))"
    )
    return sets.select("source_table", "rows", F.inline(pairs))


def rule_overlap(
    events: Mapping[str, DataFrame], rules: Sequence[Rule], client_id: int, window: DateWindow | None
) -> DataFrame:
    """Pairs of the client's usable rules on one table that both count some event, and how many."""
    usable = matching_rules([r for r in rules if r.client_id == client_id], events)
    parts = []
    for name, df in events.items():
        trs = sorted((r for r in usable if r.table == name), key=lambda r: r.rule_id)
        if len(trs) < 2:
            continue
        ids = F.filter(
            F.array(*[F.when(_predicate(r), F.lit(r.rule_id)) for r in trs]), lambda x: x.isNotNull()
        )
        sets = (
            _client_rows(df, client_id, window)
            .select(ids.alias("ids"))
            .where(F.size("ids") >= 2)
            .groupBy("ids")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("source_table", F.lit(name))
        )
        parts.append(_pairs_of_sets(sets))
    schema = "rule_a int, rule_b int, source_table string, shared bigint"
    if not parts:
        return next(iter(events.values())).sparkSession.createDataFrame([], schema)
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("rule_a", "rule_b", "source_table")
        .agg(F.sum("rows").cast("bigint").alias("shared"))
        .select(F.col("rule_a").cast("int"), F.col("rule_b").cast("int"), "source_table", "shared")
    )


def rule_match_volume(
    spark: SparkSession,
    events: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    window: DateWindow | None,
) -> DataFrame:
    """Counted events and masked events of every given rule, 0 for rules that count nothing."""
    usable = usable_rules(rules, events)
    counts = (
        count_by_rules(events, usable, window, full=False, by_dimension=False)
        .groupBy("rule_id")
        .agg(F.sum("total").cast("bigint").alias("events"), F.sum("masked").cast("bigint").alias("masked"))
    )
    listed = spark.createDataFrame(
        [(r.rule_id, r.status) for r in rules], "rule_id int, status string"
    )
    # Both sides hold one row per collected rule: small and of known size.
    return (
        listed.join(F.broadcast(counts), "rule_id", "left")
        .select(
            "rule_id",
            "status",
            F.coalesce("events", F.lit(0).cast("bigint")).alias("events"),
            F.coalesce("masked", F.lit(0).cast("bigint")).alias("masked"),
        )
    )


def dormant_rules(spark: SparkSession, events: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Active rules of any client whose predicate holds for none of that client's rows.

    Every row counts, whatever its date, NULL times included. Rules naming a
    table that does not exist, or whose predicate cannot be evaluated, match
    no row and are listed too.
    """
    active = [r for r in rules if r.active]
    usable = matching_rules(active, events)
    hits = count_by_rules(events, usable, None, full=False, require_time=False, by_dimension=False).select("rule_id").distinct()
    listed = spark.createDataFrame(
        [(r.rule_id, r.client_id, r.source_table, r.filter_expr) for r in active],
        "rule_id int, client_id bigint, source_table string, filter_expr string",
    )
    return listed.join(hits, "rule_id", "left_anti")
