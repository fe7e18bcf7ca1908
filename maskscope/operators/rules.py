"""Channel rules: validation, status and the dimension each rule reports on.

A rule sheet row names an event table and a SQL predicate over that table's
columns. The sheet is configuration, a few hundred rows per deployment, so the
rules are collected to the driver once to build Spark ``Column``s; the events
they count never leave the executors.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskscope.functions.definitions import STANDARD, Definitions
from maskscope.functions.flags import is_blank

# Rule statuses in the order they are tested; the first that applies wins.
STATUSES = (
    "inactive",
    "missing_table",
    "missing_filter",
    "missing_label",
    "unknown_channel_type",
    "active",
)


def status_column(definitions: Definitions = STANDARD) -> Column:
    """Why a rule can or cannot be counted, as one of ``STATUSES``."""
    table_blank = is_blank("source_table")
    filter_blank = is_blank("filter_expr")
    label_blank = is_blank("pixel_type") | is_blank("channel_type") | is_blank("channel")
    return (
        F.when(table_blank & filter_blank, "inactive")
        .when(table_blank, "missing_table")
        .when(filter_blank, "missing_filter")
        .when(label_blank, "missing_label")
        .when(~F.col("channel_type").isin(*definitions.dimension_columns), "unknown_channel_type")
        .otherwise("active")
    )


def dimension_column(definitions: Definitions = STANDARD) -> Column:
    """Name of the event column a rule's channel type reports on, NULL if unknown."""
    expr = F.lit(None).cast("string")
    for ctype, col in reversed(list(definitions.dimension_columns.items())):
        expr = F.when(F.col("channel_type") == ctype, col).otherwise(expr)
    return expr


def rule_status(rules: DataFrame) -> DataFrame:
    """One row per rule row: ``rule_id, client_id, status, dimension_column``."""
    return rules.select(
        F.col("rule_id").cast("int").alias("rule_id"),
        F.col("client_id").cast("bigint").alias("client_id"),
        status_column().alias("status"),
        dimension_column().alias("dimension_column"),
    )


@dataclass(frozen=True)
class Rule:
    """One row of the rule sheet, with its status."""

    rule_id: int
    client_id: int
    pixel_type: str | None
    channel_type: str | None
    channel: str | None
    source_table: str | None
    filter_expr: str | None
    status: str

    @property
    def table(self) -> str | None:
        """The event table the rule counts; names match in any case."""
        return self.source_table.lower() if self.source_table is not None else None

    @property
    def active(self) -> bool:
        return self.status == "active"


def collect_rules(rules: DataFrame, client_ids: list[int] | None = None, definitions: Definitions = STANDARD) -> list[Rule]:
    """Bring the rule sheet (optionally one client's part of it) to the driver.

    The sheet is small configuration; its rows become expressions of the plan.
    """
    df = rules
    if client_ids is not None:
        df = df.where(F.col("client_id").isin(*client_ids))
    return as_rules(rule_rows(df, definitions).collect())


def rule_rows(rules: DataFrame, definitions: Definitions = STANDARD) -> DataFrame:
    """The rule sheet typed, with each rule's status: the fields of ``Rule``."""
    return rules.select(
        F.col("rule_id").cast("int").alias("rule_id"),
        F.col("client_id").cast("bigint").alias("client_id"),
        "pixel_type",
        "channel_type",
        "channel",
        "source_table",
        "filter_expr",
        status_column(definitions).alias("status"),
    )


def as_rules(rows) -> list[Rule]:
    """Collected ``rule_rows`` as ``Rule``s in rule-id order."""
    return sorted((Rule(**r.asDict()) for r in rows), key=lambda r: r.rule_id)


def rules_frame(spark, rules: list[Rule]) -> DataFrame:
    """A small DataFrame of rule labels, built from collected rules."""
    schema = T.StructType(
        [
            T.StructField("rule_id", T.IntegerType()),
            T.StructField("client_id", T.LongType()),
            T.StructField("pixel_type", T.StringType()),
            T.StructField("channel_type", T.StringType()),
            T.StructField("channel", T.StringType()),
            T.StructField("source_table", T.StringType()),
            T.StructField("filter_expr", T.StringType()),
            T.StructField("status", T.StringType()),
        ]
    )
    rows = [
        (r.rule_id, r.client_id, r.pixel_type, r.channel_type, r.channel, r.source_table, r.filter_expr, r.status)
        for r in rules
    ]
    return spark.createDataFrame(rows, schema)


def predicate_problem(table: DataFrame, rule: Rule, definitions: Definitions = STANDARD) -> str | None:
    """Check a rule's predicate against its event table without running a job.

    Returns ``"invalid_filter"`` when the text does not parse, names a missing
    column or is not boolean, ``"missing_dimension"`` when only the column the
    rule reports on is absent; else None.
    Only the analyser runs here, on the driver.
    """
    try:
        pred = F.expr(rule.filter_expr)
        analysed = table.select(pred.alias("predicate"))
        if not isinstance(analysed.schema["predicate"].dataType, T.BooleanType):
            return "invalid_filter"
        table.where(pred).schema
    except Exception:
        return "invalid_filter"
    if definitions.dimension(rule.channel_type) not in (None, *table.columns):
        return "missing_dimension"
    return None


class InvalidRulesError(ValueError):
    """Raised when a run is asked to count rules that cannot be counted."""

    def __init__(self, problems: dict[int, str]):
        self.problems = dict(sorted(problems.items()))
        listed = ", ".join(f"rule {rid}: {why}" for rid, why in self.problems.items())
        super().__init__(f"{len(self.problems)} rule(s) cannot be counted: {listed}")


def predicate_problems(table: DataFrame, rules: list[Rule], definitions: Definitions = STANDARD) -> dict[int, str]:
    """``predicate_problem`` for many rules of one table, analysing them together.

    All predicates are analysed in one projection and one filter; only when
    that fails is each rule analysed on its own to find the culprits.
    """
    if not rules:
        return {}
    try:
        preds = [F.expr(r.filter_expr) for r in rules]
        analysed = table.select(*[p.alias(f"p{i}") for i, p in enumerate(preds)])
        types = [f.dataType for f in analysed.schema.fields]
        table.where(reduce(operator.and_, preds)).schema
    except Exception:
        return {r.rule_id: why for r in rules if (why := predicate_problem(table, r, definitions))}
    problems = {}
    for r, t in zip(rules, types):
        if not isinstance(t, T.BooleanType):
            problems[r.rule_id] = "invalid_filter"
        elif definitions.dimension(r.channel_type) not in (None, *table.columns):
            problems[r.rule_id] = "missing_dimension"
    return problems


def rule_problems(rules: list[Rule], events: dict[str, DataFrame], definitions: Definitions = STANDARD) -> dict[int, str]:
    """Every rule that cannot be counted, with the reason (status or predicate check)."""
    problems: dict[int, str] = {}
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if not r.active:
            problems[r.rule_id] = r.status
        elif r.table not in events:
            problems[r.rule_id] = "unknown_table"
        else:
            by_table.setdefault(r.table, []).append(r)
    for table, trs in by_table.items():
        problems.update(predicate_problems(events[table], trs, definitions))
    return problems
