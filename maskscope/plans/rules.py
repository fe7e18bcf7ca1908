"""Jobs about the rule sheet: status, predicate checks, coverage, overlap and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maskscope.operators import coverage as CV
from maskscope.operators.counts import DateWindow
from maskscope.operators.rules import collect_rules
from maskscope.operators.rules import rule_status as rule_status_frame
from maskscope.plans.reports import DEFAULT_CLIENT, DEFAULT_END, DEFAULT_START, client_rules
from maskscope.sources.tables import table_source


def rule_status(spark: SparkSession, root: str | None) -> DataFrame:
    """Every rule with its status and the event column it reports on."""
    return rule_status_frame(table_source(spark, root).rules())


def rule_predicate_check(spark: SparkSession, root: str | None) -> DataFrame:
    """Active rules whose table is unknown or whose predicate cannot run."""
    src = table_source(spark, root)
    return CV.predicate_check(spark, collect_rules(src.rules()), src.events())


def _client(spark, root, client_code):
    src = table_source(spark, root)
    client_id, rules = client_rules(src, client_code)
    if client_id is None:
        raise LookupError(f"no client matches code {client_code!r}")
    return src, client_id, rules


def unmatched_events(
    spark: SparkSession, root: str | None, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """The client's events in the window that no active rule counts, per event table."""
    src, client_id, rules = _client(spark, root, client_code)
    return CV.unmatched_events(src.events(), rules, client_id, DateWindow.of(start, end))


def rule_overlap(
    spark: SparkSession, root: str | None, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Pairs of the client's active rules that count the same events."""
    src, client_id, rules = _client(spark, root, client_code)
    return CV.rule_overlap(src.events(), rules, client_id, DateWindow.of(start, end))


def rule_match_volume(
    spark: SparkSession, root: str | None, client_code=DEFAULT_CLIENT, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Events counted by each of the client's rules in the window, 0 where none."""
    src, _, rules = _client(spark, root, client_code)
    return CV.rule_match_volume(spark, src.events(), rules, DateWindow.of(start, end))


def dormant_rules(spark: SparkSession, root: str | None) -> DataFrame:
    """Active rules of any client that match none of that client's events."""
    src = table_source(spark, root)
    return CV.dormant_rules(spark, src.events(), collect_rules(src.rules()))
