"""Reference SQL (DuckDB dialect) for the rule-sheet jobs at their default parameters."""

from maskscope.plans.reports_sql import HADSYS1_MATCHED_EVENTS


def _blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, '\\s*'))"


def _status(p: str) -> str:
    """Rule status over columns qualified with prefix ``p`` (e.g. ``r.``)."""
    return f"""CASE
  WHEN {_blank(p + 'source_table')} AND {_blank(p + 'filter_expr')} THEN 'inactive'
  WHEN {_blank(p + 'source_table')} THEN 'missing_table'
  WHEN {_blank(p + 'filter_expr')} THEN 'missing_filter'
  WHEN {_blank(p + 'pixel_type')} OR {_blank(p + 'channel_type')} OR {_blank(p + 'channel')} THEN 'missing_label'
  WHEN {p}channel_type NOT IN ('Display', 'Paid Search', 'Hosted Tag', 'Conversions') THEN 'unknown_channel_type'
  ELSE 'active' END"""


RULE_STATUS_SQL = f"""SELECT rule_id, client_id, {_status('')} AS status,
  CASE channel_type WHEN 'Display' THEN 'site_id' WHEN 'Paid Search' THEN 'creative_size_id'
    WHEN 'Hosted Tag' THEN 'page_id' WHEN 'Conversions' THEN 'activity_type' END AS dimension_column
FROM channel_rules"""

RULE_MATCH_VOLUME_SQL = f"""WITH {HADSYS1_MATCHED_EVENTS},
per_rule AS (SELECT rule_id, sum(total) AS events, sum(masked) AS masked FROM counts GROUP BY rule_id)
SELECT r.rule_id, {_status('r.')} AS status,
  CAST(coalesce(p.events, 0) AS BIGINT) AS events, CAST(coalesce(p.masked, 0) AS BIGINT) AS masked
FROM channel_rules r LEFT JOIN per_rule p ON r.rule_id = p.rule_id
WHERE r.client_id = (SELECT client_id FROM client)"""
