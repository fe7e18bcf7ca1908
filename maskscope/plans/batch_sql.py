"""Reference SQL (DuckDB dialect) for the single-client batch jobs at default parameters."""

from maskscope.plans.reports_sql import HADSYS1_MATCHED_TEMPLATE


WINDOW_COMPARISON_SQL = f"""WITH {HADSYS1_MATCHED_TEMPLATE.replace("{when}", "time >= TIMESTAMPTZ '2024-02-05 00:00:00+00' AND time < TIMESTAMPTZ '2024-04-09 00:00:00+00'")},
p AS (
  SELECT r.source_table, r.channel,
    CASE WHEN f.time >= TIMESTAMPTZ '2024-03-08 00:00:00+00' THEN 'now' ELSE 'before' END AS period, f.m
  FROM flagged f JOIN active_rules r ON r.rule_id = f.rule_id
),
g AS (
  SELECT source_table, channel,
    count(*) FILTER (WHERE period = 'before') AS total_before,
    count(*) FILTER (WHERE period = 'before' AND m) AS masked_before,
    count(*) FILTER (WHERE period = 'now') AS total_now,
    count(*) FILTER (WHERE period = 'now' AND m) AS masked_now
  FROM p GROUP BY ALL
)
SELECT source_table, channel, total_before,
  coalesce(masked_before / nullif(total_before, 0), 0.0) AS masked_rate_before,
  total_now, coalesce(masked_now / nullif(total_now, 0), 0.0) AS masked_rate_now,
  coalesce(masked_now / nullif(total_now, 0), 0.0) - coalesce(masked_before / nullif(total_before, 0), 0.0) AS delta
FROM g"""

CHANNEL_TREND_WEEKLY_SQL = f"""WITH {HADSYS1_MATCHED_TEMPLATE.replace("{when}", "time IS NOT NULL")},
p AS (
  SELECT r.source_table, r.channel,
    CAST(date_trunc('week', CAST(timezone('UTC', f.time) AS DATE)) AS DATE) AS week, f.m
  FROM flagged f JOIN active_rules r ON r.rule_id = f.rule_id
)
SELECT source_table, channel, week, count(*) AS total, count(*) FILTER (WHERE m) AS masked,
  (count(*) FILTER (WHERE m)) / count(*) AS masked_rate
FROM p GROUP BY ALL"""
