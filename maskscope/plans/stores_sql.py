"""Reference SQL (DuckDB dialect) for the store-maintaining jobs at default parameters."""

from maskscope.plans.reports_sql import HADSYS1_MATCHED_TEMPLATE
from maskscope.sources.tables import EVENT_TABLES

# Per-day counts of client hadsys1's rules over all dates: what both the
# incremental store and the upserted store must end up holding.
DAILY_RULE_COUNTS_SQL = f"""WITH {HADSYS1_MATCHED_TEMPLATE.replace("{when}", "time IS NOT NULL")}
SELECT CAST(timezone('UTC', f.time) AS DATE) AS event_date, f.rule_id, f.dimension_id,
  count(*) AS total, count(*) FILTER (WHERE f.m) AS masked
FROM flagged f JOIN active_rules r ON r.rule_id = f.rule_id
GROUP BY ALL"""

EVENT_DEDUP_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS source_table, count(*) AS rows_in, count(DISTINCT event_id) AS rows_out, "
    f"count(*) - count(DISTINCT event_id) AS dropped FROM {t}"
    for t in EVENT_TABLES
)


def _ingest(t: str) -> str:
    return f"""SELECT '{t}' AS source_table,
  CASE WHEN bad THEN CAST(timezone('UTC', ingest_time) AS DATE) ELSE CAST(timezone('UTC', time) AS DATE) END
    AS event_date, bad
FROM (SELECT time, ingest_time,
  (event_id IS NULL OR client_id IS NULL OR time IS NULL OR time < TIMESTAMPTZ '2024-01-01 00:00:00+00'
   OR time > ingest_time) AS bad FROM {t})"""


EVENT_INGEST_SQL = f"""WITH x AS ({" UNION ALL ".join(_ingest(t) for t in EVENT_TABLES)})
SELECT source_table, event_date, count(*) FILTER (WHERE NOT bad) AS accepted,
  count(*) FILTER (WHERE bad) AS quarantined
FROM x GROUP BY ALL"""
