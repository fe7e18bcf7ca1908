"""Reference SQL (DuckDB dialect) for the data-quality, user and registry jobs.

Each query restates the job's definition directly (DISTINCT, EXISTS, window
frames), independent of the aggregation tricks the Spark plans use.
"""

from maskscope.sources.tables import EVENT_SCHEMAS, EVENT_TABLES


def _profile(table: str) -> str:
    parts = [
        f"""SELECT '{table}' AS source_table, '{c}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE "{c}" IS NULL) AS nulls,
  count(*) FILTER (WHERE regexp_full_match(CAST("{c}" AS VARCHAR), '\\s*')) AS blanks,
  coalesce((count(*) FILTER (WHERE "{c}" IS NULL)) / nullif(count(*), 0), 0.0) AS null_rate
FROM {table}"""
        for c in EVENT_SCHEMAS[table].fieldNames()
    ]
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = "\nUNION ALL ".join(_profile(t) for t in EVENT_TABLES)


def _dups(t: str) -> str:
    return f"""SELECT '{t}' AS source_table, count(*) AS rows, count(DISTINCT event_id) AS distinct_events,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeats,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))
    - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (ingest_time) FROM {t})) AS replays,
  (SELECT count(*) FROM (SELECT event_id FROM {t} GROUP BY event_id HAVING count(*) > 1)) AS ids_repeated
FROM {t}"""


DUPLICATE_EVENTS_SQL = "\nUNION ALL ".join(_dups(t) for t in EVENT_TABLES)

ALL_EVENT_TIMES = """ev AS (
  SELECT 'impression_log' AS source_table, client_id, user_id, time, ingest_time FROM impression_log
  UNION ALL SELECT 'click_log', client_id, user_id, time, ingest_time FROM click_log
  UNION ALL SELECT 'page_visit_log', client_id, user_id, time, ingest_time FROM page_visit_log
  UNION ALL SELECT 'conversion_log', client_id, user_id, time, ingest_time FROM conversion_log
)"""

LATE_ARRIVALS_SQL = f"""WITH {ALL_EVENT_TIMES},
d AS (SELECT source_table, CAST(timezone('UTC', time) AS DATE) AS event_date,
  epoch_us(ingest_time) - epoch_us(time) AS delay FROM ev WHERE time IS NOT NULL)
SELECT source_table, event_date,
  CASE WHEN delay < 0 THEN 'negative' WHEN delay < 3600000000 THEN 'on_time'
       WHEN delay < 86400000000 THEN 'hours' ELSE 'days' END AS band,
  count(*) AS rows
FROM d GROUP BY ALL"""

USER_ID_FORMAT_AUDIT_SQL = f"""WITH {ALL_EVENT_TIMES},
c AS (SELECT source_table, user_id,
  CASE WHEN user_id IS NULL THEN 'null'
       WHEN regexp_full_match(user_id, '\\s*') THEN 'empty'
       WHEN starts_with(user_id, '0-') THEN 'masked'
       WHEN starts_with(lower(trim(user_id)), '0-') THEN 'masked_near_miss'
       WHEN starts_with(user_id, '00-') THEN 'zero_prefix'
       WHEN regexp_full_match(user_id, '[0-9]+-[0-9A-Fa-f]+') THEN 'standard'
       ELSE 'other' END AS class
  FROM ev)
SELECT source_table, class, count(*) AS rows, count(DISTINCT user_id) AS distinct_ids FROM c GROUP BY ALL"""

TRAFFIC_GAPS_SQL = f"""WITH {ALL_EVENT_TIMES},
days AS (SELECT DISTINCT client_id, source_table, CAST(timezone('UTC', time) AS DATE) AS d
  FROM ev WHERE time IS NOT NULL),
spans AS (SELECT client_id, source_table, min(d) AS lo, max(d) AS hi FROM days GROUP BY ALL),
every AS (SELECT client_id, source_table,
  CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM spans)
SELECT e.client_id, e.source_table, e.d AS gap_date FROM every e
WHERE NOT EXISTS (SELECT 1 FROM days x WHERE x.client_id = e.client_id
  AND x.source_table = e.source_table AND x.d = e.d)"""

ORPHAN_CLICKS_SQL = """WITH c AS (
  SELECT client_id, event_id,
    max(CASE WHEN impression_event_id IN (SELECT event_id FROM impression_log) THEN 0 ELSE 1 END) AS orphan
  FROM click_log WHERE impression_event_id IS NOT NULL GROUP BY client_id, event_id
)
SELECT client_id, CAST(sum(orphan) AS BIGINT) AS orphan_clicks, count(*) AS clicks
FROM c GROUP BY client_id HAVING sum(orphan) > 0"""

ORDER_DOUBLE_REPORTS_SQL = """WITH e AS (
  SELECT client_id, order_ref, event_id, arg_min_null(revenue, ingest_time) AS revenue
  FROM conversion_log WHERE order_ref IS NOT NULL GROUP BY ALL
)
SELECT client_id, order_ref, count(*) AS events, sum(coalesce(revenue, 0.0)) AS revenue_sum
FROM e GROUP BY ALL HAVING count(*) >= 2"""

REVENUE_ANOMALIES_SQL = """SELECT client_id, activity_type, count(*) AS purchases,
  count(*) FILTER (WHERE revenue IS NULL) AS null_revenue,
  count(*) FILTER (WHERE revenue < 0) AS negative_revenue,
  coalesce(sum(revenue) FILTER (WHERE revenue < 0), 0.0) AS negative_sum
FROM conversion_log WHERE lower(trim(activity_type)) = 'purchase' GROUP BY ALL"""

REGISTRY_GAPS_SQL = f"""WITH {ALL_EVENT_TIMES},
n AS (SELECT client_id, count(*) AS events FROM ev GROUP BY client_id),
ids AS (SELECT client_id FROM n UNION SELECT client_id FROM channel_rules),
c AS (SELECT i.client_id,
  EXISTS (SELECT 1 FROM advertiser a WHERE a.client_id = i.client_id) AS has_client,
  EXISTS (SELECT 1 FROM advertiser_infra f WHERE f.client_id = i.client_id) AS has_infra,
  EXISTS (SELECT 1 FROM advertiser_infra f JOIN infra_server s ON f.server_id = s.server_id
          WHERE f.client_id = i.client_id) AS resolved
  FROM ids i)
SELECT c.client_id,
  CASE WHEN NOT has_client THEN 'no_client' WHEN NOT has_infra THEN 'no_infra' ELSE 'unknown_server' END AS reason,
  coalesce(n.events, 0) AS events
FROM c LEFT JOIN n ON c.client_id = n.client_id
WHERE NOT has_client OR NOT resolved"""

CLIENT_CODE_COLLISIONS_SQL = """WITH k AS (
  SELECT lower(trim(client_code)) AS code_key, client_id, client_code,
    client_code <> trim(client_code) AS padded
  FROM advertiser WHERE client_code IS NOT NULL
)
SELECT code_key, list(client_id ORDER BY client_id, client_code) AS client_ids,
  list(client_code ORDER BY client_id, client_code) AS codes
FROM k GROUP BY code_key HAVING count(*) >= 2 OR bool_or(padded)"""

CLIENT_REGISTRY_SQL = """SELECT a.client_id, a.client_name, a.client_code, s.server_id, s.region
FROM advertiser a JOIN advertiser_infra i ON a.client_id = i.client_id
JOIN infra_server s ON i.server_id = s.server_id"""

CLIENT_RESOLVE_SQL = """SELECT a.client_id, a.client_name, s.server_id, s.region
FROM advertiser a JOIN advertiser_infra i ON a.client_id = i.client_id
JOIN infra_server s ON i.server_id = s.server_id
WHERE lower(a.client_code) = lower('velsys1')
ORDER BY a.client_id, s.server_id LIMIT 1"""

SITE_NAMES_SQL = "SELECT DISTINCT site_id, site FROM site_lookup"

SITE_NAME_CONFLICTS_SQL = """SELECT site_id, list_sort(list(DISTINCT site)) AS names, count(DISTINCT site) AS n_names
FROM site_lookup WHERE site IS NOT NULL GROUP BY site_id HAVING count(DISTINCT site) >= 2"""

SHARED_SITE_NAMES_SQL = """SELECT site, list_sort(list(DISTINCT site_id)) AS site_ids, count(DISTINCT site_id) AS n_ids
FROM site_lookup WHERE site IS NOT NULL GROUP BY site HAVING count(DISTINCT site_id) >= 2"""

UNKNOWN_SITES_SQL = """WITH ev AS (
  SELECT site_id, 1 AS imp, 0 AS clk, user_id FROM impression_log WHERE site_id IS NOT NULL
  UNION ALL SELECT site_id, 0, 1, user_id FROM click_log WHERE site_id IS NOT NULL
)
SELECT site_id, CAST(sum(imp) AS BIGINT) AS impressions, CAST(sum(clk) AS BIGINT) AS clicks,
  count(*) FILTER (WHERE starts_with(user_id, '0-')) AS masked
FROM ev WHERE site_id NOT IN (SELECT site_id FROM site_lookup WHERE site IS NOT NULL)
GROUP BY site_id"""

DISTINCT_USERS_BY_TABLE_SQL = f"""WITH {ALL_EVENT_TIMES}
SELECT client_id, source_table, count(DISTINCT user_id) AS users,
  count(DISTINCT user_id) FILTER (WHERE starts_with(user_id, '0-')) AS masked_users,
  count(*) AS rows
FROM ev GROUP BY ALL"""

USER_FREQUENCY_SQL = f"""WITH {ALL_EVENT_TIMES},
u AS (SELECT source_table, user_id, count(*) AS n FROM ev
  WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY ALL)
SELECT source_table, starts_with(user_id, '0-') AS masked,
  CASE WHEN n <= 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 20 THEN '6-20'
       WHEN n <= 100 THEN '21-100' ELSE '101+' END AS band,
  count(*) AS users, CAST(sum(n) AS BIGINT) AS events
FROM u GROUP BY ALL"""

TOP_PUBLISHERS_MASKED_SQL = """WITH s AS (
  SELECT client_id, site_id, count(*) FILTER (WHERE starts_with(user_id, '0-')) AS masked,
    count(*) AS impressions
  FROM impression_log WHERE site_id IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY masked DESC, site_id) AS rank
  FROM s WHERE masked > 0)
SELECT client_id, CAST(rank AS INTEGER) AS rank, site_id, masked, impressions FROM r WHERE rank <= 10"""

CLICK_THROUGH_BY_SITE_SQL = """WITH ev AS (
  SELECT site_id, coalesce(starts_with(user_id, '0-'), false) AS masked, 1 AS imp, 0 AS clk
  FROM impression_log WHERE site_id IS NOT NULL
  UNION ALL SELECT site_id, coalesce(starts_with(user_id, '0-'), false), 0, 1
  FROM click_log WHERE site_id IS NOT NULL
)
SELECT site_id, masked, CAST(sum(imp) AS BIGINT) AS impressions, CAST(sum(clk) AS BIGINT) AS clicks,
  sum(clk) / nullif(sum(imp), 0) AS ctr
FROM ev GROUP BY ALL"""

ATTRIBUTABLE_CONVERSIONS_SQL = """WITH ranked AS (
  SELECT event_id, client_id, user_id, time,
    row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, client_id, user_id, time) AS k
  FROM conversion_log WHERE time IS NOT NULL AND user_id IS NOT NULL
),
c AS (SELECT * FROM ranked WHERE k = 1),
a AS (SELECT c.client_id, starts_with(c.user_id, '0-') AS masked,
  EXISTS (SELECT 1 FROM click_log k WHERE k.client_id = c.client_id AND k.user_id = c.user_id
    AND k.time <= c.time AND k.time >= c.time - INTERVAL 30 DAY) AS attributable
  FROM c)
SELECT client_id, masked, count(*) AS conversions, count(*) FILTER (WHERE attributable) AS attributable,
  (count(*) FILTER (WHERE attributable)) / count(*) AS share
FROM a GROUP BY ALL"""
