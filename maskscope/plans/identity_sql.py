"""DuckDB SQL that restates the jobs of ``identity`` at their default parameters."""

from maskscope.sources.tables import EVENT_TABLES

_EVENTS = "ev AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, client_id, user_id, time, browser_version, site_id FROM {t}" for t in EVENT_TABLES
) + ")"

COOKIE_LIFETIME_COHORTS_SQL = f"""WITH {_EVENTS},
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS week
  FROM ev WHERE time IS NOT NULL AND user_id <> ''),
firsts AS (SELECT user_id, min(week) AS first_week FROM weeks GROUP BY user_id),
sizes AS (SELECT starts_with(user_id, '0-') AS masked, first_week, count(*) AS size FROM firsts GROUP BY ALL)
SELECT masked, first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS ids, count(*) / any_value(size) AS share
FROM (SELECT starts_with(user_id, '0-') AS masked, first_week, week FROM weeks JOIN firsts USING (user_id)) JOIN sizes USING (masked, first_week)
GROUP BY ALL"""

INVALID_TRAFFIC_REPORT_SQL = f"""WITH {_EVENTS},
tireless AS (SELECT DISTINCT user_id FROM (
  SELECT user_id, date_trunc('day', timezone('UTC', time)) AS day FROM ev WHERE time IS NOT NULL AND user_id <> ''
  GROUP BY ALL HAVING count(DISTINCT hour(timezone('UTC', time))) >= 12)),
judged AS (SELECT client_id, source_table, coalesce(starts_with(user_id, '0-'), false) AS masked,
  coalesce(regexp_matches(lower(browser_version), 'bot|crawler|spider|headless|curl'), false) AS agent,
  coalesce(user_id IN (SELECT user_id FROM tireless), false) AS activity FROM ev)
SELECT client_id, source_table, count(*) AS events, count(*) FILTER (agent) AS by_agent, count(*) FILTER (activity) AS by_activity,
  count(*) FILTER (agent OR activity) AS invalid, count(*) FILTER (masked) / count(*) AS masked_rate,
  coalesce(count(*) FILTER (masked AND NOT agent AND NOT activity) / nullif(count(*) FILTER (NOT agent AND NOT activity), 0), 0.0) AS valid_masked_rate
FROM judged GROUP BY client_id, source_table"""

_TOKENS = {
    "safari": "safari|ios", "chrome": "chrome|google", "firefox": "mozilla|firefox", "microsoft_ie": "edge|msie",
    "opera": "opera", "yandex": "yandex", "android": "android",
}
_BUCKETS = ", ".join(f"CASE WHEN regexp_matches(b, '{tokens}') THEN '{name}' END" for name, tokens in _TOKENS.items())

MASKED_RATE_CHANGE_DRIVERS_SQL = f"""WITH {_EVENTS},
rows AS (SELECT client_id, source_table, site_id, lower(browser_version) AS b, timezone('UTC', time) >= TIMESTAMP '2024-04-01' AS is_now,
    coalesce(starts_with(user_id, '0-'), false) AS m
  FROM ev WHERE timezone('UTC', time) >= TIMESTAMP '2024-03-01' AND timezone('UTC', time) < TIMESTAMP '2024-05-01'),
split AS (SELECT client_id, source_table, is_now, m, 'site' AS dimension, CAST(site_id AS VARCHAR) AS segment FROM rows
  UNION ALL SELECT client_id, source_table, is_now, m, 'browser', concat_ws('+', {_BUCKETS},
    CASE WHEN NOT regexp_matches(b, '{"|".join(_TOKENS.values())}') THEN 'others' END,
    CASE WHEN coalesce(b, '') = '' THEN 'no_browser' END) FROM rows),
n AS (SELECT client_id, source_table, dimension, segment, count(*) FILTER (NOT is_now) AS e0, count(*) FILTER (m AND NOT is_now) AS m0,
  count(*) FILTER (is_now) AS e1, count(*) FILTER (m AND is_now) AS m1 FROM split GROUP BY ALL),
t AS (SELECT *, sum(e0) OVER w AS a0, sum(e1) OVER w AS a1, sum(m0) OVER w AS b0, sum(m1) OVER w AS b1,
    CASE WHEN e0 > 0 THEN m0 / e0 ELSE m1 / e1 END AS r0, CASE WHEN e1 > 0 THEN m1 / e1 ELSE m0 / e0 END AS r1
  FROM n WINDOW w AS (PARTITION BY client_id, source_table, dimension))
SELECT client_id, source_table, dimension, segment, e0 AS events_before, m0 AS masked_before, e1 AS events_now, m1 AS masked_now,
  (e1 / a1 - e0 / a0) * ((r0 + r1) / 2 - (b0 / a0 + b1 / a1) / 2) AS mix_effect, (r1 - r0) * (e0 / a0 + e1 / a1) / 2 AS rate_effect
FROM t WHERE a0 > 0 AND a1 > 0"""
