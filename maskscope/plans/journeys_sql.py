"""DuckDB SQL that restates the jobs of ``journeys`` at their default parameters."""

_USERS = """SELECT DISTINCT client_id, user_id, time FROM {table}
  WHERE time >= TIMESTAMP '2024-03-08' AND time < TIMESTAMP '2024-04-09' AND user_id <> '' AND NOT starts_with(user_id, '0-')"""

USER_FUNNEL_SQL = f"""WITH s1 AS (SELECT client_id, user_id, min(time) AS t FROM ({_USERS.format(table="impression_log")}) GROUP BY ALL),
s2 AS (SELECT e.client_id, e.user_id, min(e.time) AS t FROM ({_USERS.format(table="click_log")}) e
  JOIN s1 ON e.client_id = s1.client_id AND e.user_id = s1.user_id AND e.time >= s1.t GROUP BY ALL),
s3 AS (SELECT e.client_id, e.user_id, min(e.time) AS t FROM ({_USERS.format(table="page_visit_log")}) e
  JOIN s2 ON e.client_id = s2.client_id AND e.user_id = s2.user_id AND e.time >= s2.t GROUP BY ALL),
s4 AS (SELECT e.client_id, e.user_id, min(e.time) AS t FROM ({_USERS.format(table="conversion_log")}) e
  JOIN s3 ON e.client_id = s3.client_id AND e.user_id = s3.user_id AND e.time >= s3.t GROUP BY ALL),
reached AS (SELECT 1 AS stage, client_id FROM s1 UNION ALL SELECT 2, client_id FROM s2
  UNION ALL SELECT 3, client_id FROM s3 UNION ALL SELECT 4, client_id FROM s4)
SELECT client_id, CAST(stage AS INTEGER) AS stage, count(reached.stage) AS users,
  count(reached.stage) / (SELECT count(*) FROM s1 WHERE s1.client_id = c.client_id) AS share
FROM (SELECT DISTINCT client_id FROM s1) c CROSS JOIN range(1, 5) r(stage) LEFT JOIN reached USING (client_id, stage)
GROUP BY client_id, stage"""

CLICK_IDENTITY_LOSS_SQL = """WITH clicks AS (
  SELECT DISTINCT client_id, event_id, user_id, impression_event_id FROM click_log WHERE impression_event_id IS NOT NULL),
served AS (SELECT DISTINCT event_id AS served_event, user_id AS served_id FROM impression_log),
compared AS (
  SELECT client_id, CASE WHEN served_event IS NULL THEN 'no_impression'
    WHEN coalesce(user_id, '') = '' OR coalesce(served_id, '') = '' THEN 'no_id'
    WHEN starts_with(user_id, '0-') AND starts_with(served_id, '0-') THEN 'masked_both'
    WHEN starts_with(user_id, '0-') THEN 'lost' WHEN starts_with(served_id, '0-') THEN 'regained'
    WHEN user_id = served_id THEN 'same' ELSE 'changed' END AS outcome
  FROM clicks LEFT JOIN served ON served_event = impression_event_id)
SELECT client_id, outcome, count(*) AS comparisons, count(*) / sum(count(*)) OVER (PARTITION BY client_id) AS share
FROM compared GROUP BY client_id, outcome"""
