"""Reference SQL (DuckDB dialect) for the exact trend and browser-string jobs."""

from maskscope.plans.quality_sql import ALL_EVENT_TIMES

_DAILY = f"""{ALL_EVENT_TIMES},
daily AS (
  SELECT client_id, source_table, CAST(timezone('UTC', time) AS DATE) AS event_date, count(*) AS events,
    count(*) FILTER (WHERE starts_with(user_id, '0-')) AS masked
  FROM ev WHERE time IS NOT NULL GROUP BY ALL
)"""

MASKED_RATE_DAILY_CHANGE_SQL = f"""WITH {_DAILY},
r AS (SELECT client_id, source_table, event_date, masked / events AS masked_rate FROM daily)
SELECT a.client_id, a.source_table, a.event_date, a.masked_rate, a.masked_rate - b.masked_rate AS change,
  abs(a.masked_rate - b.masked_rate) >= 0.10 AS jump
FROM r a JOIN r b ON a.client_id = b.client_id AND a.source_table = b.source_table
  AND b.event_date = a.event_date - INTERVAL 1 DAY"""

MASKED_RATE_ROLLING_7D_SQL = f"""WITH {_DAILY},
t AS (SELECT source_table, event_date, sum(events) AS events, sum(masked) AS masked FROM daily GROUP BY ALL),
span AS (SELECT source_table, min(event_date) AS lo, max(event_date) AS hi FROM t GROUP BY ALL),
cal AS (SELECT source_table,
  CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS event_date
  FROM span),
w AS (
  SELECT c.source_table, c.event_date,
    (SELECT coalesce(sum(events), 0) FROM t WHERE t.source_table = c.source_table
      AND t.event_date BETWEEN c.event_date - INTERVAL 6 DAY AND c.event_date) AS events_7d,
    (SELECT coalesce(sum(masked), 0) FROM t WHERE t.source_table = c.source_table
      AND t.event_date BETWEEN c.event_date - INTERVAL 6 DAY AND c.event_date) AS masked_7d
  FROM cal c
)
SELECT source_table, event_date, CAST(events_7d AS BIGINT) AS events_7d, CAST(masked_7d AS BIGINT) AS masked_7d,
  coalesce(masked_7d / nullif(events_7d, 0), 0.0) AS rate_7d
FROM w"""

MASKED_RATE_ANOMALY_DAYS_SQL = f"""WITH {_DAILY},
t AS (SELECT source_table, event_date, sum(masked) / sum(events) AS rate FROM daily GROUP BY ALL),
s AS (SELECT source_table, avg(rate) AS mean, stddev_pop(rate) AS sd FROM t GROUP BY ALL)
SELECT t.source_table, t.event_date, t.rate, (t.rate - s.mean) / s.sd AS z
FROM t JOIN s USING (source_table) WHERE s.sd > 0 AND abs(t.rate - s.mean) > 3 * s.sd"""

_BROWSERS = """ev AS (
  SELECT browser_version, user_id FROM impression_log
  UNION ALL SELECT browser_version, user_id FROM click_log
  UNION ALL SELECT browser_version, user_id FROM page_visit_log
  UNION ALL SELECT browser_version, user_id FROM conversion_log
),
v AS (SELECT browser_version, count(*) AS events,
  count(*) FILTER (WHERE starts_with(user_id, '0-')) AS masked FROM ev GROUP BY ALL),
f AS (SELECT *, lower(browser_version) AS b FROM v),
g AS (SELECT browser_version, events, masked,
  coalesce(contains(b, 'safari') OR contains(b, 'ios'), false) AS safari,
  coalesce(contains(b, 'chrome') OR contains(b, 'google'), false) AS chrome,
  coalesce(contains(b, 'mozilla') OR contains(b, 'firefox'), false) AS firefox,
  coalesce(contains(b, 'edge') OR contains(b, 'msie'), false) AS microsoft_ie,
  coalesce(contains(b, 'opera'), false) AS opera,
  coalesce(contains(b, 'yandex'), false) AS yandex,
  coalesce(contains(b, 'android'), false) AS android,
  (browser_version IS NOT NULL AND NOT (contains(b, 'safari') OR contains(b, 'ios') OR contains(b, 'chrome')
    OR contains(b, 'google') OR contains(b, 'mozilla') OR contains(b, 'firefox') OR contains(b, 'edge')
    OR contains(b, 'msie') OR contains(b, 'opera') OR contains(b, 'yandex') OR contains(b, 'android'))) AS others,
  (browser_version IS NULL OR length(browser_version) = 0) AS no_browser
  FROM f)"""

BROWSER_BUCKET_MAP_SQL = f"""WITH {_BROWSERS}
SELECT browser_version,
  list_filter([CASE WHEN safari THEN 'safari' END, CASE WHEN chrome THEN 'chrome' END,
    CASE WHEN firefox THEN 'firefox' END, CASE WHEN microsoft_ie THEN 'microsoft_ie' END,
    CASE WHEN opera THEN 'opera' END, CASE WHEN yandex THEN 'yandex' END,
    CASE WHEN android THEN 'android' END, CASE WHEN others THEN 'others' END,
    CASE WHEN no_browser THEN 'no_browser' END], lambda x: x IS NOT NULL) AS buckets,
  events
FROM g"""

UNBUCKETED_BROWSERS_SQL = f"""WITH {_BROWSERS},
c AS (SELECT browser_version, events, masked FROM g WHERE others),
r AS (SELECT row_number() OVER (ORDER BY events DESC, browser_version) AS rank, * FROM c)
SELECT CAST(rank AS INTEGER) AS rank, browser_version, events, masked FROM r WHERE rank <= 20"""
