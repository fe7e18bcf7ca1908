"""Reference SQL (DuckDB dialect) for the rule-free breakdown jobs."""

# All four event tables stacked with their name; time stays a UTC instant.
ALL_EVENTS = """ev AS (
  SELECT 'impression_log' AS source_table, client_id, user_id, browser_version, time FROM impression_log
  UNION ALL SELECT 'click_log', client_id, user_id, browser_version, time FROM click_log
  UNION ALL SELECT 'page_visit_log', client_id, user_id, browser_version, time FROM page_visit_log
  UNION ALL SELECT 'conversion_log', client_id, user_id, browser_version, time FROM conversion_log
)"""

# events, masked and masked_rate over the rows of a group.
MASKED_COUNTERS = """count(*) AS events,
  count(*) FILTER (WHERE starts_with(user_id, '0-')) AS masked,
  count(*) FILTER (WHERE starts_with(user_id, '0-')) / count(*) AS masked_rate"""

MASKED_RATE_BY_CLIENT_TABLE_SQL = f"""WITH {ALL_EVENTS}
SELECT client_id, source_table, {MASKED_COUNTERS} FROM ev GROUP BY client_id, source_table"""

MASKED_RATE_BY_DAY_SQL = f"""WITH {ALL_EVENTS}
SELECT source_table, CAST(timezone('UTC', time) AS DATE) AS event_date, {MASKED_COUNTERS}
FROM ev WHERE time IS NOT NULL GROUP BY ALL"""

MASKED_RATE_BY_HOUR_OF_DAY_SQL = f"""WITH {ALL_EVENTS}
SELECT source_table, CAST(hour(timezone('UTC', time)) AS INTEGER) AS hour, {MASKED_COUNTERS}
FROM ev WHERE time IS NOT NULL GROUP BY ALL"""

MASKED_RATE_BY_BROWSER_BUCKET_SQL = f"""WITH {ALL_EVENTS},
f AS (
  SELECT source_table, coalesce(starts_with(user_id, '0-'), false) AS m, browser_version AS raw,
    lower(browser_version) AS b FROM ev
),
g AS (
  SELECT source_table, m,
    coalesce(contains(b, 'safari') OR contains(b, 'ios'), false) AS safari,
    coalesce(contains(b, 'chrome') OR contains(b, 'google'), false) AS chrome,
    coalesce(contains(b, 'mozilla') OR contains(b, 'firefox'), false) AS firefox,
    coalesce(contains(b, 'edge') OR contains(b, 'msie'), false) AS microsoft_ie,
    coalesce(contains(b, 'opera'), false) AS opera,
    coalesce(contains(b, 'yandex'), false) AS yandex,
    coalesce(contains(b, 'android'), false) AS android,
    coalesce(NOT (contains(b, 'safari') OR contains(b, 'ios') OR contains(b, 'chrome')
      OR contains(b, 'google') OR contains(b, 'mozilla') OR contains(b, 'firefox')
      OR contains(b, 'edge') OR contains(b, 'msie') OR contains(b, 'opera')
      OR contains(b, 'yandex') OR contains(b, 'android')), false) AS others,
    (raw IS NULL OR length(raw) = 0) AS no_browser
  FROM f
),
long AS (
  SELECT source_table, m, 'safari' AS bucket, safari AS hit FROM g
  UNION ALL SELECT source_table, m, 'chrome', chrome FROM g
  UNION ALL SELECT source_table, m, 'firefox', firefox FROM g
  UNION ALL SELECT source_table, m, 'microsoft_ie', microsoft_ie FROM g
  UNION ALL SELECT source_table, m, 'opera', opera FROM g
  UNION ALL SELECT source_table, m, 'yandex', yandex FROM g
  UNION ALL SELECT source_table, m, 'android', android FROM g
  UNION ALL SELECT source_table, m, 'others', others FROM g
  UNION ALL SELECT source_table, m, 'no_browser', no_browser FROM g
),
rows AS (SELECT source_table, count(*) AS n FROM ev GROUP BY source_table),
agg AS (
  SELECT source_table, bucket, count(*) FILTER (WHERE hit) AS events,
    count(*) FILTER (WHERE hit AND m) AS masked
  FROM long GROUP BY source_table, bucket
)
SELECT a.source_table, a.bucket, a.events, a.masked,
  coalesce(a.events / nullif(r.n, 0), 0.0) AS share,
  coalesce(a.masked / nullif(a.events, 0), 0.0) AS masked_rate
FROM agg a JOIN rows r USING (source_table)"""

MASKED_RATE_BY_COUNTRY_SQL = f"""SELECT
  CASE WHEN upper(trim(country_code)) IS NULL OR upper(trim(country_code)) = '' THEN 'UNKNOWN'
       ELSE upper(trim(country_code)) END AS country, {MASKED_COUNTERS}
FROM impression_log GROUP BY 1"""

MASKED_RATE_BY_CAMPAIGN_SQL = f"""WITH ev AS (
  SELECT client_id, campaign_id, 'impression_log' AS source_table, user_id FROM impression_log
  UNION ALL SELECT client_id, campaign_id, 'click_log', user_id FROM click_log
)
SELECT client_id, campaign_id, source_table, {MASKED_COUNTERS} FROM ev GROUP BY ALL"""

MASKED_RATE_BY_CREATIVE_SIZE_SQL = f"""WITH ev AS (
  SELECT 'impression_log' AS source_table, creative_size_id, user_id FROM impression_log
  UNION ALL SELECT 'click_log', creative_size_id, user_id FROM click_log
)
SELECT source_table, creative_size_id, {MASKED_COUNTERS} FROM ev GROUP BY ALL"""

MASKED_RATE_BY_PLACEMENT_SQL = f"""WITH ev AS (
  SELECT client_id, placement_id, 'impression_log' AS source_table, user_id FROM impression_log
  UNION ALL SELECT client_id, placement_id, 'click_log', user_id FROM click_log
)
SELECT client_id, placement_id, source_table, {MASKED_COUNTERS} FROM ev GROUP BY ALL"""

MASKED_RATE_BY_REFERRER_HOST_SQL = f"""WITH ev AS (
  SELECT 'impression_log' AS source_table, referrer_url, user_id FROM impression_log
  UNION ALL SELECT 'page_visit_log', referrer_url, user_id FROM page_visit_log
),
h AS (
  SELECT source_table, user_id,
    lower(regexp_extract(referrer_url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS host
  FROM ev
)
SELECT source_table, CASE WHEN host IS NULL OR host = '' THEN 'UNKNOWN' ELSE host END AS referrer_host,
  {MASKED_COUNTERS}
FROM h GROUP BY ALL"""

MASKED_RATE_BY_PAGE_SQL = f"""SELECT client_id, page_id, {MASKED_COUNTERS}
FROM page_visit_log GROUP BY ALL"""

MASKED_RATE_BY_ACTIVITY_TYPE_SQL = f"""SELECT client_id, activity_type AS activity, {MASKED_COUNTERS}
FROM conversion_log GROUP BY ALL"""

MASKED_RATE_BY_SITE_SQL = """WITH ev AS (
  SELECT site_id, 1 AS imp, 0 AS clk, user_id FROM impression_log
  UNION ALL SELECT site_id, 0, 1, user_id FROM click_log
),
t AS (
  SELECT site_id, sum(imp) AS impressions, sum(clk) AS clicks,
    count(*) FILTER (WHERE imp = 1 AND starts_with(user_id, '0-')) AS masked_impressions,
    count(*) FILTER (WHERE clk = 1 AND starts_with(user_id, '0-')) AS masked_clicks
  FROM ev GROUP BY site_id
),
n AS (
  SELECT site_id, list_sort(list(DISTINCT site)) AS site_names
  FROM site_lookup WHERE site IS NOT NULL GROUP BY site_id
)
SELECT t.site_id, coalesce(n.site_names, CAST([] AS VARCHAR[])) AS site_names,
  CAST(t.impressions AS BIGINT) AS impressions, CAST(t.clicks AS BIGINT) AS clicks,
  CAST(t.masked_impressions AS BIGINT) AS masked_impressions,
  CAST(t.masked_clicks AS BIGINT) AS masked_clicks,
  (t.masked_impressions + t.masked_clicks) / (t.impressions + t.clicks) AS masked_rate
FROM t LEFT JOIN n ON t.site_id = n.site_id"""

MASKED_SHARE_BY_REGION_SQL = f"""WITH {ALL_EVENTS},
regions AS (
  SELECT DISTINCT i.client_id, coalesce(s.region, 'UNASSIGNED') AS region
  FROM advertiser_infra i JOIN infra_server s ON i.server_id = s.server_id
),
tagged AS (
  SELECT coalesce(r.region, 'UNASSIGNED') AS region, e.source_table, e.user_id
  FROM ev e LEFT JOIN regions r ON e.client_id = r.client_id
)
SELECT region, source_table, {MASKED_COUNTERS} FROM tagged GROUP BY ALL"""
