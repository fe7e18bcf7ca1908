"""Reference SQL (DuckDB dialect) for the report jobs at their default parameters.

Client ``hadsys1`` over 2024-03-08..2024-04-08. The shared-scan Spark plan is
checked against a deliberately different formulation: one filtered SELECT per
rule of that client, stacked with UNION ALL and counted once. The rule
predicates below are the rule sheet's own text for that client's rules 1-11.
"""

_WINDOW = "time >= TIMESTAMPTZ '2024-03-08 00:00:00+00' AND time < TIMESTAMPTZ '2024-04-09 00:00:00+00'"

# Events each rule of client hadsys1 counts, one SELECT per rule; {when} is the
# time condition (the report window by default).
HADSYS1_MATCHED_TEMPLATE = """
client AS (SELECT min(client_id) AS client_id FROM advertiser WHERE lower(client_code) = 'hadsys1'),
win_impression AS (SELECT * FROM impression_log WHERE client_id = (SELECT client_id FROM client)
  AND {when}),
win_click AS (SELECT * FROM click_log WHERE client_id = (SELECT client_id FROM client)
  AND {when}),
win_page_visit AS (SELECT * FROM page_visit_log WHERE client_id = (SELECT client_id FROM client)
  AND {when}),
win_conversion AS (SELECT * FROM conversion_log WHERE client_id = (SELECT client_id FROM client)
  AND {when}),
matched AS (
  SELECT 1 AS rule_id, CAST(site_id AS VARCHAR) AS dimension_id, user_id, browser_version, time
    FROM win_impression WHERE (campaign_id IN (500000, 500001, 500002))
  UNION ALL SELECT 2, CAST(site_id AS VARCHAR), user_id, browser_version, time
    FROM win_impression WHERE (campaign_id IN (500003, 500004) OR creative_size_id = 7)
  UNION ALL SELECT 3, CAST(site_id AS VARCHAR), user_id, browser_version, time
    FROM win_impression WHERE (creative_size_id BETWEEN 20 AND 24)
  UNION ALL SELECT 4, CAST(site_id AS VARCHAR), user_id, browser_version, time
    FROM win_click WHERE (campaign_id IN (500000, 500001, 500002))
  UNION ALL SELECT 5, CAST(creative_size_id AS VARCHAR), user_id, browser_version, time
    FROM win_click WHERE (creative_size_id IN (1, 2))
  UNION ALL SELECT 6, CAST(creative_size_id AS VARCHAR), user_id, browser_version, time
    FROM win_click WHERE (creative_size_id BETWEEN 3 AND 5)
  UNION ALL SELECT 7, CAST(page_id AS VARCHAR), user_id, browser_version, time
    FROM win_page_visit WHERE (page_url LIKE '%/home/%')
  UNION ALL SELECT 8, CAST(page_id AS VARCHAR), user_id, browser_version, time
    FROM win_page_visit WHERE (page_id < 2000)
  UNION ALL SELECT 9, activity_type, user_id, browser_version, time
    FROM win_conversion WHERE (lower(activity_type) = 'purchase')
  UNION ALL SELECT 10, activity_type, user_id, browser_version, time
    FROM win_conversion WHERE (1 = 1)
  UNION ALL SELECT 11, CAST(site_id AS VARCHAR), user_id, browser_version, time
    FROM win_click WHERE (campaign_id IN (500003, 500004))
),
active_rules AS (
  SELECT * FROM channel_rules
  WHERE client_id = (SELECT client_id FROM client)
    AND NOT (source_table IS NULL OR regexp_full_match(source_table, '\\s*'))
    AND NOT (filter_expr IS NULL OR regexp_full_match(filter_expr, '\\s*'))
    AND NOT (pixel_type IS NULL OR regexp_full_match(pixel_type, '\\s*'))
    AND NOT (channel IS NULL OR regexp_full_match(channel, '\\s*'))
    AND channel_type IN ('Display', 'Paid Search', 'Hosted Tag', 'Conversions')
),
tokens AS (
  SELECT rule_id, dimension_id, time, coalesce(starts_with(user_id, '0-'), false) AS m,
    browser_version AS raw, lower(browser_version) AS b
  FROM matched
),
flagged AS (
  SELECT rule_id, dimension_id, time, m,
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
  FROM tokens
),
counts AS (
  SELECT r.rule_id, r.pixel_type, r.channel_type, r.channel, r.source_table, f.dimension_id,
    CAST(count(*) AS BIGINT) AS total,
    CAST(count(*) FILTER (WHERE m) AS BIGINT) AS masked,
    CAST(count(*) FILTER (WHERE safari) AS BIGINT) AS safari,
    CAST(count(*) FILTER (WHERE safari AND m) AS BIGINT) AS safari_masked,
    CAST(count(*) FILTER (WHERE chrome) AS BIGINT) AS chrome,
    CAST(count(*) FILTER (WHERE chrome AND m) AS BIGINT) AS chrome_masked,
    CAST(count(*) FILTER (WHERE firefox) AS BIGINT) AS firefox,
    CAST(count(*) FILTER (WHERE firefox AND m) AS BIGINT) AS firefox_masked,
    CAST(count(*) FILTER (WHERE microsoft_ie) AS BIGINT) AS microsoft_ie,
    CAST(count(*) FILTER (WHERE microsoft_ie AND m) AS BIGINT) AS microsoft_ie_masked,
    CAST(count(*) FILTER (WHERE opera) AS BIGINT) AS opera,
    CAST(count(*) FILTER (WHERE opera AND m) AS BIGINT) AS opera_masked,
    CAST(count(*) FILTER (WHERE yandex) AS BIGINT) AS yandex,
    CAST(count(*) FILTER (WHERE yandex AND m) AS BIGINT) AS yandex_masked,
    CAST(count(*) FILTER (WHERE android) AS BIGINT) AS android,
    CAST(count(*) FILTER (WHERE android AND m) AS BIGINT) AS android_masked,
    CAST(count(*) FILTER (WHERE others) AS BIGINT) AS others,
    CAST(count(*) FILTER (WHERE others AND m) AS BIGINT) AS others_masked,
    CAST(count(*) FILTER (WHERE no_browser) AS BIGINT) AS no_browser,
    CAST(count(*) FILTER (WHERE no_browser AND m) AS BIGINT) AS no_browser_masked
  FROM flagged f JOIN active_rules r ON r.rule_id = f.rule_id
  GROUP BY r.rule_id, r.pixel_type, r.channel_type, r.channel, r.source_table, f.dimension_id
)
"""

HADSYS1_MATCHED_EVENTS = HADSYS1_MATCHED_TEMPLATE.replace("{when}", _WINDOW)

# Sums of the 20 counters, used by every report.
_SUMS = """
    sum(total) AS total, sum(masked) AS masked,
    sum(safari) AS safari, sum(safari_masked) AS safari_masked,
    sum(chrome) AS chrome, sum(chrome_masked) AS chrome_masked,
    sum(firefox) AS firefox, sum(firefox_masked) AS firefox_masked,
    sum(microsoft_ie) AS microsoft_ie, sum(microsoft_ie_masked) AS microsoft_ie_masked,
    sum(opera) AS opera, sum(opera_masked) AS opera_masked,
    sum(yandex) AS yandex, sum(yandex_masked) AS yandex_masked,
    sum(android) AS android, sum(android_masked) AS android_masked,
    sum(others) AS others, sum(others_masked) AS others_masked,
    sum(no_browser) AS no_browser, sum(no_browser_masked) AS no_browser_masked"""

# The 18 bucket ratios over summed counters; 0.0 where a denominator is zero.
_BUCKET_RATIOS = """
    coalesce(safari / nullif(total, 0), 0.0) AS safari_share,
    coalesce(safari_masked / nullif(safari, 0), 0.0) AS safari_masked_rate,
    coalesce(chrome / nullif(total, 0), 0.0) AS chrome_share,
    coalesce(chrome_masked / nullif(chrome, 0), 0.0) AS chrome_masked_rate,
    coalesce(firefox / nullif(total, 0), 0.0) AS firefox_share,
    coalesce(firefox_masked / nullif(firefox, 0), 0.0) AS firefox_masked_rate,
    coalesce(microsoft_ie / nullif(total, 0), 0.0) AS microsoft_ie_share,
    coalesce(microsoft_ie_masked / nullif(microsoft_ie, 0), 0.0) AS microsoft_ie_masked_rate,
    coalesce(opera / nullif(total, 0), 0.0) AS opera_share,
    coalesce(opera_masked / nullif(opera, 0), 0.0) AS opera_masked_rate,
    coalesce(yandex / nullif(total, 0), 0.0) AS yandex_share,
    coalesce(yandex_masked / nullif(yandex, 0), 0.0) AS yandex_masked_rate,
    coalesce(android / nullif(total, 0), 0.0) AS android_share,
    coalesce(android_masked / nullif(android, 0), 0.0) AS android_masked_rate,
    coalesce(others / nullif(total, 0), 0.0) AS others_share,
    coalesce(others_masked / nullif(others, 0), 0.0) AS others_masked_rate,
    coalesce(no_browser / nullif(total, 0), 0.0) AS no_browser_share,
    coalesce(no_browser_masked / nullif(no_browser, 0), 0.0) AS no_browser_masked_rate"""

RULE_COUNTS_SQL = f"WITH {HADSYS1_MATCHED_EVENTS} SELECT * FROM counts"

TABLE_TOTALS_SQL = f"""WITH {HADSYS1_MATCHED_EVENTS}
SELECT source_table, CAST(sum(total) AS BIGINT) AS total FROM counts GROUP BY source_table"""

DISPLAY_TOTALS_SQL = f"""WITH {HADSYS1_MATCHED_EVENTS}
SELECT lower(source_table) AS source_table, CAST(sum(total) AS BIGINT) AS total
FROM counts WHERE channel_type = 'Display' GROUP BY lower(source_table)"""

OVERVIEW_REPORT_SQL = f"""WITH {HADSYS1_MATCHED_EVENTS},
rolled AS (SELECT source_table, {_SUMS} FROM counts GROUP BY source_table)
SELECT source_table, CAST(total AS BIGINT) AS total,
  coalesce(masked / nullif(total, 0), 0.0) AS masked_rate, {_BUCKET_RATIOS}
FROM rolled ORDER BY source_table DESC"""

CHANNEL_OVERVIEW_REPORT_SQL = f"""WITH {HADSYS1_MATCHED_EVENTS},
table_total AS (SELECT source_table, sum(total) AS d FROM counts GROUP BY source_table),
rolled AS (SELECT source_table, channel, {_SUMS} FROM counts GROUP BY source_table, channel)
SELECT r.source_table, r.channel, CAST(r.total AS BIGINT) AS total,
  coalesce(r.total / nullif(t.d, 0), 0.0) AS channel_share,
  coalesce(r.masked / nullif(r.total, 0), 0.0) AS masked_rate,
  coalesce(r.masked / nullif(t.d, 0), 0.0) AS masked_share, {_BUCKET_RATIOS}
FROM rolled r JOIN table_total t ON r.source_table = t.source_table
ORDER BY r.source_table DESC, total DESC, r.channel"""


def _publisher_sql(table: str) -> str:
    return f"""WITH {HADSYS1_MATCHED_EVENTS},
display AS (SELECT * FROM counts WHERE channel_type = 'Display' AND lower(source_table) = '{table}'),
d AS (SELECT sum(total) AS d FROM display),
names AS (SELECT DISTINCT CAST(site_id AS VARCHAR) AS site_id, site FROM site_lookup),
named AS (
  SELECT coalesce(n.site, 'Unknown') AS site, c.*
  FROM display c LEFT JOIN names n ON c.dimension_id = n.site_id
),
rolled AS (SELECT site, {_SUMS} FROM named GROUP BY site)
SELECT site, CAST(total AS BIGINT) AS total,
  coalesce(total / nullif((SELECT d FROM d), 0), 0.0) AS publisher_share,
  coalesce(masked / nullif(total, 0), 0.0) AS masked_rate,
  coalesce(masked / nullif((SELECT d FROM d), 0), 0.0) AS masked_share, {_BUCKET_RATIOS}
FROM rolled ORDER BY publisher_share DESC, site"""


PUBLISHER_IMPRESSIONS_REPORT_SQL = _publisher_sql("impression_log")
PUBLISHER_CLICKS_REPORT_SQL = _publisher_sql("click_log")


REPORT_EXPORT_SQL = f"""SELECT 'overview' AS report, count(*) AS rows FROM ({OVERVIEW_REPORT_SQL})
UNION ALL SELECT 'channel_overview', count(*) FROM ({CHANNEL_OVERVIEW_REPORT_SQL})
UNION ALL SELECT 'publisher_impressions', count(*) FROM ({PUBLISHER_IMPRESSIONS_REPORT_SQL})
UNION ALL SELECT 'publisher_clicks', count(*) FROM ({PUBLISHER_CLICKS_REPORT_SQL})"""

# The overview as people read it: grouped counts and whole percents, half up.
_LABELS = [
    ("safari", "Safari"),
    ("chrome", "Chrome"),
    ("firefox", "Firefox"),
    ("microsoft_ie", "Microsoft IE"),
    ("opera", "Opera"),
    ("yandex", "Yandex"),
    ("android", "Android"),
    ("others", "Others"),
    ("no_browser", "No Browser Info"),
]


def _pct(col: str) -> str:
    return f"CAST(CAST(round(CAST({col} AS DECIMAL(20,12)) * 100, 0) AS BIGINT) AS VARCHAR) || '%'"


OVERVIEW_REPORT_PRESENTED_SQL = (
    "SELECT source_table AS \"Metric\", format('{:,}', total) AS \"Total Count\", "
    + f"{_pct('masked_rate')} AS \"Masked %\", "
    + ", ".join(
        f"{_pct(f'{b}_share')} AS \"{label} Total%\", {_pct(f'{b}_masked_rate')} AS \"{label} Masked%\""
        for b, label in _LABELS
    )
    + f" FROM ({OVERVIEW_REPORT_SQL})"
)
