"""Reference SQL (DuckDB) for the page-traffic reports."""

from streamfold.plans.pageviews_sql import VIEWS_CTE

DAILY_PAGE_REPORT_SQL = "WITH web AS (WITH " + VIEWS_CTE + """ SELECT ts, userid, pageid FROM views WHERE parsed),
app AS (WITH """ + VIEWS_CTE.replace("pageview_records", "mobile_pageview_records") + """
  SELECT ts, userid, pageid FROM views WHERE parsed),
both_topics AS (SELECT *, false AS app FROM web UNION ALL SELECT *, true FROM app)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, pageid, count(*) FILTER (NOT app) AS web_views,
       count(*) FILTER (app) AS app_views, count(DISTINCT userid) AS users
FROM both_topics WHERE pageid IS NOT NULL GROUP BY ALL
"""

PAGE_TRAFFIC_ALERTS_SQL = "WITH " + VIEWS_CTE + """,
minutes AS (
  SELECT pageid, epoch_ms(ts) // 60000 AS m, count(*) AS views
  FROM views WHERE parsed AND pageid IS NOT NULL GROUP BY ALL),
hours AS (
  SELECT n.pageid, n.m, n.views, CAST(coalesce(sum(b.views), 0) AS BIGINT) AS s,
         CAST(coalesce(sum(b.views * b.views), 0) AS BIGINT) AS q
  FROM minutes n LEFT JOIN minutes b ON n.pageid = b.pageid AND b.m BETWEEN n.m - 60 AND n.m - 1
  GROUP BY n.pageid, n.m, n.views)
SELECT pageid, make_timestamp(m * 60000000) AS minute, views, s / 60.0::DOUBLE AS usual
FROM hours WHERE views >= 5 AND 60 * views > s AND (60 * views - s) * (60 * views - s) > 9 * (60 * q - s * s)
"""
