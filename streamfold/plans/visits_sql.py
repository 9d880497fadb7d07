"""Reference SQL (DuckDB) for the visit jobs."""

from streamfold.plans.accounts_sql import ACCOUNTS_CTE
from streamfold.plans.pageviews_sql import VIEWS_CTE
from streamfold.plans.users_sql import CHANGES_CTE

SESSIONS_CTE = "WITH " + VIEWS_CTE + """,
gaps AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts, partition, "offset") AS away
  FROM views WHERE parsed AND userid IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN away IS NULL OR away >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER (
      PARTITION BY userid ORDER BY ts, partition, "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM gaps)
"""

USER_SESSIONS_SQL = SESSIONS_CTE + """
SELECT userid, timezone('UTC', min(ts)) AS session_start, timezone('UTC', max(ts)) AS session_end,
       count(*) AS views, count(DISTINCT pageid) AS pages,
       (list(pageid ORDER BY ts, partition, "offset"))[1] AS entry_page,
       (list(pageid ORDER BY ts, partition, "offset"))[-1] AS exit_page
FROM numbered GROUP BY userid, session
"""

PAGE_TRANSITIONS_SQL = SESSIONS_CTE + """,
steps AS (
  SELECT pageid AS from_page, lead(pageid) OVER (
      PARTITION BY userid, session ORDER BY ts, partition, "offset") AS to_page
  FROM numbered WHERE pageid IS NOT NULL),
moves AS (SELECT from_page, to_page, count(*) AS moves FROM steps WHERE from_page <> to_page GROUP BY ALL)
SELECT from_page, to_page, moves,
       moves / CAST(sum(moves) OVER (PARTITION BY from_page) AS DOUBLE) AS share
FROM moves
"""

DAILY_CTE = "WITH " + VIEWS_CTE + """,
daily AS (
  SELECT userid, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS views
  FROM views WHERE parsed AND userid IS NOT NULL GROUP BY ALL)
"""

VIEWS_PER_USER_DAILY_SQL = DAILY_CTE + """
SELECT userid, day, views FROM daily
"""

DAILY_RETENTION_SQL = DAILY_CTE + """,
cohorts AS (SELECT userid, min(day) AS cohort_day FROM daily GROUP BY userid),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_no, count(*) AS users, any_value(cohort_users) AS cohort_users,
       count(*) / CAST(any_value(cohort_users) AS DOUBLE) AS share
FROM daily JOIN cohorts USING (userid) JOIN sizes USING (cohort_day) GROUP BY cohort_day, day
"""

DAILY_REGION_REPORT_SQL = "WITH " + ACCOUNTS_CTE + "," + CHANGES_CTE + "," + VIEWS_CTE + """,
merged AS (
  SELECT key AS userid, ts, 0 AS side, partition, "offset", {'deleted': deleted, 'regionid': regionid} AS state
  FROM changes
  UNION ALL SELECT userid, ts, 1, partition, "offset", NULL FROM views WHERE parsed
  UNION ALL SELECT userid, ts, 2, partition, "offset", NULL FROM accounts WHERE cancelled),
carried AS (
  SELECT *, last_value(state IGNORE NULLS) OVER (
      PARTITION BY userid ORDER BY ts, side, partition, "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
  FROM merged)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       CASE WHEN userid IS NOT NULL AND NOT cur.deleted THEN cur.regionid END AS regionid,
       count(*) FILTER (side = 1) AS views, count(DISTINCT userid) FILTER (side = 1) AS users,
       count(*) FILTER (side = 2) AS cancellations
FROM carried WHERE side > 0 GROUP BY ALL
"""
