"""Reference SQL (DuckDB) for the account jobs."""

from streamfold.plans.pageviews_sql import VIEWS_CTE, json_object, last_field, string_or_number
from streamfold.plans.users_sql import CHANGES_CTE

ACCOUNTS_CTE = f"""
acc_obj AS (
  SELECT partition, "offset", ts, {json_object('value')} AS j FROM account_records),
acc_kv AS (
  SELECT *, list_zip(json_keys(j), json_extract(j, '$.*')) AS kv FROM acc_obj),
acc_f AS (
  SELECT partition, "offset", ts, j,
         {string_or_number(last_field('kv', 'userid'))} AS uid,
         {last_field('kv', 'value')} AS inner_v,
         {last_field('kv', 'gender')} AS g
  FROM acc_kv),
acc_n AS (
  SELECT *,
         CASE WHEN json_type(inner_v) = 'OBJECT'
              THEN list_zip(json_keys(inner_v), json_extract(inner_v, '$.*')) END AS names
  FROM acc_f),
accounts AS (
  SELECT partition, "offset", ts,
         (j IS NOT NULL AND uid IS NOT NULL AND inner_v IS NOT NULL) AS ok,
         CASE WHEN j IS NOT NULL AND uid IS NOT NULL AND inner_v IS NOT NULL THEN uid ELSE 'null' END AS userid,
         CASE WHEN j IS NOT NULL AND uid IS NOT NULL AND inner_v IS NOT NULL
              THEN coalesce(json_type(inner_v) = 'NULL'
                            OR (json_type(inner_v) = 'VARCHAR' AND inner_v ->> '$' = 'null'), false)
              ELSE true END AS cancelled,
         {last_field('names', ' firstname')} AS fn,
         {last_field('names', 'lastname')} AS ln,
         g
  FROM acc_n)
"""

PARSE_ACCOUNT_EVENTS_SQL = "WITH " + ACCOUNTS_CTE + """
SELECT partition, "offset", timezone('UTC', ts) AS ts, userid, cancelled, NOT ok AS malformed,
       CASE WHEN ok AND json_type(fn) = 'VARCHAR' THEN fn ->> '$' END AS firstname,
       CASE WHEN ok AND json_type(ln) = 'VARCHAR' THEN ln ->> '$' END AS lastname,
       CASE WHEN ok AND json_type(g) = 'VARCHAR' THEN g ->> '$' END AS gender
FROM accounts
"""

LATEST_ACCOUNT_VALUE_SQL = "WITH " + ACCOUNTS_CTE + """
SELECT userid, arg_max(cancelled, (ts, partition, "offset")) AS cancelled,
       timezone('UTC', max(ts)) AS ts
FROM accounts GROUP BY userid
"""

LAST_PAGE_CTE = "WITH " + ACCOUNTS_CTE + "," + VIEWS_CTE + """,
pv AS (
  SELECT ts, partition, "offset",
         CASE WHEN parsed AND userid IS NOT NULL AND pageid IS NOT NULL THEN userid ELSE 'null' END AS userid,
         CASE WHEN parsed AND userid IS NOT NULL AND pageid IS NOT NULL THEN pageid ELSE 'null' END AS pageid
  FROM views),
merged AS (
  SELECT userid, ts, 0 AS side, partition, "offset", pageid AS pg FROM pv
  UNION ALL
  SELECT userid, ts, 1 AS side, partition, "offset", NULL AS pg FROM accounts WHERE cancelled),
carried AS (
  SELECT *, last_value(pg IGNORE NULLS) OVER (
      PARTITION BY userid ORDER BY ts, side, partition, "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pageid
  FROM merged),
last_pages AS (
  SELECT partition, "offset", userid, pageid FROM carried WHERE side = 1)
"""

LAST_PAGE_BEFORE_CANCELLATION_SQL = LAST_PAGE_CTE + """
SELECT partition, "offset", userid, pageid FROM last_pages
"""

LAST_PAGE_CANCELLATION_COUNTS_SQL = LAST_PAGE_CTE + """
SELECT pageid, count(*) AS cancellations FROM last_pages GROUP BY pageid
"""

CANCELLATIONS_BY_REGION_SQL = "WITH " + ACCOUNTS_CTE + "," + CHANGES_CTE + """,
merged AS (
  SELECT key AS userid, ts, 0 AS side, partition, "offset",
         {'deleted': deleted, 'regionid': regionid, 'gender': gender} AS state
  FROM changes
  UNION ALL
  SELECT userid, ts, 1 AS side, partition, "offset", NULL AS state FROM accounts WHERE cancelled),
carried AS (
  SELECT *, last_value(state IGNORE NULLS) OVER (
      PARTITION BY userid ORDER BY ts, side, partition, "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
  FROM merged)
SELECT CASE WHEN NOT cur.deleted THEN cur.regionid END AS regionid,
       CASE WHEN NOT cur.deleted THEN cur.gender END AS gender,
       count(*) AS cancellations
FROM carried WHERE side = 1 GROUP BY ALL
"""
