"""Reference SQL (DuckDB) for the user-base jobs."""

from streamfold.plans.users_sql import CHANGES_CTE

# The state of every user at the end of every day, compared with the day before.
DAILY_USER_MOVEMENTS_SQL = "WITH " + CHANGES_CTE + """,
dated AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS d FROM changes),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM dated),
states AS (
  SELECT day, key, arg_max({'here': NOT deleted, 'region': regionid}, (ts, partition, "offset")) AS s
  FROM days JOIN dated ON d <= day GROUP BY day, key),
pairs AS (
  SELECT n.day, n.s.here AS here, n.s.region AS region, coalesce(o.s.here, false) AS there, o.s.region AS old
  FROM states n LEFT JOIN states o ON n.key = o.key AND o.day = n.day - 1),
moves AS (
  SELECT day, region AS regionid, CAST(NOT there AS INT) AS a, 0 AS x, CAST(there AS INT) AS i, 0 AS o
  FROM pairs WHERE here AND (NOT there OR region IS DISTINCT FROM old)
  UNION ALL
  SELECT day, old, 0, CAST(NOT here AS INT), 0, CAST(here AS INT)
  FROM pairs WHERE there AND (NOT here OR region IS DISTINCT FROM old)),
present AS (SELECT day, s.region AS regionid, count(*) AS users FROM states WHERE s.here GROUP BY ALL)
SELECT m.day, m.regionid, CAST(sum(a) AS BIGINT) AS added, CAST(sum(x) AS BIGINT) AS deleted,
       CAST(sum(i) AS BIGINT) AS moved_in, CAST(sum(o) AS BIGINT) AS moved_out, coalesce(any_value(p.users), 0) AS users
FROM moves m LEFT JOIN present p ON m.day = p.day AND m.regionid IS NOT DISTINCT FROM p.regionid
GROUP BY m.day, m.regionid
"""

LINKED_ACCOUNTS_SQL = "WITH RECURSIVE " + CHANGES_CTE + """,
phones AS (
  SELECT DISTINCT key, contact_info['phone'] AS phone, contact_info['city'] AS city FROM changes
  WHERE contact_info['phone'] <> '' AND contact_info['city'] <> ''),
links AS (SELECT DISTINCT a.key AS a, b.key AS b FROM phones a JOIN phones b USING (phone, city)),
reached AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS userid, min(b) AS group_id, count(*) AS accounts FROM reached GROUP BY a HAVING count(*) > 1
"""
