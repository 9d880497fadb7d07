"""Reference SQL (DuckDB) for page recommendations."""

from streamfold.plans.pageviews_sql import VIEWS_CTE

RECOMMEND_PAGES_SQL = "WITH web AS (WITH " + VIEWS_CTE + """ SELECT userid, pageid FROM views),
app AS (WITH """ + VIEWS_CTE.replace("pageview_records", "mobile_pageview_records") + """ SELECT userid, pageid FROM views),
seen AS (
  SELECT userid, pageid FROM web WHERE userid IS NOT NULL AND pageid IS NOT NULL
  UNION SELECT userid, pageid FROM app WHERE userid IS NOT NULL AND pageid IS NOT NULL),
sizes AS (SELECT pageid, count(*) AS n FROM seen GROUP BY pageid),
likeness AS (
  SELECT a.pageid AS p, b.pageid AS q, count(*) / sqrt(any_value(s.n) * any_value(t.n)) AS score
  FROM seen a JOIN seen b USING (userid) JOIN sizes s ON s.pageid = a.pageid JOIN sizes t ON t.pageid = b.pageid
  WHERE a.pageid <> b.pageid GROUP BY a.pageid, b.pageid),
scores AS (
  SELECT s.userid, l.q AS pageid, sum(l.score) AS score
  FROM seen s JOIN likeness l ON l.p = s.pageid ANTI JOIN seen k ON k.userid = s.userid AND k.pageid = l.q
  GROUP BY s.userid, l.q)
SELECT userid, CAST(row_number() OVER (PARTITION BY userid ORDER BY round(score, 9) DESC, pageid) AS INTEGER) AS pos,
       pageid, score
FROM scores QUALIFY pos <= 5
"""
