"""Reference SQL (DuckDB) for the users-table jobs."""

from streamfold.plans.pageviews_sql import (VIEWS_CTE, integer_or_digits, json_object,
                                            last_field)


def string_only(j: str) -> str:
    return f"CASE WHEN json_type({j}) = 'VARCHAR' THEN {j} ->> '$' END"


CHANGES_CTE = f"""
u_obj AS (
  SELECT partition, "offset", ts, key, value, {json_object('value')} AS j FROM user_records),
u_kv AS (
  SELECT *, list_zip(json_keys(j), json_extract(j, '$.*')) AS kv
  FROM u_obj WHERE value IS NULL OR j IS NOT NULL),
u_f AS (
  SELECT partition, "offset", ts, key, value IS NULL AS deleted,
         {last_field('kv', 'registertime')} AS rt, {last_field('kv', 'gender')} AS g,
         {last_field('kv', 'regionid')} AS r, {last_field('kv', 'interests')} AS i,
         {last_field('kv', 'contact_info')} AS c
  FROM u_kv),
changes AS (
  SELECT partition, "offset", ts, key, deleted,
         {integer_or_digits('rt')} AS registertime,
         {string_only('g')} AS gender,
         {string_only('r')} AS regionid,
         CASE WHEN json_type(i) = 'ARRAY' THEN CAST(i AS VARCHAR[]) END AS interests,
         CASE WHEN json_type(c) = 'OBJECT' THEN CAST(c AS MAP(VARCHAR, VARCHAR)) END AS contact_info
  FROM u_f)
"""

CURRENT_USERS_CTE = CHANGES_CTE + """,
last_user AS (
  SELECT key, arg_max({'deleted': deleted, 'registertime': registertime, 'gender': gender,
                       'regionid': regionid, 'interests': interests,
                       'contact_info': contact_info}, (ts, partition, "offset")) AS r
  FROM changes GROUP BY key),
current_users AS (
  SELECT key AS userid, r.registertime AS registertime, r.gender AS gender,
         r.regionid AS regionid, r.interests AS interests, r.contact_info AS contact_info
  FROM last_user WHERE NOT r.deleted)
"""

USER_TABLE_CURRENT_SQL = "WITH " + CURRENT_USERS_CTE + """
SELECT * FROM current_users
"""

USERS_PER_REGION_SQL = "WITH " + CURRENT_USERS_CTE + """
SELECT regionid, gender, count(*) AS users FROM current_users GROUP BY ALL
"""

USER_TABLE_VERSIONS_SQL = "WITH " + CHANGES_CTE + """
SELECT partition, "offset", key AS userid, timezone('UTC', ts) AS valid_from,
       timezone('UTC', lead(ts) OVER (PARTITION BY key ORDER BY ts, partition, "offset")) AS valid_to,
       deleted, registertime, gender, regionid, interests, contact_info
FROM changes
"""

COMPACT_USER_RECORDS_SQL = """
WITH last AS (
  SELECT key, arg_max({'partition': partition, 'offset': "offset", 'ts': ts, 'value': value},
                      (ts, partition, "offset")) AS r
  FROM user_records GROUP BY key)
SELECT r.partition AS partition, r.offset AS "offset", timezone('UTC', r.ts) AS ts, key,
       r.value AS value
FROM last
"""

ASOF_CTE = "WITH " + CHANGES_CTE + "," + VIEWS_CTE + """,
merged AS (
  SELECT key AS userid, ts, 0 AS side, partition, "offset", NULL AS pageid,
         {'deleted': deleted, 'registertime': registertime, 'gender': gender,
          'regionid': regionid, 'interests': interests, 'contact_info': contact_info} AS state
  FROM changes
  UNION ALL
  SELECT userid, ts, 1 AS side, partition, "offset", pageid, NULL AS state
  FROM views WHERE parsed),
carried AS (
  SELECT *, CASE WHEN userid IS NOT NULL THEN last_value(state IGNORE NULLS) OVER (
      PARTITION BY userid ORDER BY ts, side, partition, "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cur
  FROM merged),
view_versions AS (
  SELECT partition, "offset", ts, userid, pageid,
         coalesce(NOT cur.deleted, false) AS matched,
         CASE WHEN NOT cur.deleted THEN cur.registertime END AS registertime,
         CASE WHEN NOT cur.deleted THEN cur.gender END AS gender,
         CASE WHEN NOT cur.deleted THEN cur.regionid END AS regionid,
         CASE WHEN NOT cur.deleted THEN cur.interests END AS interests,
         CASE WHEN NOT cur.deleted THEN cur.contact_info END AS contact_info
  FROM carried WHERE side = 1),
female AS (
  SELECT partition, "offset", ts, userid, pageid, regionid, gender
  FROM view_versions WHERE matched AND gender = 'FEMALE')
"""

PAGEVIEW_USER_ASOF_SQL = ASOF_CTE + """
SELECT partition, "offset", timezone('UTC', ts) AS ts, userid, pageid, registertime, gender,
       regionid, interests, contact_info
FROM view_versions
"""

PAGEVIEWS_FEMALE_SQL = ASOF_CTE + """
SELECT partition, "offset", timezone('UTC', ts) AS ts, userid, pageid, regionid, gender FROM female
"""

PAGEVIEWS_FEMALE_LIKE_89_SQL = ASOF_CTE + """
SELECT partition, "offset", timezone('UTC', ts) AS ts, userid, pageid, regionid, gender FROM female
WHERE regionid LIKE '%_8' OR regionid LIKE '%_9'
"""

PAGEVIEWS_REGIONS_SQL = ASOF_CTE + """
SELECT gender, regionid, (epoch_ms(ts) // 30000) * 30000 AS window_start,
       (epoch_ms(ts) // 30000) * 30000 + 30000 AS window_end, count(*) AS numusers
FROM female WHERE regionid IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

PAGEVIEWS_REGIONS_CHANGELOG_SQL = ASOF_CTE + """,
counted AS (
  SELECT partition, "offset", gender, regionid, (epoch_ms(ts) // 30000) * 30000 AS window_start,
         count(*) OVER (PARTITION BY gender, regionid, (epoch_ms(ts) // 30000)
                        ORDER BY ts, partition, "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS numusers
  FROM female WHERE regionid IS NOT NULL)
SELECT * FROM counted WHERE numusers > 1
"""

PAGEVIEW_USER_LOOKUP_SQL = "WITH " + CURRENT_USERS_CTE + "," + VIEWS_CTE + """
SELECT v.partition, v."offset", v.userid, v.pageid, u.regionid, u.gender
FROM views v LEFT JOIN current_users u ON v.userid = u.userid
WHERE v.parsed
"""

MOBILE_VIEWERS_SQL = ASOF_CTE.replace(" pageview_records", " mobile_pageview_records") + """
SELECT partition, "offset", timezone('UTC', ts) AS ts, userid, pageid, regionid, gender FROM view_versions
"""
