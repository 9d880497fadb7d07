"""Reference SQL (DuckDB) for the page-view jobs.

Each constant states, over the raw topic tables registered as views under
their own names, what the job of the same name returns.  The tests run them
against the Spark jobs.
"""


def last_field(kv: str, name: str) -> str:
    """SQL for the JSON value of the last occurrence of ``name`` in a key/value list."""
    return f"list_last(list_filter({kv}, lambda x: x[1] = '{name}'))[2]"


def string_or_number(j: str) -> str:
    return (f"CASE WHEN json_type({j}) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') "
            f"THEN {j} ->> '$' END")


def integer_or_digits(j: str) -> str:
    return (f"CASE WHEN json_type({j}) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({j} ->> '$' AS BIGINT) "
            f"WHEN json_type({j}) = 'VARCHAR' AND regexp_full_match({j} ->> '$', '-?[0-9]+') "
            f"THEN TRY_CAST({j} ->> '$' AS BIGINT) END")


def json_object(value: str) -> str:
    return f"CASE WHEN json_valid({value}) AND json_type({value}) = 'OBJECT' THEN {value}::JSON END"


# Deduplicated, parsed page views (used as a CTE prefix by the queries below).
VIEWS_CTE = f"""
raw_views AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", ts, key, value
  FROM pageview_records),
obj_views AS (
  SELECT *, {json_object('value')} AS j FROM raw_views),
kv_views AS (
  SELECT *, list_zip(json_keys(j), json_extract(j, '$.*')) AS kv FROM obj_views),
views AS (
  SELECT partition, "offset", ts, key, value, j IS NOT NULL AS parsed,
         {integer_or_digits(last_field('kv', 'viewtime'))} AS viewtime,
         {string_or_number(last_field('kv', 'userid'))} AS userid,
         {string_or_number(last_field('kv', 'pageid'))} AS pageid
  FROM kv_views)
"""

WEIGHTED_CTE = VIEWS_CTE + """,
weighted AS (
  SELECT partition, "offset", ts,
         CASE WHEN parsed AND pageid IS NOT NULL THEN pageid ELSE 'null' END AS pageid,
         CASE WHEN parsed AND pageid IS NOT NULL THEN 1 ELSE 0 END AS weight,
         (epoch_ms(ts) // 60000) * 60000 AS window_start
  FROM views),
per_minute AS (
  SELECT pageid, window_start, window_start + 60000 AS window_end,
         CAST(sum(weight) AS BIGINT) AS views
  FROM weighted GROUP BY pageid, window_start)
"""

PARSE_PAGEVIEWS_SQL = "WITH " + VIEWS_CTE + """
SELECT partition, "offset", timezone('UTC', ts) AS ts, viewtime, userid, pageid
FROM views WHERE parsed
"""

MALFORMED_PAGEVIEWS_SQL = "WITH " + VIEWS_CTE + """
SELECT partition, "offset", timezone('UTC', ts) AS ts, key, value FROM views WHERE NOT parsed
"""

DEDUPE_PAGEVIEW_RECORDS_SQL = """
SELECT DISTINCT partition, "offset", timezone('UTC', ts) AS ts, key, value FROM pageview_records
"""

VIEWS_PER_MINUTE_SQL = "WITH " + WEIGHTED_CTE + """
SELECT pageid, window_start, window_end, views FROM per_minute
"""

VIEWS_PER_MINUTE_CHANGELOG_SQL = "WITH " + WEIGHTED_CTE + """
SELECT partition, "offset", pageid, window_start,
       CAST(sum(weight) OVER (PARTITION BY pageid, window_start
                              ORDER BY ts, partition, "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS views
FROM weighted
"""

VIEWS_PER_MINUTE_BY_VIEWTIME_SQL = "WITH " + VIEWS_CTE + """
SELECT pageid, (viewtime // 60000) * 60000 AS window_start,
       (viewtime // 60000) * 60000 + 60000 AS window_end, count(*) AS views
FROM views WHERE parsed AND pageid IS NOT NULL AND viewtime IS NOT NULL
GROUP BY ALL
"""

WINDOW_KEY_LABELS_SQL = "WITH " + WEIGHTED_CTE + """
SELECT '[' || pageid || '@' || window_start || '/' || window_end || ']' AS label, views
FROM per_minute
"""

TRANSCODE_VIEWS_PER_MINUTE_SQL = "WITH " + WEIGHTED_CTE + """
SELECT encode('[' || pageid || '@' || window_start || '/' || window_end || ']') AS key,
       unhex(lpad(printf('%08X', CAST(views AS INTEGER) & 4294967295), 8, '0')) AS value
FROM per_minute
"""

FIRST_PAGEIDS_SQL = "WITH " + VIEWS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ts, partition, "offset") AS INTEGER) AS pos, pageid
FROM views WHERE parsed
ORDER BY ts, partition, "offset" LIMIT 3
"""

LATEST_PAGE_BY_USER_SQL = "WITH " + VIEWS_CTE + """,
wf AS (
  SELECT ts, partition, "offset",
         CASE WHEN parsed AND userid IS NOT NULL AND pageid IS NOT NULL THEN userid ELSE 'null' END AS userid,
         CASE WHEN parsed AND userid IS NOT NULL AND pageid IS NOT NULL THEN pageid ELSE 'null' END AS pageid
  FROM views)
SELECT userid, arg_max(pageid, (ts, partition, "offset")) AS pageid,
       timezone('UTC', max(ts)) AS ts
FROM wf GROUP BY userid
"""

VIEWS_PER_USER_SQL = "WITH " + VIEWS_CTE + """
SELECT userid, count(*) AS views FROM views WHERE parsed AND userid IS NOT NULL GROUP BY userid
"""

REPEAT_PAGE_VISITS_SQL = "WITH " + VIEWS_CTE + """
SELECT userid, pageid, count(*) AS views FROM views
WHERE parsed AND userid IS NOT NULL AND pageid IS NOT NULL
GROUP BY userid, pageid HAVING count(*) > 1
"""

ROUTE_PAGEVIEW_TOPIC_SQL = "WITH " + VIEWS_CTE + """
SELECT CASE WHEN usable THEN 'pageviews-by-user' ELSE 'pageviews-dead' END AS topic, partition, "offset",
       encode(CASE WHEN usable THEN userid ELSE key END) AS key, encode(value) AS value
FROM (SELECT *, parsed AND userid IS NOT NULL AND pageid IS NOT NULL AS usable FROM views)
"""
