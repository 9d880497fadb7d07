"""Reference SQL (DuckDB) for the topic upkeep jobs."""

from streamfold.plans.pageviews_sql import json_object, last_field, string_or_number
from streamfold.plans.upkeep import TOPICS
from streamfold.plans.users_sql import CHANGES_CTE

AUDIT_TOPICS_SQL = "WITH landed AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS topic, partition, \"offset\", ts, key, value FROM {t}" for t in TOPICS) + """),
single AS (
  SELECT topic, partition, "offset", count(*) AS n, any_value(ts) AS ts, any_value(key) AS key,
         any_value(value) AS value
  FROM landed GROUP BY topic, partition, "offset"),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, ts, key, value ORDER BY "offset") AS copy,
         max(ts) OVER (PARTITION BY topic, partition ORDER BY "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM single)
SELECT topic, partition, count(*) AS records, CAST(sum(n) AS BIGINT) - count(*) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (value IS NULL) AS null_values, count(*) FILTER (copy > 1) AS retries,
       count(*) FILTER (ts < seen) AS late_records,
       coalesce(max(epoch_us(seen) - epoch_us(ts)) FILTER (ts < seen), 0) // 1000 AS max_late_ms
FROM placed GROUP BY topic, partition
"""


def _cleaned(topic: str) -> str:
    userid = string_or_number(last_field("list_zip(json_keys(j), json_extract(j, '$.*'))", "userid"))
    return f"""
SELECT '{topic}' AS topic, partition, "offset", timezone('UTC', ts) AS ts, key, value FROM (
  SELECT *, {userid} AS named FROM (
    SELECT *, {json_object('value')} AS j FROM (
      SELECT DISTINCT ON (partition, "offset") * FROM {topic})))
WHERE NOT coalesce(key IN (SELECT key FROM gone), false) AND NOT coalesce(named IN (SELECT key FROM gone), false)
"""


ERASE_DELETED_USERS_SQL = "WITH " + CHANGES_CTE + """,
gone AS (
  SELECT key, arg_max({'p': partition, 'o': "offset"}, (ts, partition, "offset")) AS mark
  FROM changes GROUP BY key HAVING arg_max(deleted, (ts, partition, "offset")))
SELECT 'user_records' AS topic, u.partition, u."offset", timezone('UTC', u.ts) AS ts, u.key, u.value
FROM (SELECT DISTINCT ON (partition, "offset") * FROM user_records) u LEFT JOIN gone ON u.key = gone.key
WHERE mark IS NULL OR (mark.p = u.partition AND mark.o = u."offset")
UNION ALL """ + " UNION ALL ".join(_cleaned(t) for t in ("pageview_records", "account_records"))
