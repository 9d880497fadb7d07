"""Reference SQL (DuckDB) for the profile and purchase jobs."""

CURRENT_PROFILES_CTE = """
last_profile AS (
  SELECT key, arg_max({'value': value}, (ts, partition, "offset")).value AS value
  FROM profile_records GROUP BY key),
current_profiles AS (SELECT key, value FROM last_profile WHERE value IS NOT NULL)
"""

PROFILE_TABLE_CURRENT_SQL = "WITH " + CURRENT_PROFILES_CTE + """
SELECT key, value FROM current_profiles
"""

MERGE_PROFILE_CHANGES_SQL = PROFILE_TABLE_CURRENT_SQL

COMPACT_PROFILE_CHANGELOG_SQL = """
WITH last AS (
  SELECT key, arg_max({'partition': partition, 'offset': "offset", 'ts': ts, 'value': value},
                      (ts, partition, "offset")) AS r
  FROM profile_records GROUP BY key)
SELECT r.partition AS partition, r.offset AS "offset", timezone('UTC', r.ts) AS ts, key,
       r.value AS value
FROM last
"""


def enriched(purchase: str, profile: str) -> str:
    return (f"'Purchase=' || {purchase} || ',UserInfo=' || "
            f"CASE WHEN {profile} IS NOT NULL THEN '[' || {profile} || ']' ELSE 'null' END")


ENRICH_PURCHASES_SQL = f"""
WITH merged AS (
  SELECT key, ts, 0 AS side, partition, "offset", {{'v': value}} AS state, NULL AS purchase
  FROM profile_records
  UNION ALL
  SELECT key, ts, 1 AS side, partition, "offset", NULL AS state, value AS purchase
  FROM purchase_records WHERE key IS NOT NULL AND value IS NOT NULL),
carried AS (
  SELECT *, last_value(state IGNORE NULLS) OVER (
      PARTITION BY key ORDER BY ts, side, partition, "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
  FROM merged)
SELECT partition, "offset", key, {enriched('purchase', 'cur.v')} AS value
FROM carried WHERE side = 1
"""

ENRICH_PURCHASES_SNAPSHOT_SQL = "WITH " + CURRENT_PROFILES_CTE + f"""
SELECT p.partition, p."offset", p.key, {enriched('p.value', 'c.value')} AS value
FROM purchase_records p LEFT JOIN current_profiles c ON p.key = c.key
WHERE p.key IS NOT NULL AND p.value IS NOT NULL
"""
