"""Users table jobs: typed changelog, versions, current table and view enrichment.

User records are a changelog keyed by userid.  A JSON object value inserts
or replaces the user, a null value deletes, and any other value (unparseable
text, an array, a literal) is ignored.  Typed fields: ``registertime`` from
an integer or digit string, ``gender`` and ``regionid`` as stored strings,
``interests`` a string array, ``contact_info`` a string map; a missing or
mistyped field is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.json import (integer_or_digits, is_object, string_array,
                                       string_map, string_only, with_parsed)
from streamfold.operators.aggregates import running_sum, windowed_sum
from streamfold.operators.joins import asof_join, lookup_join
from streamfold.operators.tables import latest_per_key, next_in_order, time_bucket
from streamfold.plans.output import store_table
from streamfold.plans.pageviews import PART_MS, load_views, store_views
from streamfold.session import new_work_dir
from streamfold.sources.records import RECORD_COLUMNS, RECORD_ORDER, read_topic, topic_path
from streamfold.sources.sinks import write_json_records, write_table

USER_TOPIC = "user_records"
USER_FIELDS = ["registertime", "gender", "regionid", "interests", "contact_info"]
PROFILE_COLUMNS = ["registertime", "gender", "regionid", "interests", "contact_info"]
FEMALE = "FEMALE"
# Region patterns of the female-views subset, with SQL LIKE meaning.
REGION_PATTERNS = ["%_8", "%_9"]
REGION_WINDOW_MS = 30_000
VERSION_BUCKET_MS = 3_600_000


def user_changes(records: DataFrame) -> DataFrame:
    """Non-ignored user records with typed fields and a ``deleted`` flag."""
    j = F.col("_j")
    parsed = with_parsed(records, "value", USER_FIELDS, RECORD_COLUMNS)
    deleted = F.col("value").isNull()
    keep = parsed.where(deleted | is_object(j))
    return keep.select(
        "partition", "offset", "ts", "key", deleted.alias("deleted"),
        F.when(~deleted, integer_or_digits(j["registertime"], allow_minus=False)).alias("registertime"),
        F.when(~deleted, string_only(j["gender"])).alias("gender"),
        F.when(~deleted, string_only(j["regionid"])).alias("regionid"),
        F.when(~deleted, string_array(j["interests"])).alias("interests"),
        F.when(~deleted, string_map(j["contact_info"])).alias("contact_info"))


def user_versions(changes: DataFrame, bucket_ms: int = VERSION_BUCKET_MS) -> DataFrame:
    """One row per change with its validity interval ``[valid_from, valid_to)``."""
    with_b = changes.withColumn("_b", time_bucket("ts", bucket_ms))
    nxt = next_in_order(with_b, ["key"], RECORD_ORDER, "ts", "_b", "valid_to")
    return nxt.select("partition", "offset", F.col("key").alias("userid"),
                      F.col("ts").alias("valid_from"), "valid_to", "deleted",
                      *PROFILE_COLUMNS)


def current_users(changes: DataFrame) -> DataFrame:
    last = latest_per_key(changes, ["key"], ["deleted", *PROFILE_COLUMNS])
    return last.where(~F.col("deleted")).select(F.col("key").alias("userid"), *PROFILE_COLUMNS)


def users_per_region(current: DataFrame) -> DataFrame:
    return current.groupBy("regionid", "gender").agg(F.count("*").alias("users"))


def parsed_views(views: DataFrame) -> DataFrame:
    return views.where("parsed").select("partition", "offset", "ts", "userid", "pageid")


def views_asof_users(views: DataFrame, changes: DataFrame,
                     payload: list[str] | None = None) -> DataFrame:
    """Every parsing view with its user's version as of the view."""
    cols = payload or PROFILE_COLUMNS
    return asof_join(parsed_views(views), changes, "userid", cols, table_key="key")


def pageviews_female(views: DataFrame, changes: DataFrame) -> DataFrame:
    joined = views_asof_users(views, changes, ["regionid", "gender"])
    return (joined.where(F.col("matched") & (F.col("gender") == FEMALE))
            .select("partition", "offset", "ts", "userid", "pageid", "regionid", "gender"))


def region_like(female: DataFrame, patterns: list[str] | None = None) -> DataFrame:
    cond = F.lit(False)
    for p in patterns or REGION_PATTERNS:
        cond = cond | F.coalesce(F.col("regionid").like(p), F.lit(False))
    return female.where(cond)


def pageviews_regions(female: DataFrame) -> DataFrame:
    counts = windowed_sum(female.where(F.col("regionid").isNotNull()),
                          ["gender", "regionid"], "ts", REGION_WINDOW_MS, out="numusers")
    return counts.where(F.col("numusers") > 1)


def pageviews_regions_changelog(female: DataFrame) -> DataFrame:
    """Running count of each (gender, region, 30 s window) after each view, above one.

    A busy window is counted in parts, so that no task gets all of it.
    """
    rows = female.where(F.col("regionid").isNotNull()).withColumn(
        "window_start", F.unix_millis("ts") - F.pmod(F.unix_millis("ts"), F.lit(REGION_WINDOW_MS))).withColumn("_b", time_bucket("ts", PART_MS))
    counted = running_sum(rows, ["gender", "regionid", "window_start"], RECORD_ORDER, "numusers", bucket="_b")
    return (counted.where(F.col("numusers") > 1)
            .select("partition", "offset", "gender", "regionid", "window_start", "numusers"))


def pageview_user_lookup(views: DataFrame, current: DataFrame) -> DataFrame:
    snap = current.select(F.col("userid").alias("_ukey"), "regionid", "gender")
    joined = lookup_join(parsed_views(views), snap, "userid", "_ukey")
    return joined.select("partition", "offset", "userid", "pageid", "regionid", "gender")


# -- jobs over a folder of topics -------------------------------------------

def load_user_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_changes(read_topic(spark, topic_path(base_dir, USER_TOPIC)))


def load_pageviews_female(spark: SparkSession, base_dir: str) -> DataFrame:
    return pageviews_female(store_views(spark, base_dir), load_user_changes(spark, base_dir))


def run_user_table_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The users changelog as versions with validity intervals, stored."""
    return store_table(spark, user_versions(load_user_changes(spark, base_dir)),
                       "user_table_versions", ["userid"])


def run_user_table_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current typed users table, deletes applied, stored."""
    return store_table(spark, current_users(load_user_changes(spark, base_dir)),
                       "user_table", ["userid"])


def run_compact_user_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The users changelog compacted to its last record per key, tombstones kept."""
    from streamfold.operators.tables import compact_changelog
    compacted = compact_changelog(read_topic(spark, topic_path(base_dir, USER_TOPIC)))
    return store_table(spark, compacted, "user_records_compacted", ["key"])


def run_users_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current users counted per region and gender."""
    return users_per_region(current_users(load_user_changes(spark, base_dir)))


def run_pageviews_female(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views by female users, enriched with region and gender as of the view, written out."""
    female = load_pageviews_female(spark, base_dir)
    path = write_table(female, new_work_dir(spark, "pageviews_female"))
    return spark.read.schema(female.schema).parquet(path)


def run_pageviews_female_like_89(spark: SparkSession, base_dir: str) -> DataFrame:
    """Female-user views from regions matching %_8 or %_9, written as JSON records."""
    subset = region_like(load_pageviews_female(spark, base_dir))
    path = write_json_records(subset, new_work_dir(spark, "pageviews_enriched_r8_r9"))
    return (spark.read.parquet(path)
            .select(F.from_json("value", subset.schema).alias("r")).select("r.*"))


def run_pageviews_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Female-user views per gender, region and 30-second window, counts above one."""
    return store_table(spark, pageviews_regions(load_pageviews_female(spark, base_dir)),
                       "pageviews_regions", ["gender", "regionid", "window_start"])


def run_pageviews_regions_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-window region counts after each female-user view, above one."""
    return pageviews_regions_changelog(load_pageviews_female(spark, base_dir))


def run_pageview_user_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parsing view looked up in the final users table."""
    current = current_users(load_user_changes(spark, base_dir))
    return pageview_user_lookup(load_views(spark, base_dir), current)


def run_pageview_user_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parsing view joined to its user's version as of the view."""
    joined = views_asof_users(store_views(spark, base_dir), load_user_changes(spark, base_dir))
    return joined.select("partition", "offset", "ts", "userid", "pageid", *PROFILE_COLUMNS)
