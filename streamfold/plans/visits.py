"""Visit jobs: sessions, page-to-page moves, daily activity, retention and the region report.

A session ends where a user is away for 30 minutes.  Views within one time bucket
no longer than that belong together, so views are first combined per (user,
bucket), and only the buckets are put in order per user.  The busiest user thus
has as many rows to order as there are buckets, however many views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.operators.joins import asof_join
from streamfold.operators.tables import time_bucket, utc_day
from streamfold.plans.accounts import load_accounts
from streamfold.plans.output import store_table
from streamfold.plans.pageviews import load_views, store_views
from streamfold.plans.users import load_user_changes
from streamfold.sources.records import RECORD_ORDER

GAP_MS = 30 * 60_000
# Moves need the views of a bucket in order, so their buckets are short.
MOVE_BUCKET_MS = 10_000


def known_views(views: DataFrame) -> DataFrame:
    return views.where(F.col("parsed") & F.col("userid").isNotNull())


def number_sessions(buckets: DataFrame, gap_ms: int) -> DataFrame:
    """Add ``session``, counted per user, to one row per (user, bucket) with its ``first_ts, last_ts``."""
    in_order = Window.partitionBy("userid").orderBy("_b")
    away = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(in_order))
    return (buckets.withColumn("_new", F.coalesce(away >= gap_ms * 1000, F.lit(True)).cast("int"))
            .withColumn("session", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_new"))


def user_sessions(views: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """One row per visit: its span, views, distinct pages, entry page and exit page."""
    view = F.struct(*RECORD_ORDER, "pageid")
    pages = (known_views(views).groupBy("userid", time_bucket("ts", gap_ms).alias("_b"), "pageid")
             .agg(F.count("*").alias("n"), F.min(view).alias("first"), F.max(view).alias("last")))
    buckets = pages.groupBy("userid", "_b").agg(F.min("first.ts").alias("first_ts"), F.max("last.ts").alias("last_ts"))
    sessions = number_sessions(buckets, gap_ms).select("userid", "_b", "session")
    # There are as many buckets as visits at least, so they are never broadcast.
    per_page = (pages.join(sessions.hint("merge"), ["userid", "_b"]).groupBy("userid", "session", "pageid")
                .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")))
    return (per_page.groupBy("userid", "session")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("views"),
                 F.count("pageid").alias("pages"))
            .select("userid", F.col("first.ts").alias("session_start"), F.col("last.ts").alias("session_end"),
                    "views", "pages", F.col("first.pageid").alias("entry_page"),
                    F.col("last.pageid").alias("exit_page")))


def page_transitions(views: DataFrame, gap_ms: int = GAP_MS, bucket_ms: int = MOVE_BUCKET_MS) -> DataFrame:
    """Moves between different pages that follow each other in a visit, with their share per page.

    Moves inside a bucket are found there; the first page of a bucket follows the last
    page of the visit's earlier buckets.  ``bucket_ms`` must not exceed ``gap_ms``.
    """
    rows = known_views(views).select("userid", time_bucket("ts", bucket_ms).alias("_b"), *RECORD_ORDER, "pageid")
    paged = F.when(F.col("pageid").isNotNull(), F.struct(*RECORD_ORDER, "pageid"))
    buckets = rows.groupBy("userid", "_b").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min(paged)["pageid"].alias("to_page"), F.max(paged)["pageid"].alias("_leaves"))
    earlier = Window.partitionBy("userid", "session").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    between = number_sessions(buckets, gap_ms) \
        .withColumn("from_page", F.last("_leaves", ignorenulls=True).over(earlier)).select("from_page", "to_page")
    in_order = Window.partitionBy("userid", "_b").orderBy(*RECORD_ORDER)
    within = rows.where(F.col("pageid").isNotNull()) \
        .select(F.lag("pageid").over(in_order).alias("from_page"), F.col("pageid").alias("to_page"))
    moves = (within.unionByName(between).where(F.col("from_page") != F.col("to_page"))
             .groupBy("from_page", "to_page").agg(F.count("*").alias("moves")))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))


def views_per_user_daily(views: DataFrame) -> DataFrame:
    return known_views(views).groupBy("userid", utc_day("ts").alias("day")).agg(F.count("*").alias("views"))


def daily_retention(views: DataFrame) -> DataFrame:
    """How many users first seen on ``cohort_day`` have views ``day_no`` days later."""
    days = known_views(views).select("userid", utc_day("ts").alias("day")).distinct()
    cohorts = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("userid")))
    counts = (cohorts.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no"))
              .agg(F.count("*").alias("users")))
    # On day 0 the whole cohort is there.
    return (counts.withColumn("cohort_users", F.max("users").over(Window.partitionBy("cohort_day")))
            .withColumn("share", F.col("users") / F.col("cohort_users")))


def daily_region_report(views: DataFrame, accounts: DataFrame, user_changes: DataFrame) -> DataFrame:
    """Views, active users and cancellations per day and region.

    Both kinds of event take the region that their user had at that moment, from one
    as-of join.  Events of users without a region share the null region.
    """
    columns = ["partition", "offset", "ts", "userid"]
    events = views.where("parsed").select(*columns, F.lit(1).alias("view")) \
        .unionByName(accounts.where("cancelled").select(*columns, F.lit(0).alias("view")))
    placed = asof_join(events, user_changes, "userid", ["regionid"], table_key="key")
    per_user = (placed.groupBy(utc_day("ts").alias("day"), "regionid", "userid")
                .agg(F.sum("view").alias("views"), F.sum(1 - F.col("view")).alias("cancellations")))
    return per_user.groupBy("day", "regionid").agg(
        F.sum("views").alias("views"), F.count(F.when(F.col("views") > 0, F.col("userid"))).alias("users"),
        F.sum("cancellations").alias("cancellations"))


# -- jobs over a folder of topics -------------------------------------------

def run_user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits of every user, parted by 30 minutes without a view."""
    return user_sessions(load_views(spark, base_dir))


def run_page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often visitors go from one page directly to another."""
    return page_transitions(store_views(spark, base_dir))


def run_views_per_user_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of page views per user and UTC day."""
    return views_per_user_daily(load_views(spark, base_dir))


def run_daily_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each day's new users who come back on later days."""
    return daily_retention(load_views(spark, base_dir))


def run_daily_region_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report of views, users and cancellations per day and region, stored as a table."""
    report = daily_region_report(store_views(spark, base_dir), load_accounts(spark, base_dir),
                                 load_user_changes(spark, base_dir))
    return store_table(spark, report, "daily_region_report", ["day"])
