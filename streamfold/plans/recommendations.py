"""Page recommendations from what users with similar pages have seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.plans.output import store_table
from streamfold.plans.pageviews import load_views
from streamfold.plans.upkeep import MOBILE_TOPIC

PAGES_EACH = 5
# Scores that a task adds up at once: few enough to stay in memory.
SCORES_AT_ONCE = 1_000_000


def page_likeness(seen: DataFrame) -> DataFrame:
    """``pageid, other, likeness`` of all pages that some user has seen both of, a page and itself included.

    The likeness is the cosine of the pages' sets of users.  A user adds at most one row per
    row of the result, and these are summed before the shuffle.
    """
    users = seen.groupBy("pageid").agg(F.count("*").alias("users"))
    pairs = (seen.join(seen.withColumnRenamed("pageid", "other"), "userid").where("pageid <= other")
             .groupBy("pageid", "other").agg(F.count("*").alias("both")))
    liked = (pairs.join(users, "pageid").join(users.toDF("other", "other_users"), "other")
             .select("pageid", "other", (F.col("both") / F.sqrt(F.col("users").cast("double") * F.col("other_users"))).alias("likeness")))
    return liked.unionByName(liked.where("pageid < other").select(
        F.col("other").alias("pageid"), F.col("pageid").alias("other"), "likeness"))


def recommend_pages(seen: DataFrame, likeness: DataFrame, n: int = PAGES_EACH) -> DataFrame:
    """``userid, pos, pageid, score``: each user's ``n`` unseen pages most like those they have seen.

    ``seen`` has distinct ``userid, pageid``.  It is shuffled once, by user.  While the table
    of likenesses is small enough to be broadcast, scores are summed and ranked where they are.
    A user may get a score for every page, so the users are dealt out by that number.
    """
    users, pages = seen.agg(F.approx_count_distinct("userid"), F.approx_count_distinct("pageid")).first()
    parts = max(seen.sparkSession.sparkContext.defaultParallelism, -(-users * pages // SCORES_AT_ONCE))
    candidates = (seen.repartition(parts, "userid").withColumnRenamed("pageid", "other").join(likeness, "other")
                  .groupBy("userid", "pageid")
                  .agg(F.sum("likeness").alias("score"), F.bool_or(F.col("pageid") == F.col("other")).alias("known"))
                  .where(~F.col("known") & (F.col("score") > 0)))
    best = Window.partitionBy("userid").orderBy(F.round("score", 9).desc(), "pageid")
    return (candidates.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= n)
            .select("userid", "pos", "pageid", "score"))


def run_recommend_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five pages for each user that they have not seen and that fit those they have."""
    views = load_views(spark, base_dir).unionByName(load_views(spark, base_dir, MOBILE_TOPIC))
    seen = store_table(spark, views.select("userid", "pageid").dropna().distinct(), "pages_seen")
    return recommend_pages(seen, store_table(spark, page_likeness(seen), "page_likeness"))
