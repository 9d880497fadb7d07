"""Predicting which users cancel on the coming day, from the outcomes of earlier days."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.plans.accounts import load_accounts
from streamfold.plans.output import store_table
from streamfold.plans.pageviews import load_views
from streamfold.plans.users import load_user_changes
from streamfold.sources.records import RECORD_ORDER

CUTOFF = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)
DAY_MS = 86_400_000
HISTORY_DAYS = 28
# What is known of a user when a day starts.  Each is weighed given those before it.
FEATURES = ["page", "quiet_days", "cancelled_before"]
# Every value of a feature starts with one expected and one seen cancellation, so rare ones stay near the average.
PRIOR = 1.0
MOST = 0.999


def user_days(views: DataFrame, accounts: DataFrame, changes: DataFrame, cutoff: dt.datetime = CUTOFF,
              history: int = HISTORY_DAYS) -> DataFrame:
    """One row per day and user present at its start: ``FEATURES`` as of then, and whether they ``cancelled`` that day.

    Days are 24 hours, numbered from the cutoff: day 0 starts there and the last one known is
    -1.  Older records count as one day before the history, so a user has a bounded number of rows.
    """
    day = F.floor((F.unix_millis("ts") - int(cutoff.timestamp() * 1000)) / DAY_MS)
    first = -history - 1
    at = F.struct(*RECORD_ORDER)
    facts = {"view": "struct<at:struct<ts:timestamp,partition:int,offset:bigint>,page:string>",
             "version": "struct<at:struct<ts:timestamp,partition:int,offset:bigint>,deleted:boolean>", "cancelled": "boolean"}

    def rows(source: DataFrame, last: int, **given) -> DataFrame:
        columns = [given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in facts.items()]
        return source.select("userid", F.greatest(day, F.lit(first)).alias("day"), *columns).where(F.col("day") <= last)

    users = changes.withColumnRenamed("key", "userid")
    every_day = users.select("userid").distinct().select(
        "userid", F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(0).cast("bigint"))).alias("day"),
        *(F.lit(None).cast(kind).alias(name) for name, kind in facts.items()))
    daily = reduce(DataFrame.unionByName, [
        every_day, rows(views.where("parsed and pageid is not null"), -1, view=F.struct(at.alias("at"), F.col("pageid").alias("page"))),
        rows(users, -1, version=F.struct(at.alias("at"), "deleted")),
        rows(accounts.where("cancelled and not malformed"), 0, cancelled=F.lit(True)),
    ]).groupBy("userid", "day").agg(*(F.max(name).alias(name) for name in facts))
    before = Window.partitionBy("userid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    view = F.last("view", ignorenulls=True).over(before)
    viewed = F.last(F.when(F.col("view").isNotNull(), F.col("day")), ignorenulls=True).over(before)
    known = daily.select(
        "userid", "day", view["page"].alias("page"), F.least(F.col("day") - viewed, F.lit(7)).alias("quiet_days"),
        F.coalesce(F.max("cancelled").over(before), F.lit(False)).alias("cancelled_before"),
        F.coalesce(F.lag("cancelled").over(Window.partitionBy("userid").orderBy("day")), F.lit(False)).alias("cancelled_last_day"),
        F.coalesce("cancelled", F.lit(False)).alias("cancelled"),
        F.last("version", ignorenulls=True).over(before)["deleted"].alias("_deleted"))
    return known.where((F.col("day") > first) & ~F.col("_deleted")).drop("_deleted")


def predict_cancellations(days: DataFrame) -> DataFrame:
    """``userid, probability, cancelled`` for the users of day 0, learned from the days before.

    Everyone starts with the share of users who cancelled (of their day; for day 0, of the day
    before).  Each feature then multiplies it by how many more users with the same value
    cancelled on earlier days than was expected of them so far.
    """
    def share(cancelled: str) -> Column:
        return (F.count_if(cancelled) + 0.5) / (F.count("*") + 1)

    starts = days.groupBy("day").agg(
        F.when(F.col("day") == 0, share("cancelled_last_day")).otherwise(share("cancelled")).alias("probability"))
    scored = days.join(starts, "day")
    for feature in FEATURES:
        value = F.col(feature).eqNullSafe(F.col("_value"))
        factors = scored.where("day < 0").groupBy(F.col(feature).alias("_value")).agg(
            ((F.count_if("cancelled") + PRIOR) / (F.sum("probability") + PRIOR)).alias("_factor"))
        scored = scored.join(factors, value, "left").withColumn(
            "probability", F.least(F.col("probability") * F.coalesce("_factor", F.lit(1.0)), F.lit(MOST))).drop("_value", "_factor")
    return scored.where("day = 0").select("userid", "probability", "cancelled")


def run_predict_cancellations(spark: SparkSession, base_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """How likely each user is to cancel in the 24 hours after the cutoff, and whether they did."""
    days = user_days(load_views(spark, base_dir), load_accounts(spark, base_dir), load_user_changes(spark, base_dir), cutoff)
    return predict_cancellations(store_table(spark, days, "user_days"))
