"""User-base jobs: daily moves between regions, and accounts that share a phone line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.operators.components import connected_components
from streamfold.operators.tables import latest_per_key, utc_day
from streamfold.plans.users import load_user_changes


def daily_user_movements(changes: DataFrame) -> DataFrame:
    """Users added, deleted, moved in and moved out per day and region, and those there at day's end.

    Only each user's last version of a day counts, so the comparison with the day before
    orders at most one row per user and day.  Users without a region share the null region.
    """
    ends = latest_per_key(changes.withColumn("day", utc_day("ts")), ["key", "day"], ["deleted", "regionid"])
    state = F.struct((~F.col("deleted")).alias("present"), "regionid")
    steps = ends.select("day", state.alias("now"), F.lag(state).over(Window.partitionBy("key").orderBy("day")).alias("was"))
    there, here = F.coalesce("was.present", F.lit(False)), F.col("now.present")
    stayed = there & here & F.col("was.regionid").eqNullSafe(F.col("now.regionid"))
    # A move has two sides: the region left and the region entered.
    sides = F.array(F.struct(F.col("was.regionid").alias("regionid"), F.lit(-1).alias("step"), there.alias("real"), here.alias("moved")),
                    F.struct(F.col("now.regionid").alias("regionid"), F.lit(1).alias("step"), here.alias("real"), there.alias("moved")))
    moves = steps.where(~stayed).select("day", F.inline(sides)).where("real")

    def number(step: int, moved: bool) -> Column:
        return F.count_if((F.col("step") == step) & (F.col("moved") == moved))

    daily = moves.groupBy("day", "regionid").agg(
        number(1, False).alias("added"), number(-1, False).alias("deleted"),
        number(1, True).alias("moved_in"), number(-1, True).alias("moved_out"), F.sum("step").alias("_change"))
    so_far = Window.partitionBy("regionid").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("users", F.sum("_change").over(so_far)).drop("_change").select(
        "day", "regionid", "added", "deleted", "moved_in", "moved_out", "users")


def linked_accounts(changes: DataFrame) -> DataFrame:
    """``userid, group_id, accounts`` for users who share a phone line, directly or through others.

    A phone line is a phone number and city of any version of a user.  Every user of a line
    is linked to its first one only, so a line with very many users adds one link for each.
    """
    line = [F.nullif(F.col("contact_info")[name], F.lit("")).alias(name) for name in ("phone", "city")]
    lines = changes.select("key", *line).dropna().distinct()
    first = lines.groupBy("phone", "city").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = lines.join(first, ["phone", "city"]).select(F.col("key").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("accounts"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("userid"), F.col("component").alias("group_id"), "accounts")


# -- jobs over a folder of topics -------------------------------------------

def run_daily_user_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users added, deleted and moved per day and region, with the region's users at day's end."""
    return daily_user_movements(load_user_changes(spark, base_dir))


def run_linked_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of accounts that share a phone line, directly or through other accounts."""
    return linked_accounts(load_user_changes(spark, base_dir))
