"""Topic upkeep: auditing landed topics and erasing deleted users from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.functions.json import is_object, string_or_number, with_parsed
from streamfold.operators.tables import latest_per_key
from streamfold.plans.accounts import ACCOUNT_TOPIC
from streamfold.plans.output import store_table
from streamfold.plans.pageviews import PAGEVIEW_TOPIC
from streamfold.plans.profiles import PROFILE_TOPIC, PURCHASE_TOPIC
from streamfold.plans.text import TEXT_TOPIC
from streamfold.plans.users import USER_TOPIC, user_changes
from streamfold.sources.records import RECORD_COLUMNS, dedupe_records, read_topic, topic_path

MOBILE_TOPIC = "mobile_pageview_records"
TOPICS = [PAGEVIEW_TOPIC, TEXT_TOPIC, USER_TOPIC, ACCOUNT_TOPIC, PROFILE_TOPIC, PURCHASE_TOPIC, MOBILE_TOPIC]
# Lateness is followed through ranges of offsets, so that no task gets a whole log partition.
OFFSET_RANGE = 10_000


def audit_topics(records: DataFrame, offset_range: int = OFFSET_RANGE) -> DataFrame:
    """Health of every log partition in ``records`` (the record columns and ``topic``).

    Copies of a record (same topic, partition and offset) count once, but for ``copies``.
    A record is a retry when one with a lower offset has the same key, value and time,
    and late when one with a lower offset has a later time.
    """
    log = ["topic", "partition"]
    single = records.groupBy(*log, "offset").agg(
        F.count("*").alias("rows"), F.min("ts").alias("ts"), F.max(F.col("value").isNull()).alias("empty"))
    ranged = single.withColumn("_r", F.floor(F.col("offset") / offset_range))
    tops = ranged.groupBy(*log, "_r").agg(F.max("ts").alias("_top"))
    before = Window.partitionBy(*log).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select(*log, "_r", F.max("_top").over(before).alias("_earlier"))
    within = Window.partitionBy(*log, "_r").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest("_earlier", F.max("ts").over(within))
    behind = ranged.join(tops, [*log, "_r"]).withColumn("behind", F.unix_micros(seen) - F.unix_micros("ts"))
    health = behind.groupBy(*log).agg(
        F.count("*").alias("records"), F.sum(F.col("rows") - 1).alias("copies"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_if("empty").alias("null_values"), F.count_if(F.col("behind") > 0).alias("late_records"),
        F.floor(F.greatest(F.max("behind"), F.lit(0)) / 1000).alias("max_late_ms"))
    # Of the records that share key, value and time, all but the first are retries.
    sent = records.dropDuplicates([*log, "offset"]).groupBy(*log, "ts", "key", "value").agg(F.count("*").alias("n"))
    retries = sent.groupBy(*log).agg(F.sum(F.col("n") - 1).alias("retries"))
    return health.join(retries, log).select(
        *log, "records", "copies", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "null_values", "retries", "late_records", "max_late_ms")


def deleted_users(records: DataFrame) -> DataFrame:
    """``userid`` of each user whose last change is a delete, with that record's ``partition, offset``."""
    last = latest_per_key(user_changes(records), ["key"], ["deleted", "partition", "offset"])
    return last.where("deleted").select(F.col("key").alias("userid"), "partition", "offset")


def erase_from_events(records: DataFrame, gone: DataFrame) -> DataFrame:
    """The records that name none of the users in ``gone``, by key or in the payload."""
    named = with_parsed(records, "value", ["userid"], RECORD_COLUMNS) \
        .select(*RECORD_COLUMNS, F.when(is_object(F.col("_j")), string_or_number(F.col("_j.userid"))).alias("_named"))
    ids = gone.select(F.col("userid").alias("_gone"))
    return (named.join(ids, F.col("key") == F.col("_gone"), "left_anti")
            .join(ids, F.col("_named") == F.col("_gone"), "left_anti").select(*RECORD_COLUMNS))


def erase_from_changelog(records: DataFrame, gone: DataFrame) -> DataFrame:
    """The users changelog in which only the last delete is left of each user in ``gone``."""
    marks = gone.select(F.col("userid").alias("key"), F.struct("partition", "offset").alias("_mark"))
    return (records.join(marks, "key", "left")
            .where(F.col("_mark").isNull() | (F.col("_mark") == F.struct("partition", "offset")))
            .select(*RECORD_COLUMNS))


# -- jobs over a folder of topics -------------------------------------------

def run_audit_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies, gaps, tombstones, retries and lateness of every landed log partition."""
    topics = [read_topic(spark, topic_path(base_dir, t)).withColumn("topic", F.lit(t)) for t in TOPICS]
    return audit_topics(reduce(DataFrame.unionByName, topics))


def run_erase_deleted_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topics without the records of deleted users, each stored as a table of its own."""
    def records(topic: str) -> DataFrame:
        return dedupe_records(read_topic(spark, topic_path(base_dir, topic)))

    gone = store_table(spark, deleted_users(records(USER_TOPIC)), "deleted_users")
    cleaned = {USER_TOPIC: erase_from_changelog(records(USER_TOPIC), gone),
               PAGEVIEW_TOPIC: erase_from_events(records(PAGEVIEW_TOPIC), gone),
               ACCOUNT_TOPIC: erase_from_events(records(ACCOUNT_TOPIC), gone)}
    return reduce(DataFrame.unionByName, [
        store_table(spark, rows, f"{topic}_erased").select(F.lit(topic).alias("topic"), *RECORD_COLUMNS)
        for topic, rows in cleaned.items()])
