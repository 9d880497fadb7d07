"""Page-view jobs: parsing, quarantine, per-minute counts and per-user views.

The page-view topic lands dirty JSON.  Rows that repeat a ``(partition,
offset)`` are copies of one record from a landing restart and count once;
producer retries (same content, new offset) are separate records.

Parsing (``parse_views``): a record parses when its value is a JSON object.
``userid`` and ``pageid`` are kept when they are strings (as stored) or
numbers (decimal text); ``viewtime`` when it is an integer or a string of
an optional minus and digits.  A repeated field takes its last occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.binary import int_be_bytes, utf8_bytes, window_label
from streamfold.functions.json import (integer_or_digits, is_object, string_or_number,
                                       with_parsed)
from streamfold.operators.aggregates import running_sum, windowed_sum
from streamfold.operators.tables import latest_per_key, time_bucket
from streamfold.session import new_work_dir
from streamfold.sources.records import (RECORD_COLUMNS, RECORD_ORDER, dedupe_records,
                                        read_topic, topic_path)
from streamfold.sources.sinks import write_records, write_table

PAGEVIEW_TOPIC = "pageview_records"
VIEW_FIELDS = ["viewtime", "userid", "pageid"]
MINUTE_MS = 60_000
# Running counts of one window are split into parts of this length.
PART_MS = 1_000
FIRST_N = 3


def parse_views(records: DataFrame) -> DataFrame:
    """Raw columns plus ``parsed`` and the typed ``viewtime, userid, pageid``."""
    return (with_parsed(records, "value", VIEW_FIELDS, RECORD_COLUMNS)
            .select(*RECORD_COLUMNS,
                    is_object(F.col("_j")).alias("parsed"),
                    integer_or_digits(F.col("_j.viewtime")).alias("viewtime"),
                    string_or_number(F.col("_j.userid")).alias("userid"),
                    string_or_number(F.col("_j.pageid")).alias("pageid")))


def page_weights(views: DataFrame) -> DataFrame:
    """``pageid`` and ``weight``: 1 under a real page, 0 under ``"null"``.

    A record counts when it parsed and names a page; anything else adds
    nothing, but still shows up under the page ``"null"``.
    """
    ok = F.col("parsed") & F.col("pageid").isNotNull()
    return views.withColumn("weight", F.when(ok, 1).otherwise(0)) \
        .withColumn("pageid", F.when(ok, F.col("pageid")).otherwise(F.lit("null")))


def views_per_minute(views: DataFrame) -> DataFrame:
    return windowed_sum(page_weights(views), ["pageid"], "ts", MINUTE_MS,
                        F.col("weight"), out="views")


def views_per_minute_changelog(views: DataFrame) -> DataFrame:
    """The running view count of the record's (page, minute) after each record.

    A busy page's minute is counted in parts, so that no task gets all of it.
    """
    weighted = page_weights(views).withColumn(
        "window_start", F.unix_millis("ts") - F.pmod(F.unix_millis("ts"), F.lit(MINUTE_MS))).withColumn("_b", time_bucket("ts", PART_MS))
    out = running_sum(weighted, ["pageid", "window_start"], RECORD_ORDER, "views",
                      weight=F.col("weight"), bucket="_b")
    return out.select("partition", "offset", "pageid", "window_start", "views")


def views_per_minute_by_viewtime(views: DataFrame) -> DataFrame:
    """Views per page per minute of the payload's ``viewtime``."""
    ok = views.where(F.col("parsed") & F.col("pageid").isNotNull()
                     & F.col("viewtime").isNotNull())
    start = F.col("viewtime") - F.pmod(F.col("viewtime"), F.lit(MINUTE_MS))
    return (ok.groupBy("pageid", start.alias("window_start"))
            .agg(F.count("*").alias("views"))
            .select("pageid", "window_start",
                    (F.col("window_start") + MINUTE_MS).alias("window_end"), "views"))


def window_key_labels(per_minute: DataFrame) -> DataFrame:
    return per_minute.select(
        window_label("pageid", "window_start", "window_end").alias("label"), "views")


def window_label_records(labels: DataFrame) -> DataFrame:
    """Labels as binary records: UTF-8 label, 4-byte big-endian count."""
    return labels.select(utf8_bytes("label").alias("key"), int_be_bytes("views").alias("value"))


def first_pageids(views: DataFrame, n: int = FIRST_N) -> DataFrame:
    """``pos, pageid`` of the first ``n`` parsing records in record order.

    ``orderBy(...).limit(n)`` runs as a distributed top-n: each task keeps
    its n smallest rows, so only n rows per task reach the final merge.
    """
    first = (views.where("parsed").orderBy(*RECORD_ORDER).limit(n)
             .select(F.struct(*RECORD_ORDER, "pageid").alias("r")))
    return (first.agg(F.sort_array(F.collect_list("r")).alias("rs"))
            .select(F.posexplode("rs").alias("pos", "r"))
            .select((F.col("pos") + 1).cast("int").alias("pos"), F.col("r.pageid").alias("pageid")))


def well_formed_views(views: DataFrame) -> DataFrame:
    """Views with both ids, others become a view by user "null" of page "null"."""
    ok = F.col("parsed") & F.col("userid").isNotNull() & F.col("pageid").isNotNull()
    return views.select(
        "partition", "offset", "ts",
        F.when(ok, F.col("userid")).otherwise(F.lit("null")).alias("userid"),
        F.when(ok, F.col("pageid")).otherwise(F.lit("null")).alias("pageid"))


def latest_page_by_user(views: DataFrame) -> DataFrame:
    return latest_per_key(well_formed_views(views), ["userid"], ["pageid", "ts"])


def views_per_user(views: DataFrame) -> DataFrame:
    return (views.where(F.col("parsed") & F.col("userid").isNotNull())
            .groupBy("userid").agg(F.count("*").alias("views")))


def repeat_page_visits(views: DataFrame) -> DataFrame:
    return (views.where(F.col("parsed") & F.col("userid").isNotNull()
                        & F.col("pageid").isNotNull())
            .groupBy("userid", "pageid").agg(F.count("*").alias("views"))
            .where(F.col("views") > 1))


# -- jobs over a folder of topics -------------------------------------------

def load_views(spark: SparkSession, base_dir: str, topic: str = PAGEVIEW_TOPIC) -> DataFrame:
    """Deduplicated, parsed page views of a topic folder."""
    return parse_views(dedupe_records(read_topic(spark, topic_path(base_dir, topic))))


def store_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed page views, stored, for jobs that read them more than once."""
    views = load_views(spark, base_dir).select("partition", "offset", "ts", "parsed", "userid", "pageid")
    return spark.read.schema(views.schema).parquet(write_table(views, new_work_dir(spark, "typed_pageviews")))


def split_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse once and store typed rows and quarantined raw records together.

    The stored table is partitioned by ``quarantined``; the typed table and
    the quarantine are its two partitions, so each reader prunes to its own
    part and the topic is parsed once.
    """
    views = load_views(spark, base_dir).withColumn("quarantined", ~F.col("parsed")).drop("parsed")
    path = new_work_dir(spark, "parsed_pageviews")
    views.write.partitionBy("quarantined").mode("overwrite").parquet(path)
    return spark.read.schema(views.schema).parquet(path)


def run_parse_pageviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed page views (objects only); malformed records go to the quarantine."""
    return (split_parsed(spark, base_dir).where(~F.col("quarantined"))
            .select("partition", "offset", "ts", "viewtime", "userid", "pageid"))


def run_malformed_pageviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantined page-view records that are not JSON objects, raw, in their own table."""
    malformed = load_views(spark, base_dir).where(~F.col("parsed")).select(*RECORD_COLUMNS)
    return spark.read.schema(malformed.schema).parquet(write_table(malformed, new_work_dir(spark, "malformed_pageviews")))


def run_dedupe_pageview_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page-view topic with re-landed copies removed, stored as a table."""
    records = dedupe_records(read_topic(spark, topic_path(base_dir, PAGEVIEW_TOPIC)))
    path = write_table(records, new_work_dir(spark, "pageview_records_deduped"))
    return spark.read.schema(records.schema).parquet(path)


def run_views_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per page per one-minute window of record time, stored as a keyed table."""
    out = views_per_minute(load_views(spark, base_dir))
    path = write_table(out, new_work_dir(spark, "views_per_minute"), ["pageid", "window_start"])
    return spark.read.schema(out.schema).parquet(path)


def run_views_per_minute_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record with its (page, minute) window's running view count."""
    return views_per_minute_changelog(load_views(spark, base_dir))


def run_views_per_minute_by_viewtime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per page per minute of the payload's viewtime."""
    return views_per_minute_by_viewtime(load_views(spark, base_dir))


def run_window_key_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute view counts keyed by ``[page@start/end]`` labels, written as records."""
    labels = window_key_labels(views_per_minute(load_views(spark, base_dir)))
    path = write_records(labels, new_work_dir(spark, "window_key_labels"), "label", "views")
    return spark.read.parquet(path).select(F.col("key").alias("label"), F.col("value").alias("views"))


def run_transcode_views_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled per-minute counts as binary records (UTF-8 label, 4-byte count)."""
    recs = window_label_records(window_key_labels(views_per_minute(load_views(spark, base_dir))))
    path = write_records(recs, new_work_dir(spark, "views_per_minute_records"), "key", "value")
    return spark.read.parquet(path)


def run_first_pageids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pageids of the first three parsing page views in record order."""
    return first_pageids(load_views(spark, base_dir))


def run_latest_page_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's last viewed page and its time."""
    return latest_page_by_user(load_views(spark, base_dir))


def run_views_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of page views per user."""
    return views_per_user(load_views(spark, base_dir))


def run_repeat_page_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and page pairs viewed more than once, with their counts."""
    return repeat_page_visits(load_views(spark, base_dir))
