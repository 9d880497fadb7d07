"""Reports on page traffic that streams keep right while views, some of them days late, arrive.

Both streams store what each micro-batch changes.  A late view corrects the rows of its own
day or minute, however old; no time window is ever closed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from streamfold.operators.tables import utc_day
from streamfold.plans.pageviews import MINUTE_MS, PAGEVIEW_TOPIC, parse_views
from streamfold.plans.upkeep import MOBILE_TOPIC
from streamfold.session import new_work_dir
from streamfold.sources.records import RECORD_COLUMNS, read_topic, read_topic_stream, topic_path
from streamfold.sources.sinks import land_segment
from streamfold.streaming.batches import batch_folders, batch_writer, fold_updates
from streamfold.streaming.keyed_state import first_landed
from streamfold.streaming.replay import by_arrival, run_available

SEGMENTS = 2
HOUR_MS = 60 * MINUTE_MS
# An alert needs this many views in the minute, and more than the hour's mean plus this many deviations.
LEAST_VIEWS = 5
DEVIATIONS = 3

REPORT_KEYS = ["day", "pageid"]
REPORT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("pageid", T.StringType()),
    *(T.StructField(name, T.LongType()) for name in ("web_views", "app_views", "users"))])
MINUTE_KEYS = ["pageid", "minute"]
MINUTE_SCHEMA = T.StructType([
    T.StructField("pageid", T.StringType()), T.StructField("minute", T.LongType()), T.StructField("views", T.LongType())])
ALERT_SCHEMA = T.StructType([*MINUTE_SCHEMA.fields, T.StructField("usual", T.DoubleType()), T.StructField("alert", T.BooleanType())])


def _paged_views(records: DataFrame) -> DataFrame:
    return parse_views(records).where(F.col("parsed") & F.col("pageid").isNotNull())


# -- daily page report ---------------------------------------------------------

def page_report_stream(web: DataFrame, app: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """What each micro-batch adds to the daily report, from streams of website and app records.

    A user's first view of a page on a day adds one to its users, so distinct users are exact
    although no list of them is ever read.  A landing restart's copies add no user, and
    their views are left out.
    """
    views = reduce(DataFrame.unionByName, [
        _paged_views(records).select("partition", "offset", "userid", "pageid", F.lit(is_app).alias("app"), utc_day("ts").alias("day"))
        for records, is_app in ((web, False), (app, True))])
    landed = first_landed(views.drop("userid"), ["app", "partition"])
    people = views.where(F.col("userid").isNotNull()).select(*REPORT_KEYS, "userid").dropDuplicates()
    seen = landed.select(*REPORT_KEYS, "app").unionByName(people.select(*REPORT_KEYS, F.lit(None).cast("boolean").alias("app")))
    store = batch_writer(out, REPORT_KEYS, sums=True)

    def add(batch: DataFrame, batch_id: int) -> None:
        changes = batch.groupBy(*REPORT_KEYS).agg(
            F.count_if(~F.col("app")).alias("web_views"), F.count_if("app").alias("app_views"),
            F.count_if(F.col("app").isNull()).alias("users")).persist()
        store(changes, batch_id)
        changes.unpersist()

    return seen.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)


def stored_report(spark: SparkSession, path: str) -> DataFrame:
    """The report kept by ``page_report_stream``, as of its last micro-batch."""
    return fold_updates(spark, path, REPORT_KEYS, REPORT_SCHEMA, sums=True)


# -- traffic alerts ------------------------------------------------------------

def judge_minutes(minutes: DataFrame) -> DataFrame:
    """Adds ``usual``, the mean views of the 60 minutes before, and whether the minute is an ``alert``.

    Minutes without a row had no views.  The comparison with the standard deviation is made
    on whole numbers (both sides times 60, then squared), so exact equality is no alert.
    """
    hour = Window.partitionBy("pageid").orderBy("minute").rangeBetween(-HOUR_MS, -1)
    views = F.col("views").cast("decimal(12,0)")
    total, squares = (F.coalesce(F.sum(x).over(hour), F.lit(0)).cast("decimal(18,0)") for x in (F.col("views"), views * views))
    excess = (60 * F.col("views") - F.col("_total")).cast("decimal(18,0)")
    spread = 60 * F.col("_squares") - F.col("_total") * F.col("_total")
    high = (excess > 0) & (excess * excess > DEVIATIONS ** 2 * spread)
    return (minutes.withColumn("_total", total).withColumn("_squares", squares)
            .withColumn("usual", F.col("_total").cast("double") / 60)
            .withColumn("alert", high & (F.col("views") >= LEAST_VIEWS)).drop("_total", "_squares"))


def traffic_alerts_stream(records: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Alerts raised or withdrawn by each micro-batch, from a stream of page-view records.

    A view changes its own minute and what is usual for the hour after it.  So the page's hours
    that the batch touched, and the ones after them, are judged again, from the stored counts
    of these and of the hours before.
    """
    minute = F.unix_millis("ts") - F.pmod(F.unix_millis("ts"), F.lit(MINUTE_MS))
    counts = (_paged_views(first_landed(records)).groupBy("pageid", minute.alias("minute"))
              .agg(F.count("*").alias("views")))
    count_folder, alert_folder = f"{out}/minutes", f"{out}/alerts"
    store_counts, store_alerts = batch_writer(count_folder, MINUTE_KEYS), batch_writer(alert_folder, MINUTE_KEYS)
    hour = F.floor(F.col("minute") / HOUR_MS)

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store_counts(batch, batch_id)
        if not (changed := batch_folders(spark, count_folder, batch_id, batch_id)):
            return
        changes = spark.read.parquet(*changed)
        first, last = changes.agg(F.min("minute"), F.max("minute")).first()
        again = changes.select("pageid", F.explode(F.array(hour, hour + 1)).alias("hour")).distinct()
        needed = again.select("pageid", F.explode(F.array(F.col("hour") - 1, F.col("hour"))).alias("hour")).distinct()
        known = (fold_updates(spark, count_folder, MINUTE_KEYS, MINUTE_SCHEMA)
                 .where(F.col("minute").between(first - 2 * HOUR_MS, last + 2 * HOUR_MS)).withColumn("hour", hour))
        judged = judge_minutes(known.join(needed, ["pageid", "hour"], "left_semi")).join(again, ["pageid", "hour"], "left_semi")
        # Counts only grow: a minute with too few views never had an alert to withdraw.
        store_alerts(judged.where(F.col("views") >= LEAST_VIEWS).select(*ALERT_SCHEMA.fieldNames()), batch_id)

    return counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(judge)


def stored_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts kept by ``traffic_alerts_stream`` that still hold."""
    return (fold_updates(spark, f"{path}/alerts", MINUTE_KEYS, ALERT_SCHEMA).where("alert")
            .select("pageid", F.timestamp_millis("minute").alias("minute"), "views", "usual"))


# -- jobs over a folder of topics -----------------------------------------------

def _replay_arrivals(spark: SparkSession, base_dir: str, work: str, topics: list[str], segments: int, build) -> None:
    """Land the topics piece by piece in order of arrival, and run the query anew after each piece."""
    arrivals = {topic: by_arrival(read_topic(spark, topic_path(base_dir, topic)), segments) for topic in topics}
    for i in range(segments):
        for topic, records in arrivals.items():
            land_segment(records.where(F.col("slice") == i).select(*RECORD_COLUMNS), f"{work}/topics/{topic}")
        run_available(build(*(read_topic_stream(spark, f"{work}/topics/{topic}") for topic in topics),
                            f"{work}/out", f"{work}/checkpoint"))


def run_daily_page_report(spark: SparkSession, base_dir: str, segments: int = SEGMENTS) -> DataFrame:
    """Website views, app views and distinct users of each page and day, kept by a resumed stream."""
    work = new_work_dir(spark, "daily_page_report")
    _replay_arrivals(spark, base_dir, work, [PAGEVIEW_TOPIC, MOBILE_TOPIC], segments, page_report_stream)
    return stored_report(spark, f"{work}/out")


def run_page_traffic_alerts(spark: SparkSession, base_dir: str, segments: int = SEGMENTS) -> DataFrame:
    """Minutes in which a page got far more views than in the hour before, from a resumed stream."""
    work = new_work_dir(spark, "page_traffic_alerts")
    _replay_arrivals(spark, base_dir, work, [PAGEVIEW_TOPIC], segments, traffic_alerts_stream)
    return stored_alerts(spark, f"{work}/out")
