"""Streams from topics of byte records to topics of byte records.

A byte topic is a folder of ``partition, offset, ts, key binary, value binary`` rows, as a
broker delivers them.  Output topics are folders too, with one sub-folder per micro-batch
that is written once, so a batch that runs again after a failure adds nothing.
"""

from __future__ import annotations

import threading

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from streamfold.functions.binary import long_be_bytes, utf8_bytes
from streamfold.operators.tables import latest_per_key
from streamfold.plans.pageviews import FIRST_N, PAGEVIEW_TOPIC, first_pageids, parse_views
from streamfold.plans.text import count_words
from streamfold.session import new_work_dir
from streamfold.sources.documents import document_lines
from streamfold.sources.kafka import from_kafka
from streamfold.sources.records import RECORD_SCHEMA, accept_repeated_keys, read_topic, topic_path
from streamfold.sources.sinks import between
from streamfold.streaming.batches import batch_path, batch_writer, read_batches, write_once
from streamfold.streaming.replay import TopicReplay, run_available

BYTE_SCHEMA = "partition int, offset bigint, ts timestamp, key binary, value binary"
BY_USER, DEAD = "pageviews-by-user", "pageviews-dead"
LOADS = 2
# The part of a generated row id that counts the rows of one task.
ROW_IN_TASK = (1 << 33) - 1


def read_byte_stream(spark: SparkSession, folder: str) -> DataFrame:
    accept_repeated_keys(spark)
    return spark.readStream.schema(BYTE_SCHEMA).parquet(folder)


def line_records(lines: DataFrame, load: int) -> DataFrame:
    """Lines (``value``) as keyless byte records.

    Every task fills its own log partition, and each load continues at higher offsets.
    """
    return lines.select(
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(ROW_IN_TASK)) + F.lit(load << 33)).alias("offset"),
        F.current_timestamp().alias("ts"), F.lit(None).cast("binary").alias("key"), utf8_bytes("value").alias("value"))


def word_topic_stream(records: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Running word totals of a stream of byte records, written to ``out`` as byte records."""
    lines = records.where(F.col("value").isNotNull()).select(F.col("value").cast("string").alias("value"))
    totals = count_words(lines).select(utf8_bytes("word").alias("key"), long_be_bytes("n").alias("value"))
    return (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(batch_writer(out)))


def run_documents_to_word_topic(spark: SparkSession, base_dir: str, loads: int = LOADS) -> DataFrame:
    """Documents loaded into a text topic, counted by a resumed stream; the output topic's latest records."""
    work = new_work_dir(spark, "documents_to_word_topic")
    documents = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    load_of = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(loads)), F.lit(0))
    for load in range(loads):
        lines = document_lines(documents.where(load_of == load))
        line_records(lines, load).write.mode("append").parquet(f"{work}/lines")
        run_available(word_topic_stream(read_byte_stream(spark, f"{work}/lines"), f"{work}/words", f"{work}/checkpoint"))
    updates = spark.read.schema("key binary, value binary, batch_id bigint") \
        .option("recursiveFileLookup", "true").parquet(f"{work}/words")
    return latest_per_key(updates, ["key"], ["value"], ["batch_id"])


def route_views(records: DataFrame) -> DataFrame:
    """Byte records with ``topic``: usable page views under their userid as key, others unchanged."""
    views = parse_views(from_kafka(records.withColumnRenamed("ts", "timestamp")))
    usable = F.col("parsed") & F.col("userid").isNotNull() & F.col("pageid").isNotNull()
    return views.select(
        F.when(usable, BY_USER).otherwise(DEAD).alias("topic"), "partition", "offset",
        F.when(usable, F.col("userid")).otherwise(F.col("key")).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"))


def route_views_stream(records: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Routes a stream of byte records into the folders ``out/<topic>``."""
    def step(batch: DataFrame, batch_id: int) -> None:
        routed = route_views(batch).persist(StorageLevel.DISK_ONLY)
        for topic in (BY_USER, DEAD):
            write_once(routed.where(F.col("topic") == topic).drop("topic"), batch_path(f"{out}/{topic}", batch_id))
        routed.unpersist()

    return (records.dropDuplicates(["partition", "offset"]).writeStream
            .option("checkpointLocation", checkpoint).foreachBatch(step))


def run_route_pageview_topic(spark: SparkSession, base_dir: str, segments: int = LOADS) -> DataFrame:
    """Page views routed by a resumed stream into a topic keyed by user and one of unusable records."""
    work = new_work_dir(spark, "route_pageviews")
    dump = read_topic(spark, topic_path(base_dir, PAGEVIEW_TOPIC)) \
        .withColumns({"key": utf8_bytes("key"), "value": utf8_bytes("value")})
    replay = TopicReplay(work, {PAGEVIEW_TOPIC: dump}, segments)
    for i in range(replay.segments):
        replay.land(i)
        run_available(route_views_stream(read_byte_stream(spark, replay.folder(PAGEVIEW_TOPIC)),
                                         f"{work}/out", f"{work}/checkpoint"))
    schema = "partition int, offset bigint, key binary, value binary"
    routed = [read_batches(spark, f"{work}/out/{t}", schema).select(F.lit(t).alias("topic"), "*") for t in (BY_USER, DEAD)]
    return routed[0].unionByName(routed[1])


class FirstViews:
    """The first ``n`` page views of a stream; the query stops itself once it has them.

    Each batch adds its first parsing records, in record order, to those of earlier ones.
    """

    def __init__(self, spark: SparkSession, out: str, n: int = FIRST_N):
        self.spark, self.out, self.n = spark, out, n
        self.full = threading.Event()

    def read(self) -> DataFrame:
        """``pos, pageid`` of the views found so far."""
        return read_batches(self.spark, self.out, "pos int, pageid string")

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        had = self.read().count() if batch_id else 0
        if had < self.n:
            fresh = first_pageids(parse_views(batch), self.n - had)
            write_once(fresh.select((F.col("pos") + had).cast("int").alias("pos"), "pageid"),
                       batch_path(self.out, batch_id))
            had = self.read().count()
        if had >= self.n:
            self.full.set()

    def start(self, records: DataFrame, checkpoint: str):
        """Start the query.  It ends by itself, though ``records`` may go on."""
        query = (records.dropDuplicates(["partition", "offset"]).writeStream
                 .option("checkpointLocation", checkpoint).foreachBatch(self._step).start())

        def stop_when_full() -> None:
            # A query cannot stop from inside its own batch, so another thread waits for it.
            while query.isActive and not self.full.wait(1):
                pass
            query.stop()

        threading.Thread(target=stop_when_full, daemon=True).start()
        return query


def run_first_pageids_stream(spark: SparkSession, base_dir: str, segments: int = 5) -> DataFrame:
    """Pageids of the first three page views of a running stream, which then ends by itself."""
    work = new_work_dir(spark, "first_pageids_stream")
    replay = TopicReplay(work, {PAGEVIEW_TOPIC: read_topic(spark, topic_path(base_dir, PAGEVIEW_TOPIC))}, segments)
    edges = [None, *replay.bounds, None]
    folder, first, query = f"{work}/views", FirstViews(spark, f"{work}/first"), None
    for i in range(replay.segments):
        # A slice appears at once, so no batch sees a part of it.
        write_once(between(replay.topics[PAGEVIEW_TOPIC], edges[i], edges[i + 1]), batch_path(folder, i))
        if query is None:
            records = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
            query = first.start(records, f"{work}/checkpoint")
        query.processAllAvailable()
        if first.full.is_set():
            break
    else:
        query.stop()
    query.awaitTermination()
    return first.read()
