"""Replaying topic dumps as streams.

A dump of a topic can be replayed into a topic folder segment by segment in
time order; after each landing a streaming query runs until it has caught
up (``availableNow``) and stops.  The next run resumes from the same
checkpoint, so each job is exercised across stop and restart exactly as a
long-running query would be after a failure.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from streamfold.sources.sinks import between, land_segment
from streamfold.streaming.keyed_state import side_bucket

PARTITIONS = "spark.sql.shuffle.partitions"


def segment_bounds(topics: list[DataFrame], segments: int) -> list[dt.datetime]:
    """``segments - 1`` instants that cut the topics' common time span evenly."""
    spans = [t.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")) for t in topics]
    span = spans[0]
    for s in spans[1:]:
        span = span.unionByName(s)
    row = span.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    if row["lo"] is None or segments < 2:
        return []
    lo, hi = row["lo"], row["hi"]
    step = (hi - lo) / segments
    return [lo + step * i for i in range(1, segments)]


def by_arrival(topic: DataFrame, slices: int) -> DataFrame:
    """The topic with each record's ``slice`` from 0: consecutive offsets of its partition.

    Offsets follow arrival, so a late record is in a later slice than its ``ts`` suggests.
    """
    spans = topic.groupBy("partition").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    place = (F.col("offset") - F.col("_lo")) * slices / (F.col("_hi") - F.col("_lo") + 1)
    # There is one span for each log partition; a shuffle by partition would leave later steps as few tasks.
    return topic.join(F.broadcast(spans), "partition").withColumn("slice", F.floor(place)).drop("_lo", "_hi")


class TopicReplay:
    """Lands topic dumps into per-topic folders, one time segment at a time."""

    def __init__(self, work_dir: str, topics: dict[str, DataFrame], segments: int = 2):
        self.work_dir = work_dir.rstrip("/")
        self.topics = topics
        self.bounds = segment_bounds(list(topics.values()), segments)
        self.segments = len(self.bounds) + 1

    def folder(self, topic: str) -> str:
        return f"{self.work_dir}/topics/{topic}"

    def land(self, i: int) -> None:
        for name, records in self.segment(i).items():
            land_segment(records, self.folder(name))

    def segment(self, i: int) -> dict[str, DataFrame]:
        """Each topic's records of one time segment."""
        edges = [None, *self.bounds, None]
        return {name: between(df, edges[i], edges[i + 1]) for name, df in self.topics.items()}


def land_by_key(merged: DataFrame, folder: str) -> None:
    """Append rows of ``tag_sides`` to a folder, all rows of a key, and of its bucket of state, in the same file.

    Land the topics' records in time order, a piece at a time.  A stream then sees each event
    after the table changes before it, however few files it takes in a micro-batch, and reads
    and stores the state of a bucket once for each piece, however many micro-batches that takes.
    """
    merged.repartition(side_bucket()).write.mode("append").parquet(folder)


@contextmanager
def state_partitions_by_cores(spark: SparkSession) -> Iterator[None]:
    """Queries that first start in here part their state in at most two parts a core.

    Each part of keyed state costs a Python process in every micro-batch, whatever is in it.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def run_available(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed everything available."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
