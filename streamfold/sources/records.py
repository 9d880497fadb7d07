"""Topic tables: the record envelope, batch and stream readers, dedupe.

A topic is stored as Parquet with one row per log record::

    partition int, offset bigint, ts timestamp, key string, value string

``(partition, offset)`` names a record; record order is ascending
``(ts, partition, offset)``.  A null ``value`` is a tombstone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RECORD_SCHEMA = "partition int, offset bigint, ts timestamp, key string, value string"
RECORD_COLUMNS = ["partition", "offset", "ts", "key", "value"]
# Python workers hold their part of a micro-batch many times as large as its files.
BATCH_BYTES = 1 << 28
RECORD_ID = ["partition", "offset"]
RECORD_ORDER = ["ts", "partition", "offset"]


def topic_path(base_dir: str, topic: str) -> str:
    """Location of a topic's Parquet data under a folder of topics."""
    return f"{base_dir.rstrip('/')}/{topic}.parquet"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let nested JSON objects repeat a key (the last one holds), as payloads in topics may."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic in batch with its declared schema (nothing inferred)."""
    accept_repeated_keys(spark)
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_bytes: int = BATCH_BYTES,
                      schema: str | StructType = RECORD_SCHEMA) -> DataFrame:
    """Read a topic folder as a stream from its earliest file.

    Files are taken oldest first, about ``max_bytes`` of them in a micro-batch, so a long
    backlog is read in several batches.
    """
    accept_repeated_keys(spark)
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes).parquet(path)


def dedupe_records(records: DataFrame) -> DataFrame:
    """Keep one row per ``(partition, offset)``.

    Rows sharing a record id are copies of one record written twice by a
    landing restart; copies are equal, so any one can be kept.  Keying on
    the record id (rather than the whole row) lets Catalyst prune the
    columns a job does not use down to the scan, and the partial aggregate
    collapses copies before the exchange.
    """
    return records.dropDuplicates(RECORD_ID)
