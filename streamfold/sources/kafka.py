"""Kafka topics as record tables.

A Kafka source yields ``key binary, value binary, topic, partition, offset,
timestamp, timestampType``; ``from_kafka`` maps those rows onto the record
envelope every job reads, and ``to_kafka`` shapes job output for the Kafka
sink.  The readers need Spark's Kafka connector on the classpath; the
column mappings are plain DataFrame code and work on any such rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def from_kafka(rows: DataFrame) -> DataFrame:
    """Kafka source rows as ``partition, offset, ts, key, value`` (UTF-8 text)."""
    return rows.select(F.col("partition").cast("int"), F.col("offset").cast("bigint"),
                       F.col("timestamp").alias("ts"),
                       F.col("key").cast("string").alias("key"),
                       F.col("value").cast("string").alias("value"))


def to_kafka(df: DataFrame, key: str | Column | None, value: str | Column) -> DataFrame:
    """Rows shaped for the Kafka sink: ``key`` and ``value`` as binary (UTF-8 for text)."""
    def as_binary(c):
        col = F.col(c) if isinstance(c, str) else c
        return F.when(col.isNull(), F.lit(None).cast("binary")).otherwise(col.cast("binary"))
    k = as_binary(key) if key is not None else F.lit(None).cast("binary")
    return df.select(k.alias("key"), as_binary(value).alias("value"))


def read_kafka(spark: SparkSession, servers: str, topic: str, stream: bool = True,
               starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Read a topic from the earliest offset as record rows (needs the Kafka connector)."""
    reader = spark.readStream if stream else spark.read
    rows = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets)
            .options(**options).load())
    return from_kafka(rows)


def write_kafka_stream(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """A stream writer to a Kafka topic (key/value columns as from ``to_kafka``)."""
    return (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint))
