"""Kafka row shapes map onto the record envelope and back."""

import datetime as dt

from streamfold.plans import text
from streamfold.sources.kafka import from_kafka, to_kafka

KAFKA_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")


def test_kafka_rows_become_records_and_feed_jobs(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([
        (None, "Word word".encode(), "text", 0, 5, t, 0),
        (b"k", None, "text", 1, 7, t, 0),
        (b"k", "café x".encode(), "text", 1, 8, t, 0),
    ], KAFKA_SCHEMA)
    records = from_kafka(rows)
    assert records.columns == ["partition", "offset", "ts", "key", "value"]
    assert [r.value for r in records.orderBy("offset").collect()] == ["Word word", None, "café x"]
    counts = {r.word: r.n for r in text.count_words(text.text_lines(records)).collect()}
    assert counts == {"word": 2, "caf": 1, "x": 1}


def test_job_output_shaped_for_the_sink(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "word string, n bigint")
    out = to_kafka(df, "word", df["n"].cast("string")).collect()
    assert [(r.key, r.value) for r in out] == [(bytearray(b"a"), bytearray(b"1")),
                                             (None, bytearray(b"2"))]
