"""Changelog folding: latest value per key, compaction and versioned tables.

A changelog is a stream of ``(key, value)`` updates where a null value
deletes the key.  Folding takes, for each key, the last record in record
order.  Deletes are applied *after* choosing the last record, otherwise a
deleted key would fall back to an older value.

All folds are aggregations (``max_by`` over an ordering struct) with a
partial aggregation before the exchange, so a key with a huge number of
updates is reduced map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.sources.records import RECORD_ORDER


def latest_per_key(df: DataFrame, keys: list[str], value_cols: list[str],
                   order_cols: list[str] | None = None) -> DataFrame:
    """One row per key holding ``value_cols`` of its last row in order.

    The order columns are unique per row (record ids), so the result is
    deterministic.
    """
    order = order_cols or RECORD_ORDER
    payload = F.struct(*[F.col(c) for c in value_cols])
    ordering = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys)
            .agg(F.max_by(payload, ordering).alias("_last"))
            .select(*keys, *[F.col("_last")[c].alias(c) for c in value_cols]))


def compact_changelog(records: DataFrame, key: str = "key",
                      keep_tombstones: bool = True,
                      order_cols: list[str] | None = None) -> DataFrame:
    """Shrink a changelog to the last record per key, all columns kept.

    With ``keep_tombstones`` a key whose last record is a delete keeps that
    record, so compacting again or folding the output gives the same table.
    """
    cols = [c for c in records.columns if c != key]
    out = latest_per_key(records, [key], cols, order_cols).select(*records.columns)
    if not keep_tombstones:
        out = out.where(F.col("value").isNotNull())
    return out


def changelog_table(records: DataFrame, key: str = "key", value: str = "value",
                    extra_cols: list[str] | None = None,
                    order_cols: list[str] | None = None) -> DataFrame:
    """The current table of a changelog: last value per key, deletes applied."""
    extra = extra_cols or []
    last = latest_per_key(records, [key], [value, *extra], order_cols)
    return last.where(F.col(value).isNotNull())


def next_in_order(df: DataFrame, keys: list[str], order_cols: list[str],
                  value: str, bucket: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key in order.

    The order is cut into time buckets (``bucket`` must not decrease along
    the order).  The successor inside a bucket comes from a window over
    ``(keys, bucket)``; the last row of a bucket takes the first value of
    the key's next non-empty bucket, found on the small table of one row
    per (key, bucket).  A key with very many rows is thus spread over many
    tasks instead of one.  Keys must not be null.
    """
    ordering = F.struct(*[F.col(c) for c in order_cols])
    w_in = Window.partitionBy(*keys, bucket).orderBy(*order_cols)
    inner = df.withColumn(out, F.lead(value).over(w_in))
    firsts = (df.groupBy(*keys, bucket)
              .agg(F.min_by(F.col(value), ordering).alias("_first")))
    w_k = Window.partitionBy(*keys).orderBy(bucket)
    nexts = firsts.select(*keys, bucket, F.lead("_first").over(w_k).alias("_next_first"))
    joined = inner.join(nexts, [*keys, bucket], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_next_first"))) \
        .drop("_next_first")


def time_bucket(ts: str | Column, bucket_ms: int) -> Column:
    """Epoch-aligned bucket number of a timestamp (monotone in time)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_millis(c) / F.lit(bucket_ms)).cast("bigint")


def utc_day(ts: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / 86_400_000).cast("int"))


def merge_changes(base: DataFrame, changes: DataFrame, key: str = "key",
                  value: str = "value", order_cols: list[str] | None = None) -> DataFrame:
    """Upsert a batch of changelog records into a stored table.

    ``base`` holds one row per present key (``key, value``).  The last change
    per key wins: a value inserts or replaces the row, a null removes it.
    Keys without changes keep their row.  Replaying the same changes gives
    the same table.
    """
    last = latest_per_key(changes, [key], [value], order_cols) \
        .withColumnRenamed(value, "_new").withColumn("_changed", F.lit(True))
    merged = base.join(last, key, "full_outer")
    return (merged
            .select(key, F.when(F.col("_changed"), F.col("_new"))
                    .otherwise(F.col(value)).alias(value))
            .where(F.col(value).isNotNull()))
