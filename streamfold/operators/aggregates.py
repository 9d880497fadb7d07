"""Keyed counts, tumbling windows and running (changelog) aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def window_start_ms(ts: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts`` (epoch ms).

    Windows are ``[start, start + size)``; a record exactly on a boundary
    falls into the window that starts there.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    ms = F.unix_millis(c)
    return ms - F.pmod(ms, F.lit(size_ms))


def windowed_sum(df: DataFrame, keys: list[str], ts: str, size_ms: int,
                 weight: Column | None = None, out: str = "n") -> DataFrame:
    """Sum ``weight`` (default 1) per key and tumbling window.

    Output columns: keys, ``window_start``, ``window_end`` (epoch ms), ``out``.
    A partial aggregate runs before the exchange, so hot keys are combined
    map-side.
    """
    w = weight if weight is not None else F.lit(1)
    return (df.select(*keys, window_start_ms(ts, size_ms).alias("window_start"),
                      w.cast("bigint").alias("_w"))
            .groupBy(*keys, "window_start")
            .agg(F.sum("_w").alias(out))
            .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
            .select(*keys, "window_start", "window_end", out))


def running_sum(df: DataFrame, keys: list[str], order_cols: list[str], out: str,
                weight: Column | None = None, bucket: str | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the key's rows up to this one.

    Without ``bucket`` this is one running window per key, which suits keys
    that already carry a time window (their groups are bounded).  With
    ``bucket`` (a column that never decreases along the order) the sum is a
    two-level prefix sum: per (key, bucket) totals, a running total over the
    key's buckets (one small row per bucket), plus a running sum inside the
    bucket.  A key holding a large share of all rows is split across its
    buckets.  Keys must not be null when ``bucket`` is given; the plain
    equi-join keeps the window's partitioning, so the large side is not
    shuffled again.  It is a merge join at every size: the bucket totals can be
    nearly as many as the rows, and estimates made before the run miss that.
    """
    w = (weight if weight is not None else F.lit(1)).cast("bigint")
    frame = (Window.unboundedPreceding, Window.currentRow)
    if bucket is None:
        win = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(*frame)
        return df.withColumn(out, F.sum(w).over(win))
    with_w = df.withColumn("_w", w)
    totals = with_w.groupBy(*keys, bucket).agg(F.sum("_w").alias("_bucket_total"))
    w_k = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select(*keys, bucket,
                         F.coalesce(F.sum("_bucket_total").over(w_k), F.lit(0)).alias("_base"))
    w_in = Window.partitionBy(*keys, bucket).orderBy(*order_cols).rowsBetween(*frame)
    inner = with_w.withColumn("_in_bucket", F.sum("_w").over(w_in))
    return (inner.join(base.hint("merge"), [*keys, bucket], "inner")
            .withColumn(out, F.col("_base") + F.col("_in_bucket"))
            .drop("_w", "_in_bucket", "_base"))
