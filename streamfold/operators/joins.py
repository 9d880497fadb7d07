"""Stream-to-table joins: point-in-time (as-of) and snapshot lookup.

``asof_join`` gives every event the value its key's changelog held at the
event's time: the last table record in record order with ``ts`` at most the
event's ``ts`` (a change at the same instant counts).  A delete, or no
record yet, means no match.

The plan never sorts a whole key in one task.  Time is cut into buckets:

1. per (key, bucket), the last table record of the bucket (hash aggregate);
2. per key, a running ``last`` over its buckets gives the state each bucket
   starts from (one small row per key and bucket);
3. per (key, bucket), the events and the bucket's table records are merged
   in record order and carry the latest table state forward from that start
   (a window whose groups are bounded by the bucket length).

Events and table records are shuffled once by (key, bucket), for the final
window.  Buckets have a fixed length, but where a key has more than ``MOST_ROWS``
rows in one, that bucket is cut into shorter ones by the key's measured rate.  So
a key that holds a third of all events, or a burst within a second, is spread over
many tasks.  Measuring and listing the buckets read only key and time of both sides:
store events first if they are costly to compute.  Events with a null key never match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamfold.operators.tables import time_bucket
from streamfold.session import new_work_dir
from streamfold.sources.sinks import write_table

DEFAULT_BUCKET_MS = 10_000
MOST_ROWS = 100_000
# Busy buckets are sent to every executor up to this size, and joined by a shuffle beyond it.
BROADCAST_BYTES = 32 << 20


def busy_buckets(rows: DataFrame, bucket_ms: int, most_rows: int) -> DataFrame:
    """``_k, _c, _ms``: the shorter length for buckets of a key with over ``most_rows`` rows.

    ``rows`` holds ``_k`` and ``ts``.  The length follows from the bucket's busiest second
    and is at least a millisecond.
    """
    seconds = rows.groupBy("_k", time_bucket("ts", bucket_ms).alias("_c"), time_bucket("ts", 1_000)).count()
    found = seconds.groupBy("_k", "_c").agg(F.sum("count").alias("_n"), F.max("count").alias("_peak"))
    length = F.greatest(F.lit(1), F.floor(F.lit(1_000 * most_rows) / F.col("_peak")))
    return found.where(F.col("_n") > most_rows).select("_k", "_c", length.cast("bigint").alias("_ms"))


def place_in_buckets(sides: list[DataFrame], bucket_ms: int, most_rows: int) -> list[DataFrame]:
    """Each side with ``_b``, the first millisecond of its row's bucket; sides hold ``_k`` and ``ts``."""
    keys = reduce(DataFrame.unionByName, [side.select("_k", "ts") for side in sides]).where("_k is not null")
    spark, found = keys.sparkSession, busy_buckets(keys, bucket_ms, most_rows)
    busy = spark.read.schema(found.schema).parquet(write_table(found, new_work_dir(spark, "busy_buckets")))
    size = busy.agg(F.sum(F.octet_length(F.col("_k").cast("string")) + 32)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        busy = F.broadcast(busy)
    start, at = F.col("_c") * bucket_ms, F.unix_millis("ts")
    out = []
    for side in sides:
        side = side.withColumn("_c", time_bucket("ts", bucket_ms))
        place = start
        if size:
            side = side.join(busy, ["_k", "_c"], "left")
            place = start + F.coalesce(at - start - F.pmod(at - start, F.col("_ms")), F.lit(0))
        # Rows without a key match nothing, so any bucket will do: they are spread out.
        out.append(side.withColumn("_b", F.when(F.col("_k").isNull(), at).otherwise(place)).drop("_c", "_ms"))
    return out


def asof_join(events: DataFrame, table: DataFrame, event_key: str,
              payload_cols: list[str], table_key: str = "key",
              deleted_col: str = "deleted", bucket_ms: int = DEFAULT_BUCKET_MS,
              prefix: str = "", most_rows: int = MOST_ROWS) -> DataFrame:
    """Left-join each event to its key's table version as of the event.

    ``events`` needs ``ts, partition, offset`` and ``event_key``.  ``table``
    needs ``table_key, ts, partition, offset``, a boolean ``deleted_col`` and
    ``payload_cols``.  Output: all event columns plus ``prefix + c`` for each
    payload column, null when unmatched or deleted, and ``prefix +
    "matched"`` telling whether a present version was found.
    """
    ev_cols = events.columns
    order = ["ts", "_side", "partition", "offset"]
    state = F.struct(F.col(deleted_col).alias("deleted"),
                     *[F.col(c) for c in payload_cols])
    tab = table.select(F.col(table_key).alias("_k"), "ts", "partition", "offset",
                       state.alias("_state")).where("_k is not null")
    ev = events.select(*[F.col(c) for c in ev_cols], F.col(event_key).alias("_k"))
    ev, tab = place_in_buckets([ev, tab], bucket_ms, most_rows)
    # events and table records, hash-partitioned by (key, bucket)
    rows = (ev.withColumn("_side", F.lit(1))
            .unionByName(tab.withColumn("_side", F.lit(0)), allowMissingColumns=True)
            .repartition("_k", "_b"))

    # 1. last table state inside each (key, bucket)
    ordering = F.struct("ts", "partition", "offset")
    bucket_last = tab.groupBy("_k", "_b").agg(F.max_by("_state", ordering).alias("_last"))
    # 2. state at the start of each bucket that has events: the last state of
    #    the key's earlier buckets (one small row per key and bucket)
    #    (combined before its shuffle, and read from the key and time alone)
    ev_buckets = ev.select("_k", "_b").where(F.col("_k").isNotNull()).distinct()
    state_type = bucket_last.schema["_last"].dataType
    marks = (ev_buckets.select("_k", "_b", F.lit(None).cast(state_type).alias("_last"),
                               F.lit(0).alias("_kind"))
             .unionByName(bucket_last.withColumn("_kind", F.lit(1))))
    w_key = (Window.partitionBy("_k").orderBy("_b", "_kind")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = (marks.withColumn("_init", F.last("_last", ignorenulls=True).over(w_key))
             .where((F.col("_kind") == 0) & F.col("_init").isNotNull())
             .select("_k", "_b", "_init"))
    # 3. per (key, bucket): events and the bucket's table records in record
    #    order (a table record of the same instant first), on top of the start
    w_in = (Window.partitionBy("_k", "_b").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (rows.join(start, ["_k", "_b"], "left")
             .withColumn("_cur", F.last("_state", ignorenulls=True).over(w_in))
             .where(F.col("_side") == 1)
             .withColumn("_v", F.coalesce("_cur", "_init")))
    present = F.coalesce(~F.col("_v.deleted"), F.lit(False))
    return found.select(
        *[F.col(c) for c in ev_cols],
        present.alias(prefix + "matched"),
        *[F.when(present, F.col("_v")[c]).alias(prefix + c) for c in payload_cols])


def lookup_join(events: DataFrame, snapshot: DataFrame, event_key: str,
                table_key: str = "key") -> DataFrame:
    """Left-join events to a fixed snapshot table on ``event_key = table_key``.

    The snapshot's key must be unique.  Adaptive execution chooses the strategy from
    measured sizes: a broadcast for a small snapshot, otherwise a sort-merge join that
    splits hot keys.
    """
    return events.join(snapshot, F.col(event_key) == snapshot[table_key], "left")
