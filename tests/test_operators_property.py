"""Bucketed operators against brute-force Python models on random inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamfold.operators.aggregates import running_sum
from streamfold.operators.joins import asof_join, place_in_buckets
from streamfold.operators.tables import next_in_order, time_bucket

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
KEYS = st.sampled_from(["a", "b", "c", None])
# times in ms over a few 1-second buckets, with frequent ties
MS = st.integers(min_value=0, max_value=4_000).map(lambda x: x - x % 250)


def _ts(ms):
    return T0 + dt.timedelta(milliseconds=ms)


def model_asof(events, table):
    """For each event, the value of the key's last table row at or before it."""
    out = {}
    for (ep, eo, ems, ek) in events:
        best = None
        for (tp, to, tms, tk, tv, tdel) in table:
            if ek is not None and tk == ek and tms <= ems:
                if best is None or (tms, tp, to) > best[0]:
                    best = ((tms, tp, to), tv, tdel)
        present = best is not None and not best[2]
        out[(ep, eo)] = (present, best[1] if present else None)
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(MS, KEYS), min_size=1, max_size=25),
       st.lists(st.tuples(MS, KEYS, st.booleans()), max_size=25), st.sampled_from([2, 1_000]))
def test_asof_join_matches_model(spark, ev, tab, most_rows):
    events = [(1, i, ms, k) for i, (ms, k) in enumerate(ev)]
    table = [(0, i, ms, k, f"v{i}", d) for i, (ms, k, d) in enumerate(tab)]
    ev_df = spark.createDataFrame([(p, o, _ts(ms), k) for p, o, ms, k in events],
                                  "partition int, offset bigint, ts timestamp, userid string")
    tab_df = spark.createDataFrame([(p, o, _ts(ms), k, v, d) for p, o, ms, k, v, d in table],
                                   "partition int, offset bigint, ts timestamp, key string, "
                                   "v string, deleted boolean")
    got = {(r.partition, r.offset): (r.matched, r.v)
           for r in asof_join(ev_df, tab_df, "userid", ["v"], bucket_ms=1_000, most_rows=most_rows).collect()}
    assert got == model_asof(events, table)


def test_a_burst_of_one_key_is_cut_into_small_buckets(spark):
    burst = spark.range(5_000).select(F.lit("busy").alias("_k"), F.expr("timestamp_millis(3000 + id div 5)").alias("ts"))
    quiet = spark.range(500).select(F.concat(F.lit("u"), F.col("id") % 9).alias("_k"),
                                    F.timestamp_millis(F.col("id") * 15).alias("ts"))
    placed = place_in_buckets([burst, quiet], bucket_ms=10_000, most_rows=100)
    sizes = [[r["count"] for r in side.groupBy("_k", "_b").count().collect()] for side in placed]
    assert max(sizes[0]) <= 100 and sum(sizes[0]) == 5_000
    assert len(sizes[1]) == 9 and sum(sizes[1]) == 500


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(MS, st.sampled_from(["x", "y"]), st.integers(0, 3)), min_size=1,
                max_size=40))
def test_bucketed_running_sum_matches_model(spark, rows):
    data = [(0, i, _ts(ms), k, w) for i, (ms, k, w) in enumerate(rows)]
    df = spark.createDataFrame(data, "partition int, offset bigint, ts timestamp, k string, w int")
    df = df.withColumn("_b", time_bucket("ts", 1_000))
    got = {r.offset: r.run for r in running_sum(df, ["k"], ["ts", "partition", "offset"], "run",
                                                 weight=F.col("w"), bucket="_b").collect()}
    order = sorted(data, key=lambda r: (r[2], r[0], r[1]))
    totals, want = {}, {}
    for p, o, ts, k, w in order:
        totals[k] = totals.get(k, 0) + w
        want[o] = totals[k]
    assert got == want


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(MS, st.sampled_from(["x", "y"])), min_size=1, max_size=30))
def test_next_in_order_matches_model(spark, rows):
    data = [(0, i, _ts(ms), k) for i, (ms, k) in enumerate(rows)]
    df = spark.createDataFrame(data, "partition int, offset bigint, ts timestamp, k string")
    df = df.withColumn("_b", time_bucket("ts", 1_000))
    got = {r.offset: r.nxt for r in next_in_order(df, ["k"], ["ts", "partition", "offset"], "ts",
                                                   "_b", "nxt").collect()}
    want = {}
    for k in {r[3] for r in data}:
        seq = sorted([r for r in data if r[3] == k], key=lambda r: (r[2], r[0], r[1]))
        for a, b in zip(seq, seq[1:] + [None]):
            want[a[1]] = b[2] if b else None
    norm = {o: (v.replace(tzinfo=dt.timezone.utc) if v is not None and v.tzinfo is None else v)
            for o, v in got.items()}
    assert norm == want
