"""Streaming behaviour: lateness, restarts and exactly-once output."""

import datetime as dt
import glob
import json
import random
import shutil
import uuid

import pandas as pd
from streamfold.session import new_work_dir
from streamfold.sources.records import RECORD_SCHEMA, read_topic_stream
from streamfold.sources.sinks import between
from streamfold.streaming.batches import FAN_IN, batch_folders, batch_writer, fold_updates, write_once
from streamfold.streaming.replay import  state_partitions_by_cores
from tests.records import at, records

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("append").parquet(folder)


def _view(page):
    return json.dumps({"viewtime": 0, "userid": "u", "pageid": page})


class Held:
    """A state variable in memory."""

    value, calls = None, 0

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value


def test_state_of_merged_topics_has_at_most_two_parts_a_core(spark):
    name, before = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(name, "600")
    try:
        with state_partitions_by_cores(spark):
            assert int(spark.conf.get(name)) == 2 * spark.sparkContext.defaultParallelism
        assert spark.conf.get(name) == "600"
    finally:
        spark.conf.set(name, before)


def shop_records(spark):
    """Made-up profile changes and purchases, many at the same instants."""
    rng = random.Random(7)
    names = [f"n{i}" for i in range(6)]
    changes = [(0, i, i // 3, rng.choice(names), rng.choice([None, f"v{i}", f"v{i}"])) for i in range(120)]
    bought = [(1, i, rng.randint(0, 41), rng.choice([*names, "stranger", None]), f"item {i}") for i in range(150)]
    return records(spark, bought), records(spark, changes)


def test_first_views_come_from_several_batches_and_end_the_query(spark):
    from streamfold.streaming.topics import FirstViews
    work = new_work_dir(spark, "test_first_views")

    def land(*rows):
        records(spark, rows).write.mode("append").parquet(f"{work}/views")

    land((0, 0, 0, None, _view("a")), (0, 1, 1, None, "oops"))
    first = FirstViews(spark, f"{work}/first")
    query = first.start(spark.readStream.schema(RECORD_SCHEMA).parquet(f"{work}/views"), f"{work}/checkpoint")
    query.processAllAvailable()
    assert query.isActive
    land((0, 2, 2, None, _view("b")), (0, 3, 3, None, _view("c")), (0, 4, 4, None, _view("d")))
    assert query.awaitTermination(60)
    assert sorted(map(tuple, first.read().collect())) == [(1, "a"), (2, "b"), (3, "c")]


def test_half_written_folders_are_never_seen(spark):
    work = new_work_dir(spark, "test_write_once")
    # What a write that was cut off leaves behind.
    spark.range(5).write.parquet(f"{work}/out/_staged-0")
    for rows in (3, 4):
        write_once(spark.range(rows), f"{work}/out/batch-0")
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/out").count() == 3


def test_many_update_batches_are_read_from_few_folders(spark):
    out, rng, newest = f"{new_work_dir(spark, 'test_levels')}/out", random.Random(3), {}
    schema = spark.createDataFrame([], "word string, n bigint").schema
    store = batch_writer(out, ["word"])
    for batch_id in range(FAN_IN ** 2 + FAN_IN + 3):
        # Some batches are empty, and one is stored again after a failure.
        changed = {rng.choice("abcdefgh"): batch_id for _ in range(rng.randint(0, 2))}
        newest |= changed
        batch = spark.createDataFrame(list(changed.items()), schema).coalesce(1)
        for _ in range(2 if batch_id == FAN_IN - 1 else 1):
            store(batch, batch_id)
    assert len(batch_folders(spark, out)) <= 5
    assert {r.word: r.n for r in fold_updates(spark, out, ["word"], schema).collect()} == newest


def test_page_report_counts_people_in_the_engines_own_state(spark):
    from streamfold.streaming import reports
    work, day = new_work_dir(spark, "test_page_report"), 86_400
    view = '{"userid": "%s", "pageid": "p"}'
    # Offset 1 comes again as a copy; u is late for the first day, and there already.
    pieces = [([(0, 0, 5, None, view % "u"), (0, 1, day, None, view % "v")], [(0, 0, 6, None, view % "u")]),
              ([(0, 1, day, None, view % "v"), (0, 2, 7, None, view % "u")], [(0, 1, 8, None, '{"pageid": "p"}')])]
    for web, app in pieces:
        for name, rows in (("web", web), ("app", app)):
            records(spark, rows).write.mode("append").parquet(f"{work}/{name}")
        writer = reports.page_report_stream(*(read_topic_stream(spark, f"{work}/{name}") for name in ("web", "app")),
                                            f"{work}/out", f"{work}/checkpoint")
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        assert "dedupe" in {o["operatorName"] for o in json.loads(query.lastProgress.json)["stateOperators"]}
    found = reports.stored_report(spark, f"{work}/out").orderBy("day").collect()
    assert [(r.web_views, r.app_views, r.users) for r in found] == [(2, 2, 1), (1, 0, 1)]
