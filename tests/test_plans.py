"""Physical plan checks: JVM-only operators, pruned scans, no Cartesian products."""

import os
import re

import pytest

from streamfold.plans import pageviews, recommendations, text, users, visits
from streamfold.streaming.replay import by_arrival
from tests.records import records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    df = pageviews.run_views_per_user(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert "ReadSchema: struct<partition:int,offset:bigint,value:string>" in plan


def test_windows_are_partitioned(spark, data_root):
    df = text.run_word_count_changelog(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert "SinglePartition" not in plan


def test_a_busy_minute_is_counted_in_parts(spark):
    rows = [(0, i, i * 0.02, None, '{"userid": "u", "pageid": "p"}') for i in range(500)]
    counted = pageviews.views_per_minute_changelog(pageviews.parse_views(records(spark, rows)))
    assert [r.views for r in counted.orderBy("offset").collect()] == list(range(1, 501))
    windows = [line for line in _plan(counted).splitlines() if "Window [" in line and "_in_bucket" in line]
    assert windows and all("_b#" in line for line in windows)


@pytest.mark.parametrize("job", [pageviews.run_views_per_minute_changelog, text.run_word_count_changelog])
def test_running_counts_broadcast_nothing(spark, data_root, job):
    # Bucket totals grow with the topic, so they must not be gathered on one machine.
    assert "BroadcastExchange" not in _plan(job(spark, os.path.join(data_root, "sf0.01")))


def test_visits_broadcast_nothing(spark, data_root):
    assert "BroadcastExchange" not in _plan(visits.run_user_sessions(spark, os.path.join(data_root, "sf0.01")))


def test_asof_jobs_parse_views_once(spark, data_root):
    files = users.run_pageview_user_asof(spark, os.path.join(data_root, "sf0.001")).inputFiles()
    assert any("typed_pageviews" in f for f in files)
    assert not any("pageview_records" in f for f in files)


def test_users_are_dealt_out_by_the_number_of_scores(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "SCORES_AT_ONCE", 10)
    seen = spark.createDataFrame([(f"u{i}", f"p{(i + j) % 10}") for i in range(40) for j in range(3)], "userid string, pageid string")
    plan = _plan(recommendations.recommend_pages(seen, recommendations.page_likeness(seen)))
    parts = [int(n) for n in re.findall(r"hashpartitioning\(userid#\d+, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert parts and all(30 <= n <= 50 for n in parts)


def test_word_counts_stay_with_their_documents(spark):
    documents = spark.createDataFrame([(1, "a a b"), (2, "A c"), (3, None)], "doc_id long, text string")
    found = text.document_keywords(documents)
    assert not re.search(r"hashpartitioning\(doc_id#\d+L?, word#", _plan(found))
    assert [(r.doc_id, r.pos, r.word, r.n) for r in found.orderBy("doc_id", "pos").collect()] == \
        [(1, 1, "b", 1), (1, 2, "a", 2), (2, 1, "c", 1), (2, 2, "a", 1)]


def test_slices_by_arrival_do_not_gather_a_log_partition_in_one_task(spark):
    rows = [(p, i, i, None, "{}") for p in range(2) for i in range(4)]
    sliced = by_arrival(records(spark, rows), 2)
    assert "SortMergeJoin" not in _plan(sliced)
    assert {(r["offset"], r["slice"]) for r in sliced.collect()} == {(0, 0), (1, 0), (2, 1), (3, 1)}
