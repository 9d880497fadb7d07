"""The corpus pipeline over few documents with odd rows and clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

EXTRA = ["quality", "toxicity", "encoded", "_quality", "_encoded"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stages_keep_columns_and_take_odd_rows(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    # Made-up rows: a null text, an empty one, one without id, and a document that stands there twice.
    odd = documents.limit(4).withColumn("place", F.monotonically_increasing_id()).withColumns({
        "text": F.when(F.col("place") == 0, F.lit(None)).when(F.col("place") == 1, F.lit("")).otherwise(F.col("text")),
        "doc_id": F.when(F.col("place") == 2, F.lit(None)).when(F.col("place") == 3, F.col("doc_id")).otherwise(F.col("doc_id") + 10_000_000)})
    left = documents.unionByName(odd.drop("place")).withColumns({c: F.lit("own") for c in EXTRA})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, corpus_pipeline.stored(stage(spark, left, folder), f"test_{name}")
        assert left.columns == before.columns and 0 < left.count() <= before.count()
        assert left.exceptAll(before).isEmpty()
    tokens = corpus_pipeline.STAGES[-1][1](spark, left, folder)
    assert tokens.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(str, tokens.select("doc_id").collect())) == sorted(map(str, left.select("doc_id").collect()))


def test_stages_of_no_documents(spark, folder):
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0
