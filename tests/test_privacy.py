"""Pseudonymised topics, with secrets that are made up for the test."""

import os

import pytest
from streamfold.plans.privacy import run_pseudonymise_topics


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "odd")


def test_the_secret_decides_the_persons(spark, data):
    def persons(secret):
        return {r.person for r in run_pseudonymise_topics(spark, data, secret).select("person").dropna().distinct().collect()}

    first = persons("first made-up secret")
    assert first == persons("first made-up secret") and not first & persons("second made-up secret")


def test_the_secret_is_not_in_the_plan(spark):
    from streamfold.plans.privacy import pseudonym
    rows = spark.createDataFrame([("ann",)], "userid string").select(pseudonym("userid", b"made-up-secret"))
    assert "made-up-secret" not in rows._jdf.queryExecution().toString()
