"""Every job against its reference SQL, on the shared tables and the odd copy."""

import os

import pytest

from streamfold.plans import (
                              
                              text, text_sql, users
                              )
from streamfold.streaming import  topics
from tests.compare import assert_same


def _id(case):
    return case[0].__name__.removeprefix("run_")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_reach_the_word_topic(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    assert_same(topics.run_documents_to_word_topic(spark, data), data, text_sql.WORD_TOPIC_SQL)
