"""JSON values with trailing text, repeated keys and fields of the wrong type."""

import contextlib
import io

import pytest

from streamfold.plans import pageviews, users
from tests.records import records

OBJECT = '{"viewtime": 5, "userid": "u", "pageid": "p"}'


@pytest.mark.parametrize("value, parsed", [
    (OBJECT, True), (f" {OBJECT}\n", True), (f"{OBJECT} xyz", False), (f"{OBJECT} {OBJECT}", False),
    (f"{OBJECT}]", False), (f"{OBJECT}}}", False), (f"{OBJECT},1", False), (f"{OBJECT}],[1", False),
    (f"{OBJECT}]{OBJECT}", False), ('{"userid": "u", "x": {"a": 1, "a": 2}, "t": [1, "]"]}', True),
    ("[]", False), ("null", False), ("", False), (None, False)])
def test_only_a_lone_object_parses(spark, value, parsed):
    assert pageviews.parse_views(records(spark, [(0, 0, 1, None, value)])).first()["parsed"] is parsed


def test_digits_end_where_the_string_ends(spark):
    rows = [(0, i, 1, None, '{"viewtime": "%s"}' % v) for i, v in enumerate(["123", "-123", "123\\n", "1 2"])]
    got = pageviews.parse_views(records(spark, rows)).orderBy("offset").collect()
    assert [r["viewtime"] for r in got] == [123, -123, None, None]


def test_user_fields_of_another_type_are_null(spark):
    values = ['{"registertime": "-5", "interests": ["a", 1], "contact_info": {"x": {"y": "z"}}}',
              '{"registertime": "5", "interests": ["a", null], "contact_info": {"x": "1", "x": "2"}}',
              '{"registertime": 7, "interests": [], "contact_info": {}}']
    rows = [(0, i, i, "u", v) for i, v in enumerate(values)]
    got = users.user_changes(records(spark, rows)).orderBy("offset").collect()
    assert [(r["registertime"], r["interests"], r["contact_info"]) for r in got] == [
        (None, None, None), (5, ["a", None], {"x": "2"}), (7, [], {})]


def test_a_value_is_parsed_once(spark):
    views = pageviews.parse_views(records(spark, [(0, 0, 1, None, OBJECT)]))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        pageviews.views_per_user(views).explain()
    assert plan.getvalue().count("from_json") == 1
