"""User-base jobs on small made-up changelogs, against plain Python."""

import datetime as dt
import random

from streamfold.plans.population import daily_user_movements, linked_accounts
from streamfold.plans.recommendations import page_likeness, recommend_pages

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
CHANGE = "partition int, offset bigint, ts timestamp, key string, deleted boolean, regionid string"


def test_movements_undone_within_a_day_do_not_count(spark):
    # Made-up users: hours since the start, user, deleted, region.
    steps = [(1, "ann", False, "north"), (2, "bo", False, None), (3, "cy", False, "north"),
             (25, "ann", False, "south"), (26, "ann", False, "north"), (27, "cy", True, None), (28, "bo", False, "south"),
             (74, "cy", False, "south"), (75, "cy", True, None), (76, "ann", True, None)]
    rows = [(0, i, START + dt.timedelta(hours=h), k, d, r) for i, (h, k, d, r) in enumerate(steps)]
    found = {(str(r.day), r.regionid): tuple(r)[2:] for r in daily_user_movements(spark.createDataFrame(rows, CHANGE)).collect()}
    assert found == {("2026-03-01", "north"): (2, 0, 0, 0, 2), ("2026-03-01", None): (1, 0, 0, 0, 1),
                     ("2026-03-02", "north"): (0, 1, 0, 0, 1), ("2026-03-02", None): (0, 0, 0, 1, 0),
                     ("2026-03-02", "south"): (0, 0, 1, 0, 1), ("2026-03-04", "north"): (0, 1, 0, 0, 0)}


def test_long_chains_of_phone_lines_are_one_group(spark):
    # Made-up contacts: each user of the chain shares one line with the next.
    rows = [(f"u{i:03}", {"phone": str(i + j), "city": "Aby"}) for i in range(60) for j in (0, 1)]
    rows += [("x", {"phone": "1", "city": "aby"}), ("y", {"phone": "", "city": "Aby"}), ("z", {"phone": ""}), ("w", None)]
    random.Random(5).shuffle(rows)
    changes = spark.createDataFrame(rows, "key string, contact_info map<string,string>")
    assert {tuple(r) for r in linked_accounts(changes).collect()} == {(f"u{i:03}", "u000", 60) for i in range(60)}


def test_recommendations_leave_out_seen_pages(spark):
    seen = spark.createDataFrame([("a", "p"), ("a", "q"), ("b", "p"), ("c", "r")], "userid string, pageid string")
    rows = recommend_pages(seen, page_likeness(seen)).collect()
    assert [(r.userid, r.pos, r.pageid, round(r.score, 6)) for r in rows] == [("b", 1, "q", 0.707107)]
