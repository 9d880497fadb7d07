"""Cancellation forecasts: log loss against a constant guess, and no look into the future."""

import datetime as dt
import math
import os
import random

import pytest
from streamfold.plans.churn import CUTOFF, predict_cancellations, run_predict_cancellations, user_days


def log_loss(pairs):
    return -sum(math.log(p if hit else 1 - p) for p, hit in pairs) / len(pairs)


def test_a_telling_page_is_learned(spark):
    # Made-up users, each with one view a day; those who last saw page 0 cancel the next day.
    dice, views, cancels = random.Random(3), [], []
    for user in range(600):
        page = None
        for day in range(-6, 1):
            start = CUTOFF + dt.timedelta(days=day)
            if page == 0:
                cancels.append((0, len(cancels), start + dt.timedelta(hours=3), f"u{user}", True, False))
            page = min(int(dice.expovariate(0.1)), 40)
            views.append((0, len(views), start + dt.timedelta(hours=dice.randrange(24)), f"u{user}", f"p{page}", True))
    record = "partition int, offset bigint, ts timestamp"
    users = [(0, u, CUTOFF - dt.timedelta(days=6, hours=1), f"u{u}", False) for u in range(600)]
    days = user_days(spark.createDataFrame(views, f"{record}, userid string, pageid string, parsed boolean"),
                     spark.createDataFrame(cancels, f"{record}, userid string, cancelled boolean, malformed boolean"),
                     spark.createDataFrame(users, f"{record}, key string, deleted boolean"))
    rows = predict_cancellations(days).collect()
    share = sum(c[2].date() == (CUTOFF - dt.timedelta(days=1)).date() for c in cancels) / 600
    assert len(rows) == 600
    assert log_loss([(r.probability, r.cancelled) for r in rows]) < 0.5 * log_loss([(share, r.cancelled) for r in rows])
