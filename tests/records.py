"""Building small record tables for tests."""

from __future__ import annotations

import datetime as dt

from streamfold.sources.records import RECORD_SCHEMA

T0 = dt.datetime(2020, 1, 18, 15, 53, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def records(spark, rows):
    """Rows of (key, value) or (key, value, seconds) or full (partition, offset, seconds, key, value).

    Short forms get partition 0, consecutive offsets and, unless given,
    one constant instant.
    """
    full = []
    for i, r in enumerate(rows):
        if len(r) == 2:
            full.append((0, i, at(0), r[0], r[1]))
        elif len(r) == 3:
            full.append((0, i, at(r[2]), r[0], r[1]))
        else:
            p, o, s, k, v = r
            full.append((p, o, at(s), k, v))
    return spark.createDataFrame(full, RECORD_SCHEMA)
