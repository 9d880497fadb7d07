"""Deterministic shards: consecutive ranges of a key with about the same amount of data.

Range partitioning in Spark samples anew in each job, so its borders may move.
Here the borders depend on the rows alone, and the same table gives the same
shards on any cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_KEYS = 50_000
MOST_SHARDS = 20_000


def shard_borders(df: DataFrame, key: str, size: Column, shard_size: int) -> list[int]:
    """The least key of each shard but the first.

    The borders come from a sample of about ``SAMPLE_KEYS`` keys, chosen by hash,
    with their sizes; every row gets a shard.  ``shard_size`` grows with the table
    once there would be more than ``MOST_SHARDS`` shards.
    """
    every = max(1, df.count() // SAMPLE_KEYS)
    rows = (df.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).groupBy(F.col(key).alias("key"))
            .agg(F.sum(size).alias("size")).where("key is not null").collect())
    if not rows:
        return []
    rows.sort()
    filled = np.cumsum([0, *(r["size"] or 0 for r in rows)]) * every
    shard = filled[:-1] // max(shard_size, filled[-1] // MOST_SHARDS, 1)
    return [r["key"] for r, a, b in zip(rows[1:], shard, shard[1:]) if a != b]


def shard_of(borders: list[int]):
    """A function of the key column that gives the shard's number; null keys go to the first."""
    edges = np.array(borders, dtype=np.int64)

    def find(keys: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for key in keys:
            at = np.searchsorted(edges, key.fill_null(np.iinfo(np.int64).min).to_numpy(), side="right")
            yield pa.array(at, pa.int32())

    find.__annotations__ = {"keys": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(find, "int")
