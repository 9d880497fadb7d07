"""Output of streams that run a function on each micro-batch, kept as one folder per batch.

A stream that keeps a table current stores only the rows each batch changed.  Reading
folds them: the newest row of a key wins.  So that a long-running stream stays quick to
read, every ``FAN_IN`` batches are merged into one folder, every ``FAN_IN`` of those into
a larger one, and so on.  A batch thus costs what it changed, plus its share of the
merges, and a reader opens at most ``FAN_IN - 1`` folders of each size.

Merged batches stay in place, since a reader may have begun with them.  They can be
deleted once no reader needs them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfold.operators.tables import latest_per_key

FAN_IN = 10
BATCH_NAME = re.compile(r"batch-(\d+)(?:-(\d+))?")


def batch_path(path: str, batch_id: int, last_id: int | None = None) -> str:
    """Output folder of a micro-batch, or of all from ``batch_id`` to ``last_id`` merged.

    It is not a ``key=value`` name, so readers see no partition column.
    """
    return f"{path.rstrip('/')}/batch-{batch_id:010d}" + ("" if last_id is None else f"-{last_id:010d}")


def _folder(spark: SparkSession, path: str):
    """The path as a Hadoop object, with its file system."""
    context = spark.sparkContext
    found = context._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    return found, found.getFileSystem(context._jsc.hadoopConfiguration())


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` to the folder ``path`` unless it is already there.

    The files are written under a hidden name beside it, and the whole folder is then
    renamed.  A folder that exists is thus complete, and stream readers see a
    micro-batch that is replayed after a failure exactly once.
    """
    target, fs = _folder(df.sparkSession, path)
    if fs.exists(target):
        return
    staged, _ = _folder(df.sparkSession, f"{target.getParent()}/_staged-{uuid.uuid4().hex}")
    df.write.parquet(staged.toString())
    if not fs.rename(staged, target):
        raise RuntimeError(f"could not move {staged} to {target}")


def batch_folders(spark: SparkSession, path: str, first: int = 0, last: int | None = None) -> list[str]:
    """The fewest folders that hold all batches from ``first`` to ``last``, oldest first."""
    root, fs = _folder(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    spans = [(int(m[1]), int(m[2] or m[1])) for m in map(BATCH_NAME.fullmatch, names) if m]
    chosen, covered = [], first - 1
    # Spans never overlap in part, so the widest one from each start covers the others.
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start > covered and (last is None or end <= last):
            chosen.append(batch_path(path, start, end if end > start else None))
            covered = end
    return chosen


def batch_writer(path: str, keys: list[str] | None = None, order: list[str] | None = None, sums: bool = False):
    """A ``foreachBatch`` function that stores each batch under its id.

    A batch replayed after a failure finds its completed folder and writes
    nothing, so the output is exactly-once.  With ``keys`` the rows are updates of a keyed
    table, and older batches are merged: of each key the last row by ``order`` stays, by
    default that of the latest batch.  With ``sums`` the updates are numbers to add up per key.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            write_once(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_path(path, batch_id))
        count = FAN_IN
        while keys and (batch_id + 1) % count == 0:
            first = batch_id + 1 - count
            if folders := batch_folders(batch.sparkSession, path, first, batch_id):
                rows = batch.sparkSession.read.parquet(*folders)
                write_once(_merged(rows, keys, order, sums), batch_path(path, first, batch_id))
            count *= FAN_IN
    return write


def _merged(updates: DataFrame, keys: list[str], order: list[str] | None, sums: bool) -> DataFrame:
    others = [c for c in updates.columns if c not in keys]
    if sums:
        return updates.groupBy(*keys).agg(*((F.max if c == "batch_id" else F.sum)(c).alias(c) for c in others))
    return latest_per_key(updates, keys, others, order or ["batch_id"])


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Everything written batch by batch under ``path``, with nothing merged."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def fold_updates(spark: SparkSession, path: str, keys: list[str], schema: T.StructType,
                 order: list[str] | None = None, sums: bool = False) -> DataFrame:
    """The latest row (or the sums) per key over all batches written by ``batch_writer``; none without batches."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    folders = batch_folders(spark, path)
    updates = spark.read.schema(full).parquet(*folders) if folders else spark.createDataFrame([], full)
    return _merged(updates, keys, order, sums).select(*schema.fieldNames())
