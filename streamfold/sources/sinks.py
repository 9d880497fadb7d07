"""Writing results: keyed tables, record folders and landed topic segments.

Every writer writes to a path it is given and returns the path, so a job can
read its own output back.  Overwrite is used only on a path the caller made
for this run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, key_cols: list[str] | None = None,
                num_partitions: int | None = None) -> str:
    """Write a keyed table as Parquet.

    With ``key_cols`` the rows are hash-partitioned on the key, so one key
    lives in one file and later readers can co-locate on it.
    """
    out = df
    if key_cols:
        out = (out.repartition(num_partitions, *key_cols) if num_partitions
               else out.repartition(*key_cols))
    out.write.mode("overwrite").parquet(path)
    return path


def write_records(df: DataFrame, path: str, key: str, value: str) -> str:
    """Write ``key``/``value`` columns as output records (Parquet)."""
    df.select(F.col(key).alias("key"), F.col(value).alias("value")) \
        .write.mode("overwrite").parquet(path)
    return path


def write_json_records(df: DataFrame, path: str, key: str | None = None) -> str:
    """Write rows as JSON text values, the shape a topic sink expects."""
    cols = [c for c in df.columns]
    out = df.select(
        (F.col(key) if key else F.lit(None).cast("string")).alias("key"),
        F.to_json(F.struct(*cols)).alias("value"))
    out.write.mode("overwrite").parquet(path)
    return path


def between(records: DataFrame, start=None, end=None, time_col: str = "ts") -> DataFrame:
    """The records with ``start <= ts < end``; either bound may be None (open)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time_col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(time_col) < F.lit(end))
    return records.where(cond)


def land_segment(records: DataFrame, folder: str, start=None, end=None,
                 time_col: str = "ts") -> str:
    """Append the records with ``start <= ts < end`` to a topic folder.

    Either bound may be None (open).  Each call is one parallel append of
    new files, so a file stream that runs after each landing receives the
    topic segment by segment in time order, the way a log would deliver it.
    """
    between(records, start, end, time_col).write.mode("append").parquet(folder)
    return folder
