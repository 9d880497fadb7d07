"""Storing job results in the shared work folder and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamfold.session import new_work_dir
from streamfold.sources.sinks import write_table


def store_table(spark: SparkSession, df: DataFrame, name: str,
                key_cols: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a keyed table in a fresh folder and return the stored rows."""
    path = write_table(df, new_work_dir(spark, name), key_cols)
    return spark.read.schema(df.schema).parquet(path)
