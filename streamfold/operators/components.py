"""Connected components of a graph whose edges are rows, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.session import new_work_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage.

    ``batch_rows`` bounds the rows that Python workers get at once while it is written.
    """
    path, conf = new_work_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(BATCH_ROWS)
    conf.set(BATCH_ROWS, str(batch_rows or before))
    try:
        df.write.parquet(path)
    finally:
        conf.set(BATCH_ROWS, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (the least node reachable) for every node of ``a, b`` edges.

    Large and small stars take turns: every node hands its neighbours on to the
    least of them until all edges point to the least node of their component.  This
    takes a logarithmic number of rounds, each with aggregates and joins of edges;
    no neighbourhood is ever gathered.  Self-loops keep lone nodes in.
    """
    low = F.least("a", "b")
    ends = F.explode(F.array(F.struct(F.greatest("a", "b").alias("a"), low.alias("b")), F.struct(low.alias("a"), low.alias("b"))))
    pairs = stored(edges.where("a is not null and b is not null").select(ends.alias("e")).select("e.a", "e.b").distinct(), "edges")
    while not _all_stars(pairs):
        # Large star: larger neighbours of a node go to the least of its neighbours and itself.
        both = pairs.select("a", "b").unionAll(pairs.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both).where("b >= a").select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
        # Small star: smaller neighbours of a node, and the node, go to the least of them.
        smaller = _with_least(larger)
        pairs = stored(smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).distinct(), "edges")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _with_least(pairs: DataFrame) -> DataFrame:
    """The ``a, b`` pairs with ``low``, the least ``b`` of their ``a``."""
    # One shuffle serves the aggregate and both sides of the join; a broadcast would load the driver in every round.
    pairs = pairs.repartition("a")
    return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("low")).hint("merge"), "a")


def _all_stars(pairs: DataFrame) -> bool:
    """Whether every node has one edge; as all nodes that edges point to also point to themselves, these are stars."""
    found = pairs.agg(F.count("*").alias("edges"), F.count_distinct("a").alias("nodes")).first()
    return found["edges"] == found["nodes"]
