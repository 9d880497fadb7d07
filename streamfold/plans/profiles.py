"""Profile table and purchase enrichment jobs.

Profile records form a changelog: the key is the user name, the value an
opaque profile string (never parsed or trimmed), a null value a delete.
Purchases are enriched with the buyer's profile either as it stood at the
purchase (the default, honouring updates and deletes) or from a fixed
snapshot of the final table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.joins import asof_join, lookup_join
from streamfold.operators.tables import changelog_table, compact_changelog, merge_changes
from streamfold.plans.output import store_table
from streamfold.session import new_work_dir
from streamfold.sources.records import read_topic, topic_path
from streamfold.sources.sinks import write_table

PROFILE_TOPIC = "profile_records"
PURCHASE_TOPIC = "purchase_records"
# Records before this instant form the stored base table of the merge job.
MERGE_CUTOFF = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)


def enriched_value(purchase: Column, profile: Column) -> Column:
    """``Purchase=p,UserInfo=[profile]``, or ``Purchase=p,UserInfo=null``."""
    info = F.when(profile.isNotNull(), F.concat(F.lit("["), profile, F.lit("]"))) \
        .otherwise(F.lit("null"))
    return F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo="), info)


def kept_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def enrich_purchases(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each purchase with the buyer's profile as of the purchase."""
    table = profiles.select("key", "ts", "partition", "offset",
                            F.col("value").alias("profile"),
                            F.col("value").isNull().alias("deleted"))
    joined = asof_join(kept_purchases(purchases), table, "key", ["profile"])
    return joined.select("partition", "offset", "key",
                         enriched_value(F.col("value"), F.col("profile")).alias("value"))


def enrich_purchases_snapshot(purchases: DataFrame, current: DataFrame) -> DataFrame:
    """Each purchase with the buyer's profile from a fixed table snapshot."""
    snap = current.select(F.col("key").alias("_pkey"), F.col("value").alias("profile"))
    joined = lookup_join(kept_purchases(purchases), snap, "key", "_pkey")
    return joined.select("partition", "offset", "key",
                         enriched_value(F.col("value"), F.col("profile")).alias("value"))


# -- jobs over a folder of topics -------------------------------------------

def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_topic(spark, topic_path(base_dir, PROFILE_TOPIC))


def _purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_topic(spark, topic_path(base_dir, PURCHASE_TOPIC))


def run_profile_table_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current profile table (name to profile), deletes applied, stored."""
    current = changelog_table(_profiles(spark, base_dir))
    return store_table(spark, current, "profile_table", ["key"])


def run_compact_profile_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile changelog compacted to its last record per key, tombstones kept."""
    return store_table(spark, compact_changelog(_profiles(spark, base_dir)),
                       "profile_changelog_compacted", ["key"])


def run_merge_profile_changes(spark: SparkSession, base_dir: str,
                              cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """A stored profile table built before a cutoff, with later changes merged in.

    The table is first built from the records before ``cutoff``; the later
    records are then merged into it as upserts and deletes.  The base table
    and each merged version are written to their own folders; a merge reads
    the stored version and writes the next one, so a failed merge leaves the
    stored table intact.
    """
    records = _profiles(spark, base_dir)
    before = records.where(F.col("ts") < F.lit(cutoff))
    after = records.where(F.col("ts") >= F.lit(cutoff))
    base = store_table(spark, changelog_table(before), "profile_table_base", ["key"])
    merged = merge_changes(base, after)
    return store_table(spark, merged, "profile_table_merged", ["key"])


def run_enrich_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases with the buyer's profile as it stood at purchase time, written out."""
    out = enrich_purchases(_purchases(spark, base_dir), _profiles(spark, base_dir))
    path = new_work_dir(spark, "purchases_enriched")
    write_table(out, path)
    return spark.read.schema(out.schema).parquet(path)


def run_enrich_purchases_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases with the buyer's profile from the final profile table."""
    current = changelog_table(_profiles(spark, base_dir))
    return enrich_purchases_snapshot(_purchases(spark, base_dir), current)
