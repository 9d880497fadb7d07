"""Pseudonymised copies of the topics, for analysts who need not know who anyone is.

A userid becomes a keyed hash (HMAC-SHA256).  Equal userids share a pseudonym in all
topics, so joins and counts by person still work, but only the holder of the secret
can compute it from a userid.
"""

from __future__ import annotations

import hashlib
import hmac
import os
import secrets
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.plans.accounts import ACCOUNT_TOPIC, load_accounts
from streamfold.plans.output import store_table
from streamfold.plans.pageviews import PAGEVIEW_TOPIC, load_views
from streamfold.plans.upkeep import MOBILE_TOPIC
from streamfold.plans.users import USER_TOPIC, load_user_changes

SECRET_VARIABLE = "PSEUDONYM_SECRET"
FIELDS = {"pageid": "string", "cancelled": "boolean", "deleted": "boolean", "gender": "string", "regionid": "string"}


def pseudonym(userid: str | Column, secret: bytes) -> Column:
    """The keyed hash of a userid; null stays null.

    Spark has no such function.  Composed of its hashes, the secret would be a literal in the
    plan, which Spark prints and logs; a Python function carries it to the executors unseen.
    """
    def hash_all(userids: pd.Series) -> pd.Series:
        known = {u: hmac.new(secret, u.encode(), hashlib.sha256).hexdigest() for u in userids.dropna().unique()}
        return userids.map(known)

    return F.pandas_udf(hash_all, "string")(userid)


def pseudonymised(rows: DataFrame, secret: bytes) -> DataFrame:
    """``partition, offset, ts, person`` and those of ``FIELDS`` that ``rows`` has, the others null."""
    return rows.select("partition", "offset", "ts", pseudonym("userid", secret).alias("person"), *(
        (F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name) for name, kind in FIELDS.items()))


def run_pseudonymise_topics(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Page views, account events and user changes under pseudonyms, each topic stored as a table of its own.

    The secret comes from the environment variable PSEUDONYM_SECRET if it is not given.  With
    neither, a random one is used and forgotten, so the copy cannot be joined with later ones.
    """
    key = (secret or os.environ.get(SECRET_VARIABLE) or secrets.token_hex()).encode()
    views = ["partition", "offset", "ts", "userid", "pageid"]
    topics = {
        PAGEVIEW_TOPIC: load_views(spark, base_dir).where("parsed").select(views),
        MOBILE_TOPIC: load_views(spark, base_dir, MOBILE_TOPIC).where("parsed").select(views),
        ACCOUNT_TOPIC: load_accounts(spark, base_dir).where("not malformed")
        .select("partition", "offset", "ts", "userid", "cancelled", "gender"),
        USER_TOPIC: load_user_changes(spark, base_dir)
        .select("partition", "offset", "ts", F.col("key").alias("userid"), "deleted", "gender", "regionid")}
    return reduce(DataFrame.unionByName, [
        store_table(spark, pseudonymised(rows, key), f"{topic}_pseudonymised").select(F.lit(topic).alias("topic"), "*")
        for topic, rows in topics.items()])
