"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold_of(doc_id: str = "doc_id") -> Column:
    """A document's fold from 0 to 4; fold 0 is held out of every fit."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text, label`` of up to ``most`` documents of each class, never of fold 0.

    The ids are chosen by hash from the labels alone, so the documents are only
    filtered: the side that is broadcast never has more than ``2 * most`` rows.
    """
    known = labels.where((fold_of() != 0) & F.col(label).isin(0, 1)) \
        .select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionAll(part)
    return documents.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text")) \
        .join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id").select("text", "label")
