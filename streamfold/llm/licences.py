"""Licence scans by canonical digests.

A licence text is the same licence in any case, line length or punctuation, under any
copyright line and in any usual spelling.  Texts are brought to one canonical form and
their digests are joined to those of known licences, so the cost does not depend on how
many licences are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.licence_texts import LICENCE_TEXTS, whole_licences

# Spellings that count as the same word in licence texts, in lower case.
EQUIVALENT = [
    ("licence", "license"), ("sub-license", "sublicense"), ("non-infringement", "noninfringement"),
    ("copyright owner", "copyright holder"), ("organisation", "organization"), ("favour", "favor"),
    ("acknowledgement", "acknowledgment"), ("judgement", "judgment"), ("whilst", "while"), ("https:", "http:"),
]
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(?:copyright\s*(?:\(c\)|©|\d|<|\[)|\(c\)\s*\d|©|all rights reserved)[^\n]*$"


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form: words in lower case with single spaces; no empty lines."""
    plain = F.lower(text)
    marked = plain.contains("copyright") | plain.contains("(c)") | plain.contains("©") | \
        plain.contains("all rights reserved")
    plain = F.when(marked, F.regexp_replace(plain, COPYRIGHT_LINE, "")).otherwise(plain)
    for other, usual in EQUIVALENT:
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    words = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(words, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def licence_digests(known: DataFrame) -> DataFrame:
    """``digest, licence`` of a table of ``licence, text``; texts that come to the same share a row each."""
    lines = canonical_lines(F.col("text"))
    return known.where("text is not null").select(F.md5(F.array_join(lines, " ")).alias("digest"), "licence").distinct()


def find_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, digest, licences, notices`` for every ``doc_id``.

    ``licences`` are those whose whole text is the document's whole text, ``notices``
    those whose whole text is one of its lines; both are sorted and may be empty.
    ``digest`` is that of the canonical text.  A null text counts as empty.  Rows with the same
    ``doc_id`` are taken together, with the least digest.  Other columns are not read.
    """
    lines = documents.select("doc_id", canonical_lines(F.coalesce(F.col("text").cast("string"), F.lit("")))
                             .alias("lines"))
    whole = F.struct(F.lit(True).alias("whole"), F.md5(F.array_join("lines", " ")).alias("digest"))
    each = F.transform(F.array_distinct("lines"), lambda x: F.struct(F.lit(False).alias("whole"), F.md5(x).alias("digest")))
    units = lines.select("doc_id", F.explode(F.concat(F.array(whole), each)).alias("u")).select("doc_id", "u.*")
    found = units.join(licence_digests(known), "digest", "left")
    return found.groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("digest"))).alias("digest"),
        F.sort_array(F.collect_set(F.when(F.col("whole"), F.col("licence")))).alias("licences"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"))


def known_licences(spark: SparkSession) -> DataFrame:
    """The licences and notices that come with the library."""
    rows = [F.struct(F.lit(licence).alias("licence"), F.lit(text).alias("text"))
            for licence, text in LICENCE_TEXTS + whole_licences()]
    return spark.range(1).select(F.inline(F.array(*rows)))


def run_find_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences and licence notices of every document."""
    return find_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"), known_licences(spark))
