"""Text jobs: word counts, line lengths, token streams and line search.

Input is a text topic: one line per record in ``value``; records with a null
value are skipped.  Tokens are described in ``streamfold.functions.text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.functions.binary import long_be_bytes, utf8_bytes
from streamfold.functions.text import (WORD_RUN, contains_ignore_case, lower_tokens, tokens,
                                       utf16_length)
from streamfold.operators.aggregates import running_sum
from streamfold.operators.tables import latest_per_key, time_bucket, utc_day
from streamfold.plans.output import store_table
from streamfold.session import new_work_dir
from streamfold.sources.documents import document_lines, split_lines_lf
from streamfold.sources.records import RECORD_ORDER, read_topic, topic_path
from streamfold.sources.sinks import write_records

TEXT_TOPIC = "text_records"
SEARCH_WORD = "lantern"
# Running counts split a word's occurrences into buckets of this length.
COUNT_BUCKET_MS = 60_000
KEYWORDS = 10
# A word is common when it is in one of this many documents or more.
COMMON = 1_000
TRENDS = 10


def text_lines(records: DataFrame) -> DataFrame:
    """Text records that carry a line (null values skipped)."""
    return records.where(F.col("value").isNotNull())


def count_words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``word, n``: occurrences of each lower-cased token over all lines."""
    return (lines.select(F.explode(lower_tokens(text_col)).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")))


def word_occurrences(lines: DataFrame, lower: bool = True) -> DataFrame:
    """One row per token: record id, ``ts``, ``pos`` and ``word``."""
    toks = lower_tokens("value") if lower else tokens("value")
    return lines.select("partition", "offset", "ts",
                        F.posexplode(toks).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def word_count_changelog(lines: DataFrame, bucket_ms: int = COUNT_BUCKET_MS) -> DataFrame:
    """The running count of each word after every occurrence, in record order."""
    occ = word_occurrences(lines).withColumn("_b", time_bucket("ts", bucket_ms))
    counted = running_sum(occ, ["word"], [*RECORD_ORDER, "pos"], "n", bucket="_b")
    return counted.select("partition", "offset", "pos", "word", "n")


def line_lengths(lines: DataFrame) -> DataFrame:
    return lines.select("partition", "offset", utf16_length("value").alias("length"))


def words_per_line(lines: DataFrame) -> DataFrame:
    return lines.select("partition", "offset",
                        F.size(lower_tokens("value")).cast("int").alias("words"))


def lines_containing(lines: DataFrame, word: str) -> DataFrame:
    return lines.where(contains_ignore_case("value", word)) \
        .select("partition", "offset", "value")


def all_words(lines: DataFrame) -> DataFrame:
    return word_occurrences(lines, lower=False).select("partition", "offset", "pos", "word")


def latest_length_by_key(records: DataFrame) -> DataFrame:
    """Per key, the UTF-16 length of the last line sent under it."""
    keyed = records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    last = latest_per_key(keyed, ["key"], ["value"])
    return last.select("key", utf16_length("value").alias("length"))


def word_count_records(counts: DataFrame) -> DataFrame:
    """Word totals as binary records: UTF-8 word, 8-byte big-endian count."""
    return counts.select(utf8_bytes("word").alias("key"), long_be_bytes("n").alias("value"))


def document_keywords(documents: DataFrame, n: int = KEYWORDS) -> DataFrame:
    """``doc_id, pos, word, n, score``: the ``n`` words that set each document apart.

    A word scores its count in the document times ``ln(documents / documents with it)``.
    Most words of a text are common ones.  Their spread is a table of bounded size, as only so
    many words fit into one of ``COMMON`` documents each, and is sent to where the documents are.
    Only the other words are shuffled to meet theirs.
    """
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", F.lower("text").alias("text"))
    total = texts.where(F.col("text").rlike(WORD_RUN)).count()
    # Whole texts are smaller than their word counts, and then stay where they are.
    words = (texts.repartition("doc_id").select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD_RUN), 0)).alias("word"))
             .groupBy("doc_id", "word").agg(F.count("*").alias("n")))
    spread = words.groupBy("word").agg(F.count("*").alias("documents"))
    common = F.broadcast(spread.where(F.col("documents") * COMMON >= total))
    best = Window.partitionBy("doc_id").orderBy(F.round("score", 9).desc(), "word")

    def first(scored: DataFrame) -> DataFrame:
        return scored.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= n)

    score = F.col("n") * F.ln(F.lit(total) / F.col("documents"))
    columns = ["doc_id", "word", "n", score.alias("score")]
    rare = words.join(common, "word", "left_anti").join(spread, "word").select(*columns)
    best_common = first(words.join(common, "word").select(*columns)).drop("pos")
    return first(best_common.unionByName(rare)).select("doc_id", "pos", "word", "n", "score")


def trending_words(lines: DataFrame, n: int = TRENDS) -> DataFrame:
    """``day, pos, word, n, earlier, score``: the ``n`` words whose use rose most against all days before.

    The score is the log-likelihood ratio of a word's share of the day's words against its
    share of all earlier ones.  Only (day, word) counts are compared, never occurrences.
    """
    daily = (lines.select(utc_day("ts").alias("day"), F.explode(lower_tokens("value")).alias("word"))
             .where(F.col("word") != "").groupBy("day", "word").agg(F.count("*").alias("n")))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # One row a day, so a single task can put them in order.
    totals = (daily.groupBy("day").agg(F.sum("n").alias("_today"))
              .withColumn("_before", F.sum("_today").over(before)).where(F.col("_before").isNotNull()))
    of_word = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    used = daily.withColumn("earlier", F.coalesce(F.sum("n").over(of_word), F.lit(0))).join(totals, "day")

    def product(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")

    share = (F.col("_today") + F.col("_before")) / (F.col("n") + F.col("earlier"))
    today = F.col("n") * F.ln(F.col("n") / F.col("_today") * share)
    past = F.when(F.col("earlier") > 0, F.col("earlier") * F.ln(F.col("earlier") / F.col("_before") * share)).otherwise(0.0)
    scored = used.where(product("n", "_before") > product("earlier", "_today")).withColumn("score", 2 * (today + past))
    best = Window.partitionBy("day").orderBy(F.round("score", 6).desc(), "word")
    return (scored.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= n)
            .select("day", "pos", "word", "n", "earlier", "score"))


# -- jobs over a folder of topics -------------------------------------------

def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_lines(read_topic(spark, topic_path(base_dir, TEXT_TOPIC)))


def run_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current total per lower-cased word over the text topic, stored as a keyed table."""
    return store_table(spark, count_words(_lines(spark, base_dir)), "word_count", ["word"])


def run_word_count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word count's update stream: each occurrence with its word's running count."""
    return word_count_changelog(_lines(spark, base_dir))


def run_line_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of every line in UTF-16 code units."""
    return line_lengths(_lines(spark, base_dir))


def run_words_per_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens on every lower-cased line."""
    return words_per_line(_lines(spark, base_dir))


def run_lines_containing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines holding the search word anywhere, ignoring case, as stored."""
    return lines_containing(_lines(spark, base_dir), SEARCH_WORD)


def run_all_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token of every line with its position, in original case."""
    return all_words(_lines(spark, base_dir))


def run_latest_length_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record key, the length of the last line sent under it."""
    return latest_length_by_key(read_topic(spark, topic_path(base_dir, TEXT_TOPIC)))


def run_transcode_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word totals written as binary records (UTF-8 word, 8-byte count)."""
    out = word_count_records(count_words(_lines(spark, base_dir)))
    path = write_records(out, new_work_dir(spark, "word_count_records"), "key", "value")
    return spark.read.parquet(path)


def run_word_count_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word totals over the LF-separated lines of the documents table."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet").select("text")
    return count_words(split_lines_lf(docs))


def run_ingest_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents turned into keyless text records, one per line, written to a folder."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    lines = document_lines(docs)
    path = new_work_dir(spark, "text_input")
    lines.select("doc_id", "line_no", F.lit(None).cast("string").alias("key"), "value") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("doc_id", "line_no", "value")


def run_document_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that set each document apart from the others."""
    return document_keywords(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet"))


def run_trending_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words of each day whose use rose most against all days before."""
    return trending_words(_lines(spark, base_dir))
