"""Chat transcripts from every participant's point of view.

A dialogue between several people gives one training text per participant: that
person speaks as the assistant, all others are named users, and only the assistant's
words are to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 64
CONTEXT_ROLES = ("system",)


def _header(speaker: Column, perspective: Column) -> Column:
    return (F.when(speaker == perspective, F.lit("<|assistant|>\n"))
            .when(speaker.isin(*CONTEXT_ROLES), F.concat(F.lit("<|"), speaker, F.lit("|>\n")))
            .otherwise(F.concat(F.lit("<|user name="), speaker, F.lit("|>\n"))))


def _without_number(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.struct(t.speaker.alias("speaker"), t.text.alias("text")))


def _last_of_equals(turns: Column) -> Column:
    """The turns without their numbers; of equal ones only the last."""
    return F.reverse(F.array_distinct(F.reverse(_without_number(turns))))


def rotate_perspectives(conversations: DataFrame, turns_per_part: int = TURNS_PER_PART,
                        speaker_col: str = "role") -> DataFrame:
    """One text per conversation, participant and part, with the spans to learn.

    Needs ``conv_id``, ``turn``, ``speaker_col`` and ``text``.  Returns ``conv_id,
    perspective, part, n_turns, text, learn``: ``learn`` lists the spans of the
    participant's own words, as ``start`` (from 0) and ``length`` in characters.
    Long dialogues are cut into parts by turn number, so no dialogue is gathered in one
    piece, however long.  System turns are context and no participant: each part begins
    with those of earlier parts, equal ones once, where they stood last.  ``n_turns`` does
    not count these.

    Equal rows count once.  Turns with the same number are ordered by speaker and text;
    a null turn comes first, a null speaker is "unknown" and a null text is empty.
    Rows without ``conv_id`` form one conversation.  A conversation of system turns alone
    has no participant and gives no row.
    """
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).alias("part")
    parts = turns.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    context = F.when(F.col("speaker").isin(*CONTEXT_ROLES), F.struct("turn", "speaker", "text"))
    before = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = turns.groupBy(F.col("conv_id").alias("of"), part.alias("at")) \
        .agg(F.sort_array(F.collect_list(context)).alias("context")) \
        .withColumn("earlier", _last_of_equals(F.flatten(F.collect_list("context").over(before)))) \
        .where(F.size("earlier") > 0).select("of", "at", "earlier")
    parts = parts.join(earlier, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")), "left") \
        .select("conv_id", "part", F.size("turns").alias("n_turns"),
                F.concat(F.coalesce("earlier", F.array()), _without_number(F.col("turns"))).alias("turns"))
    people = turns.where(~F.col("speaker").isin(*CONTEXT_ROLES)) \
        .groupBy(F.col("conv_id").alias("of"), F.col("speaker").alias("perspective")).agg(F.count("*").alias("own"))
    rotated = parts.join(people, F.col("conv_id").eqNullSafe(F.col("of")))
    end = F.lit("<|end|>\n")
    pieces = F.transform("turns", lambda t: F.struct(
        _header(t.speaker, F.col("perspective")).alias("head"), t.text.alias("body"),
        (t.speaker == F.col("perspective")).alias("own")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("learn"))
    spans = F.aggregate("pieces", start, lambda done, p: F.struct(
        (done.at + F.length(p.head) + F.length(p.body) + F.length(end)).alias("at"),
        F.when(p.own, F.array_append(done.learn, F.struct(
            (done.at + F.length(p.head)).alias("start"), F.length(p.body).alias("length"))))
        .otherwise(done.learn).alias("learn")))
    return rotated.withColumn("pieces", pieces).select(
        "conv_id", "perspective", "part", "n_turns",
        F.array_join(F.transform("pieces", lambda p: F.concat(p.head, p.body, end)), "").alias("text"),
        spans.learn.alias("learn"))


def run_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
