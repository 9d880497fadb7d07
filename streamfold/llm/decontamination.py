"""Finding benchmark items inside training documents.

A document is read through windows as long as an item.  A window can only be similar
enough if it holds one of a few shingles of the item (together they weigh more than may
be missing).  Windows are laid where the longest word of such a shingle stands, and each
is compared with the items for which it was laid by the exact similarity of their word
shingles, weighted by their letters.  Around windows that come near, shifted ones are tried.

SimHash fingerprints tell how far a window found is from its item.  They do not choose
the windows: at one and the same similarity their distance varies widely, so any limit
on it would lose some.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
SIMILARITY = 0.8
BITS = 64


def words_of(text: Column) -> Column:
    """Words in lower case: runs of letters and digits.  The first or last may be empty."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def shingles_of(words: Column) -> Column:
    """Distinct runs of ``SHINGLE`` words; fewer words are one shingle."""
    last = F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1))
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def weight_of(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + F.length(s))


def simhash(words: Column) -> Column:
    """A 64-bit fingerprint: each bit is the majority of the words' hash bits, weighted by letters."""
    hashed = F.transform(words, lambda w: F.struct(F.xxhash64(w).alias("h"), F.length(w).alias("n")))

    def bit(at: Column) -> Column:
        votes = F.aggregate(hashed, F.lit(0), lambda total, w: total + F.when(F.getbit(w.h, at) == 1, w.n)
                            .otherwise(-w.n))
        return F.when(votes > 0, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"),
                       lambda done, at: F.shiftleft(done, 1).bitwiseOR(bit(at)))


def _anchors(items: DataFrame, similarity: float) -> DataFrame:
    """``word, back, n_words, version``: where to lay a window for an item when ``word`` is met.

    Shingles are taken by their longest word, longest first, until those left out weigh
    less than a similar window must share.  A repeated shingle weighs once.
    """
    every = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - (SHINGLE - 1), F.lit(1))),
                        lambda i: F.array_join(F.slice("words", i, SHINGLE), " "))
    placed = F.transform("every", lambda shingle, i: F.struct(
        F.array_max(F.transform(F.slice("words", i + 1, SHINGLE), lambda w, k: F.struct(
            F.length(w).alias("letters"), w.alias("word"), (i + k).cast("int").alias("back")))).alias("top"),
        F.when(F.array_position("every", shingle) == i + 1, F.length(shingle)).otherwise(0).alias("weight")))
    ordered = F.reverse(F.array_sort(placed))
    start = F.struct(F.lit(0).alias("held"), F.array().cast(
        "array<struct<letters:int,word:string,back:int>>").alias("tops"))
    enough = F.col("weight") * (1 - similarity)
    chosen = F.aggregate("ordered", start, lambda done, s: F.when(done.held > enough, done).otherwise(F.struct(
        (done.held + s.weight).alias("held"), F.array_append(done.tops, s.top).alias("tops"))))
    return items.withColumn("every", every).withColumn("ordered", ordered) \
        .select("n_words", "version", F.explode(chosen.tops).alias("top")) \
        .select(F.col("top.word").alias("word"), F.col("top.back").alias("back"), "n_words", "version").distinct()


def _compare(windows: DataFrame) -> DataFrame:
    """Adds the window's ``words`` and its exact ``similarity`` to the item."""
    shared = weight_of(F.array_intersect("own", "shingles"))
    return windows.withColumn("words", F.slice("passage", F.col("start") - F.col("first") + 1, F.col("n_words"))) \
        .withColumn("own", shingles_of(F.col("words"))).withColumn("shared", shared).withColumn(
            "similarity", F.col("shared") / (weight_of(F.col("own")) + F.col("weight") - F.col("shared")))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, start, n_words, distance, similarity`` for each item found in a document.

    ``start`` is the number of words before the best window, ``distance`` that of the
    fingerprints in bits.  Items and documents without words, or with a null text, are
    never found.  Rows with the same id are taken together.  Equal items are all reported.
    """
    clean = F.filter(words_of(F.col("text").cast("string")), lambda w: w != "")
    items = benchmark.where("text is not null").select("item_id", clean.alias("words")).where(F.size("words") > 0) \
        .withColumns({"shingles": shingles_of(F.col("words")), "n_words": F.size("words")}) \
        .withColumns({"weight": weight_of(F.col("shingles")), "version": F.xxhash64("words")})
    texts = documents.where("text is not null and doc_id is not null") \
        .select("doc_id", F.col("text").cast("string").alias("text"))

    met = texts.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("at", "word")) \
        .join(_anchors(items, similarity), "word") \
        .groupBy("doc_id").agg(F.collect_set(F.struct(
            F.greatest(F.col("at") - F.col("back"), F.lit(0)).alias("start"), "n_words", "version")).alias("places"))
    around = (lambda p: F.ceil(p.n_words / 4).cast("int"))
    first = (lambda p: F.greatest(p.start - around(p), F.lit(0)))
    windows = texts.join(met, "doc_id").withColumn("all", words_of(F.col("text"))) \
        .select("doc_id", F.explode(F.transform("places", lambda p: F.struct(
            p.start.alias("start"), p.n_words.alias("n_words"), p.version.alias("version"), first(p).alias("first"),
            F.slice("all", first(p) + 1, p.start - first(p) + p.n_words + around(p)).alias("passage")))).alias("w")) \
        .select("doc_id", "w.*")

    known = items.select("item_id", "version", "shingles", "weight", F.col("words").alias("item"))
    laid = _compare(windows.join(known, "version")).where(F.col("shared") >= (2 * similarity - 1) * F.col("weight"))
    # A shifted window can be more similar if the passage is longer, shorter or cut at an end.
    last = F.greatest(F.col("start"), F.col("first") + F.size("passage") - F.col("n_words"))
    starts = F.when(F.col("similarity") == 1, F.array("start")).otherwise(F.sequence("first", last))
    near = _compare(laid.withColumn("start", F.explode(starts))) \
        .where(F.col("similarity") >= similarity).withColumn(
            "distance", F.bit_count(simhash(F.col("words")).bitwiseXOR(simhash(F.col("item")))))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n_words", "distance")).alias("best")
    return near.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.n_words", "best.distance", "best.similarity")


def drop_contaminated(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    found = find_benchmark_items(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return documents.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)


def run_find_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_benchmark_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
