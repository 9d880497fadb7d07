"""Language identification by Bloom filters that answer for all languages at once.

Each place of the filter holds one bit per language, in slices of eight languages.  A
character n-gram is looked up at a few places, and the bits left after AND-ing them name
all languages that use the n-gram.  Counting these bits over a text, less the hits that
the filter gives by accident, tells how much of the text each language knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.llm.labelled import fold_of

SAMPLE_PER_LANGUAGE = 2000
NGRAMS_PER_LANGUAGE = 20_000
LEAST_DOCUMENTS = 2
WIDTH = 4
PLACES = 1 << 20
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
BLOCK_BYTES = 1 << 20
UNKNOWN = "und"

# ASCII characters other than lower-case letters part words; longer characters stay.
LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """The text's n-grams of ``WIDTH`` bytes as 32-bit numbers, in blocks; words are parted by single spaces."""
    data = b" ".join([b"", *text.lower().encode("utf-8", "replace").translate(LETTERS).split(), b""])
    for start in range(0, len(data) - WIDTH + 1, BLOCK_BYTES):
        part = np.frombuffer(data, np.uint8, min(BLOCK_BYTES + WIDTH - 1, len(data) - start), start).astype(np.uint32)
        n = len(part) - WIDTH + 1
        yield part[:n] | part[1:n + 1] << 8 | part[2:n + 2] << 16 | part[3:n + 3] << 24


@dataclass
class LanguageFilter:
    """``slices[s, p]`` has the bits of languages ``8 * s`` to ``8 * s + 7`` at place ``p``."""

    languages: list[str]
    slices: np.ndarray
    accident: np.ndarray

    @classmethod
    def of(cls, known: dict[str, list[int]]) -> LanguageFilter:
        """The filter of each language's n-grams; ties between languages go to the first."""
        slices = np.zeros((-(-len(known) // 8), PLACES), np.uint8)
        for i, grams in enumerate(known.values()):
            for place in cls.places(np.array(grams, dtype=np.uint32)):
                slices[i // 8, place] |= np.uint8(1 << i % 8)
        filled = np.concatenate([np.bincount(s, minlength=256) @ BITS for s in slices])[:len(known)] if known else np.zeros(0)
        return cls([*known], slices, (filled / PLACES) ** len(FACTORS))

    @staticmethod
    def places(grams: np.ndarray) -> Iterator[np.ndarray]:
        for factor in FACTORS:
            mixed = (grams ^ (grams >> np.uint32(15))) * factor
            yield (mixed ^ (mixed >> np.uint32(13))) % np.uint32(PLACES)

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language that knows most of the text, and its part of what it and the next best know."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        hits, total = np.zeros(8 * len(self.slices), np.int64), 0
        for grams in ngrams(text):
            one, two, three = self.places(grams)
            total += len(grams)
            for s, bits in enumerate(self.slices):
                hits[8 * s:8 * s + 8] += np.bincount(bits[one] & bits[two] & bits[three], minlength=256) @ BITS
        known = np.maximum(hits[:len(self.languages)] - total * self.accident, 0) / (1 - self.accident)
        best = int(known.argmax())
        rest = np.delete(known, best).max(initial=0)
        return self.languages[best], float(known[best] / (known[best] + rest)) if known[best] else 0.0


def learn_languages(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
                    most: int = NGRAMS_PER_LANGUAGE) -> LanguageFilter:
    """Learn each language's ``most`` widespread n-grams from up to ``per_language`` of its documents.

    Documents are chosen by a hash of their id, never from fold 0 nor without a language or text.
    N-grams are ranked by the number of documents that have them, so no long text dominates.
    """
    labelled = documents.where("lang is not null and text is not null and doc_id is not null").where(fold_of() != 0)
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", F.col("lang").cast("string").alias("lang")) \
        .withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_language).select("doc_id", "lang")

    def list_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                found = np.unique(np.concatenate([np.zeros(0, np.uint32), *map(np.unique, ngrams(text.as_py()))]))
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(found), pa.string()),
                                                  pa.array(found.astype(np.int64))], ["lang", "ngram"])

    widest = Window.partitionBy("lang").orderBy(F.desc("documents"), "ngram")
    counts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id") \
        .select("lang", "text").mapInArrow(list_ngrams, "lang string, ngram long") \
        .groupBy("lang", "ngram").agg(F.count("*").alias("documents")).where(F.col("documents") >= LEAST_DOCUMENTS) \
        .withColumn("place", F.row_number().over(widest)).where(F.col("place") <= most)
    known: dict[str, list[int]] = {}
    for row in counts.groupBy("lang").agg(F.sum("documents").alias("n"), F.collect_list("ngram").alias("ngrams")) \
            .orderBy(F.desc("n"), "lang").collect():
        known[row["lang"]] = row["ngrams"]
    return LanguageFilter.of(known)


def identify_languages(df: DataFrame, model: LanguageFilter, text_col: str = "text",
                       language_col: str = "language") -> DataFrame:
    """Add ``language_col``, a struct of ``lang`` and ``score`` (0 to 1), for every whole text.

    Texts without letters, null ones among them, get ``und`` and 0.  Other columns pass
    through; one named ``language_col`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.identify(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()),
                                              pa.array([x for _, x in found], pa.float64())], ["lang", "score"])

    identify.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return df.withColumn(language_col, F.arrow_udf(identify, "lang string, score double").asNondeterministic()(
        F.col(text_col).cast("string")))


def run_identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify_languages(documents.select("doc_id", "text"), learn_languages(documents)).select(
        "doc_id", (fold_of() == 0).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
