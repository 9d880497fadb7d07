"""Document fingerprints from spot signatures.

Very common words are anchors.  Each anchor with the next content words after it is a
signature: such chains sit in running text and hardly in menus or lists.  A text's
fingerprint stands for its set of signatures, and two texts are as alike as their sets
(Jaccard).  ``similar_sets`` finds all like sets of a table: only sets of the same or
adjacent length partitions meet, on a signature that is rare in both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.function_words import FUNCTION_WORDS
from streamfold.llm.shards import shard_borders, shard_of
from streamfold.plans.output import store_table

CHAIN = 2
OTHER_ANCHORS = 8
CACHE_WORDS = 300_000
SHARD_BYTES = 16 << 20
ANCHORS = frozenset(" ".join(FUNCTION_WORDS.values()).split())
START = np.uint64(0x9E3779B97F4A7C15)
PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)


class WordKinds(dict):
    """Word hashes whose last two bits tell anchors (1), stand-in anchors (2) and others (0)."""

    def __missing__(self, chunk: str) -> int:
        if len(self) > CACHE_WORDS:
            self.clear()
        word = chunk if chunk.isalnum() else "".join(filter(str.isalnum, chunk))
        value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        kind = 1 if word in ANCHORS else 2 if (value >> 8) % OTHER_ANCHORS == 0 else 0
        value = self[chunk] = (value & ~3) | kind
        return value


def spot_set(text: str | None, kinds: WordKinds) -> np.ndarray:
    """Sorted distinct signature hashes; none for a text without words.

    The start of the text is an anchor, and so is one in ``OTHER_ANCHORS`` content
    words, chosen by hash, so that texts without common words have signatures too.
    """
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(kinds.__getitem__, words), np.uint64, len(words))
    kind = hashes & np.uint64(3)
    anchors = np.flatnonzero(kind)
    content = np.flatnonzero(kind != 1)
    chain = np.concatenate([hashes[content], np.zeros(CHAIN, np.uint64)])
    after = np.concatenate([[0], np.searchsorted(content, anchors, side="right")])
    total = np.concatenate([[START], hashes[anchors]]) * PLACES[0]
    for i in range(CHAIN):
        total = (total ^ (total >> np.uint64(31))) * PLACES[1] + chain[after + i] * PLACES[2]
    return np.unique(total)


def likeness(x: np.ndarray, y: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sets, or 0 if it can't reach ``least``; two empty sets are alike.

    The smaller size over the larger bounds the similarity, so most unlike pairs end there.
    """
    small, large = sorted((len(x), len(y)))
    if not large:
        return 1.0
    if small < least * large or not small:
        return 0.0
    both = len(np.intersect1d(x, y, assume_unique=True))
    found = both / (small + large - both)
    return found if found >= least else 0.0


def fingerprint(signatures: np.ndarray) -> str:
    """A short name for a signature set: equal sets, equal names."""
    return xxhash.xxh3_128_hexdigest(signatures.tobytes())


def length_partition(size: int, least: float = 0.8) -> int:
    """The partition of a set size: sets two or more partitions apart can't be ``least`` alike."""
    return 0 if not size else 1 + int(np.log(size) / -np.log(least) + 1e-9)


def signature_sets(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, fingerprint, signatures, length_partition`` of every row; a null text has no signatures."""
    row_kind = pa.struct([("fingerprint", pa.string()), ("signatures", pa.list_(pa.int64())),
                          ("length_partition", pa.int32())])

    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = WordKinds()
        for texts in batches:
            sets = [spot_set(text.as_py(), kinds) for text in texts]
            yield pa.array([{"fingerprint": fingerprint(x), "signatures": x.view(np.int64),
                             "length_partition": length_partition(len(x), least)} for x in sets], row_kind)

    describe.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    described = F.arrow_udf(describe, "fingerprint string, signatures array<long>, length_partition int")
    found = documents.select("doc_id", described.asNondeterministic()(F.col("text").cast("string")).alias("set"))
    return found.select("doc_id", "set.*")


def similar_sets(sets: DataFrame, least: float = 0.8) -> DataFrame:
    """``fingerprint, other, likeness``: each pair of different sets that are at least ``least`` alike.

    ``sets`` are rows of ``signature_sets`` made with the same ``least``; they also say which
    documents share a fingerprint, so copies are compared once.  Two sets this alike share one
    of their rarest signatures: with n in a set, one of the first n - least * n + 1.  Frequent
    signatures thus hardly bring sets together.  Empty sets are in no pair.
    """
    classes = sets.where(F.size("signatures") > 0).groupBy("fingerprint", "length_partition") \
        .agg(F.first("signatures").alias("signatures"))
    classes = store_table(sets.sparkSession, classes, "signature_sets")
    entries = classes.select("fingerprint", "length_partition", F.explode("signatures").alias("signature"))
    counts = entries.groupBy("signature").agg(F.count("*").alias("n_sets"))
    ranked = entries.join(counts, "signature").groupBy("fingerprint", "length_partition") \
        .agg(F.sort_array(F.collect_list(F.struct("n_sets", "signature"))).alias("ranked"))
    size = F.size("ranked")
    rare = ranked.select("fingerprint", "length_partition", size.alias("size"), F.explode(
        F.slice("ranked", F.lit(1), (size - F.ceil(size * least - 1e-9) + 1).cast("int"))).alias("entry")) \
        .where("entry.n_sets > 1")
    one = rare.select("entry.signature", "fingerprint", "size", F.col("length_partition").alias("meets"))
    two = rare.select("entry.signature", F.col("fingerprint").alias("other"), F.col("size").alias("other_size"),
                      "length_partition", F.explode(F.array("length_partition", F.col("length_partition") - 1)).alias("meets"))
    pairs = one.join(two, ["signature", "meets"]) \
        .where((F.col("length_partition") > F.col("meets")) | (F.col("fingerprint") < F.col("other"))) \
        .where(F.least("size", "other_size") >= F.greatest("size", "other_size") * least - 1e-9) \
        .select("fingerprint", "other").distinct()

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([likeness(x.values.to_numpy(), y.values.to_numpy(), least) for x, y in zip(left, right)],
                        pa.float64())

    both = pairs.join(classes.select("fingerprint", "signatures"), "fingerprint") \
        .join(classes.select(F.col("fingerprint").alias("other"), F.col("signatures").alias("others")), "other")
    alike = both.select(F.least("fingerprint", "other").alias("fingerprint"), F.greatest("fingerprint", "other").alias("other"),
                        F.arrow_udf(compare, "double")("signatures", "others").alias("likeness"))
    return alike.where(F.col("likeness") >= least)


def compare_neighbours(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Fingerprint every whole text and its edited text, and compare them.

    Documents stand in order of descending ``doc_id`` (ties by text, nulls last), and the
    last one is followed by the first.  The edited text has the last third of the
    characters replaced by as many from the start of the next document.  Returns one row
    per row: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, n_signatures, length_partition``.  A null text is empty.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    borders = shard_borders(rows, "doc_id", F.octet_length("text") + 1, shard_bytes)
    tops = sorted(rows.select("doc_id", shard_of(borders)("doc_id").alias("shard"))
                  .groupBy("shard").agg(F.max("doc_id").alias("top")).collect())
    # Each shard also gets the document that follows its last one, as a guest.
    guests: dict[int | None, list[int]] = {}
    for (shard, _), (_, top) in zip(tops, [tops[-1], *tops[:-1]] if tops else []):
        guests.setdefault(top, []).append(shard)
    edges = np.array(borders, dtype=np.int64)
    least_id = np.iinfo(np.int64).min

    def places(keys: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for key in keys:
            own = np.searchsorted(edges, key.fill_null(least_id).to_numpy(), side="right").tolist()
            yield pa.array([[2 * s, *(2 * g + 1 for g in guests.get(k, ()))] for s, k in zip(own, key.to_pylist())],
                           pa.list_(pa.int32()))

    places.__annotations__ = {"keys": Iterator[pa.Array], "return": Iterator[pa.Array]}
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double, n_signatures long, length_partition int")
    row_kind = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                          ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                          ("near_edited", pa.float64()), ("near_next", pa.float64()), ("n_signatures", pa.int64()),
                          ("length_partition", pa.int32())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, before = WordKinds(), None
        for batch in batches:
            out = []
            for doc_id, text, guest in zip(*(batch.column(c) for c in ("doc_id", "text", "guest"))):
                text = text.as_py()
                own = spot_set(text, kinds)
                if before is not None:
                    out.append(_compared(*before, text, own, kinds))
                before = (doc_id.as_py(), text, own)
                if guest.as_py():
                    # The first guest closes the shard; equal ids may have brought more.
                    yield pa.RecordBatch.from_pylist(out, row_kind)
                    return
            yield pa.RecordBatch.from_pylist(out, row_kind)

    place = F.col("place")
    return (rows.withColumn("place", F.explode(F.arrow_udf(places, "array<int>")("doc_id")))
            .select("doc_id", "text", F.shiftright(place, 1).alias("shard"), (place % 2 == 1).alias("guest"))
            .repartitionById(len(borders) + 1, "shard")
            .sortWithinPartitions("guest", F.desc_nulls_last("doc_id"), "text").mapInArrow(compare, schema))


def _compared(doc_id: int | None, text: str, own: np.ndarray, after: str, other: np.ndarray,
              kinds: WordKinds) -> dict:
    third = len(text) // 3
    edited = text[:len(text) - third] + after[:third]
    changed = spot_set(edited, kinds)
    return {"doc_id": doc_id, "n_chars": len(text),
            "edited_sha256": hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
            "fingerprint": fingerprint(own), "edited_fingerprint": fingerprint(changed),
            "near_edited": likeness(own, changed), "near_next": likeness(own, other),
            "n_signatures": len(own), "length_partition": length_partition(len(own))}


def run_spot_signatures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and the next document."""
    return compare_neighbours(spark.read.parquet(f"{sf_dir}/documents.parquet"))
