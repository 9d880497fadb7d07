"""Near-duplicate documents by an LSH forest over MinHash sketches.

A sketch is a row of MinHash values.  Every tree of the forest reads the sketch
from another place and sorts all documents by what it reads, so similar documents
come to stand together.  Neighbours that share a long enough prefix are candidates;
where many documents crowd together, only those with longer common prefixes are
near enough in the order to be compared, which adapts the depth to each region.
Documents that stop looking before the end of their region, out of reach or because
they met a copy, are looked up exactly among all documents of that region which are not
yet in their component, by the rarest of their shingles.

Candidates are confirmed on their full shingle sets.  Documents with equal sets are
one class from the start.  In each round every component tests one pair with another one,
and merged components count as one from then on.  Pairs are only tested all together once
few of these tests still succeed, so a group of n copies costs about n comparisons and not
n squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.operators.components import connected_components, stored

TREES = 12
STEP = 4
VALUES = TREES * STEP
SHARED_PREFIX = 3
REACH = 16
LEAST_ESTIMATE = 0.55
SURE_ESTIMATE = 0.93
PROBABLE_ESTIMATE = 0.8
ENOUGH = 3
WORTH_A_ROUND = 0.2
CACHE_WORDS = 300_000
BLOCK = 1 << 14
TEXTS_AT_ONCE = 500
PARITY_BITS = 1024

_random = np.random.default_rng(20)
PLACES = _random.integers(1, 2 ** 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = _random.integers(1, 2 ** 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, kept while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, width: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; a shorter text is one shingle.

    Words are runs without ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    span = min(width, len(words))
    total = np.zeros(len(words) - span + 1, dtype=np.uint64)
    for i in range(span):
        total += hashes[i:i + len(total)] * PLACES[i]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0x9E3779B97F4A7C15)
    total ^= total >> np.uint64(29)
    return np.unique(total)


def sketch(shingles: np.ndarray) -> bytes:
    """The set's MinHash values, 16 bits each, high byte first."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), BLOCK):
        part = shingles[i:i + BLOCK]
        for k, factor in enumerate(FACTORS):
            least[k] = min(least[k], (part * factor).min())
    # The least values have leading zeros; mixing spreads them over all 16 bits.
    return ((least * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype(">u2").tobytes()


def parity(shingles: np.ndarray) -> np.ndarray:
    """``PARITY_BITS`` bits, each telling whether an odd number of the shingles falls on it."""
    places = (shingles >> np.uint64(32)).astype(np.int64) % PARITY_BITS
    return np.packbits(np.bincount(places, minlength=PARITY_BITS) & 1).view(np.int64)


def add_sketches(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, digest, sketch`` of every text; equal sets have equal digests."""
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordHashes()
        for texts in batches:
            sets = (shingle_set(t.as_py(), width, known) for t in texts)
            rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), sketch(s)) for s in sets]
            yield pa.StructArray.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
                 pa.array([r[2] for r in rows], pa.binary())], ["n_shingles", "digest", "sketch"])

    describe.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    described = F.arrow_udf(describe, "n_shingles long, digest binary, sketch binary").asNondeterministic()
    return documents.select("doc_id", described("text").alias("d")).select("doc_id", "d.*")


def forest_candidates(sketches: DataFrame) -> DataFrame:
    """``a, b, estimate, region``: neighbours in some sorted order, with a < b, once each.

    A row with a ``region`` (the prefix that its documents share) and no ``b`` says that
    ``a`` may have more neighbours there than it was compared with.

    Ranges of the order are dealt out to tasks.  A pair that a border parts is still
    found in the other trees, whose borders lie elsewhere.
    """
    bytes_of = 2 * STEP
    trees = sketches.select("doc_id", "sketch", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    turned = F.concat(F.expr(f"substring(sketch, tree * {bytes_of} + 1)"),
                      F.expr(f"substring(sketch, 1, tree * {bytes_of})"))
    ordered = trees.select(F.col("tree").cast("byte").alias("tree"), turned.alias("key"), "doc_id") \
        .repartitionByRange("tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, tree = np.zeros((0, VALUES), ">u2"), np.zeros(0, np.int64), np.zeros(0, np.int8)
        for batch in batches:
            if not batch.num_rows:
                continue
            fresh = np.frombuffer(b"".join(batch.column("key").to_pylist()), ">u2").reshape(-1, VALUES)
            old = len(docs)
            keys = np.concatenate([keys, fresh])
            docs = np.concatenate([docs, batch.column("doc_id").to_numpy()])
            tree = np.concatenate([tree, batch.column("tree").to_numpy()])
            pairs, open_rows = _neighbours(keys, docs, tree, old)
            n, m, names = len(pairs[0]), len(open_rows), ["a", "b", "estimate", "region"]
            yield pa.RecordBatch.from_arrays([*map(pa.array, pairs), pa.nulls(n, pa.binary())], names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[open_rows]), pa.nulls(m, pa.int64()), pa.nulls(m, pa.float64()),
                 pa.array([k.tobytes() for k in keys[open_rows, :SHARED_PREFIX].astype(">u2")], pa.binary())], names)
            keys, docs, tree = keys[-REACH:], docs[-REACH:], tree[-REACH:]

    return ordered.mapInArrow(scan, "a long, b long, estimate double, region binary") \
        .groupBy("a", "b", "region").agg(F.max("estimate").alias("estimate"))


def _neighbours(keys: np.ndarray, docs: np.ndarray, tree: np.ndarray, old: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Pairs of each row from ``old`` on with the rows up to ``REACH`` before it.

    A row looks back until it meets a neighbour that is sure to be similar, or
    ``ENOUGH`` that probably are.  Also returned are the rows that stopped there or were
    cut off by ``REACH``: they may be similar to documents further back.  As these are looked
    up exactly in their whole region later, only their likeliest pair is returned.
    """
    found, partners = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], np.zeros(len(docs), dtype=np.int8)
    looking = np.arange(old, len(docs))
    for k in range(1, REACH + 1):
        looking = looking[looking >= k]
        near = (tree[looking] == tree[looking - k]) & \
            (keys[looking, :SHARED_PREFIX] == keys[looking - k, :SHARED_PREFIX]).all(axis=1)
        looking = looking[near]
        if not len(looking):
            break
        estimate = (keys[looking] == keys[looking - k]).mean(axis=1)
        likely = estimate >= LEAST_ESTIMATE
        found.append((looking[likely], looking[likely] - k, estimate[likely]))
        partners[looking] += np.where(estimate >= SURE_ESTIMATE, ENOUGH + 1, estimate >= PROBABLE_ESTIMATE).astype(np.int8)
        looking = looking[partners[looking] < ENOUGH]
    open_rows = np.concatenate([looking, np.flatnonzero(partners >= ENOUGH)])
    row, other, estimate = (np.concatenate(x) for x in zip(*found))
    best_first = np.lexsort((-estimate, row))
    row, other, estimate = row[best_first], other[best_first], estimate[best_first]
    kept = ~np.isin(row, open_rows)
    kept[np.unique(row, return_index=True)[1]] = True
    one, other = docs[row[kept]], docs[other[kept]]
    return [np.minimum(one, other), np.maximum(one, other), estimate[kept]], open_rows


def region_members(sketches: DataFrame, regions: DataFrame) -> DataFrame:
    """``region, doc_id`` of all documents in the regions of ``regions``."""
    places = sketches.select("doc_id", F.explode(F.array(*(
        F.expr(f"substring(sketch, {2 * STEP * tree + 1}, {2 * SHARED_PREFIX})") for tree in range(TREES)))).alias("region"))
    return places.join(regions.select("region").distinct(), "region", "left_semi")


def crowded_documents(sketches: DataFrame, regions: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id, cut`` of the documents in ``regions`` (``a, region``) that span several components.

    Where all documents of a region are in one component already, there is nothing to link.
    ``cut`` marks those that may have more neighbours than they were compared with.
    """
    members = region_members(sketches, regions) \
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("region", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = members.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low <> high").select("region")
    own = regions.join(mixed, "region").select(F.col("a").alias("doc_id"), F.lit(True).alias("cut")).distinct()
    return members.join(mixed, "region").select("doc_id").distinct() \
        .join(own, "doc_id", "left").select("doc_id", F.coalesce("cut", F.lit(False)).alias("cut"))


def rare_shingles(crowded: DataFrame, texts: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, cut, n, parity, shingle, rank``: the rarest shingles of each crowded document.

    Similar sets share one at least of their rarest shingles, of which each has one more
    than it may lack, so no pair is missed.  Shingles found in one component only count as
    the rarest, though they are left out: a document with more of them than it may lack is
    similar to none outside.
    """
    def shingles_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordHashes()
        for batch in batches:
            sets = [shingle_set(t.as_py(), width, known) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                 pa.array([parity(x) for x in sets], pa.list_(pa.int64()))], ["set", "parity"])

    shingles_of.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    listed = F.arrow_udf(shingles_of, "set array<long>, parity array<long>").asNondeterministic()
    sets = in_components(texts.join(crowded, "doc_id"), groups) \
        .select("doc_id", "cut", "component", F.xxhash64("text").alias("version"), listed("text").alias("s"))
    sets = stored(sets.select("doc_id", "cut", "component", "version", "s.*").withColumn("n", F.size("set")),
                  "shingle_sets", TEXTS_AT_ONCE)
    shingles = sets.select("doc_id", "cut", "component", "version", "n", "parity", F.explode("set").alias("shingle"))
    # Rows may repeat, and one doc_id may stand before several texts.
    rarest = Window.partitionBy("doc_id", "version").orderBy("shared", "documents", "shingle")
    spread = shingles.groupBy("shingle").agg(
        F.count("*").alias("documents"), (F.min("component") != F.max("component")).alias("shared"))
    chosen = shingles.join(spread, "shingle") \
        .withColumn("rank", F.dense_rank().over(rarest)) \
        .where((F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1) & F.col("shared"))
    return stored(chosen.select("doc_id", "cut", "n", "parity", "shingle", "rank"), "rare_shingles")


def in_components(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """``documents`` with their ``component``, which is their own id if ``groups`` has none."""
    return documents.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))


def one_of_each_component(rare: DataFrame) -> DataFrame:
    """For every shingle and component one document, rather one that was cut off."""
    first = F.min(F.struct((~F.col("cut")).alias("whole"), "doc_id", "n", "parity", "rank")).alias("d")
    return rare.groupBy("shingle", "component").agg(first).select(
        "shingle", "component", (~F.col("d.whole")).alias("cut"), "d.doc_id", "d.n", "d.parity", "d.rank")


def meetings(rare: DataFrame, percent: int) -> DataFrame:
    """``a, b`` pairs of a cut-off document and one of another component that can be similar enough.

    They share a rare shingle.  Sets whose parities differ in more places than similar sets
    can differ in shingles are left out: each shingle that only one of them holds turns one bit.
    """
    one, other = rare.where("cut").alias("one"), rare.alias("other")
    apart = sum((F.bit_count(F.col("one.parity")[i].bitwiseXOR(F.col("other.parity")[i])) for i in range(PARITY_BITS // 64)),
                F.lit(0))
    # Where a pair meets first, both sets must have enough shingles left to be similar.
    left = 1 + F.least(F.col("one.n") - F.col("one.rank"), F.col("other.n") - F.col("other.rank"))
    return one.join(other, (F.col("one.shingle") == F.col("other.shingle"))
                    & (F.col("one.component") != F.col("other.component"))
                    & (~F.col("other.cut") | (F.col("one.doc_id") < F.col("other.doc_id")))
                    & (left * (100 + percent) >= (F.col("one.n") + F.col("other.n")) * percent)
                    & (100 * F.least("one.n", "other.n") >= percent * F.greatest("one.n", "other.n"))
                    & (apart * (100 + percent) <= (F.col("one.n") + F.col("other.n")) * (100 - percent))) \
        .select(F.least("one.doc_id", "other.doc_id").alias("a"), F.greatest("one.doc_id", "other.doc_id").alias("b")) \
        .distinct().withColumn("estimate", F.lit(0.0))


def confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` whose full sets share at least ``percent`` of their union; ``a, b`` name the documents."""
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = WordHashes()
        for left, right in batches:
            out = []
            for x, y in zip(left, right):
                x, y = shingle_set(x.as_py(), width, known), shingle_set(y.as_py(), width, known)
                both = len(np.intersect1d(x, y, assume_unique=True))
                out.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield pa.array(out, pa.bool_())

    similar.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    check = F.arrow_udf(similar, "boolean").asNondeterministic()
    return pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")).hint("merge"), "a") \
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).hint("merge"), "b") \
        .select(*pairs.columns, check("text_a", "text_b").alias("linked")).where("linked").drop("linked")


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Two documents are linked when their sets of ``width``-word shingles share at least
    ``percent`` of their union; a component is named by its least ``doc_id``, and that
    document is kept.  A null or empty text has no shingles and is linked with nothing.
    Rows with the same ``doc_id`` share a component.  Rows without ``doc_id`` are kept,
    each on its own, with a null component.  Other columns are not read.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(add_sketches(rows, width), "sketches", TEXTS_AT_ONCE)
    known = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("sketch").alias("sketch"))
    firsts = stored(classes, "set_classes")
    sketched = firsts.select(F.col("first").alias("doc_id"), "sketch")
    candidates = stored(forest_candidates(sketched), "candidates")
    pairs = candidates.where("region is null").select("a", "b", "estimate")
    regions = candidates.where("region is not null").select("a", "region")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")) \
        .unionAll(region_members(sketched, regions).select("doc_id")).distinct()
    # Joins with texts are merge joins at every size, so that time and disk grow evenly.
    texts = stored(rows.hint("merge").join(wanted, "doc_id", "left_semi"), "texts")

    groups, growing = documents.sparkSession.createDataFrame([], "node long, component long"), True
    # At first each document is its own component, so there is nothing to look up.
    across = pairs.withColumns({"x": F.col("a"), "y": F.col("b")})
    while growing:
        groups, pairs, growing = star_round(across, groups, texts, width, percent)
        across = _across(pairs, groups)
    crowded = stored(crowded_documents(sketched, regions, groups), "crowded")
    rare, growing = rare_shingles(crowded, texts, groups, width, percent), True
    while growing:
        first = meetings(one_of_each_component(in_components(rare, groups)), percent)
        groups, _, growing = star_round(_across(first, groups), groups, texts, width, percent)
    rest = pairs.unionAll(meetings(in_components(rare, groups), percent)).groupBy("a", "b").agg(F.max("estimate").alias("estimate"))
    found = stored(confirm(stored(_across(rest, groups), "candidates"), texts, width, percent), "links", TEXTS_AT_ONCE)
    groups = merge_components(groups, found)
    same_set = known.join(firsts.select("digest", "first"), "digest").select("doc_id", "first")
    named = same_set.join(groups, F.col("first") == F.col("node"), "left") \
        .groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("component"))
    return sketches.select("doc_id", "n_shingles").join(named, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def star_round(across: DataFrame, groups: DataFrame, texts: DataFrame, width: int,
               percent: int) -> tuple[DataFrame, DataFrame, bool]:
    """Test one of the pairs ``across`` for each component; the new groups, the other pairs, and whether to go on so."""
    across = stored(across, "candidates")
    chosen = stored(_one_each(across), "chosen")
    found = stored(confirm(chosen, texts, width, percent).distinct(), "links", TEXTS_AT_ONCE)
    tested, linked = chosen.count(), found.count()
    rest = across.select("a", "b", "estimate").join(chosen.select("a", "b"), ["a", "b"], "left_anti")
    return merge_components(groups, found) if linked else groups, rest, linked > WORTH_A_ROUND * tested


def merge_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component`` after the ``links``; the components ``x, y`` that they join get merged, not their documents."""
    merged = connected_components(links.select(F.col("x").alias("a"), F.col("y").alias("b")))
    moved = merged.select(F.col("node").alias("component"), F.col("component").alias("to"))
    old = groups.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return stored(old.unionAll(merged.join(groups, "node", "left_anti").select("node", "component")), "groups")


def _across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs between different components, with these as ``x, y``."""
    side = (lambda end, name: groups.select(F.col("node").alias(end), F.col("component").alias(name)))
    return pairs.select("a", "b", "estimate").join(side("a", "x"), "a", "left").join(side("b", "y"), "b", "left") \
        .withColumns({"x": F.coalesce("x", "a"), "y": F.coalesce("y", "b")}).where("x <> y")


def _one_each(pairs: DataFrame) -> DataFrame:
    """``a, b, x, y``: for each component ``x`` or ``y`` one pair, a likely one to the least partner, so that stars form."""
    ends = pairs.select("*", F.col("x").alias("own"), F.col("y").alias("partner")).unionAll(
        pairs.select("*", F.col("y").alias("own"), F.col("x").alias("partner")))
    rank = F.struct(F.least(F.col("estimate"), F.lit(0.9)).alias("likely"), (-F.col("partner")).alias("low"), "a", "b", "x", "y")
    return ends.groupBy("own").agg(F.max(rank).alias("best")).select("best.a", "best.b", "best.x", "best.y").distinct()


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the first by ``doc_id``, with its columns."""
    groups = near_duplicate_groups(documents)
    return documents.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*documents.columns)


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component and choice of every document, on shingles of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=4)
