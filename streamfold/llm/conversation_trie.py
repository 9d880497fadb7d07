"""A trie of conversations: which openings they share, and how much text that saves.

Every prefix of a conversation has a digest that is made of sums over its turns, so long
conversations are numbered and digested in parts.  Equal digests are one node.  Totals of
subtrees are taken in shards of conversations: a shard lists its distinct digests, gives
them slots by a minimal perfect hash, scatters the nodes' values into flat arrays and adds
each depth's values to the parents' slots, from the deepest up.  A node's value stands in one
conversation only, the node's first, so the totals of all shards add up to the node's own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.operators.aggregates import running_sum
from streamfold.operators.components import stored

BAND_TURNS = 4096
SHARD_TURNS = 200_000
BLOCK_IDS = 4096
SPREAD = 2
LANES = 4
ROOT = "unhex(md5('" + ",".join(["0"] * LANES) + "'))"


class SlotTable:
    """Slots 0 to n - 1 for n distinct 128-bit digests, by a minimal perfect hash.

    Each level hashes the digests that are left; those alone at their place get slots in the
    order of places, the others go on to the next level.  A slot knows its digest, so a
    digest that is not in the table is never taken for another.
    """

    def __init__(self, digests: np.ndarray) -> None:
        self.levels, self.digests, used, left = [], np.empty_like(digests), 0, digests
        while len(left):
            size = SPREAD * len(left)
            place = self._place(left, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            slots = np.where(alone, np.cumsum(alone) - 1 + used, -1)
            self.levels.append(slots)
            found = slots[place]
            self.digests[found[found >= 0]] = left[found >= 0]
            used, left = used + int(alone.sum()), left[found < 0]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2 ** 64)) * np.uint64(0xD6E8FEB86659FD93) + digests[:, 1]
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Each digest's slot, -1 where it has none."""
        out, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, slots in enumerate(self.levels):
            found = slots[self._place(digests[left], level, len(slots))]
            out[left[found >= 0]] = found[found >= 0]
            left = left[found < 0]
        known = out >= 0
        out[known] = np.where((self.digests[out[known]] == digests[known]).all(axis=1), out[known], -1)
        return out


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: positions from 1 in order of turn, then role and text.

    Null turns come first, a null role or text is empty, and rows without ``conv_id`` are left
    out.  The table is sorted by ranges, so a conversation of any length is spread over tasks.
    """
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order) \
        .select("conv_id", F.monotonically_increasing_id().alias("at"), "role", "text")
    parts = stored(placed, "turns_in_order").withColumn("part", F.shiftright("at", 33))
    return running_sum(parts, ["conv_id"], ["at"], "position", bucket="part").select("conv_id", "position", "role", "text")


def _digest(sums: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", *(s.cast("string") for s in sums))))


def prefix_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, digest, parent, size``: every prefix of the numbered ``turns``.

    ``size`` is the length of the prefix's last text in bytes.
    """
    names = [f"lane{i}" for i in range(LANES)]
    hashes = [F.xxhash64(F.lit(i), "position", "role", "text") for i in range(LANES // 2)]
    lanes = [part for h in hashes for part in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    rows = turns.select("conv_id", "position", F.octet_length("text").cast("long").alias("size"),
                        F.floor((F.col("position") - 1) / BAND_TURNS).alias("band"), *(x.alias(n) for x, n in zip(lanes, names)))
    within = Window.partitionBy("conv_id", "band").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("conv_id", "band").agg(*(F.sum(n).alias(n) for n in names)) \
        .select("conv_id", "band", *(F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_before") for n in names))
    summed = rows.withColumns({f"{n}_sum": F.sum(n).over(within) for n in names}).join(bases, ["conv_id", "band"])
    whole = [F.col(f"{n}_sum") + F.col(f"{n}_before") for n in names]
    return summed.select("conv_id", F.col("position").alias("depth"), _digest(whole).alias("digest"),
                         _digest([w - F.col(n) for w, n in zip(whole, names)]).alias("parent"), "size")


def digest_ends(ends: DataFrame) -> DataFrame:
    """``digest, n_ends, ends_sha256`` of the ``digest, conv_id`` rows.

    The ids are hashed in ascending order as decimal numbers with commas between.  They come in
    blocks and are hashed as they come, so a node at which very many conversations end needs no
    more memory than another.
    """
    block = F.floor(F.col("conv_id") / BLOCK_IDS)
    blocks = ends.groupBy("digest", block.alias("block")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids")) \
        .select("digest", "block", F.size("ids").alias("n"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n, state = None, 0, hashlib.sha256()
        for batch in batches:
            out = []
            for digest, count, ids in zip(*(batch.column(c).to_pylist() for c in ("digest", "n", "ids"))):
                if digest != own:
                    if own is not None:
                        out.append((own, n, state.hexdigest()))
                    own, n, state = digest, 0, hashlib.sha256()
                elif n:
                    state.update(b",")
                state.update(ids.encode())
                n += count
            yield _end_rows(out)
        yield _end_rows([] if own is None else [(own, n, state.hexdigest())])

    return blocks.repartition("digest").sortWithinPartitions("digest", "block") \
        .mapInArrow(hash_blocks, "digest binary, n_ends long, ends_sha256 string")


def _end_rows(rows: list[tuple[bytes, int, str]]) -> pa.RecordBatch:
    kinds = [("digest", pa.binary()), ("n_ends", pa.int64()), ("ends_sha256", pa.string())]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)],
                                      [name for name, _ in kinds])


def _digest_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(x or bytes(16) for x in column.to_pylist()), np.uint64).reshape(-1, 2)


def add_up_shard(shard: pa.Table) -> pa.Table:
    """``digest, leaves, saved`` of the shard's nodes, with all that stands below them in the shard."""
    digests, depth = _digest_array(shard["digest"]), shard["depth"].to_numpy()
    table = SlotTable(digests)
    own, parent = table.slots(digests), table.slots(_digest_array(shard["parent"]))
    values, above, level = (np.zeros(shape, np.int64) for shape in ((2, len(own)), len(own), len(own)))
    values[:, own] = shard["leaves"].to_numpy(), shard["saved"].to_numpy()
    above[own], level[own] = parent, depth
    order = np.argsort(-level, kind="stable")
    for slots in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        inside = slots[above[slots] >= 0]
        for total in values:
            np.add.at(total, above[inside], total[inside])
    return pa.table({"digest": pa.array([d.tobytes() for d in table.digests], pa.binary()),
                     "leaves": values[0], "saved": values[1]})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node is a sequence of first turns; the root, of depth 0, is the empty one.  Returned are
    ``conv_id``, the least of the conversations that start with it; ``depth``;
    ``parent_conv_id``, that of the node one turn shorter; ``n_convs``, how many start with it;
    ``n_children``; ``n_leaves``, the nodes below it (or itself) that nothing continues;
    ``saved_tokens``, the bytes of text at and below it that need not be stored again; and
    ``ends_sha256`` of the conversations that end there.

    Turns are ordered as in ``number_turns``; repeated rows are repeated turns.
    ``conversations`` lists further ``conv_id``, which may have no turns; other columns are not
    read.  Empty tables give no rows.
    """
    prefixes = prefix_digests(number_turns(turns))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionAll(conversations.select("conv_id"))
    starts = ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.expr(ROOT).alias("digest"), F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("long").alias("size"))
    prefixes = stored(prefixes.unionAll(starts), "prefixes")
    ends = digest_ends(prefixes.groupBy("conv_id").agg(F.max_by("digest", "depth").alias("digest")))

    nodes = prefixes.groupBy("digest").agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("size").alias("size")).join(ends, "digest", "left")
    nodes = stored(nodes.select(
        "digest", "first", "n_convs", "depth", "parent", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        F.coalesce(F.col("n_ends") == F.col("n_convs"), F.lit(False)).cast("long").alias("leaves"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")), "nodes")

    totals = subtree_totals(prefixes, nodes)
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")) \
        .withColumnRenamed("parent", "digest")
    above = nodes.select(F.col("digest").alias("parent"), F.col("first").alias("parent_conv_id"))
    return nodes.drop("saved", "leaves").join(totals, "digest").join(children, "digest", "left").join(above, "parent", "left") \
        .select(F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), "ends_sha256")


def subtree_totals(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """``digest, leaves, saved``: each node's values added up over its subtree.

    Shards hold whole conversations, cut into bands of depths; what stands below a band is
    added to the conversation's last turn in it.
    """
    values = nodes.select(F.col("first").alias("conv_id"), "depth", "leaves", "saved")
    own = prefixes.select("conv_id", "depth", "digest", "parent").join(values, ["conv_id", "depth"], "left") \
        .withColumn("band", F.floor(F.col("depth") / BAND_TURNS)).fillna(0, ["leaves", "saved"])
    below = Window.partitionBy("conv_id").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    deeper = own.groupBy("conv_id", "band").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")) \
        .select("conv_id", ((F.col("band") + 1) * BAND_TURNS - 1).alias("depth"),
                F.sum("leaves").over(below).alias("more_leaves"), F.sum("saved").over(below).alias("more_saved")) \
        .where("more_leaves is not null")
    shards = 1 + prefixes.count() // SHARD_TURNS
    return own.join(deeper, ["conv_id", "depth"], "left").fillna(0, ["more_leaves", "more_saved"]) \
        .withColumn("shard", F.pmod(F.xxhash64("conv_id"), F.lit(shards))) \
        .repartition("shard", "band").groupBy("shard", "band", "digest").agg(
            F.first("parent").alias("parent"), F.first("depth").alias("depth"),
            F.sum(F.col("leaves") + F.col("more_leaves")).alias("leaves"), F.sum(F.col("saved") + F.col("more_saved")).alias("saved")) \
        .groupBy("shard", "band").applyInArrow(add_up_shard, "digest binary, leaves long, saved long") \
        .groupBy("digest").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
