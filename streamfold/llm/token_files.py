"""Token ids in flat binary files, ready to be memory-mapped by a training job.

A shard is three files of little-endian unsigned integers: ``.ids`` (16 bits each
if the vocabulary allows it, else 32), ``.offsets`` (64 bits: where each document
ends in the shard, after a leading 0) and ``.docs`` (64-bit document ids).  Shards
hold consecutive ranges of ascending ``doc_id``.  The manifest gives each shard's
base, the number of ids in all shards before it, from a prefix sum over the
shards' totals, so no file is written twice.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.bpe import TextEncoder, Vocabulary, tokenizer_text
from streamfold.llm.shards import shard_borders, shard_of
from streamfold.llm.storage import open_store, read_manifest, whole_file, write_manifest
from streamfold.session import new_work_dir

END_ID = 2
SHARD_BYTES = 16 << 20
BATCH_CHARS = 4 << 20
# Writing keeps little else in memory, so more pieces are remembered than when ids are returned.
CACHE_SIZE = 700_000
SHARD_ROW = pa.schema([("shard", pa.int32()), ("name", pa.string()), ("docs", pa.int64()),
                       ("ids", pa.int64()), ("kind", pa.string())])


@lru_cache(maxsize=2)
def _encoder(file_text: str) -> TextEncoder:
    """Encodes with the ``tokenizers`` library, asking it once for each distinct piece."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(file_text)
    library.no_padding()
    library.no_truncation()
    vocabulary = Vocabulary(file_text)
    ends = np.array([t.endswith(vocabulary.suffix) for t in vocabulary.tokens])

    def merge_new(pieces: list[str]) -> list[bytes]:
        out: list[bytes] = []
        for start in range(0, len(pieces), 500):
            part = pieces[start:start + 500]
            ids = np.array(library.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype="<u4")
            cuts = [0, *(4 * (np.flatnonzero(ends[ids]) + 1)).tolist()]
            data = ids.tobytes()
            out += [data[i:j] for i, j in zip(cuts, cuts[1:])]
        return out

    return TextEncoder(vocabulary, merge_new, CACHE_SIZE)


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str | None = None,
                      end_id: int = END_ID, shard_bytes: int = SHARD_BYTES) -> str:
    """Write every whole text's ids, ``end_id`` after each document, and return ``folder``.

    Needs ``doc_id`` (long) and ``text``; other columns are not read.  A null or
    empty text is a document with the end id alone.  Rows with the same ``doc_id``
    are all written, in order of their texts; null ids come first and read back as
    the least 64-bit integer.  An empty table gives a manifest without shards.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    borders = shard_borders(rows, "doc_id", F.octet_length("text") + 1, shard_bytes)
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer_file))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        kind = "<u2" if max(len(encoder.vocabulary.tokens) - 1, end_id) < 1 << 16 else "<u4"
        ids_out = None
        total, shard, lengths, docs = 0, 0, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            if ids_out is None:
                shard = batch.column("shard")[0].as_py()
                name = f"tokens-{shard:06d}"
                opened = whole_file(folder, f"{name}.ids")
                ids_out = opened.__enter__()
            docs.append(batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy())
            for texts in _slices(batch.column("text")):
                found = encoder.encode_all(texts)
                end = np.array([end_id], "<u4").tobytes()
                ids_out.write(np.frombuffer(b"".join([x + end for x in found]), "<u4").astype(kind).tobytes())
                lengths += [len(x) // 4 + 1 for x in found]
        if ids_out is None:
            return
        opened.__exit__(None, None, None)
        offsets = np.cumsum([0, *lengths], dtype="<u8")
        for ending, values in (("offsets", offsets), ("docs", np.concatenate(docs).astype("<i8"))):
            with whole_file(folder, f"{name}.{ending}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pylist([{"shard": shard, "name": name, "docs": len(lengths),
                                           "ids": int(offsets[-1]), "kind": kind}], SHARD_ROW)

    written = (rows.withColumn("shard", shard_of(borders)("doc_id"))
               .repartitionById(len(borders) + 1, "shard").sortWithinPartitions("doc_id", "text")
               .mapInArrow(write, "shard int, name string, docs long, ids long, kind string").collect())
    shards, base = [], 0
    for row in sorted(written):
        shards.append({**row.asDict(), "base": base})
        base += row["ids"]
    write_manifest(folder, {"shards": shards, "ids": base})
    return folder


def _slices(column: pa.Array) -> Iterator[list[str]]:
    """The column's strings in lists of bounded total length."""
    part, size = [], 0
    for value in column:
        part.append(value.as_py())
        size += len(part[-1])
        if size > BATCH_CHARS:
            yield part
            part, size = [], 0
    yield part


def map_ids(folder: str, shard: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shard's ids, offsets and document ids; on a local or mounted store the ids are mapped."""
    store, path = open_store(folder)
    arrays = []
    for ending, kind in (("ids", shard["kind"]), ("offsets", "<u8"), ("docs", "<i8")):
        name = f"{path}/{shard['name']}.{ending}"
        if store.type_name == "local":
            arrays.append(np.memmap(name, dtype=kind, mode="r"))
        else:
            with store.open_input_file(name) as f:
                arrays.append(np.frombuffer(f.read_buffer(), dtype=kind))
    return tuple(arrays)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is taken over
    the ids as little-endian unsigned 32-bit integers, the end id included.
    """
    shards = read_manifest(folder)["shards"]
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not shards:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids, offsets, docs = map_ids(folder, shard)
                ends = offsets.astype(np.int64)
                for i in range(0, len(docs), 10_000):
                    cut = ends[i:i + 10_001]
                    crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(cut, cut[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.array(docs[i:i + 10_000])), pa.array(cut[:-1] + shard["base"]),
                         pa.array(np.diff(cut)), pa.array(crc, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = spark.createDataFrame(shards, "shard int, name string, docs long, ids long, kind string, base long")
    return listed.repartitionById(len(shards), "shard").mapInArrow(read, schema)


def run_write_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents' token files and describe each document as read back from them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_token_files(spark, write_token_files(documents, new_work_dir(spark, "token_files")))
