"""Web pages as WARC archives: deterministic shards, one response per distinct payload.

Pages are dealt to shards by ranges of ``page_id`` and written in that order.  A file
is closed once its compressed size reaches a limit and the next one begins.  Headers
and digests are made anew from the page itself, so equal tables give equal bytes.
Files get their names when they are whole; the manifest then commits them all.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.shards import shard_borders, shard_of
from streamfold.llm.storage import open_store, read_manifest, whole_file, write_manifest
from streamfold.session import new_work_dir

SHARD_BYTES = 32 << 20
FILE_BYTES = 64 << 20
LEAST_SHARED = 100
COMPRESSION = 4
CAPTURED = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# What is read back from the archives of a pages table.
WARC_RECORDS_SQL = f"""
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT payload_digest, min(page_id) AS first FROM payloads GROUP BY payload_digest
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= {LEAST_SHARED} AND page_id > first THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= {LEAST_SHARED} AND page_id > first THEN first END AS refers_to
FROM payloads JOIN firsts USING (payload_digest)
"""
FILE_ROW = pa.schema([("name", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def page_of(identifier: str) -> int | None:
    """The page id in a record id that ``record_id`` made."""
    number = identifier.split(":")[2]
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                first: int | None, captured: str) -> bytes:
    """One record.  With ``first``, the page of an equal payload, it is a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first is None else b"")
    uri = quote(url or f"urn:page:{page_id}", safe=":/?#[]@!$&'()*+,;=%~")
    head = [("WARC-Type", "response" if first is None else "revisit"),
            ("WARC-Record-ID", record_id(page_id, digest)), ("WARC-Date", captured), ("WARC-Target-URI", uri),
            ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}")]
    if first is not None:
        head += [("WARC-Refers-To", record_id(first, digest)), ("WARC-Profile", SAME_PAYLOAD)]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, captured: str = CAPTURED, shard_bytes: int = SHARD_BYTES,
               file_bytes: int = FILE_BYTES) -> str:
    """Write a record for every row of ``page_id, url, html`` and return ``folder``.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the least
    ``page_id`` holds the payload and the others revisit it.  A null html is an empty
    payload and a null url becomes a page urn.  Repeated rows are all written.  Rows
    without ``page_id`` come first and always hold their payload.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    borders = shard_borders(rows, "page_id", F.octet_length("html") + 500, shard_bytes)
    digests = rows.where((F.octet_length("html") >= LEAST_SHARED) & F.col("page_id").isNotNull()) \
        .select("page_id", F.sha2("html", 256).alias("digest"))
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")) \
        .where("first < last").select("digest", "first")
    # Only ids and digests meet here.  The notes then travel to the shard of their page.
    notes = digests.join(shared, "digest").where("page_id > first").distinct()
    both = notes.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"),
                        "digest", "first") \
        .unionByName(rows.withColumns({"digest": F.lit(None).cast("string"), "first": F.lit(None).cast("long")}))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written, notes_of, noted = [], {}, None
        opened = stream = None
        records = size = 0
        for batch in batches:
            columns = (batch.column(c) for c in ("shard", "page_id", "url", "html", "digest", "first"))
            for shard, page_id, url, html, digest, first in zip(*columns):
                page_id = page_id.as_py()
                if page_id != noted:
                    notes_of, noted = {}, page_id
                if html.as_py() is None:
                    notes_of[digest.as_py()] = first.as_py()
                    continue
                if stream is None:
                    name = f"pages-{shard.as_py():06d}-{len(written):04d}.warc.gz"
                    opened, records, size = whole_file(folder, name), 0, 0
                    stream = opened.__enter__()
                payload = html.as_py().encode("utf-8", "replace")
                digest = hashlib.sha256(payload).hexdigest()
                record = warc_record(page_id, url.as_py(), payload, digest, notes_of.get(digest), captured)
                packer = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
                data = packer.compress(record) + packer.flush()
                stream.write(data)
                records, size = records + 1, size + len(data)
                if size >= file_bytes:
                    opened.__exit__(None, None, None)
                    written.append({"name": name, "records": records, "bytes": size})
                    stream = None
        if stream is not None:
            opened.__exit__(None, None, None)
            written.append({"name": name, "records": records, "bytes": size})
        yield pa.RecordBatch.from_pylist(written, FILE_ROW)

    files = (both.withColumn("shard", shard_of(borders)("page_id")).repartitionById(len(borders) + 1, "shard")
             .sortWithinPartitions(F.asc_nulls_first("page_id"), F.asc_nulls_first("html"), "url")
             .mapInArrow(write, "name string, records long, bytes long").collect())
    write_manifest(folder, {"files": [f.asDict() for f in sorted(files)]})
    return folder


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record in an archive."""
    with gzip.GzipFile(fileobj=stream) as data:
        while data.readline():
            head = {}
            while line := data.readline().strip():
                name, _, value = line.decode().partition(": ")
                head[name.lower()] = value
            yield head, data.read(int(head["content-length"]))
            data.read(4)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the committed files, without payloads.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``.  A stored
    payload that does not fit its digest raises an error.
    """
    files = read_manifest(folder)["files"]
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    if not files:
        return spark.createDataFrame([], schema)
    row = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for name in (n for batch in batches for n in batch.column("name").to_pylist()):
            found = []
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for head, block in read_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = head["warc-payload-digest"].removeprefix("sha256:")
                    kind, refers = head["warc-type"], head.get("warc-refers-to")
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: {head['warc-record-id']} does not fit its digest")
                    found.append({
                        "page_id": page_of(head["warc-record-id"]), "payload_digest": digest, "record_type": kind,
                        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                        "refers_to": page_of(refers) if refers else None})
            yield pa.RecordBatch.from_pylist(found, row)

    listed = spark.createDataFrame([(i, f["name"]) for i, f in enumerate(files)], "i int, name string")
    return listed.repartitionById(len(files), "i").mapInArrow(read, schema)


def run_write_warc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page and describe each record as read back from the archives."""
    return read_warc(spark, write_warc(spark.read.parquet(f"{sf_dir}/pages.parquet"), new_work_dir(spark, "warc")))
