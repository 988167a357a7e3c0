"""Writing web pages to WARC archives in deterministic shards, and reading them back.

Pages are sorted within fixed ranges of ids; a range is written to files that roll over at a
compressed size. Every record is a gzip member of its own. A task writes under a temporary
name and renames the finished file, whose name and bytes depend only on the pages, so a task
that is run again replaces its own files with equal ones. The manifest is written last, and
readers open only what it lists. A payload that occurs several times is stored once; the
other pages revisit it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.llm.storage import thrifty

ROLL_BYTES = 64 << 20
# Page ids per shard, as powers of two. Small tables get small shards, so that many tasks share them; from the
# largest shard on, a table gets more shards instead, so a task's work stays bounded.
LEAST_SHARD_BITS = 8
MOST_SHARD_BITS = 16
# Tasks that read archives back; with more files, a task reads several.
MOST_READERS = 20_000
DATE = "2024-01-01T00:00:00Z"
MANIFEST = "file string, records long, bytes long"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page's HTTP response, or only its header if the payload is stored with page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c if " " < c != "\x7f" else f"%{ord(c):02X}" for c in url or f"urn:page:{page_id}")
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
              f"WARC-Date: {date}", f"WARC-Target-URI: {target}", "Content-Type: application/http; msgtype=response",
              f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"WARC-Block-Digest: sha1:{payload_digest(block)}"]
    if refers_to is not None:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*header, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _writer(folder: str, roll_bytes: int, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        done: list[tuple[str, int, int]] = []
        shard, part, records, size, out, temporary, revisit = None, 0, 0, 0, None, "", None

        def finish() -> None:
            if out is not None:
                out.close()
                name = f"pages-{shard:012d}-{part:05d}.warc.gz"
                store.move(temporary, f"{root}/{name}")
                done.append((name, records, size))

        for batch in batches:
            for page_id, url, html, digest, refers_to, own in zip(*[batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to", "shard")]):
                if refers_to.is_valid:  # tells where the payload of the pages that follow is stored
                    revisit = page_id, digest, refers_to.as_py()
                    continue
                stored_at = revisit[2] if revisit and revisit[:2] == (page_id, digest) else None
                if out is None or own.as_py() != shard or size >= roll_bytes:
                    finish()
                    part = part + 1 if own.as_py() == shard else 0
                    shard, records, size = own.as_py(), 0, 0
                    temporary = f"{root}/unfinished-{uuid.uuid4().hex}"
                    out = store.open_output_stream(temporary, compression=None)
                member = gzip.compress(record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), stored_at, date), 6, mtime=0)
                out.write(member)
                records, size = records + 1, size + len(member)
        finish()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else ((), (), ()), (pa.string(), pa.int64(), pa.int64()))],
                                         names=["file", "records", "bytes"])
    return write


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, roll_bytes: int = ROLL_BYTES, date: str = DATE) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC files in the new ``folder``; returns the manifest.

    Of pages with equal payloads of at least ``least_bytes`` the one with the largest id is stored and
    the others revisit it. Null html is an empty payload, a null url is named after the page. Pages
    without an id are left out.
    """
    pages = pages.select("page_id", "url", "html").filter("page_id is not null")
    shard_bits = min(MOST_SHARD_BITS, max(LEAST_SHARD_BITS, pages.count().bit_length() - 10))
    digest = F.sha1(F.coalesce("html", F.lit(""))).alias("digest")
    payloads = pages.select("page_id", digest, F.coalesce(F.octet_length("html"), F.lit(0)).alias("size"))
    stored_at = payloads.filter(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages"))
    revisits = payloads.join(stored_at.filter("pages > 1"), "digest").filter("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    # Only a short row goes ahead of each page that revisits another, so the pages themselves are shuffled once. An id may
    # come with several payloads, of which only some are stored elsewhere.
    nothing = [F.lit(None).cast("string").alias(c) for c in ("url", "html")]
    rows = pages.select("page_id", "url", "html", digest, F.lit(None).cast("long").alias("refers_to")).unionByName(
        revisits.select("page_id", *nothing, "digest", "refers_to"))
    order = ["shard", "page_id", "digest", F.col("refers_to").asc_nulls_last(), "url", "html"]
    with thrifty(pages.sparkSession):
        (rows.withColumn("shard", F.shiftright("page_id", shard_bits)).repartition("shard").sortWithinPartitions(*order)
         .mapInArrow(_writer(folder, roll_bytes, date), MANIFEST).write.parquet(f"{folder}/manifest"))
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of each record of an unpacked archive."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages in the archives that the manifest of ``folder`` lists.

    Returns page_id, url, payload (null for revisits), payload_bytes, payload_digest, record_type and
    refers_to. A record whose block does not match its digest fails the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        rows, held = [], 0
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
                    for fields, block in read_records(stream):
                        if fields["WARC-Block-Digest"] != f"sha1:{payload_digest(block)}":
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                        http, _, payload = block.partition(b"\r\n\r\n")
                        number = lambda field: int(fields[field].strip("<>").rpartition(":")[2]) if field in fields else None
                        first = fields["WARC-Type"] == "response"
                        rows.append((number("WARC-Record-ID"), fields["WARC-Target-URI"], payload if first else None,
                                     int(http.rpartition(b"Content-Length: ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                     fields["WARC-Type"], number("WARC-Refers-To")))
                        held += len(block)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                            rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    # The names are few bytes, so without a number Spark would merge them into one task.
    return files.repartition(max(1, min(files.count(), MOST_READERS))).mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")
