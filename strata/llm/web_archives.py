"""Web pages as WARC archives: one gzip member per record, repeated payloads as revisit records."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared_files import locate, new_file, working_folder
from strata.llm.words import slices

# Payloads shorter than this are stored again rather than referred to.
SHORTEST_SHARED = 100
CHUNK = 1 << 18
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SCHEMA = ("page_id long, url string, html string, record_type string, refers_to long, "
          "payload_bytes long, payload_digest string")


def record(page: int | None, url: str | None, payload: bytes, first: int | None, written: datetime, row: str) -> bytes:
    """One record as a gzip member of its own; ``first`` is the page that holds an equal payload.

    A page without id is known by its ``row`` instead.
    """
    block = HTTP if first is not None else HTTP + payload
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:row:{row}>" if page is None else f"<urn:page:{page}>",
        "WARC-Date": written.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Refers-To": None if first is None else f"<urn:page:{first}>",
        "WARC-Profile": None if first is None
        else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def members(file: BinaryIO) -> Iterator[bytes]:
    """The gzip members of a file in turn, decompressed piece by piece."""
    rest, unpacker, out = b"", zlib.decompressobj(31), []
    while data := rest or file.read(CHUNK):
        out.append(unpacker.decompress(data))
        rest = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(out)
            unpacker, out = zlib.decompressobj(31), []
    if out:
        raise ValueError("the archive ends inside a record")


def records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, framed by its content length."""
    for member in members(file):
        head, _, rest = member.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(headers["Content-Length"])
        if rest[size:] != b"\r\n\r\n":
            raise ValueError(f"{headers['WARC-Record-ID']}: the block is not as long as its header says")
        yield headers, rest[:size]


def _page(urn: str | None) -> int | None:
    kind, _, number = (urn or "").strip("<>").rpartition(":")
    return int(number) if kind == "urn:page" else None


def parse(headers: dict[str, str], block: bytes) -> dict:
    """A record as a row; fails if a stored payload does not match its digest."""
    digest, full = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"] == "response"
    payload = block.partition(b"\r\n\r\n")[2] if full else None
    if full and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{headers['WARC-Record-ID']}: the payload does not match its digest")
    return {"page_id": _page(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
            "html": payload.decode() if full else None, "record_type": headers["WARC-Type"],
            "refers_to": _page(headers.get("WARC-Refers-To")),
            "payload_bytes": len(payload) if full else int(headers["X-Payload-Length"]), "payload_digest": digest}


def _write(folder: str):
    def write(batches):
        task, count, now = f"{TaskContext.get().partitionId():06d}", 0, datetime.now(timezone.utc)
        path = f"{folder}/pages-{task}.warc.gz"
        with new_file(path) as out:
            for batch in batches:
                for part in slices(batch, "html"):
                    for k, page in enumerate(part.to_pylist(), count):
                        out.write(record(page["page_id"], page["url"], (page["html"] or "").encode(), page["first"],
                                         now, f"{task}-{k}"))
                    count += len(part)
        yield pa.RecordBatch.from_pylist([{"file": path, "records": count}])
    return write


def _read(batches):
    schema = pa.schema([(n, pa.string() if t == "string" else pa.int64())
                        for n, t in (c.split() for c in SCHEMA.split(", "))])
    for batch in batches:
        for path in batch.column("file").to_pylist():
            system, at = locate(path)
            with system.open_input_stream(at, compression=None) as file:
                rows, size = [], 0
                for headers, block in records(file):
                    rows.append(parse(headers, block))
                    size += len(block)
                    if size > CHUNK * 16 or len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``(page_id, url, html)`` as a record and return the table of archives.

    Of pages with equal payloads of at least ``SHORTEST_SHARED`` bytes the
    smallest ``page_id`` holds the payload and the others refer to it. A null
    html is an empty payload. Records are dated by the time of writing, as pages
    carry none. A page without id is stored in full and never
    referred to; rows that share the smallest id all hold the payload. Other
    columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    long = pages.where((F.octet_length("html") >= SHORTEST_SHARED) & F.col("page_id").isNotNull()).select(
        "page_id", F.sha2(F.col("html").cast("binary"), 256).alias("digest"))
    firsts = (long.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
              .where("first < last").select("digest", "first"))
    repeats = long.join(firsts, "digest").where("page_id != first").select("page_id", "digest", "first").distinct()
    # Page ids spread evenly, so one payload on very many pages never meets in one task.
    digest = F.sha2(F.col("html").cast("binary"), 256)
    marked = (pages.withColumn("digest", digest).join(repeats, ["page_id", "digest"], "left")
              .select("page_id", "url", "html", "first"))
    (marked.mapInArrow(_write(folder), "file string, records long").write.parquet(f"{folder}/archives"))
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Rows of all archives, read in sequence one file per task; a revisit has no html of its own."""
    return archives.repartition(max(1, archives.count()), "file").mapInArrow(_read, SCHEMA)


def web_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the pages as archives, read them back, and report each record."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    archives = write_archives(pages, working_folder(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
