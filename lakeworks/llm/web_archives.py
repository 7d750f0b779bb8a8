"""A splittable reader of gzip-compressed web archives (WARC), and a writer that stores equal pages once.

Archives are series of gzip members, one per record, without an index. Each task gets a range of bytes. It looks
for the two magic bytes and the method byte of a member, and takes a candidate as real if what it decodes begins
with a WARC header. The task then owns every record that starts inside its range, reading past the end of the
range for the last one. So a file of any size is read by many tasks, and no record is lost or read twice.

Files are opened in the tasks by their address (a shared path, HDFS or an object store). Defined results: empty
files and files without a record give no rows; a damaged record raises an error, as dropping it would hide loss.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16 << 20
MOST_TASKS = 50_000
PAGE_URN = "urn:page:"
_PIECE = 1 << 16
RECORD_TYPE = ("record_id string, record_type string, uri string, refers_to string, payload binary, payload_bytes long, payload_digest string")


def payload_digest(payload: bytes) -> str:
    """The bare base32 SHA-1, as WARC headers hold it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open(path: str):
    files, inner = pafs.FileSystem.from_uri(path if "://" in path else f"file://{path.removeprefix('file:')}")
    return files.open_input_file(inner)


def _member(file: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """Decodes the gzip member at a position; None if it is no WARC record. Also returns where the member ends."""
    decoder, pieces, begun = zlib.decompressobj(31), [], b""
    while not decoder.eof:
        data = file.read_at(_PIECE, at)
        try:
            piece = decoder.decompress(data)
        except zlib.error:
            if begun.startswith(b"WARC/"):
                raise
            return None
        if len(begun) < 5:
            begun += piece[:5]
            if not b"WARC/".startswith(begun[:5]):
                return None
        if not data:
            if begun.startswith(b"WARC/"):
                raise EOFError("an archive ends inside a record")
            return None
        pieces.append(piece)
        at += len(data) - len(decoder.unused_data)
    return (b"".join(pieces), at) if begun.startswith(b"WARC/") else None


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _record(raw: bytes) -> tuple:
    head, _, body = raw.partition(b"\r\n\r\n")
    warc = _headers(head)
    body = body[:int(warc.get("content-length", len(body)))]
    http, payload = {}, body
    if body.startswith(b"HTTP/"):
        http_head, _, payload = body.partition(b"\r\n\r\n")
        http = _headers(http_head)
    kind = warc.get("warc-type")
    full = kind != "revisit"  # a revisit holds only the headers of the payload it refers to
    return (warc.get("warc-record-id"), kind, warc.get("warc-target-uri"), warc.get("warc-refers-to"), payload if full else None,
            len(payload) if full else int(http["content-length"]) if "content-length" in http else None,
            payload_digest(payload) if full else warc.get("warc-payload-digest", "").removeprefix("sha1:") or None)


def records_in_range(path: str, start: int, end: int) -> Iterator[tuple]:
    """The records that start at a byte from ``start`` to ``end`` - 1."""
    with _open(path) as file:
        at = start
        while at < end:
            piece = file.read_at(min(_PIECE, end - at + len(MAGIC) - 1), at)
            found = piece.find(MAGIC)
            if found < 0 or at + found >= end:
                if found >= 0 or len(piece) < len(MAGIC):
                    return
                at += len(piece) - len(MAGIC) + 1
                continue
            member = _member(file, at + found)
            if member is None:
                at += found + 1
            else:
                yield _record(member[0])
                at = member[1]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]
    names = [c.split()[0] for c in RECORD_TYPE.split(", ")]
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    for batch in batches:
        for path, start, end in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "end"))):
            rows, held = [], 0
            for record in records_in_range(path, start, end):
                rows.append(record)
                held += len(record[4] or b"")
                if held > 4 << 20 or len(rows) == 5000:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the ``.warc.gz`` files in a folder, see ``RECORD_TYPE``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length").where("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"), "length").select(
        "path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    # The rows are tiny, so Spark would merge all ranges into one task if the number of tasks were left to it.
    return ranges.repartition(min(max(ranges.count(), 1), MOST_TASKS)).mapInArrow(_scan, RECORD_TYPE)


def page_of(record: str) -> Column:
    """The page number in a column of record ids that ``write_archives`` made; null for others."""
    return F.regexp_extract(record, rf"^<{PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _page_record(page_id: int, url: str | None, payload: bytes, first: int) -> bytes:
    """A response record, or a revisit of the response of page ``first``."""
    revisit = page_id != first
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{PAGE_URN}{page_id}>",
            f"WARC-Target-URI: {(url or '').replace(chr(13), ' ').replace(chr(10), ' ')}", "WARC-Date: 2024-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if revisit:
        head += [f"WARC-Refers-To: <{PAGE_URN}{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes pages (page_id, url, html) as archives, one for each partition; null html is empty.

    Of pages with equal html, the one with the smallest number is stored in full, and the others refer to it. A task
    that is repeated writes the same file again under the final name. Without pages the folder is empty.
    """
    digests = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.unhex(F.sha1("html")))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"))
    uri = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    files, root = pafs.FileSystem.from_uri(uri)
    files.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(uri)
        context = TaskContext.get()
        name = f"{root}/part-{context.partitionId():06d}"
        part = f"{name}.{context.taskAttemptId()}"
        count = 0
        with files.open_output_stream(part, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "first"))):
                    out.write(gzip.compress(_page_record(row[0], row[1], row[2].encode(), row[3]), compresslevel=2, mtime=0))
                    count += 1
        files.move(part, f"{name}.warc.gz")
        yield pa.RecordBatch.from_arrays([pa.array([count])], names=["records"])

    digests.join(firsts, "digest").select("page_id", "url", "html", "first").mapInArrow(write, "records long").agg(F.sum("records")).collect()
