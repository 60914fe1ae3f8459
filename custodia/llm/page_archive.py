"""Pages in WARC archives: a writer, and a reader that splits the archives by byte range.

Each record is a gzip member of its own, so an archive can be entered at any member. A reading task has a range
of bytes and looks for gzip's magic number in it. What follows a hit is unpacked as far as the record's version
line, which tells records from bytes that only look like one. A record belongs to the range in which it
starts; the task reads on behind its range to complete it.

Payloads of some size are stored once. Later copies become revisits, which name the record that has the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.session import workspace

SHARED_BYTES = 1000     # payloads from this size on are stored once
RANGE_BYTES = 32 << 20  # bytes of an archive that one task reads
BATCH_BYTES = 8 << 20   # payloads handed on at a time
STEP = 1 << 14          # bytes unpacked at a time
MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/"      # what every record begins with
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "path string, offset long, record_type string, record_id string, refers_to string, url string, digest string, payload_bytes long, payload binary"
NOTHING = gzip.compress(b"", mtime=0)


def _record(page_id: int | None, url: str | None, html: str, response: int | None, revisit: bool, date: str) -> bytes:
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{response}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"))


def _members(date: str):
    """Every page's gzip member without its last byte, which is always zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for row in zip(*(batch.column(k) for k in range(5)), strict=True):
                member = gzip.compress(_record(*(x.as_py() for x in row), date), mtime=0)
                # A member ends with its text's length, lowest byte first. One of 16 MB or more needs an empty member behind it.
                found.append((member + NOTHING if member[-1] else member)[:-1])
                size += len(member)
                if size > BATCH_BYTES:
                    yield pa.record_batch({"value": pa.array(found, pa.binary())})
                    found, size = [], 0
            yield pa.record_batch({"value": pa.array(found, pa.binary())})
    return run


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (``page_id, url, html``) to WARC files in the new folder ``path``.

    The payload is the html in UTF-8; NULL is empty. Of equal payloads of at least ``SHARED_BYTES`` bytes the
    row with the largest ``page_id`` is stored as response and the others as revisits of it; rows that share
    this ``page_id`` too are all responses, and so are rows without ``page_id`` that have no other copy.
    Other columns are ignored, and an empty table gives a folder without records.

    Spark's text writer puts the files in place, so a task that is run again leaves no second copy. The
    separator that it adds to each value is the zero byte which ends each member.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    shared = (pages.where(F.octet_length("html") >= SHARED_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("response"), F.count("*").alias("copies")).where("copies > 1 AND response IS NOT NULL"))
    rows = pages.join(shared, "digest", "left").select(
        "page_id", "url", "html", "response", F.expr("response IS NOT NULL AND NOT page_id <=> response").alias("revisit"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.mapInArrow(_members(date), "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def _open(path: str):
    """The file for reading bytes: on a mounted file system, or in a store that Arrow knows."""
    scheme, _, rest = path.rpartition(":")
    if scheme in ("", "file"):
        return open("/" + rest.lstrip("/"), "rb")
    store, name = pa.fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/"))
    return store.open_input_file(name)


def _unpack(data: bytearray, at: int, file: io.IOBase) -> tuple[bytes | None, int] | None:
    """The record whose member starts at ``at``, and where the member ends; None if there is no record.

    ``data`` grows where the member goes on behind it. A damaged record is None with the end of its first step.
    """
    unpacker, parts, begin, head = zlib.decompressobj(31), [], at, b""
    while not unpacker.eof:
        if at >= len(data):
            data += file.read(1 << 20)
        chunk = bytes(data[at:at + STEP])
        at += len(chunk)
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error:
            chunk = b""
        if len(head) < len(VERSION) and parts:
            head = (head + parts[-1])[:len(VERSION)]
        if not VERSION.startswith(head):
            return None
        if not chunk:
            return (None, begin + len(MAGIC)) if head == VERSION else None
    return (b"".join(parts), at - len(unpacker.unused_data)) if head == VERSION else None


def _fields(head: bytes) -> dict[str, str]:
    lines = re.split("\r?\n", re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace"))[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields.get("content-length", len(rest)))]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if fields.get("warc-type") == "revisit":  # the headers still tell the size of what was not stored again
            size = int(_fields(http).get("content-length", 0))
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields.get("warc-type") != "revisit":
        digest = hashlib.sha1(payload).hexdigest()
    elif kind == "sha1" and len(digest) == 32:
        digest = base64.b32decode(digest.upper()).hex()
    return (fields.get("warc-type"), fields.get("warc-record-id"), fields.get("warc-refers-to"), fields.get("warc-target-uri"),
            digest.lower() or None, size, None if fields.get("warc-type") == "revisit" else payload)


def range_records(file: io.IOBase, start: int, end: int) -> Iterator[tuple]:
    """``offset`` and the parsed fields of each record that starts from ``start`` on and before ``end``."""
    file.seek(start)
    data = bytearray(file.read(end - start + len(MAGIC) - 1))
    at = data.find(MAGIC)
    while 0 <= at < end - start:
        found = _unpack(data, at, file)
        if found:
            yield start + at, *(_parse(found[0]) if found[0] is not None else ("damaged", *[None] * 6))
        at = data.find(MAGIC, found[1] if found else at + 1)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in RECORD.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, types[part.split()[1]]) for name, part in zip(names, RECORD.split(", "), strict=True)])
    for batch in batches:
        for path, start, end in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            rows, size = [], 0
            with _open(path) as file:
                for record in range_records(file, start, end):
                    rows.append((path, *record))
                    size += len(record[-1] or b"")
                    if size > BATCH_BYTES:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def read_archive(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row for each record of the gzipped WARC files under ``path``: the file and the byte where its member
    starts, its type, id, url and payload, with the payload's size and SHA-1 in hex.

    A revisit has no payload; its size and digest are those of the payload that it refers to. A record that
    breaks off or can't be unpacked comes as type ``damaged``, without the other fields. A payload that is
    itself a gzipped WARC file, and which gzip could not shrink, can yield records of its own.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length").where("length > 0")
    total = files.agg(F.sum(F.ceil(F.col("length") / range_bytes))).first()[0] or 1
    ranges = files.select("path", "length", F.explode(F.expr(f"sequence(0L, length - 1, {range_bytes}L)")).alias("start"))
    return ranges.select("path", "start", F.expr(f"least(length, start + {range_bytes}L)").alias("end")).repartition(int(total)).mapInArrow(
        _read_ranges, RECORD)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All stored pages, written to an archive and read back: each page's payload size and digest, and the page
    that holds the payload where it is stored only once."""
    path = workspace(spark, "page-archive")
    write_archive(spark.read.parquet(f"{tables}/pages.parquet"), path)
    page = "cast(nullif(regexp_extract({}, '<urn:page:(-?[0-9]*)>', 1), '') AS long)"
    return read_archive(spark, path).select(
        F.expr(page.format("record_id")).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type",
        F.expr(page.format("refers_to")).alias("refers_to"))
