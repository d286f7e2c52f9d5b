"""Web archives: write pages as WARC records and read archives back in byte ranges.

Every record is a gzip member of its own, as the format recommends. A reading task
gets a byte range of a file, looks for gzip magic in it, accepts a place only if the
member found there decodes to a WARC header, and owns the records that start inside
its range, even if they end beyond it. So one large archive is read by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.llm.files import open_input, shared_folder
from ledgerlens.sources import read_table

GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_FIELDS = (
    "page_id long, target_uri string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 18


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One gzip member; a page whose payload ``first`` has already becomes a revisit without it."""
    revisit = first is not None and first != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {date}"]
    lines.append(f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>")
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    lines.append(f"WARC-Payload-Digest: sha1:{payload_digest(payload)}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url`` and ``html`` as WARC files below ``path``, on any file system that Spark writes to.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest id is stored in full and the others refer to it. Null html is an
    empty payload. Rows that repeat the smallest id are all stored in full. Rows
    without an id refer to the smallest id there is. ``date`` goes into every record.

    The text writer puts a separator after each row. A zero byte serves: the last byte
    of a member is zero unless its record is over 16 MB, so it is left to the writer;
    after larger members it is padding, which gzip readers skip.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("same", F.concat(F.sha1("payload"), F.length("payload").cast("string")))
    long_enough = pages.filter(F.length("payload") >= min_revisit_bytes)
    firsts = long_enough.groupBy("same").agg(F.min("page_id").alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256).to_pylist()
                members = (_record(r["page_id"], r["url"], r["payload"], r["first"], date) for r in rows)
                yield pa.record_batch({"member": pa.array([m[:-1] if m[-1] == 0 else m for m in members], pa.binary())})

    members = pages.join(firsts, "same", "left").drop("same").mapInArrow(run, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def _members(file, start: int, end: int) -> Iterator[bytes]:
    """Decoded WARC records of the gzip members that start in [start, end)."""
    file.seek(start)
    data, base, at = b"", start, 0
    while base + at < end:
        at = data.find(GZIP_MAGIC, at)
        if at < 0:
            tail = data[-2:]
            more = file.read(_READ_BYTES)
            if not more:
                return
            base, data, at = base + len(data) - len(tail), tail + more, 0
            continue
        if base + at >= end:
            return
        unpacker, parts, used = zlib.decompressobj(31), [], at
        try:
            while not unpacker.eof:
                if used == len(data):
                    more = file.read(_READ_BYTES)
                    if not more:
                        raise EOFError(f"archive ends inside the record at byte {base + at}")
                    data += more
                piece = data[used : used + (1 << 15)]
                parts.append(unpacker.decompress(piece))
                used += len(piece)
                if sum(map(len, parts[:2])) >= 5 and not b"".join(parts[:2]).startswith(b"WARC/"):
                    raise zlib.error("no WARC header")
        except zlib.error:
            at += 1
            continue
        yield b"".join(parts)
        at = used - len(unpacker.unused_data)
        if at > 1 << 22:
            base, data, at = base + at, data[at:], 0


def _parse(record: bytes, with_payload: bool) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = rest[: int(fields.get("Content-Length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
    if fields.get("WARC-Type") == "revisit":
        stated = re.search(rb"(?im)^Content-Length: *(\d+)", http)
        size, payload = int(stated[1]) if stated else None, None
    else:
        size, found = len(payload), payload_digest(payload)
        if digest not in (None, found):
            raise ValueError(f"payload of {fields.get('WARC-Record-ID')} has digest {found}, its header says {digest}")
        digest = found

    def page(name: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(found[1]) if found else None

    return (
        page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields.get("WARC-Type"), page("WARC-Refers-To"),
        size, digest, payload if with_payload else None,
    )


def read_archives(spark: SparkSession, path: str, range_bytes: int = 32 << 20, with_payload: bool = True) -> DataFrame:
    """One row per WARC record below ``path``; each task reads about ``range_bytes`` of one file.

    Archives without records, and empty files, give no rows. A response's digest is
    computed from its payload and must equal the one in its header. A revisit states length and digest of the payload that it refers to.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.filter("length > 0").select("path", "length", starts.alias("start"))
    # The rows that describe the ranges are tiny, so Spark would read all of them in one task if their number were not given.
    tasks = max(ranges.count(), 1)
    schema = StructType.fromDDL(RECORD_FIELDS)
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows, held = [], 0
                with open_input(part["path"]) as file:
                    for record in _members(file, part["start"], min(part["start"] + range_bytes, part["length"])):
                        rows.append(dict(zip(target.names, _parse(record, with_payload))))
                        held += len(record)
                        if held > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, target)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, target)

    return ranges.repartition(tasks).mapInArrow(run, schema)


def archived_pages(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive every page, then read the archives back: type, digest and reference of every record."""
    path = archive_dir or shared_folder(spark, "page_archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
