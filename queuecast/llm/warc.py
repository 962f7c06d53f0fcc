"""WARC archives: a writer that stores equal payloads once, and a reader that salvages damaged files.

Each record is a gzip member of its own, as archive tools expect.  The reader
checks every record; where a check fails it searches for the next member or
version line that reads well, goes on from there, and reports the bytes between
as a quarantined gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/\d\.\d\r\n")
END = b"\r\n\r\n"
RECORDS_PER_FILE = 10_000
#: Bytes of payload in one batch of read records.
BATCH_BYTES = 8 << 20
#: Written records carry one fixed date, so that a repeated task writes the same bytes.
DATE = "2024-01-01T00:00:00Z"

RECORDS = ("file string, offset long, length long, gap string, record_id string, record_type string, uri string, "
           "refers_to string, payload_digest string, payload binary")


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One response with its payload, or a revisit that refers to the response with an equal one."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    payload_digest = digest(payload)
    if refers_to is None:
        block += payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": DATE,
        "WARC-Target-URI": re.sub(r"\s", "%20", uri or ""), "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{refers_to}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = [f"{k}: {v}" for k, v in headers.items() if v] + [f"Content-Length: {len(block)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(lines).encode() + END + block + END


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes ``record_id``, ``uri``, ``payload`` (binary) and ``refers_to`` as gzipped archives under ``folder``.

    Records go through Spark's text writer, whose commit protocol makes repeated
    tasks harmless on any file system.  It ends each row with a separator: a
    member's last byte, the top byte of its length, is 0 below 16 MB, so that byte
    serves as the separator.  Longer records get an empty member behind them.
    """

    @F.arrow_udf("binary")
    def member(record_id: pa.Array, uri: pa.Array, payload: pa.Array, refers_to: pa.Array) -> pa.Array:
        out = []
        for row in zip(*(x.to_pylist() for x in (record_id, uri, payload, refers_to)), strict=True):
            data = gzip.compress(record(row[0], row[1], row[2] or b"", row[3]), compresslevel=4, mtime=0)
            out.append((data if data[-1] == 0 else data + gzip.compress(b"", mtime=0))[:-1])
        return pa.array(out, pa.binary())

    pages.select(member("record_id", "uri", "payload", "refers_to").cast("string")).write.mode("overwrite").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(folder, lineSep="\0")


def link_revisits(pages: DataFrame, page_id: str, payload: str) -> DataFrame:
    """Adds ``response_id``: of the pages with an equal payload, the largest id."""
    digests = pages.withColumn("_digest", F.sha1(F.col(payload)))
    responses = digests.groupBy("_digest").agg(F.max(page_id).alias("response_id"))
    return digests.join(responses, "_digest").drop("_digest")


@dataclass
class Found:
    """A record at ``offset``, or a gap if ``gap`` says what was wrong there."""

    offset: int
    length: int
    gap: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


def _record_at(data: bytes, at: int) -> Found:
    """The plain record that starts at ``at``; raises ValueError with the first check that fails."""
    version = VERSION_LINE.match(data, at)
    if not version:
        raise ValueError("no version line")
    end = data.find(END, version.end() - 2)
    if end < 0:
        raise ValueError("headers do not end")
    headers = {}
    for line in data[version.end(): end].decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        headers[name.strip().lower()] = value.strip()
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start = end + len(END)
    stop = start + int(headers["content-length"])
    block = data[start: stop]
    if data[stop: stop + len(END)] != END:
        raise ValueError("record does not end where it should")
    expected = headers.get("warc-block-digest", "")
    if expected.startswith("sha1:") and expected[5:] != digest(block):
        raise ValueError("block digest differs")
    return Found(at, stop + len(END) - at, None, headers, block)


def _member_at(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """What unpacks of the gzip member at ``at``, where that ends, and what is wrong with the member, if anything."""
    unpack, out, step = zlib.decompressobj(31), [], 1 << 16
    while not unpack.eof and at < len(data):
        before = unpack.copy()
        try:
            out.append(unpack.decompress(data[at: at + step]))
            at += step
        except zlib.error:
            if step == 1:
                return b"".join(out), at, "damaged gzip member"
            unpack, step = before, 1  # byte by byte, all that comes before the damage is unpacked
    return b"".join(out), min(at, len(data)) - len(unpack.unused_data), None if unpack.eof else "gzip member does not end"


def salvage(data: bytes) -> Iterator[Found]:
    """Every record of a plain or gzipped archive that passes its checks, and the gaps between them, in order.

    Offsets count from the start of ``data``.  A member that holds several
    records, or damaged ones, is searched like a file of its own; its finds carry
    the member's offset and length.  Of a damaged member, the records that
    unpack whole and have more behind them come first, then the gap.
    """
    at, lost, why, plain_from = 0, None, "", 0
    while at < len(data):
        plain_from = max(plain_from, at + 1)
        try:
            if data.startswith(MEMBER, at):
                content, end, wrong = _member_at(data, at)
                if wrong:
                    whole = [Found(at, end - at, None, x.headers, x.block) for x in salvage(content)
                             if x.gap is None and x.offset + x.length < len(content)]
                    if whole:
                        plain_from = end  # version lines before that are the member's own, if it is stored uncompressed
                        if lost is not None:
                            yield Found(lost, at - lost, why)
                            lost = None
                    yield from whole
                    raise ValueError(wrong)
                found = [Found(at, end - at, x.gap, x.headers, x.block) for x in salvage(content)]
            else:
                found = [_record_at(data, at)]
                end = at + found[0].length
        except ValueError as e:
            if lost is None:
                lost, why = at, str(e)
            version = VERSION_LINE.search(data, plain_from)
            at = min(x for x in (data.find(MEMBER, at + 1), version.start() if version else -1, len(data)) if x >= 0)
            continue
        if lost is not None:
            yield Found(lost, at - lost, why)
            lost = None
        yield from found
        at = end
    if lost is not None:
        yield Found(lost, len(data) - lost, why)


def _row(file: str, x: Found) -> tuple:
    bare = lambda name: x.headers.get(name, "").strip("<>") or None
    payload = None
    if x.gap is None and x.headers.get("warc-type") != "revisit":
        http = x.headers.get("content-type", "").startswith("application/http")
        payload = x.block.partition(END)[2] if http else x.block
    return (file, x.offset, x.length, x.gap, bare("warc-record-id"), bare("warc-type"), bare("warc-target-uri"),
            bare("warc-refers-to"), (x.headers.get("warc-payload-digest") or "").removeprefix("sha1:") or None, payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives under ``path``; a file is the unit of work.

    A row with ``gap`` is a quarantined range of bytes and says what was wrong at
    its start; its record columns are null.  A revisit has no payload.
    """
    fields = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), *(
        (x, pa.string()) for x in ("gap", "record_id", "record_type", "uri", "refers_to", "payload_digest")), ("payload", pa.binary())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), fields, strict=True)], schema=fields)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    rows.append(_row(name.as_py(), found))
                    size += len(found.block)
                    if size > BATCH_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORDS)
