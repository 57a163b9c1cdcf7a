"""WARC archives of web pages: writing them, and reading them back whole.

Long payloads are split into segments, as the format provides: a first record
and continuation records that name it. Reading groups segments by that origin,
orders them by number, checks the total length and then undoes the chunked
transfer framing of the HTTP message. Pages with equal payloads are stored once;
the others are revisit records that name the page holding the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import batches, unpacked

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
#: Fixed capture date of the records, so that equal pages make equal archives.
DATE = "2024-01-01T00:00:00Z"
END = b"\r\n\r\n"


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def framed(payload: bytes, chunk: int) -> bytes:
    """An HTTP response with the payload in chunked transfer framing."""
    parts = [HTTP]
    for i in range(0, len(payload), chunk):
        piece = payload[i:i + chunk]
        parts += [b"%x\r\n" % len(piece), piece, b"\r\n"]
    return b"".join(parts + [b"0\r\n\r\n"])


def unframed(message: bytes) -> bytes:
    """The payload of a chunked HTTP response; raises ValueError where the framing is broken."""
    at, parts = message.index(END) + 4, []
    while True:
        line = message.index(b"\r\n", at)
        size = int(message[at:line].partition(b";")[0], 16)
        at = line + 2
        if size == 0:
            return b"".join(parts)
        if message[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk doesn't end where its length says")
        parts.append(message[at:at + size])
        at += size + 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page_id: int, url: str | None, payload: bytes, first: int | None,
                 segment: int, chunk: int) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end them."""
    name = f"<urn:page:{page_id}>"
    target = "".join((url or "about:blank").split())
    common = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": DATE,
              "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if first is not None:
        yield _record(common | {"WARC-Type": "revisit", "X-Payload-Length": len(payload),
                                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                                "WARC-Refers-To": f"<urn:page:{first}>"}, b"")
        return
    message = framed(payload, chunk)
    if len(message) <= segment:
        yield _record(common, message)
        return
    for number, at in enumerate(range(0, len(message), segment), 1):
        last = len(message) if at + segment >= len(message) else None
        block = message[at:at + segment]
        if number == 1:
            yield _record(common | {"WARC-Segment-Number": 1}, block)
        else:
            yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{number}>",
                           "WARC-Date": DATE, "WARC-Target-URI": target, "WARC-Segment-Origin-ID": name,
                           "WARC-Segment-Number": number, "WARC-Segment-Total-Length": last}, block)


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0, segment: int = 2**20,
               chunk: int = 2**16, records_per_file: int = 4000) -> None:
    """Write every page (page_id, url, html) as gzipped WARC files under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id holds the payload and the others revisit it. A null html is an
    empty payload, a null url becomes about:blank. Page ids must be unique and not
    null. An empty table writes no records.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    keyed = rows.select("page_id", F.sha2("payload", 256).alias("key"), F.octet_length("payload").alias("n"))
    firsts = keyed.where(F.col("n") >= least_bytes).groupBy("key").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    revisits = keyed.join(firsts, "key").where("page_id <> first").select("page_id", "first")

    def records(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((record,) for row in unpacked(parts)
                for record in page_records(*row, segment, chunk))
        return batches(rows, pa.schema([("record", pa.binary())]), 256)

    # A text file's lines are the records, and its line ends the blank lines after them.
    (rows.join(revisits, "page_id", "left").select("page_id", "url", "payload", "first")
     .mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", records_per_file).text(path))


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, in order."""
    at = 0
    while at < len(archive):
        top = archive.index(END, at)
        lines = archive[at:top].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError("a record doesn't start where the last one ends")
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        at = top + 4 + int(headers["content-length"])
        yield headers, archive[top + 4:at]
        at += 4


_PART = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                   ("payload_digest", pa.string()), ("number", pa.int64()), ("total", pa.int64()),
                   ("block", pa.binary())])
_PART_SQL = ("page_id long, record_type string, refers_to long, payload_digest string, "
             "number long, total long, block binary")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """page_id, record_type, refers_to, payload_digest, payload_bytes and payload of every page.

    A revisit has no payload here; its digest and length are those it names. A
    response whose segments are missing, or whose digest differs, raises an error.
    """

    def number(name: str | None) -> int | None:
        return int(name.strip("<>").split(":")[2]) if name else None

    def split(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for part in parts:
                for content in part.column(0):
                    for head, block in parse(gzip.decompress(content.as_py())):
                        kind = head["warc-type"]
                        total = head.get("warc-segment-total-length", head.get("x-payload-length"))
                        yield (number(head.get("warc-segment-origin-id") or head["warc-record-id"]), kind,
                               number(head.get("warc-refers-to")),
                               head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                               int(head.get("warc-segment-number", 0)), int(total) if total else None, block)
        return batches(rows(), _PART, 256)

    def whole(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for page_id, kind, refers, sha, size, blocks in unpacked(parts):
                if kind == "revisit":
                    yield page_id, kind, refers, sha, size, None
                    continue
                message = b"".join(blocks)
                if size is not None and size != len(message):
                    raise ValueError(f"page {page_id}: {len(message)} of {size} bytes were found")
                payload = unframed(message)
                if digest(payload) != sha:
                    raise ValueError(f"page {page_id}: the payload doesn't match its digest")
                yield page_id, kind, refers, sha, len(payload), payload
        return batches(rows(), pa.schema([*list(_PART)[:4], ("payload_bytes", pa.int64()),
                                          ("payload", pa.binary())]), 256)

    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(split, _PART_SQL)
    alone = records.where("number = 0").select("page_id", "record_type", "refers_to", "payload_digest",
                                               "total", F.array("block").alias("blocks"))
    ordered = F.array_sort(F.collect_list(F.struct("number", "block")))
    joined = records.where("number > 0").groupBy("page_id").agg(
        F.lit("response").alias("record_type"), F.max("refers_to").alias("refers_to"),
        F.max("payload_digest").alias("payload_digest"), F.max("total").alias("total"),
        ordered["block"].alias("blocks"))
    return alone.unionByName(joined).mapInArrow(
        whole, "page_id long, record_type string, refers_to long, payload_digest string, "
               "payload_bytes long, payload binary")
