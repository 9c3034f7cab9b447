"""Web archives: write pages as WARC records and read archives back, damaged
ones included.

A page whose payload another page already holds becomes a revisit record.  Each
record is a gzip member of its own, so damage to one leaves the others readable.
The reader checks every record.  Where a check fails, it searches for the next
gzip member or version line, goes on from there, and reports the bytes between
as a gap.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GZIP = b"\x1f\x8b\x08"
# A gzip member without content: allowed anywhere between members.
EMPTY_MEMBER = zlib.compress(b"", 6, 31)
VERSION_LINE = re.compile(rb"WARC/\d\.\d\r?\n")
BLANK_LINE = re.compile(rb"\r\n\r\n")
NEXT_START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r?\n")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_FIELDS = (
    "path string, offset long, length long, record_type string, record_id string, target_uri string,"
    " refers_to string, payload_bytes long, payload_digest string, payload binary, problem string"
)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record, with the page as an HTTP response.  A revisit (``refers_to``
    set) keeps the HTTP headers, and with them the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0, level: int = 6) -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``) into gzipped
    archives below the new folder ``path``, one archive per task.

    The payload is the html in UTF-8 (empty if null).  Of equal payloads of at
    least ``least_revisit_bytes``, the one with the smallest page_id is written
    as a response, the others as revisits of it.  Rows that repeat that page_id
    and payload are all responses, and so are rows without a page_id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = F.octet_length("payload") >= least_revisit_bytes
    firsts = (
        rows.where(large)
        .groupBy(F.col("digest").alias("f_digest"))
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    later = F.when(F.col("page_id") > F.col("first"), F.col("first"))
    records = rows.join(firsts, large & (F.col("digest") == F.col("f_digest")), "left").select(
        "page_id", "url", "payload", later.cast("long").alias("refers_to")
    )
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name) for name in ("page_id", "url", "payload", "refers_to")]
            for start in range(0, batch.num_rows, 256):
                members = [
                    zlib.compress(format_record(*(v.as_py() for v in row), date), level, 31)
                    for row in zip(*(c[start : start + 256] for c in columns), strict=True)
                ]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    # The text writer puts bytes out as they are, with a separator after each row.
    members = records.mapInArrow(compress, "value binary").select(F.col("value").cast("string"))
    separator = EMPTY_MEMBER.decode("latin-1")
    members.write.option("encoding", "ISO-8859-1").option("lineSep", separator).text(path)


def _inflate(data: memoryview, start: int) -> tuple[bytes, int, str | None]:
    """Content of the gzip member at ``start``, its end, and what is wrong with
    it.  Of a damaged member, the content before the damage is returned."""
    inflater, parts, at, step = zlib.decompressobj(31), [], start, 65536
    while not inflater.eof:
        if at >= len(data):
            return b"".join(parts), at, "member cut off"
        chunk, before = data[at : at + step], inflater.copy()
        try:
            parts.append(inflater.decompress(chunk))
            at += len(chunk)
        except zlib.error as error:
            # An error takes the output of its chunk with it: go up to the damage
            # in ever smaller ones.
            if step == 1:
                return b"".join(parts), at, f"damaged member: {error}"
            inflater, step = before, step // 2
    return b"".join(parts), at - len(inflater.unused_data), None


def _header_lines(head: bytes) -> dict[str, str]:
    """The named fields of a record.  Only line feeds end a line, not the other line
    separators that a URL can hold, and the first field of a name counts."""
    found: dict[str, str] = {}
    for line in head.decode("utf-8", "replace").split("\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            found.setdefault(name.strip().lower(), value.strip(" \t\r"))
    return found


def parse_record(data: bytes | memoryview, start: int) -> tuple[dict | None, int, str | None]:
    """The record at ``start``, its end, and what is wrong with it (then there is
    no record)."""
    blank = VERSION_LINE.match(data, start) and BLANK_LINE.search(data, start)
    if not blank:
        return None, start, "no record header"
    head = _header_lines(bytes(data[start : blank.start()]))
    length = head.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", length):
        return None, start, "no content length"
    block_start = blank.end()
    end = block_start + int(length)
    if bytes(data[end : end + 4]) != b"\r\n\r\n":
        return None, start, "record does not end where it says"
    block = bytes(data[block_start:end])
    stated = head.get("warc-block-digest", "").partition("sha1:")[2]
    if stated and stated.upper() != payload_digest(block):
        return None, start, "block digest differs"
    http, payload = {}, block
    if head.get("content-type", "").startswith("application/http"):
        top, _, payload = block.partition(b"\r\n\r\n")
        http = _header_lines(top)
    revisit = head.get("warc-type") == "revisit"
    digest = head.get("warc-payload-digest", "").partition("sha1:")[2].upper()
    if not revisit and digest and digest != payload_digest(payload):
        return None, start, "payload digest differs"
    size = http.get("content-length", "") if revisit else str(len(payload))
    record = {
        "record_type": head.get("warc-type"),
        "record_id": head.get("warc-record-id"),
        "target_uri": head.get("warc-target-uri"),
        "refers_to": head.get("warc-refers-to"),
        "payload_bytes": int(size) if size.isascii() and size.isdigit() else None,
        "payload_digest": digest or (None if revisit else payload_digest(payload)),
        "payload": None if revisit else payload,
    }
    return record, end + 4, None


def salvage(content: bytes) -> Iterator[dict]:
    """All readable records of an archive in their order, and a row with
    ``problem`` for each stretch of bytes that is none.  ``offset`` and
    ``length`` are the bytes in the archive that a row comes from."""
    data = memoryview(content)
    at, gap, reason = 0, None, None
    while at < len(data):
        found, end, problem = [], at, "no member or version line"
        if content.startswith(GZIP, at):
            inner, end, problem = _inflate(data, at)
            inside = 0
            while inside < len(inner):
                record, after, wrong = parse_record(inner, inside)
                if record:
                    found.append(record)
                    inside = after
                    continue
                problem = problem or wrong
                later = VERSION_LINE.search(inner, inside + 1)
                inside = later.start() if later else len(inner)
        elif content.startswith(b"WARC/", at):
            record, end, problem = parse_record(data, at)
            found = [record] if record else []
        elif content.startswith((b"\r", b"\n"), at) and gap is None:
            at += 1
            continue
        whole = problem is None
        if whole and gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": reason}
            gap = None
        if not whole:
            if gap is None:
                gap, reason = at, problem
            later = NEXT_START.search(content, at + 1)
            end = later.start() if later else len(data)
        for record in found:
            yield record | {"offset": at, "length": end - at}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": reason}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives (gzipped or plain) below ``path``, with
    the columns ``RECORD_FIELDS``; ``problem`` is null for records.

    One archive is read by one task, which holds it in memory.  Without
    ``payloads`` the payload column is null.
    """
    schema = spark.createDataFrame([], RECORD_FIELDS).schema
    names = schema.names

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = pa.schema(
            [(n, pa.int64() if n in ("offset", "length", "payload_bytes") else pa.binary() if n == "payload" else pa.string()) for n in names]
        )
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                run, held = [], 0
                for row in salvage(content.as_py()):
                    row["path"] = path
                    if not payloads:
                        row["payload"] = None
                    run.append(row)
                    held += len(row.get("payload") or b"") + 500
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(run, arrow)
                        run, held = [], 0
                if run:
                    yield pa.RecordBatch.from_pylist(run, arrow)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(rows, schema)


def archived_pages(records: DataFrame) -> DataFrame:
    """The records of archives that :func:`write_archives` made, by page:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``."""

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1), F.lit("")).cast("long")

    return records.where("problem IS NULL").select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        F.col("target_uri").alias("url"),
    )
