"""Write web pages as WARC archives, and read archives back, damaged ones included.

Each record is a gzip member of its own.  A page whose payload equals that of
another page is stored as a ``revisit`` of it, without the payload.

The reader checks every record: the gzip checksum, the form of its headers, its
length and its digests.  After a failed check it searches for the next gzip
member or version line that starts a valid record, goes on from there, and
reports the bytes in between as a gap.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.llm.texts import slices
from riverbend.operators.skew import join_lookup
from riverbend.session import materialize

# Compressed bytes of one archive, about.  Readers hold one archive at a time in memory.
ARCHIVE_BYTES = 32_000_000
# Compressed bytes that are unpacked at a time.
STEP = 16_384

# An empty gzip member; it ends each archive.
LAST_MEMBER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x02\xff\x03\x00" + bytes(8)
HEADERS = re.compile(rb"WARC/1\.[01]\r\n((?:[!-9;-~]+:[^\r\n]*\r\n)+)\r\n")
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
HTTP_LENGTH = re.compile(rb"^content-length:\s*([0-9]+)", re.I | re.M)
RECORD_ID = "urn:x-record:"

RECORDS = (
    "archive string, at long, size long, record_type string, record_id string, url string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, problem string"
)
GAP = "gap"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return b32encode(sha1(data).digest()).decode()


def header_value(value: str) -> str:
    """``value`` with white space and control characters as percent escapes."""
    return value if value.isprintable() and " " not in value else re.sub(r"[^\x21-\U0010ffff]", lambda c: quote(c[0]), value)


def member(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    fields = {**headers, "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)) + pack.flush()


def page_member(key: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """The record of a page; with ``original``, a revisit of that page, which has the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if key is None else key}>",
        "WARC-Date": date,
        "WARC-Target-URI": header_value(url or ""),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return member(headers, http + payload)
    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers["WARC-Refers-To"] = f"<{RECORD_ID}{original}>"
    return member(headers, http)


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``original`` to ``key`` and ``payload``: the largest key with the same payload, NULL for that key itself."""
    hashed = pages.withColumn("payload sha1", F.unhex(F.sha1("payload")))
    shared = hashed.groupBy("payload sha1").agg(F.max("key").alias("largest"), F.count("*").alias("pages"))
    shared = materialize(shared.where("pages > 1 and largest is not null").drop("pages"), "shared-payloads")
    found = join_lookup(hashed, shared, "payload sha1", ["key", "url"])
    return found.select(*pages.columns, F.when(~F.col("largest").eqNullSafe(F.col("key")), F.col("largest")).alias("original"))


def write_archives(
    df: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    date: str | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write every row of ``df`` as a record to archives in the new folder ``path``.

    The row with the largest key of those with equal payloads is stored as a
    response, the others as revisits of it.  Rows that share this key are all
    responses, and so is each row if none has a key.  A NULL payload is empty.
    ``date`` is the time of capture (``2026-01-31T00:00:00Z``), now by default.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = df.select(
        F.col(f"`{key}`").cast("long").alias("key"),
        F.col(f"`{url}`").cast("string").alias("url"),
        F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit(b"")).alias("payload"),
    )
    about = {"WARC-Type": "warcinfo", "WARC-Date": date, "Content-Type": "application/warc-fields"}

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members: list[bytes] = []
        size = 0
        for batch in batches:
            for part in slices(batch, "payload"):
                for row in zip(*(c.to_pylist() for c in part.columns)):
                    if not members:
                        first = f"<{RECORD_ID}info:{row[0]}>"
                        members.append(member({**about, "WARC-Record-ID": first}, b"format: WARC File Format 1.1\r\n"))
                    members.append(page_member(*row, date))
                    size += len(members[-1])
                    if size >= archive_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)])], ["archive"])
                        members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)])], ["archive"])

    found = with_originals(pages).select("key", "url", "payload", "original").mapInArrow(archives, "archive binary")
    # The text writer stores the bytes as they are, one archive per file, and ends each with the separator.
    (
        found.select(F.col("archive").cast("string").alias("value"))
        .write.option("maxRecordsPerFile", 1)
        .option("encoding", "ISO-8859-1")
        .option("lineSep", LAST_MEMBER.decode("latin-1"))
        .text(path)
    )


def unpack_member(data: memoryview, at: int) -> tuple[bytes, int]:
    """Content and end of the gzip member that starts at ``at``."""
    unpack, parts = zlib.decompressobj(31), []
    while not unpack.eof:
        if at >= len(data):
            raise ValueError("the member is cut off")
        piece = data[at : at + STEP]
        try:
            parts.append(unpack.decompress(piece))
        except zlib.error as error:
            raise ValueError("the member is damaged") from error
        at += len(piece)
    return b"".join(parts), at - len(unpack.unused_data)


def read_record(data: bytes, at: int) -> tuple[tuple, int]:
    """The record that starts at ``at`` (type, id, url, refers to, payload digest, payload bytes, payload) and its end."""
    found = HEADERS.match(data, at)
    if not found:
        raise ValueError("no record headers")
    lines = (line.partition(":") for line in found[1].decode("utf-8", "replace").split("\r\n"))
    headers = {name.lower(): value.strip() for name, _, value in lines}
    size = headers.get("content-length", "")
    end = found.end() + int(size) if size.isascii() and size.isdigit() and len(size) < 16 else len(data)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("the length is wrong")
    block = data[found.end() : end]
    if headers.get("warc-block-digest", "").startswith("sha1:") and headers["warc-block-digest"][5:] != digest(block):
        raise ValueError("the block digest is wrong")
    kind, payload, stored = headers.get("warc-type"), block, headers.get("warc-payload-digest", "")
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(b"\r\n\r\n")[2]
    own, length = digest(payload), len(payload)
    if kind == "revisit":
        full = HTTP_LENGTH.search(block)
        own, length, payload = stored.removeprefix("sha1:") or None, int(full[1]) if full else None, None
    elif stored.startswith("sha1:") and stored[5:] != own:
        raise ValueError("the payload digest is wrong")
    ids = (headers.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-target-uri", "warc-refers-to"))
    return (kind, *ids, own, length, payload), end + 4


def salvage(data: bytes, members: bool = True) -> Iterator[tuple]:
    """Place, size and fields of each valid record, and the gaps between them with the first failed check.

    Gaps look like ``(at, size, "gap", ..., problem)``.  Records and gaps inside
    a gzip member have the place of the member.
    """

    def gap(start: int, end: int, problem: str) -> tuple:
        return start, end - start, GAP, *[None] * 6, problem

    at, failed = 0, None
    while at < len(data):
        try:
            if members and data.startswith(b"\x1f\x8b\x08", at):
                content, end = unpack_member(memoryview(data), at)
                found = [(at, end - at, *row[2:]) for row in salvage(content, False)]
                if found and all(row[2] == GAP for row in found):
                    raise ValueError("the member holds no record")
            else:
                record, end = read_record(data, at)
                found = [(at, end - at, *record, None)]
        except ValueError as error:
            failed = failed or (at, str(error))
            start = START.search(data, at + 1)
            at = start.start() if start else len(data)
            continue
        if failed:
            yield gap(failed[0], at, failed[1])
            failed = None
        yield from found
        at = end
    if failed:
        yield gap(failed[0], len(data), failed[1])


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record and every gap of the archives in a folder, compressed or not.

    ``archive``, ``at`` and ``size`` tell the file and its bytes.  Gaps have the
    ``record_type`` ``gap`` and a ``problem``, and no other fields.  Payload
    digest and size of a revisit are those of the page it refers to.  Without
    ``payloads``, that column stays NULL.  Each archive is read by one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(types)
        for batch in batches:
            for name, content in zip(*batch.columns):
                rows: list[tuple] = []
                held = 0
                for row in salvage(content.as_py()):
                    rows.append((name.as_py(), *row[:-2], row[-2] if payloads else None, row[-1]))
                    held += len(row[-2] or b"")
                    if len(rows) == 5000 or held > ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema.names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema.names)

    types = spark.createDataFrame([], RECORDS).schema
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!._]*").load(path).select("path", "content")
    return files.mapInArrow(run, RECORDS)


def page_records(records: DataFrame, key: str = "page_id") -> DataFrame:
    """Per page that :func:`write_archives` stored: its key, payload size and digest, record type, and the key it refers to."""
    number = lambda column: F.expr(f"nullif(substring({column}, {len(RECORD_ID) + 1}), '')").cast("long")
    return records.where(F.col("record_type").isin("response", "revisit")).select(
        number("record_id").alias(key), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
