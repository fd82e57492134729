"""WARC archives: written by Spark tasks, read back record by record.

An archive is a run of gzip members, one for each record. Archives are written
with Spark's own file writer, so they can go to any store that Spark can write
to, and a lost task leaves no half-written archive. Pages whose payload an
earlier page already has become revisit records, which name that page and
leave the payload out.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.tables import small_side
from stockpulse.session import drop_work, save_work

#: Payloads of fewer bytes are always stored.
LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 2000
_PIECE = 1 << 16
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """A WARC record: named fields, the HTTP header of its block, and the payload."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   body_col: str = "html", fetched: datetime | None = None) -> None:
    """Write a record for every row of ``pages`` to gzip archives in folder ``path``.

    The payload is the body in UTF-8; a null body is empty and a null URL is
    left out. Of equal payloads of ``LEAST_REVISIT_BYTES`` or more, the row
    with the smallest id keeps it and the others revisit that row; so does a
    row without an id. Repeated rows of the smallest id each keep it. Other
    columns are ignored. An empty table makes an empty folder. All records bear
    the time ``fetched``, by default now.
    """
    date = (fetched or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"),
                        F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(body_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared, at_shared = save_work(
        rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
        .agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
        .select("digest", "first"), "payloads")
    members = rows.join(small_side(shared), "digest", "left").select(
        "id", "url", "payload", "digest",
        F.when(~F.col("order").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("refers_to")
    ).mapInArrow(_members(date), "member binary")
    # Rows are written as their bytes with a zero byte after each. A gzip member
    # ends with its size in four bytes, the last of which is zero below 16 MB:
    # that byte is left to the writer. Larger members are followed by padding,
    # which gzip allows.
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    drop_work(pages.sparkSession, at_shared)


def _members(date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                member = gzip.compress(_record(date, *row), 4, mtime=0)
                made.append(member[:-1] if member[-1] == 0 else member)
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["member"])

    return run


def _record(date: str, name: str | None, url: str | None, payload: bytes, digest: str,
            refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _REVISIT,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all records of the archives in folder ``path``, whoever wrote them.

    Returns ``id``, ``url``, ``record_type``, ``payload`` (null for a revisit),
    ``payload_bytes`` and ``payload_digest`` (of the full payload, for revisits
    too, or null where the record doesn't tell), ``refers_to`` and ``intact``:
    the stored payload has the digest that the record names, or null without
    one of a known kind. SHA-256 digests are bare, others follow the name of
    their kind. A damaged archive raises an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read, "id string, url string, record_type string, payload binary, payload_bytes long, "
                            "payload_digest string, refers_to string, intact boolean")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to", "intact"]
    types = [pa.string()] * 3 + [pa.binary(), pa.int64(), pa.string(), pa.string(), pa.bool_()]
    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            for fields, http, payload in read_records(memoryview(content.as_buffer())):
                digest = fields.get("warc-payload-digest")
                stored = fields["warc-type"] != "revisit"
                length = http.get("content-length", "")
                rows.append((_name(fields.get("warc-record-id")), fields.get("warc-target-uri"), fields["warc-type"],
                             payload if stored else None,
                             len(payload) if stored else int(length) if length.isdecimal() else None,
                             digest and digest.removeprefix("sha256:"), _name(fields.get("warc-refers-to")),
                             not stored or _has_digest(payload, digest)))
                size += len(payload)
                if size >= 1 << 23:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _name(urn: str | None) -> str | None:
    """A record's id without its brackets; of this module's records, the page's id."""
    return urn and (urn.removeprefix("<").removesuffix(">").removeprefix("urn:page:") or None)


def _has_digest(payload: bytes, digest: str | None) -> bool | None:
    """Whether a payload has a digest such as ``sha1:...``, in hex or base32; None if that can't be told."""
    kind, _, value = (digest or "").partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return None
    found = hashlib.new(kind, payload)
    return value.lower() in (found.hexdigest(), base64.b32encode(found.digest()).decode().lower(),
                             base64.b32encode(found.digest()).decode().lower().rstrip("="))


def read_records(archive: memoryview | bytes) -> Iterator[Record]:
    """Read an archive from start to end, unpacking one gzip member at a time."""
    archive, at = memoryview(archive), 0
    while at < len(archive):
        if archive[at] == 0:
            at += 1
            continue
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            piece = archive[at:at + _PIECE]
            if not len(piece):
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        yield _parse(b"".join(parts))


def _parse(record: bytes) -> Record:
    head, _, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.decode(errors="replace").partition("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = _fields(lines)
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError("a record's length doesn't match its block")
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, {}, rest[:length])
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    return Record(fields, _fields(http.decode("latin-1").partition("\r\n")[2]), payload)


def _fields(lines: str) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.split("\r\n") if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}
