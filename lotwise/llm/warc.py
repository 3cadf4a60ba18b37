"""Web archives (WARC 1.1) in which each payload is stored once.

Headers are shuffled by payload digest; the record with the smallest id among
equal payloads stays a response and the others become revisit records that
refer to it.  All records get fresh headers.  Archives are written with
Spark's text writer, whose line separator is the two line ends that close a
record, and read back by the lengths their headers state.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Payloads below this size are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
# Records in one archive file; a file is read back by one task.
RECORDS_PER_FILE = 5000
RECORD_END = "\r\n\r\n"
ID_PREFIX = "urn:x-record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, "
    "payload_bytes bigint, refers_to string, payload binary"
)
# Rows handed to Spark at once by the archive reader.
READ_ROWS, READ_BYTES = 1000, 8 << 20


def resolve_revisits(
    records: DataFrame, id_column: str = "page_id", payload_column: str = "html", min_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Add to each record what its payload repeats.

    Returns ``row`` (the input row as a struct), ``id``, ``payload`` (NULL
    counts as empty), ``payload_digest`` (hex SHA-256), ``payload_bytes`` and
    ``refers_to``: the smallest id with an equal payload of at least
    ``min_bytes`` bytes, or NULL where the record is that one, its payload is
    smaller, or no record of the group has an id.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    full = records.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("id"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
    )
    originals = (
        full.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("payload_digest", "original")
    )
    return full.join(originals, "payload_digest", "left").select(
        "row", "id", "payload", "payload_digest", "payload_bytes",
        F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"),
    )


def write_archives(resolved: DataFrame, path: str, written_at: str, uri_column: str = "url") -> None:
    """Write resolved records to gzip-compressed archives under ``path``.

    ``written_at`` is the date that all record headers carry, such as
    ``2026-01-31T00:00:00Z``.  Characters that would end a header line are
    taken out of the address; a NULL address or id leaves its value empty.
    """
    revisit = F.col("refers_to").isNotNull()
    name = lambda c: F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    uri = F.regexp_replace(F.coalesce(F.col("row")[uri_column].cast("string"), F.lit("")), r"[\r\n]", "")
    # The stored HTTP head keeps the payload's length, also where the payload itself is left out.
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, head).otherwise(F.concat(head, F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("id")),
        F.lit(f"\r\nWARC-Date: {written_at}\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("payload_digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), name(F.col("refers_to")))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block,
    )
    writer = resolved.select(record.alias("value")).write
    writer.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read the records of all archives under ``path``.

    Digest and size of a response are worked out from its payload; those of a
    revisit are the ones its headers give.  ``payload`` is NULL for revisits
    and where ``with_payload`` is false.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_py())) as archive:
                    yield from _record_batches(archive, with_payload)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, RECORD_SCHEMA)


def _record_batches(archive, with_payload: bool) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in _records(archive):
        size += len(record[-1] or b"")
        rows.append(record if with_payload else (*record[:-1], None))
        if len(rows) >= READ_ROWS or size >= READ_BYTES:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _records(archive) -> Iterator[tuple]:
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        head = _headers(archive)
        block = io.BytesIO(archive.read(int(head["content-length"])))
        archive.read(len(RECORD_END))
        block.readline()  # the HTTP status line
        http = _headers(block)
        revisit = head["warc-type"] == "revisit"
        payload = None if revisit else block.read()
        yield (
            _id(head["warc-record-id"]),
            head["warc-type"],
            head.get("warc-target-uri") or None,
            head["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
            int(http["content-length"]) if revisit else len(payload),
            _id(head["warc-refers-to"]) if revisit else None,
            payload,
        )


def _headers(lines) -> dict[str, str]:
    found = {}
    while (line := lines.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _id(value: str) -> str | None:
    return value.strip("<>").removeprefix(ID_PREFIX) or None
