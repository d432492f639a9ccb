"""Read and write WARC 1.1 archives with payload deduplication.

Each record is a separate gzip member, so it can be indexed by offset. Only archives listed in a
folder's manifest are valid; failed tasks may leave orphaned files.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import string
import time
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib import parse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import quote
from loanloom.llm.tasks import create_file, open_file, map_partition_rows
from loanloom.operators.joins import lookup_join
from loanloom.session import get_shuffle_partitions
from loanloom.storage import address, tidy, write_table

MANIFEST = "manifest.parquet"
UNKNOWN_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_READ_BYTES = 16_384
_BLANK_LINE = b"\r\n\r\n"
_RECORD_SCHEMA = """file string, offset bigint, length bigint, url string, captured_at string,
    page_id bigint, record_type string, refers_to bigint, payload_bytes bigint,
    payload_digest string"""


@tidy
def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**28,
) -> DataFrame:
    """Write one record per (page_id, url, html) row and return the (file, records, bytes) manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response and the others as revisit records. Null ids sort last, ties
    are broken by timestamp and URL, and exact duplicates of the first page are also responses.
    ``captured_at`` names a timestamp column. Null html is treated as empty, a null URL defaults to
    about:blank, and a missing timestamp defaults to the Unix epoch. Other columns are ignored, and
    empty input produces an empty manifest.
    """
    root = address(pages.sparkSession, folder)
    seconds = (
        f"unix_seconds(timestamp({quote(captured_at)}))" if captured_at else "NULL"
    )
    capture = f"""struct(page_id IS NULL AS is_unnumbered, bigint(page_id) AS page_id,
        coalesce({seconds}, 0L) AS seconds, coalesce(nullif(url, ''), '{UNKNOWN_URL}') AS url)"""
    captures_df = pages.selectExpr(
        f"{capture} AS capture", "binary(coalesce(html, '')) AS payload"
    )
    hashed_df = captures_df.selectExpr("*", "unhex(sha1(payload)) AS digest")
    by_digest = hashed_df.filter(f"length(payload) >= {min_revisit_bytes}").groupBy(
        "digest"
    )
    originals_df = by_digest.agg(
        F.min("capture").alias("original"), F.count("*").alias("times")
    )
    joined_df = lookup_join(
        hashed_df, originals_df.filter("times > 1").drop("times"), ["digest"], "left"
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        records = itertools.starmap(_record, rows)
        for first in records:
            filename = f"pages-{uuid.uuid4().hex}.warc.gz"
            with create_file(f"{root}/{filename}") as file:
                for count, record in enumerate(itertools.chain([first], records), 1):
                    file.write(zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS))
                    if (size := file.tell()) >= archive_bytes:
                        break
            yield filename, count, size

    records_df = joined_df.selectExpr(
        "capture", "nullif(original, capture)", "digest", "payload"
    )
    manifest_df = map_partition_rows(
        records_df, write_partition, "file string, records bigint, bytes bigint"
    )
    return write_table(manifest_df, f"{folder}/{MANIFEST}")


def _record(
    capture: Mapping, original: Mapping | None, digest: bytes, payload: bytes
) -> bytes:
    """Serialize a response record, or a revisit of ``original`` with HTTP headers but no payload."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    record_id, date, url = _capture_identifiers(capture, digest)
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        header_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Date",
            "WARC-Refers-To-Target-URI",
        )
        warc_headers.update(zip(header_names, _capture_identifiers(original, digest)))
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _capture_identifiers(capture: Mapping, digest: bytes) -> tuple[str, str, str]:
    """Return a capture's record id (deterministic across tasks), date and percent-encoded URL."""
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(capture["seconds"]))
    url = parse.quote(capture["url"], safe=string.punctuation)
    record_key = f"{capture['page_id']} {date} {url} {digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>", date, url


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def read_archives(
    spark: SparkSession, folder: str, payloads: bool = False
) -> DataFrame:
    """Read one row per response or revisit record, optionally with each response's ``payload``.

    The columns are file, offset, length, url, captured_at (ISO 8601), page_id, record_type,
    refers_to, and the full payload's payload_bytes and payload_digest (base32 SHA-1). A truncated
    archive or a payload digest mismatch raises an error.
    """
    root = address(spark, folder)

    def read_partition(files: Iterator[tuple[str]]) -> Iterator[tuple]:
        for (filename,) in files:
            with open_file(f"{root}/{filename}") as file:
                for offset, length, record in _iter_gzip_members(file):
                    *metadata, payload = parse_record(record)
                    yield filename, offset, length, *metadata, (
                        payload if payloads else None
                    )

    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}").select("file")
    # Round-robin repartitioning from a single partition distributes the files evenly across tasks.
    files_df = manifest_df.coalesce(1).repartition(get_shuffle_partitions(spark))
    records_df = map_partition_rows(
        files_df, read_partition, f"{_RECORD_SCHEMA}, payload binary"
    )
    return records_df if payloads else records_df.drop("payload")


def _iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (buffer := file.read(_READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
        buffer = decompressor.unused_data
        end = file.tell() - len(buffer)
        yield offset, end - offset, b"".join(chunks)
        offset = end


def parse_record(record: bytes) -> tuple:
    """Parse a WARC record into the ``read_archives`` columns from url through payload."""
    warc_headers, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(warc_headers["content-length"])]
    )
    record_type = warc_headers["warc-type"]
    digest = warc_headers["warc-payload-digest"].removeprefix("sha1:")
    if record_type == "revisit":
        size = int(http_headers["content-length"])
        payload = None
    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest:
        size = len(payload)
    else:
        raise ValueError(
            f"the payload of {warc_headers['warc-record-id']} contradicts its digest"
        )
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    url = warc_headers["warc-target-uri"]
    date = warc_headers["warc-date"]
    return url, date, page_id, record_type, refers_to, size, digest, payload


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    pairs = (line.partition(":") for line in header_block.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}, body
