"""Write pages to WARC archives, and read arbitrary archives into a DataFrame of records."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import storage
from airshed.llm.columns import sanitise_text
from airshed.llm.tasks import Batches, map_batches
from airshed.llm.warc_format import (
    Record,
    base32_sha1,
    serialize_fields,
    gzip_record,
    parse_fields,
    read_records,
)
from airshed.session import materialize

# Extension field on the response record, also written to the capture's metadata record.
PAGE_ID_FIELD = "page-id"

RECORD = pa.schema(
    {
        **dict.fromkeys(
            ["record_id", "record_type", "target_uri", "date", "refers_to"], pa.string()
        ),
        "concurrent_to": pa.list_(pa.string()),
        "other_fields": pa.map_(pa.string(), pa.string()),
        "http_line": pa.string(),
        "content_fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)

_ARCHIVE = pa.schema(
    {"name": pa.string(), "n_captures": pa.int64(), "n_bytes": pa.int64()}
)
_OWN_COLUMNS = [
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "warc-date",
    "warc-refers-to",
]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES, _BYTES_PER_ROW = 2**23, 2**11


def _record_id(*key_parts: object) -> str:
    """Derive a deterministic id, consistent across task retries and all tasks that reference the record."""
    return f"<{uuid.UUID(bytes=hashlib.sha1(repr(key_parts).encode()).digest()[:16], version=5).urn}>"


def _escape_uri(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _serialize_capture(
    date: str, page: dict, payload: bytes, original: dict | None
) -> bytes:
    """Serialize the request, response (or revisit) and metadata records for one page."""
    uri = _escape_uri(page["url"])
    response_id = _record_id(date, page)
    common_headers = {"WARC-Date": date, "WARC-Target-URI": uri}

    def serialize_companion(record_type: str, content_type: str, block: bytes) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(response_id, record_type),
            "WARC-Concurrent-To": response_id,
        }
        return gzip_record(
            headers | common_headers | {"Content-Type": content_type}, block
        )

    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": response_id,
        **common_headers,
        PAGE_ID_FIELD: page["page_id"],
    }
    response_headers["WARC-Payload-Digest"] = f"sha1:{base32_sha1(payload)}"
    response_headers["Content-Type"] = "application/http; msgtype=response"
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original in (None, page):
        block += payload
    else:
        response_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    host, target = re.match(r"(?:.*?://([^/?#]*)/?([^#]*))?", uri).groups("")
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    return (
        serialize_companion("request", "application/http; msgtype=request", request)
        + gzip_record(response_headers, block)
        + serialize_companion(
            "metadata",
            "application/warc-fields",
            serialize_fields([(PAGE_ID_FIELD, page["page_id"])]),
        )
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _write_archives(
    folder: str, date: str, archive_bytes: int, batches: Batches
) -> Batches:
    captures = (_serialize_capture(date, **row) for row in _iter_rows(batches))
    for archive_index, first_capture in enumerate(captures):
        name = f"{storage.task_attempt_file_name(archive_index)}.warc.gz"
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(name),
            "WARC-Date": date,
            "WARC-Filename": name,
        }
        warcinfo["Content-Type"] = "application/warc-fields"
        with storage.create_file(f"{folder}/{name}") as file:
            n_captures, n_bytes = 0, file.write(
                gzip_record(warcinfo, b"format: WARC File Format 1.1\r\n")
            )
            for capture in chain([first_capture], captures):
                n_captures, n_bytes = n_captures + 1, n_bytes + file.write(capture)
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch([[name], [n_captures], [n_bytes]], _ARCHIVE)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 10**9,
) -> None:
    """Write each page (``page_id``, ``url``, ``html``) as a capture to ``folder``, which must be new or empty.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id``,
    then ``url``, is written as the response and the others as revisits. Null HTML becomes an empty payload, a null
    URL becomes ``about:blank``, and whitespace in URLs is percent-encoded. A null id is omitted and sorts first.
    Duplicate rows get the same record ids and so form one capture. Empty input produces no archives, and extra
    columns are ignored. The ``manifest`` Parquet table lists the archives and commits them.
    """
    folder = storage.create_folder(pages.sparkSession, folder)
    payload = sanitise_text("html").cast("binary")
    page = F.struct("page_id", "url", F.unhex(F.sha2(payload, 256)).alias("content"))
    captures = pages.select(page.alias("page"), payload.alias("payload"))

    by_content = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "page.content"
    )
    groups = by_content.agg(F.max("page").alias("original"), F.count("*").alias("n"))
    originals = materialize(groups.filter(F.col("n") > 1).select("original"))
    captures = captures.join(
        originals, F.col("page.content") == F.col("original.content"), "left"
    )

    write_partition = partial(
        _write_archives,
        folder,
        f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes,
    )
    map_batches(captures, write_partition, _ARCHIVE).write.parquet(f"{folder}/manifest")


def list_committed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the archives committed by ``write_archives`` in a ``file`` column."""
    file_uri = F.concat(F.lit(f"{storage.resolve_uri(spark, folder)}/"), "name")
    return spark.read.parquet(f"{folder}/manifest").select(file_uri.alias("file"))


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``.warc`` and ``.warc.gz`` files under a crawler's output folder in a ``file`` column."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select(F.col("path").alias("file"))


def _record_to_row(file: str, record: Record, with_payloads: bool) -> tuple:
    head, payload = record.http_message()
    http_line, _, content = head.partition(b"\r\n")
    fields = dict(record.fields)
    if fields.get("content-type") == "application/warc-fields":
        content = payload
    payload_values = None, None, None
    if fields.get("warc-type") in ("response", "resource", "conversion"):
        payload_values = (
            len(payload),
            base32_sha1(payload),
            payload if with_payloads else None,
        )
    header_values = [fields.pop(name, None) for name in _OWN_COLUMNS]
    concurrent_to = fields.pop("warc-concurrent-to", "").split()
    http_line = http_line.decode(errors="replace") or None
    return (
        *header_values,
        concurrent_to,
        fields,
        http_line,
        parse_fields(content),
        *payload_values,
        file,
        record.offset,
    )


def _read_archives(with_payloads: bool, batches: Batches) -> Batches:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(RECORD)))

    for file_uri in (row["file"] for row in _iter_rows(batches)):
        rows, buffered_bytes = [], 0
        with storage.open_file(file_uri) as file:
            try:
                for record in read_records(file):
                    rows.append(_record_to_row(file_uri, record, with_payloads))
                    buffered_bytes += _BYTES_PER_ROW + with_payloads * len(record.block)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield to_record_batch(rows)
                        rows, buffered_bytes = [], 0
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{file_uri} is damaged: {error}") from error
        yield to_record_batch(rows)


def read_archives(archives: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Read each plain or gzipped ``file`` into one ``RECORD`` row per record. Each file is streamed by one task.

    ``content_fields`` holds the HTTP headers, or the content of a metadata record. As defined by the standard, the
    payload is the body with chunked transfer encoding removed and any content encoding preserved. Its size and
    digest are computed from the bytes read. A corrupt file fails the job with an error that names the file.
    """
    files = storage.repartition_by_file(archives.select("file"), "file")
    return map_batches(files, partial(_read_archives, with_payloads), RECORD)


def extract_page_id(fields: Column) -> Column:
    """Extract the page id written by ``write_archives`` from a map of fields."""
    return F.try_element_at(fields, F.lit(PAGE_ID_FIELD)).try_cast("long")
