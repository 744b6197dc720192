"""Read and write web archives (WARC 1.1, ISO 28500), with one gzip member per record.

Each task streams its own files, so memory usage does not depend on archive size.
"""

from __future__ import annotations

import base64
import hashlib
import io
import string
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, unhex
from xxhash import xxh64_intdigest

from starmill.llm import files
from starmill.llm.tasks import SLICE_BYTES, Batches, Columns, map_batches
from starmill.operators.joins import lookup
from starmill.session import shuffle_partitions
from starmill.storage.scratch import materialize

Fields = list[tuple[str, str]]

MAX_FILE_BYTES = 1 << 30
PAGE_ID_FIELD = "page-id"
# The standard WARC profile URI for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = """file string, record_id string, record_type string, date string, url string,
    concurrent_to array<string>, refers_to string, start_line string, fields array<struct<name: string, value: string>>,
    payload binary, payload_bytes long, payload_digest string, intact boolean"""


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_gzip_member(headers: Mapping[str, str], block: bytes) -> bytes:
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    warc_header = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(b"".join([warc_header, block, b"\r\n\r\n"]), level=1, wbits=31)


def _build_page_records(
    page_id: int, url: str | None, payload: bytes, original: int, date: str
) -> bytes:
    """Serialize the request, response (or revisit) and metadata records for one page."""
    digest = _compute_digest(payload)
    target_uri = quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"
    host, _, path = target_uri.partition("#")[0].split("://", 1)[-1].partition("/")

    def make_id(source_page_id: int, role: str) -> str:
        return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{date} {source_page_id} {digest} {role}')}>"

    def build_record(
        warc_type: str,
        record_id: str,
        mime_type: str,
        block: bytes,
        extra: Mapping[str, str],
    ) -> bytes:
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
        }
        return _build_gzip_member(
            {**headers, **extra, "Content-Type": mime_type}, block
        )

    response_id = make_id(page_id, "answer")
    concurrent_to = {"WARC-Concurrent-To": response_id}
    response_fields = {"WARC-Payload-Digest": f"sha1:{digest}"}
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    warc_type, response = (
        ("response", head.encode() + payload)
        if page_id == original
        else ("revisit", head.encode())
    )
    if warc_type == "revisit":
        response_fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_id(original, "answer"),
        }
    metadata = f"{PAGE_ID_FIELD}: {page_id}\r\n".encode()
    return (
        build_record(
            "request",
            make_id(page_id, "request"),
            "application/http; msgtype=request",
            request,
            concurrent_to,
        )
        + build_record(
            warc_type,
            response_id,
            "application/http; msgtype=response",
            response,
            response_fields,
        )
        + build_record(
            "metadata",
            make_id(page_id, "metadata"),
            "application/warc-fields",
            metadata,
            concurrent_to,
        )
    )


def _write_files(
    batches: Batches, folder: str, date: str, file_bytes: int
) -> Iterator[Columns]:
    """Write a task's WARC files, named by content checksum because row order can differ between task attempts."""
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 64)
        for page in batch[i : i + 64].to_pylist()
    )
    serialized_pages = (_build_page_records(**page, date=date) for page in pages)
    for file_index, first_page in enumerate(serialized_pages):
        writer = files.AtomicFileWriter(folder)
        bytes_written = 0
        page_count = 0
        checksum = 0
        with writer.open() as stream:
            for serialized_page in chain([first_page], serialized_pages):
                bytes_written, page_count = (
                    bytes_written + stream.write(serialized_page),
                    page_count + 1,
                )
                checksum += xxh64_intdigest(serialized_page)
                if bytes_written >= file_bytes:
                    break
        file_name = files.task_file_name(
            file_index, f"-{checksum % 2**64:016x}.warc.gz"
        )
        writer.publish(file_name)
        yield {
            "file": [f"{folder}/{file_name}"],
            "pages": [page_count],
            "bytes": [bytes_written],
        }


def write_archives(
    df: DataFrame, folder: str, captured_at: datetime, file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new ``folder``; return each ``file``, ``pages`` and ``bytes``.

    Each page produces a request, a response and a metadata record, dated ``captured_at`` in UTC. Payloads are
    deduplicated: the page with the smallest id gets the response, and the others get a revisit that refers to it.
    A null ``html`` becomes an empty payload, and a missing ``url`` becomes ``urn:page:<id>``. Duplicate rows are
    written with the same record ids, rows with a null id are dropped, other columns are ignored, and empty input
    produces no files.
    """
    folder = files.resolve_new_folder(df.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary")
    pages_df = df.filter("page_id IS NOT NULL").select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    hashed_df = pages_df.withColumn("content", unhex(sha2("payload", 256)))
    groups_df = hashed_df.groupBy("content").agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    joined_df = lookup(
        hashed_df,
        {"content": materialize(groups_df.filter("copies > 1").drop("copies"))},
    )
    resolved_df = joined_df.select(
        *pages_df.columns, coalesce("original", "page_id").alias("original")
    )
    write_fn = partial(
        _write_files,
        folder=folder,
        date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
    )
    return materialize(
        map_batches(resolved_df, write_fn, "file string, pages long, bytes long")
    )


def _parse_fields(raw_fields: bytes) -> Fields:
    """Parse header fields, lowercasing their names. A line starting with whitespace continues the previous one."""
    fields: Fields = []
    for line in raw_fields.decode(errors="replace").split("\n"):
        name, colon, value = line.partition(":")
        if fields and line.startswith((" ", "\t")):
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}".strip()
        elif colon:
            fields.append((name.strip().lower(), value.strip()))
    return fields


def split_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    """Yield each record's headers and block. Malformed or truncated records raise to prevent silent data loss."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        headers = _parse_fields(b"".join(header_lines))
        content_length = dict(headers).get("content-length", "")
        if not content_length.isdecimal() or len(
            block := stream.read(int(content_length))
        ) < int(content_length):
            raise ValueError("a WARC record is cut off or has no length")
        yield headers, block


def _record_to_row(path: str, record_index: int, headers: Fields, block: bytes) -> dict:
    get_header = dict(headers).get
    content_type = get_header("content-type", "").lower()
    start_line = None
    fields = []
    payload = block
    if content_type.startswith("application/http"):
        first_line, _, _ = block[:4096].partition(b"\n")
        head, _, payload = block.partition(
            b"\r\n\r\n" if first_line.endswith(b"\r") else b"\n\n"
        )
        start_line = first_line.decode(errors="replace").strip()
        fields = _parse_fields(head[len(first_line) :])
    elif content_type.startswith("application/warc-fields"):
        fields, payload = _parse_fields(block), b""
    is_revisit = get_header("warc-type") == "revisit"
    algorithm, _, declared_digest = get_header("warc-payload-digest", "").partition(":")
    declared_digest = (
        declared_digest.upper()
        if algorithm.lower() == "sha1" and len(declared_digest) == 32
        else None
    )
    digest = (
        declared_digest
        if is_revisit or not (payload or declared_digest)
        else _compute_digest(payload)
    )
    return {
        "file": path,
        "record_id": get_header("warc-record-id") or f"{path}#{record_index}",
        "record_type": get_header("warc-type"),
        "date": get_header("warc-date"),
        "url": get_header("warc-target-uri"),
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "refers_to": get_header("warc-refers-to"),
        "start_line": start_line,
        "fields": fields,
        "payload": None if is_revisit else payload,
        "payload_bytes": None if is_revisit else len(payload),
        "payload_digest": digest,
        "intact": declared_digest in (None, digest),
    }


def _read_files(batches: Batches, payloads: bool) -> Iterator[Columns]:
    def buffer_to_columns() -> Columns:
        columns = {name: [row[name] for row in buffer] for name in buffer[0]}
        return columns if payloads else columns | {"payload": [None] * len(buffer)}

    buffer, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["file"].to_pylist()):
        with files.open_stream(path) as stream:
            try:
                for record_index, (headers, block) in enumerate(
                    split_records(io.BufferedReader(stream, 1 << 20))
                ):
                    buffer.append(_record_to_row(path, record_index, headers, block))
                    buffered_bytes += len(block) + 100 * len(headers)
                    if buffered_bytes >= SLICE_BYTES:
                        yield buffer_to_columns()
                        buffer, buffered_bytes = [], 0
            except (OSError, ValueError) as error:
                raise ValueError(f"cannot read {path}: {error}") from error
    if buffer:
        yield buffer_to_columns()


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``.warc`` and ``.warc.gz`` paths under ``folder`` as a ``file`` column."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select(col("path").alias("file"))


def read_records(archives_df: DataFrame, payloads: bool = True) -> DataFrame:
    """Read each ``file`` in ``archives_df`` and return one ``RECORD_SCHEMA`` row per record.

    ``start_line`` and ``fields`` come from the HTTP message; for a metadata record, ``fields`` holds its own fields.
    The payload is the raw body as transmitted. Its size and base32 SHA-1 are computed from the bytes read, even if
    ``payloads`` is false, and ``intact`` is true unless the record declares a different digest. A revisit record has
    only its declared digest.
    """
    repartitioned_df = archives_df.select("file").repartition(
        shuffle_partitions(archives_df.sparkSession)
    )
    return map_batches(
        repartitioned_df, partial(_read_files, payloads=payloads), RECORD_SCHEMA
    )
