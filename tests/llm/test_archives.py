"""Tests for lossless WARC round trips and for reading other crawlers' transactions. All pages are synthetic."""

from __future__ import annotations

import gzip
from base64 import b32encode
from datetime import datetime
from hashlib import sha1
from unittest import mock

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from starmill.llm import queries, warc
from starmill.llm.captures import assemble_captures, get_metadata_field
from starmill.llm.warc import PAGE_ID_FIELD, list_archives, read_records, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, read_stored_rows, table
from tests.support import collect_sorted_rows

NOON = datetime(2024, 2, 29, 12)


def make_pages_df(spark, rows):
    return table(spark, "page_id long, url string, html string", rows)


def record(record_type, record_id, *headers, block=""):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", block, "", ""]).encode()


def test_round_trip_preserves_page_bytes(spark, tmp_path, salted_joins):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        "<p>" * 2_000_000,
        *["same"] * 20,
    ]
    urls = [
        "https://example.com/a?b=c#d",
        None,
        "http://example.com/é x\r\nWARC-Type: evil",
    ]
    rows = [(page_id, urls[page_id % 3], text) for page_id, text in enumerate(texts)]
    archive_dir = str(tmp_path / "web archives")
    files_df = write_archives(
        make_pages_df(spark, [*rows, rows[4], (None, None, "no id")]),
        archive_dir,
        NOON,
        file_bytes=3000,
    )
    assert files_df.count() == list_archives(spark, archive_dir).count() > 6

    captures_df = assemble_captures(read_records(list_archives(spark, archive_dir)))
    id_cols = (
        get_metadata_field(name, PAGE_ID_FIELD).cast("long")
        for name in ("metadata", "original.metadata")
    )
    captures = collect_by_id(captures_df.select(*id_cols, "*"))
    payloads = [(text or "").encode() for text in texts]
    assert len(captures) == len(rows)
    for page_id, payload in enumerate(payloads):
        capture = captures[page_id]
        original_id = payloads.index(payload)
        expected = (
            ("response", payload, None)
            if original_id == page_id
            else ("revisit", None, original_id)
        )
        assert (
            capture.response.record_type,
            capture.response.payload,
            capture[1],
        ) == expected
        assert (
            capture.response.payload_digest
            == b32encode(sha1(payload).digest()).decode()
        )
        assert (
            capture.response.intact
            and len(capture.requests) == len(capture.metadata) == 1
        )
    assert (captures[0].url, captures[1].url) == (urls[0], "urn:page:1")
    assert captures[0].requests[0].start_line == "GET /a?b=c HTTP/1.1"
    for path in tmp_path.glob("*/*.warc.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: request\r\n"
        )


def test_resolves_record_links_in_both_directions_and_across_files(spark, tmp_path):
    content_type = "Content-Type: application/http"
    first_file_records = [
        record("warcinfo", "info"),
        record("request", "ask-a"),
        record(
            "response",
            "b",
            content_type,
            f"WARC-Payload-Digest: sha1:{'A' * 32}",
            block="HTTP/1.0 404 No\n\ngone",
        ),
        record("metadata", "note-a", "WARC-Concurrent-To: <ask-a>"),
        record("request", "lost", "WARC-Concurrent-To: <nowhere>"),
    ]
    second_file_records = [
        record(
            "response",
            "a",
            content_type,
            "WARC-Concurrent-To:\r\n <ask-a>",
            block="HTTP/1.1 200 OK\r\nX: y\r\n\r\nhi",
        ),
        *[record("request", "ask-b", "WARC-Concurrent-To: <b>")] * 2,
        *(
            record(
                "metadata",
                record_id,
                "WARC-Concurrent-To: <ask-b>",
                "WARC-Concurrent-To: <b>",
            )
            for record_id in ("m2", "m1")
        ),
        record("revisit", "c", "WARC-Refers-To: <elsewhere>", "WARC-Date: someday"),
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "2.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_file_records))
    )
    captures = collect_by_id(
        assemble_captures(read_records(list_archives(spark, str(tmp_path))))
    )
    assert {
        capture_id: [linked.record_id for linked in row.requests + row.metadata]
        for capture_id, row in captures.items()
    } == {
        "<a>": ["<ask-a>", "<note-a>"],
        "<b>": ["<ask-b>", "<m1>", "<m2>"],
        "<c>": [],
        "<lost>": ["<lost>"],
    }
    assert (captures["<a>"].response.fields, captures["<a>"].response.payload) == (
        [("x", "y")],
        b"hi",
    )
    assert (captures["<b>"].response.payload, captures["<b>"].response.intact) == (
        b"gone",
        False,
    )
    assert (
        captures["<c>"].original
        is captures["<c>"].date
        is captures["<lost>"].response
        is None
    )


def test_duplicate_task_attempt_with_different_row_order_does_not_overwrite_pages(
    spark, tmp_path
):
    def run_task_attempt(page_ids):
        rows = [
            {"page_id": page_id, "url": None, "payload": b"<p>", "original": page_id}
            for page_id in page_ids
        ]
        return warc._write_files(
            [pa.RecordBatch.from_pylist(rows)],
            str(tmp_path),
            "2024-02-29T12:00:00Z",
            2000,
        )

    with mock.patch.object(
        TaskContext, "get", return_value=mock.Mock(partitionId=lambda: 0)
    ):
        paths = [output["file"] for output in run_task_attempt(range(12))]
        assert [output["file"] for output in run_task_attempt(range(12))] == paths
        next(run_task_attempt(reversed(range(12))))
    responses_df = read_records(spark.createDataFrame(paths, "file string")).filter(
        "record_type = 'response'"
    )
    assert sorted(row.url for row in responses_df.collect()) == sorted(
        f"urn:page:{page_id}" for page_id in range(12)
    )


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record("response", "a", block="0123456789")[:-9]
    )
    with pytest.raises(PythonException, match="cut.warc: a WARC record is cut off"):
        read_records(list_archives(spark, str(tmp_path))).collect()


def test_empty_input_returns_no_captures(spark, tmp_path):
    assert assemble_captures(
        read_records(
            write_archives(make_pages_df(spark, []), str(tmp_path / "none"), NOON)
        )
    ).isEmpty()


def test_archive_pages_reports_every_page(spark, sample):
    original_ids, expected = {}, []
    for page_id, html in sorted(read_stored_rows(sample, "pages", "page_id", "html")):
        payload = html.encode()
        type_and_original = (
            ("response", None)
            if original_ids.setdefault(payload, page_id) == page_id
            else ("revisit", original_ids[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_original,
            )
        )
    assert [
        row[:5] for row in collect_sorted_rows(queries.archive_pages(spark, sample))
    ] == expected
