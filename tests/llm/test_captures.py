"""Tests for WARC round trips, third-party and corrupt files, and capture assembly.

All URLs, pages and records are synthetic.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from random import Random

import pytest

from salesmart.llm.captures import archive_fetches, assemble_captures, resolve_revisits
from salesmart.llm.warc import read_records
from tests.support.tables import parse_utc_timestamp, collect_sorted_rows

FETCH_SCHEMA = (
    "fetch_id long, url string, fetched_at timestamp, request_head string, response_head string, "
    "payload binary, metadata string, original string, size string"
)
RECORD_SCHEMA = "record_id string, record_type string, concurrent_to array<string>"
WARC_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x1f\x8b\0"
PAYLOADS = {
    1: b"x" * 999,
    2: b"x" * 999,
    3: None,
    4: WARC_LIKE_PAYLOAD,
    5: Random(1).randbytes(300_000),
    **dict.fromkeys(range(100, 400), "é".encode() * 500),
}


def make_fetch_row(fetch_id, payload):
    url = f"https://site.example/{fetch_id}\r\nWARC-Type: forged"
    fetched_at = parse_utc_timestamp("2024-03-01T02:00")
    return (
        fetch_id,
        url,
        fetched_at,
        "GET /",
        "HTTP/1.1 200 OK\r\n",
        payload,
        f"{fetch_id}",
        "mine",
        "mine",
    )


def make_warc_record(record_type, block):
    header = b"WARC/1.0\r\nwarc-type: %s\r\nContent-Length: %d" % (
        record_type,
        len(block),
    )
    return b"\r\n\r\n".join([header, block, b""])


@pytest.fixture(scope="module")
def archives(cluster_like, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("crawl") / "archives"
    rows = [
        *(make_fetch_row(*entry) for entry in PAYLOADS.items()),
        make_fetch_row(5, PAYLOADS[5]),
        (None,) * 9,
    ]
    archive_fetches(cluster_like.createDataFrame(rows, FETCH_SCHEMA), str(archive_dir))
    return archive_dir


def test_fetches_round_trip_with_large_duplicates_as_revisits(spark, archives):
    captures = resolve_revisits(
        assemble_captures(read_records(spark, str(archives)))
    ).collect()
    by_fetch_id = {int(row.metadata[0].payload or -1): row for row in captures}
    assert len(captures) == len(by_fetch_id) == len(PAYLOADS) + 1
    assert (by_fetch_id[-1].response.target_uri, by_fetch_id[-1].response.payload) == (
        None,
        b"",
    )
    for fetch_id, payload in PAYLOADS.items():
        capture = by_fetch_id[fetch_id]
        response = capture.response
        original = capture.original or capture
        assert response.record_type == (
            "revisit" if 100 <= fetch_id < 399 else "response"
        )
        assert int(original.metadata[0].payload) == (
            399 if fetch_id >= 100 else fetch_id
        )
        assert original.response.payload == (payload or b"")
        assert (
            response.declared_digest
            == f"sha1:{hashlib.sha1(payload or b'').hexdigest()}"
        )
        assert (
            response.target_uri
            == f"https://site.example/{fetch_id}%0D%0AWARC-Type: forged"
        )
        assert (capture.requests[0].http_head, response.http_head) == (
            "GET /",
            "HTTP/1.1 200 OK",
        )
        assert "WARC-Date: 2024-03-01T02:00:00Z" in response.header


def test_each_record_is_a_separate_gzip_member(archives):
    member_count = 0
    for path in archives.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
            assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
            member_count = member_count + 1
            remaining = decompressor.unused_data
    assert member_count == 3 * (len(PAYLOADS) + 2)


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    # Deliberately corrupted files.
    valid_record = make_warc_record(b"resource", b"data")
    (tmp_path / "plain.warc").write_bytes(
        valid_record + make_warc_record(b"metadata", b"cut off")[:-8]
    )
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:14]
    )
    (tmp_path / "other.warc").write_bytes(b"no archive")
    records_df = read_records(spark, str(tmp_path))
    valid_df = records_df.filter("problem IS NULL")
    assert (
        collect_sorted_rows(valid_df, "record_type", "payload")
        == [("resource", b"data")] * 2
    )
    assert records_df.filter("problem IS NOT NULL").count() == 3


def test_records_are_linked_bidirectionally_and_transitively(spark):
    rows = [
        ("a", "response", ["a-request"]),
        ("a", "response", ["a-request"]),
        ("a-request", "request", []),
        ("a-note", "metadata", ["a-request"]),
        ("b", "revisit", None),
        ("b-request", "request", ["lost", "b"]),
        ("shared-note", "metadata", ["b", "a"]),
        ("stray", "request", ["lost"]),
        ("about", "warcinfo", []),
        (None, None, None),
        ("hub", "resource", []),
        *((f"note-{n}", "metadata", ["hub"]) for n in range(300)),
    ]
    captures_df = assemble_captures(
        spark.createDataFrame(rows, RECORD_SCHEMA), records_per_row=50
    )
    id_columns = (
        "capture_id",
        "response.record_id",
        "requests.record_id",
        "metadata.record_id",
    )
    assert collect_sorted_rows(
        captures_df.filter("capture_id != 'hub'"), *id_columns
    ) == [
        ("a", "a", ["a-request"], ["a-note", "shared-note"]),
        ("b", "b", ["b-request"], []),
        ("stray", None, ["stray"], []),
    ]
    chunk_sizes = [
        len(row.metadata) for row in captures_df.filter("capture_id = 'hub'").collect()
    ]
    assert sum(chunk_sizes) == 300 and max(chunk_sizes) < 80


def test_empty_input_returns_no_captures(spark, tmp_path):
    archive_fetches(spark.createDataFrame([], FETCH_SCHEMA), str(tmp_path / "archives"))
    assert (
        assemble_captures(read_records(spark, str(tmp_path / "archives"))).collect()
        == []
    )
