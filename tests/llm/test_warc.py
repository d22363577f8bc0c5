"""Tests for WARC round trips and for reading deliberately corrupted archives."""

from __future__ import annotations

import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard

from airgrade.llm import queries, queries_sql, warc, warc_format
from tests.llm.samples import assert_equals_sql, prose, table, write_tables
from tests.support import assert_rows, losing_first_attempts

DICTIONARY = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: http://example.org/\r\n" * 3
)
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: http://example.org/\r\n"
    b"WARC-Record-ID: <urn:example:1>\r\nwarc-date: 2024-01-02T03:04:05Z\r\n"
    b"Note: two\r\n  lines\r\nWARC-Block-Digest: sha256:%s\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
    % hashlib.sha256(b"hello").hexdigest().encode()
)
PAGES = [
    *((n, f"http://example.org/{n}", "é" * 500) for n in (3, 9, -1)),
    *((n, None, "x" * 999) for n in (4, 5)),
    (6, "http://example.org/a b\r\nWARC-Type: revisit", None),
    (7, "", ""),
    (8, "http://example.org/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (10, "http://example.org/long", prose("long", 300_000)),
    *((n, f"http://example.org/{n}", f"<p>{prose(n, 200)}") for n in range(100, 160)),
]


def compress_record(record):
    compression_dict = zstandard.ZstdCompressionDict(DICTIONARY)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    ).compress(record)


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def read(*frames, dictionary=DICTIONARY, **limits):
    archive = io.BytesIO(
        make_skippable_frame(0x184D2A5D, dictionary) + b"".join(frames)
    )
    return list(warc_format.read_records(archive, **limits))


@pytest.mark.parametrize("store", [bytes, zstandard.compress])
def test_reads_external_archive_with_embedded_dictionary(store):
    frames = (
        compress_record(RECORD),
        make_skippable_frame(0x184D2A50, b"extra"),
        compress_record(RECORD),
    )
    first, second = read(*frames, dictionary=store(DICTIONARY))
    assert (first.payload, first.headers["note"], first.error) == (
        b"hello",
        "two lines",
        None,
    )
    assert (second.payload, second.headers) == (first.payload, first.headers)


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (compress_record(RECORD.replace(b"WARC/1.0", b"WARC/9.9")), "version"),
        (
            compress_record(RECORD.replace(b"WARC-Record-ID", b"Other")),
            "missing header warc-record-id",
        ),
        (
            compress_record(RECORD.replace(b"WARC-Target-URI", b"Other")),
            "missing header warc-target-uri",
        ),
        (compress_record(RECORD.replace(b"Note:", b"Note")), "malformed header"),
        (compress_record(RECORD.replace(b"2024-01-02T", b"2 Jan ")), "warc-date"),
        (
            compress_record(RECORD.replace(b"Length: 5", b"Length: -5")),
            "malformed content-length",
        ),
        (
            compress_record(RECORD.replace(b"Length: 5", b"Length: 4")),
            "content-length does not match",
        ),
        (compress_record(RECORD.replace(b"hello", b"jello")), "digest does not match"),
        (compress_record(RECORD * 2), "content-length does not match"),
        (compress_record(RECORD)[:-4] + bytes(4), "checksum"),
        (b"no frame at all" * 1000, "not a Zstandard frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    before, corrupt, after = read(
        compress_record(RECORD), damaged, compress_record(RECORD)
    )
    assert error in corrupt.error and corrupt.payload is None
    assert before.payload == after.payload == b"hello"
    assert after.offset - corrupt.offset == len(damaged)


def test_truncated_and_oversized_records_are_reported():
    assert [record.error for record in read(compress_record(RECORD)[:-9])] == [
        "truncated frame"
    ]
    assert (
        "more than 300"
        in read(compress_record(RECORD * 9), max_record_bytes=300)[0].error
    )


def test_round_trip_preserves_payloads(spark, tmp_path):
    archive_dir = tmp_path / "with space"
    rows = [*PAGES, PAGES[0], (None, None, "é" * 500)]
    warc.write_archives(table(spark, "pages", rows), str(archive_dir))
    assert {path.read_bytes()[:4] for path in archive_dir.iterdir()} == {
        warc_format.DICTIONARY_MAGIC
    }

    pages_df = warc.records_to_pages(warc.read_archives(spark, str(archive_dir)))
    expected = [
        (n, b"", 9) if n in (3, -1) else (n, (html or "").encode(), None)
        for n, _, html in rows
    ]
    assert_rows(pages_df.select("page_id", "payload", "refers_to"), expected)


def test_records_to_pages_raises_on_corrupt_archive(spark, out_dir):
    warc.write_archives(table(spark, "pages", PAGES[:2], partitions=1), out_dir)
    archive = next(Path(out_dir).iterdir())
    archive.write_bytes(archive.read_bytes()[:-3])
    with pytest.raises(Exception, match="truncated frame"):
        warc.records_to_pages(warc.read_archives(spark, out_dir)).collect()


def test_archive_round_trip_matches_sql(spark, small_dir, tmp_path):
    for data_dir in (small_dir, write_tables(tmp_path, pages=PAGES)):
        records_df = queries.archive_round_trip(spark, data_dir)
        assert_equals_sql(records_df, data_dir, queries_sql.ARCHIVE_ROUND_TRIP)


def test_task_retries_write_each_record_exactly_once(spark, tmp_path):
    data_dir = write_tables(tmp_path, pages=PAGES)
    with losing_first_attempts(spark):
        records_df = queries.archive_round_trip(spark, data_dir)
        assert_equals_sql(records_df, data_dir, queries_sql.ARCHIVE_ROUND_TRIP)
