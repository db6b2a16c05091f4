"""Tests for WARC archives of synthetic pages: round trip, file format and selective reads."""

from __future__ import annotations

import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import col

from tasteloom.llm.kernels.warc_records import ByteRange, coalesce
from tasteloom.llm.warc import Archive
from tasteloom.session import create_small_df
from tests.llm.support import with_clashing_columns
from tests.support import rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
ROWS = [
    (1, "http://a.test/1", LARGE),
    (7, "http://a.test/7", LARGE),
    (7, "http://a.test/7", LARGE),
    (3, None, LARGE),
    (None, "http://a.test/nameless", LARGE),
    (4, "http://a.test/4", SMALL),
    (5, "http://a.test/5", SMALL),
    (8, "http://a.test/ü ber\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\x00😀"),
    (9, "", None),
    (10, "http://a.test/10", "long " * 2_000_000),
]


def expected_page(page_id, url, html) -> tuple:
    type_and_original_id = ("revisit", 7) if page_id in (1, 3) else ("response", None)
    return page_id, url, *type_and_original_id, (html or "").encode()


def write_archive(spark, path, rows=ROWS, **options) -> Archive:
    pages_df = with_clashing_columns(
        create_small_df(spark, rows, PAGES_SCHEMA), "payload", "file", "original"
    )
    return Archive(spark, str(path)).write(pages_df.coalesce(2), **options)


def read_records_sequentially(path: Path) -> list[tuple[dict, bytes]]:
    """Read each record's headers and block without the index, like a standard WARC reader."""
    records = []
    with gzip.open(path) as stream:
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            header_lines = iter(stream.readline, b"\r\n")
            headers = dict(
                line.decode().rstrip().split(": ", 1) for line in header_lines
            )
            records.append((headers, stream.read(int(headers["Content-Length"]))))
            assert stream.read(4) == b"\r\n\r\n"
    return records


def test_round_trip_preserves_all_pages(spark, tmp_path, either_way):
    archive = write_archive(spark, tmp_path / "odd name é%41", file_bytes=1500)
    expected = sorted(
        (expected_page(*row) for row in ROWS), key=lambda page: page[0] or 0
    )
    assert rows_of(archive.read()) == expected
    assert archive.index().select("file").distinct().count() > 2


def test_files_are_valid_warc_and_revisit_records_omit_payload(spark, tmp_path):
    write_archive(spark, tmp_path, captured_at=datetime(2024, 5, 1, tzinfo=UTC))
    records_per_file = [
        read_records_sequentially(path) for path in (tmp_path / "records").iterdir()
    ]
    assert {records[0][0]["WARC-Type"] for records in records_per_file} == {"warcinfo"}
    page_records = [record for records in records_per_file for record in records[1:]]
    blocks_by_id = {headers["WARC-Record-ID"]: block for headers, block in page_records}
    record_types = sorted(headers["WARC-Type"] for headers, _ in page_records)
    assert record_types == ["response"] * 8 + ["revisit"] * 2
    for headers, block in page_records:
        assert headers["WARC-Date"] == "2024-05-01T00:00:00Z"
        if headers["WARC-Type"] == "revisit":
            assert block.endswith(b"Content-Length: 1000\r\n\r\n")
            assert headers["WARC-Refers-To-Target-URI"] == "http://a.test/7"
        payload = blocks_by_id.get(headers.get("WARC-Refers-To"), block).partition(
            b"\r\n\r\n"
        )[2]
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        )


def test_reads_only_selected_ranges_and_reports_corrupt_records(spark, tmp_path):
    archive = write_archive(spark, tmp_path)
    # Add an orphaned file and corrupt every record except one revisit and its response.
    (tmp_path / "records/of-a-lost-task.warc.gz").write_bytes(b"cut off")
    for entry in archive.index().filter("page_id NOT IN (1, 7)").collect():
        with (tmp_path / "records" / entry.file).open("r+b") as file:
            file.seek(entry.offset)
            file.write(bytes(entry.length))
    assert rows_of(archive.read(col("url") == "http://a.test/1")) == [
        expected_page(*ROWS[0])
    ]
    with pytest.raises(PythonException, match="Damaged record"):
        archive.read(col("page_id") == 4).collect()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    spans = [
        ("b", 0, 10),
        ("a", 15, 10),
        ("a", 0, 10),
        ("a", 0, 10),
        ("a", 31, 60),
        ("a", 91, 50),
    ]
    range_groups = coalesce(
        [ByteRange(*span) for span in spans], max_gap=5, max_read=100
    )
    assert [[span[:2] for span in group] for group in range_groups] == [
        [("a", 0), ("a", 15)],
        [("a", 31)],
        [("a", 91)],
        [("b", 0)],
    ]


def test_write_allows_empty_archive_and_rejects_overwrite(spark, tmp_path):
    assert write_archive(spark, tmp_path, rows=[]).read().isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(spark, tmp_path, rows=[])
