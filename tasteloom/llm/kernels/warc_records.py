"""The WARC 1.1 record format (ISO 28500), one gzip member per record, and byte-range reads."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_HEADER = b"\r\n\r\n"
_GZIP_WBITS = 31


class ByteRange(NamedTuple):
    file: str
    offset: int
    length: int


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    payload: bytes

    def number(self, header: str) -> int | None:
        return int(self.headers[header]) if header in self.headers else None


def build_page_record(page: dict, date: str, gzip_level: int) -> bytes:
    """Build a response record, or a revisit record with the HTTP header but no payload."""
    digest = page["payload_digest"]
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _header_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers)
    if page["record_type"] == "revisit":
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], digest, date),
            "WARC-Refers-To-Target-URI": _header_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    else:
        block += page["payload"]
    return _build_gzip_member(headers, block, gzip_level)


def build_warcinfo_record(filename: str, date: str, gzip_level: int) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: tasteloom\r\nformat: WARC File Format 1.1\r\n", gzip_level
    )


def parse_record(gzip_member: bytes) -> Record:
    """Parse one record. Raise ``ValueError`` or ``zlib.error`` if it is truncated or corrupt."""
    header, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
        _END_OF_HEADER
    )
    version, *lines = header.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers.get("Content-Length", -1))
    if not version.startswith("WARC/") or body[length:] != _END_OF_HEADER:
        raise ValueError("not a whole WARC record")
    return Record(headers, body[:length].partition(_END_OF_HEADER)[2])


def coalesce(
    ranges: Iterable[ByteRange], max_gap: int, max_read: int
) -> Iterator[list[ByteRange]]:
    """Group sorted, deduplicated ranges into runs that fit one read of ``max_read`` bytes."""
    run: list[ByteRange] = []
    for byte_range in sorted(set(ranges)):
        if run and (
            byte_range.file != run[0].file
            or byte_range.offset - (run[-1].offset + run[-1].length) > max_gap
            or byte_range.offset + byte_range.length - run[0].offset > max_read
        ):
            yield run
            run = []
        run.append(byte_range)
    if run:
        yield run


def read_runs(
    folder_uri: str, runs: Iterable[list[ByteRange]]
) -> dict[ByteRange, Record]:
    """Fetch each run of byte ranges with a single read and parse its records."""
    filesystem, folder = FileSystem.from_uri(folder_uri)
    records = {}
    for filename, file_runs in groupby(runs, lambda run: run[0].file):
        with filesystem.open_input_file(f"{folder}/{filename}") as file:
            for run in file_runs:
                run_offset = run[0].offset
                data = file.read_at(
                    run[-1].offset + run[-1].length - run_offset, run_offset
                )
                for byte_range in run:
                    start = byte_range.offset - run_offset
                    try:
                        records[byte_range] = parse_record(
                            data[start : start + byte_range.length]
                        )
                    except (ValueError, zlib.error) as error:
                        raise ValueError(
                            f"Damaged record at {byte_range}: {error}"
                        ) from error
    return records


def _build_gzip_member(headers: dict, block: bytes, gzip_level: int) -> bytes:
    header = _encode_header("WARC/1.1", {**headers, "Content-Length": len(block)})
    return zlib.compress(header + block + _END_OF_HEADER, gzip_level, _GZIP_WBITS)


def _encode_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _END_OF_HEADER


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _header_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )
