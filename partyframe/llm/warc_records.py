"""Serialize and parse individual WARC records (ISO 28500)."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

RECORD_SCHEMA = (
    "file string, record_id string, record_type string, date string, target_uri string, concurrent_to array<string>, "
    "refers_to string, payload_digest string, content_type string, other_headers array<string>, http_head string, "
    "payload binary, problem string"
)

# Headers that map to dedicated columns.
_COLUMNS = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-date": "date",
    "warc-target-uri": "target_uri",
    "warc-refers-to": "refers_to",
    "warc-payload-digest": "payload_digest",
    "content-type": "content_type",
    "content-length": "length",
}
_MAX_HEAD_BYTES = 1 << 20
_MAX_BLOCK_BYTES = 1 << 30
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_GZIP_FORMAT = 31


def build_gzip_record(
    headers: Mapping[str, str], block: bytes, gzip_level: int
) -> bytes:
    """Serialize a record as a standalone gzip member so that readers can seek to any record."""
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    record = (
        f"WARC/1.1\r\n{header_text}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    return zlib.compress(record, gzip_level, _GZIP_FORMAT)


def parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield records from an uncompressed stream, raising ValueError at the first malformed record."""
    while version_line := stream.readline(_MAX_HEAD_BYTES):
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version_line[:20]!r}")
        record = _read_headers(stream)
        length = record.pop("length", "")
        if not (
            length.isdecimal()
            and int(length) <= _MAX_BLOCK_BYTES
            and "record_id" in record
        ):
            raise ValueError(
                f"record {record.get('record_id')} lacks an id or a length of at most {_MAX_BLOCK_BYTES}"
            )
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError(f"record {record['record_id']} is cut off")
        if record.get("content_type", "").lower().startswith("application/http"):
            http_head, block, *_ = *_END_OF_HEAD.split(block, 1), b""
            record["http_head"] = http_head.decode(errors="replace")
        record["payload"] = block
        yield record


def _read_headers(stream: BinaryIO) -> dict[str, Any]:
    lines, remaining_bytes = [], _MAX_HEAD_BYTES
    while (line := stream.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError("the headers of a record do not end")
        remaining_bytes -= len(line)
        # Unfold headers: a line with leading whitespace continues the previous line.
        lines.append(
            lines.pop().rstrip() + b" " + line.lstrip()
            if line[0] in b" \t" and lines
            else line
        )

    record = {"concurrent_to": [], "other_headers": []}
    for line in b"".join(lines).decode(errors="replace").split("\n")[:-1]:
        name, _, value = line.partition(":")
        if column := _COLUMNS.get(name.lower()):
            record[column] = value.strip()
        elif name.lower() == "warc-concurrent-to":
            record["concurrent_to"].append(value.strip())
        else:
            record["other_headers"].append(line.strip())
    return record
