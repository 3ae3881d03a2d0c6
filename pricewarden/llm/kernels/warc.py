"""Split a WARC file into the raw header and payload of each record."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"^content-length:[ \t]*(\d+)", re.I | re.M)
_HTTP_CONTENT_TYPE = re.compile(rb"^content-type:[ \t]*application/http", re.I | re.M)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")


def split_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(header, payload)`` from a plain or gzipped file; ``header`` includes any HTTP headers."""
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {header[:20]!r}")
        while (line := stream.readline()).strip(b"\r\n"):
            header += line
        header += line
        if not (length_match := _CONTENT_LENGTH.search(header)):
            raise ValueError("a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a record is cut off or longer than it says")
        payload_offset = (
            _BLANK_LINE.search(block).end() if _HTTP_CONTENT_TYPE.search(header) else 0
        )
        yield header + block[:payload_offset], block[payload_offset:]
