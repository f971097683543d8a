"""Encode and parse individual WARC records (ISO 28500) for the tasks that write and read archives."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_WBITS = 31
_GZIP_LEVEL = 2
_BLANK_LINES = (b"\r\n", b"\n")


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, without an algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_gzip_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a separate gzip member so that readers can seek to any record."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_bytes = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(header_bytes + block + b"\r\n\r\n", _GZIP_LEVEL, _GZIP_WBITS)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and content block. Raise `ValueError` on corrupt input."""
    while line := stream.readline():
        if line in _BLANK_LINES:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        headers: dict[str, list[str]] = {}
        values: list[str] = []
        while (line := stream.readline()) not in _BLANK_LINES:
            text = line.decode(errors="replace")
            if values and text.startswith((" ", "\t")):
                values[-1] = f"{values[-1]} {text.strip()}".strip()
                continue
            name, colon, value = text.partition(":")
            if not colon:
                raise ValueError("a record's header is cut off or malformed")
            values = headers.setdefault(name.lower(), [])
            values.append(value.strip())
        length = headers.get("content-length", [""])[0]
        if not length.isdecimal() or len(block := stream.read(int(length))) != int(
            length
        ):
            raise ValueError("a record's block is cut off or has no length")
        yield headers, block


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (start line and headers) and its raw, undecoded body."""
    line_end = b"\r\n" if block[: block.find(b"\n")].endswith(b"\r") else b"\n"
    head, _, body = block.partition(2 * line_end)
    return head.decode("latin-1"), body
