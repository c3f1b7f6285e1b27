"""Serialization and parsing of WARC records and the HTTP messages they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_MAX_BLOCK_BYTES = (1 << 31) - 1
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def parse_records(
    archive: io.BufferedReader,
) -> Iterator[tuple[dict[str, str], bytes | None, str | None]]:
    """Yield (fields, block, error) for each record in a plain or gzipped archive.

    Field names are lowercased. Corrupt data yields an entry with an error message and no block,
    and parsing resumes at the next record if one can be found.
    """
    stream = (
        gzip.GzipFile(fileobj=archive, mode="rb")
        if archive.peek().startswith(_GZIP_MAGIC)
        else archive
    )
    is_resyncing = False
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                fields = _read_header_fields(stream)
                length = fields.get("content-length", "")
                is_resyncing = not (
                    length.isdecimal()
                    and len(length) < 20
                    and int(length) <= _MAX_BLOCK_BYTES
                )
                if is_resyncing:
                    yield fields, None, "bad content length"
                elif len(block := stream.read(int(length))) < int(length):
                    yield fields, None, "truncated record"
                else:
                    yield fields, block, None
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield {}, None, "bytes outside a record"
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, None, "broken compression"


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload using chunked transfer encoding."""
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            headers,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with chunked encoding removed, or None if malformed. Non-HTTP input is returned as is."""
    if not message.startswith(b"HTTP/"):
        return message
    header_end = _HEADER_END_PATTERN.search(message)
    if not header_end:
        return None
    if not _CHUNKED_ENCODING_PATTERN.search(message[: header_end.start()]):
        return message[header_end.end() :]
    chunks, position = [], header_end.end()
    while size_match := _CHUNK_SIZE_PATTERN.match(message, position):
        end = min(size_match.end() + int(size_match[1], 16), len(message))
        if not int(size_match[1], 16):
            return b"".join(chunks)
        if not (line_end := _LINE_END_PATTERN.match(message, end)):
            break
        chunks.append(message[size_match.end() : end])
        position = line_end.end()
    return None
