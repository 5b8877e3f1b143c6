"""Read and write WARC records on a byte stream, one payload chunk at a time."""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from itertools import chain, count
from typing import BinaryIO, NamedTuple

PAYLOAD_DIGEST = "WARC-Payload-Digest"
RECORD_ID = "WARC-Record-ID"
RECORD_TYPE = "WARC-Type"
CONTENT_LENGTH = "Content-Length"
_LINE_END = b"\r\n"
_MAX_HEAD_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_NEWLINE_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})
# Header names are case-insensitive and normalized on read; the standard uppercases these parts.
_ACRONYMS = {"id", "ip", "uri", "warc"}


class Chunk(NamedTuple):
    """A chunk of a record's payload. The first chunk also carries the WARC and HTTP headers.

    ``running_bytes`` and ``running_digest`` cover the payload up to the end of this chunk. The
    last chunk of a record reports any error in ``problem``.
    """

    record_id: str | None
    chunk_number: int
    headers: Mapping[str, str] | None
    http_head: bytes | None
    data: bytes
    running_bytes: int = 0
    running_digest: str | None = None
    is_last: bool = True
    problem: str | None = None


class CorruptRecordError(ValueError):
    """Raised when bytes or chunks do not form a valid WARC record."""


class _Digest:
    """Running length and SHA-1 digest of a byte stream."""

    def __init__(self) -> None:
        self.length = 0
        self._state = sha1(usedforsecurity=False)

    def add(self, data: bytes) -> None:
        self.length += len(data)
        self._state.update(data)

    @property
    def base32(self) -> str:
        return b32encode(self._state.digest()).decode()

    def contradicts(self, headers: Mapping[str, str]) -> bool:
        """Return whether a non-revisit record declares a different SHA-1 payload digest."""
        algorithm, _, declared = headers.get(PAYLOAD_DIGEST, "").upper().partition(":")
        is_verifiable = algorithm == "SHA1" and headers.get(RECORD_TYPE) != "revisit"
        return is_verifiable and declared not in (
            self.base32,
            self._state.hexdigest().upper(),
        )


def write_record(
    stream: BinaryIO, chunks: Iterator[Chunk], compression_level: int
) -> None:
    """Write a record as a single gzip member, validating its chunk order, length and digest."""
    first = next(chunks)
    if first.headers is None:
        raise CorruptRecordError(f"{first.record_id} does not begin with its headers")
    http_head = first.http_head or b""
    fields = (
        ": ".join(field).translate(_NEWLINE_ESCAPES) for field in first.headers.items()
    )
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    digest = _Digest()
    stream.write(
        compressor.compress(
            "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + http_head
        )
    )
    for expected, chunk in enumerate(chain([first], chunks)):
        if chunk.chunk_number != expected:
            raise CorruptRecordError(
                f"{first.record_id} lacks chunk {expected} at its place"
            )
        digest.add(chunk.data)
        stream.write(compressor.compress(chunk.data))
    length_matches = str(len(http_head) + digest.length) == first.headers.get(
        CONTENT_LENGTH
    )
    if not length_matches or digest.contradicts(first.headers):
        raise CorruptRecordError(
            f"the chunks of {first.record_id} do not match its length and digest"
        )
    stream.write(compressor.compress(2 * _LINE_END) + compressor.flush())


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record. On a framing error, yield an error chunk and stop."""
    record_id, next_chunk_number = None, 0
    try:
        while headers := _read_headers(stream):
            record_id = headers.get(RECORD_ID)
            for chunk in _read_block(stream, headers, chunk_bytes):
                next_chunk_number = chunk.chunk_number + 1
                yield chunk
            record_id, next_chunk_number = None, 0
    except (CorruptRecordError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield Chunk(
            record_id, next_chunk_number, None, None, b"", problem=f"unreadable: {exc}"
        )


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    while (version := stream.readline(_MAX_HEAD_BYTES)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise CorruptRecordError("no WARC version line")
    headers, name = {}, ""
    for line in (
        _read_head(stream, _MAX_HEAD_BYTES).decode(errors="replace").split("\n")
    ):
        if line[:1] in (" ", "\t") and name:
            headers[name] += " " + line.strip()
        elif ":" in line:
            raw_name, value = line.split(":", 1)
            parts = raw_name.strip().lower().split("-")
            name = "-".join(
                p.upper() if p in _ACRONYMS else p.capitalize() for p in parts
            )
            headers[name] = value.strip(" \t\r")
    length = headers.get(CONTENT_LENGTH, "")
    if not (length.isdecimal() and len(length) < 20):
        raise CorruptRecordError("no valid Content-Length")
    return headers


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first empty line, capped at ``limit`` bytes."""
    head = bytearray()
    while line := stream.readline(limit - len(head)):
        head += line
        if line in (_LINE_END, b"\n"):
            break
    return bytes(head)


def _read_block(
    stream: BinaryIO, headers: dict[str, str], chunk_bytes: int
) -> Iterator[Chunk]:
    size = int(headers[CONTENT_LENGTH])
    http_head = b""
    if headers.get("Content-Type", "").lower().startswith("application/http"):
        http_head = _read_head(stream, min(size, _MAX_HEAD_BYTES))
    size -= len(http_head)
    digest = _Digest()
    for chunk_number in count():
        read_size = min(chunk_bytes, size - digest.length)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise CorruptRecordError("the archive ends within a record")
        digest.add(data)
        is_last = digest.length == size
        yield Chunk(
            headers.get(RECORD_ID),
            chunk_number,
            None if chunk_number else headers,
            None if chunk_number else http_head,
            data,
            digest.length,
            digest.base32,
            is_last,
            "digest mismatch" if is_last and digest.contradicts(headers) else None,
        )
        if is_last:
            return
