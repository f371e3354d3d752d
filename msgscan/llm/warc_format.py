"""Encode and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = zlib.MAX_WBITS | 16
CHUNK_BYTES = 1 << 15
MAX_HEADER_BYTES = 1 << 24


class CorruptRecordError(ValueError):
    """Raised when a record has invalid framing or a digest mismatch."""


@dataclass
class Record:
    """A parsed WARC record. Header names are lowercase, and `offset` is its gzip member's byte offset in the file."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    damage: str | None = None


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def parse_digest(header_value: str) -> tuple[str, bytes]:
    """Parse a base32- or hex-encoded digest header into its algorithm and digest bytes."""
    algorithm, _, value = header_value.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    value = value.rstrip("=")
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding block digest and length headers and omitting headers set to None."""
    framing = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in {**headers, **framing}.items()
            if value is not None
        ),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE, wbits=GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    A record with invalid framing or a digest mismatch is yielded with `damage` set, and reading resumes at the next
    member. Corrupt or truncated gzip data makes that member impossible to locate, so it yields a final corrupt record.
    """
    reader = _GzipMemberReader(stream)
    while reader.start_next():
        record = Record(reader.offset)
        try:
            try:
                _read_into(record, reader)
            except ValueError as error:
                record.damage = str(error)
                reader.skip_rest()
        except (zlib.error, EOFError) as error:
            yield Record(
                record.offset,
                record.headers,
                damage=f"unreadable from here on: {error}",
            )
            return
        yield record


class _GzipMemberReader:
    """Incremental reader for concatenated gzip members that decompresses only as many bytes as requested."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._input = b""
        self._bytes_read = 0
        self._inflater = None
        self.offset = 0

    def start_next(self) -> bool:
        self.offset = self._bytes_read - len(self._input)
        self._inflater = zlib.decompressobj(GZIP_WBITS)
        return self._has_input()

    def read(self, size: int) -> bytes:
        """Read `size` decompressed bytes from the current member, or fewer if it ends first."""
        chunks = []
        while size > 0 and not self._inflater.eof:
            if not self._has_input():
                raise EOFError("the file ends inside a gzip member")
            chunks.append(
                self._inflater.decompress(self._input, min(size, CHUNK_BYTES))
            )
            self._input = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)

    def skip_rest(self) -> None:
        while self.read(CHUNK_BYTES):
            pass

    def _has_input(self) -> bool:
        if not self._input:
            self._input = self._stream.read(CHUNK_BYTES)
            self._bytes_read += len(self._input)
        return bool(self._input)


def _read_into(record: Record, reader: _GzipMemberReader) -> None:
    buffer = b""
    while (
        BLANK_LINE not in buffer
        and len(buffer) < MAX_HEADER_BYTES
        and (chunk := reader.read(CHUNK_BYTES))
    ):
        buffer += chunk
    warc_header, separator, body = buffer.partition(BLANK_LINE)
    if not separator or not warc_header.startswith(b"WARC/"):
        raise CorruptRecordError("no WARC header")
    headers = record.headers = _fields(warc_header)

    if not headers.get("content-length", "").isdecimal():
        raise CorruptRecordError("no Content-Length")
    length = int(headers["content-length"])
    body += reader.read(length + len(BLANK_LINE) + 1 - len(body))
    if body[length:] != BLANK_LINE:
        raise CorruptRecordError("the member doesn't end where Content-Length says")

    block = payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
        record.http_headers = _fields(http_header)
    # A revisit's payload digest refers to a payload stored in another record, so it can't be verified here.
    payload = None if headers.get("warc-type") == "revisit" else payload
    for name, content in (
        ("warc-block-digest", block),
        ("warc-payload-digest", payload),
    ):
        if name in headers:
            algorithm, expected_digest = parse_digest(headers[name])
            if (
                content is not None
                and hashlib.new(algorithm, content).digest() != expected_digest
            ):
                raise CorruptRecordError(f"{name} doesn't match")
    record.payload = payload


def _fields(raw_header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines."""
    lines = (
        raw_header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
