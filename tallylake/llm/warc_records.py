"""The WARC 1.1 record format (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = zlib.MAX_WBITS | 16
READ_BYTES = 16 * 2**10
MAX_HEADER_BYTES = 2**20


class WarcError(ValueError):
    """Raised when an archive has corrupt compressed data, invalid framing or a digest mismatch."""


@dataclass(frozen=True)
class Record:
    """A verified WARC record: its gzip member offset, header fields keyed by lowercase name, and payload."""

    offset: int
    fields: dict[str, str]
    payload: bytes
    payload_digest: bytes | None


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and compress a record, adding the block's length and digest to the header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE]), level, GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive in order, holding only one in memory at a time."""
    reader = _GzipMemberReader(stream)
    while reader.advance():
        try:
            yield _read_record(reader)
        except (ValueError, zlib.error) as error:
            raise WarcError(f"record at byte {reader.offset}: {error}") from error


class _GzipMemberReader:
    """Decompresses a stream of gzip members incrementally, stopping at the end of the current member."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._compressed = b""
        self._bytes_read = 0
        self._inflater = zlib.decompressobj(GZIP_WBITS)
        self.offset = 0

    def advance(self) -> bool:
        """Advance to the next member, returning False at the end of the stream."""
        self._inflater, self.offset = zlib.decompressobj(
            GZIP_WBITS
        ), self._bytes_read - len(self._compressed)
        return self._fill()

    def inflate(self, max_bytes: int) -> bytes:
        """Return up to ``max_bytes`` decompressed bytes; the result is empty only at the end of the member."""
        while not self._inflater.eof:
            had_input = self._fill()
            decompressed = self._inflater.decompress(self._compressed, max_bytes)
            self._compressed = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if decompressed:
                return decompressed
            if not had_input:
                raise ValueError("the archive ends inside a gzip member")
        return b""

    def _fill(self) -> bool:
        if not self._compressed:
            self._compressed = self._stream.read(READ_BYTES)
            self._bytes_read += len(self._compressed)
        return bool(self._compressed)


def _read_record(reader: _GzipMemberReader) -> Record:
    content = bytearray()
    while (header_end := content.find(BLANK_LINE)) < 0:
        chunk = reader.inflate(READ_BYTES)
        if not chunk or len(content) > MAX_HEADER_BYTES:
            raise ValueError("the header does not end")
        content += chunk
    fields = _parse_header(content[:header_end].decode(errors="replace"))
    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    while len(content) <= block_end + len(BLANK_LINE) and (
        chunk := reader.inflate(READ_BYTES)
    ):
        content += chunk
    if content[block_end:] != BLANK_LINE:
        raise ValueError("the member does not end where Content-Length says")

    block = bytes(content[block_start:block_end])
    _verify_digest(fields, "warc-block-digest", block)
    if fields.get("warc-type") == "revisit":
        declared_digest = fields.get("warc-payload-digest")
        return Record(
            reader.offset,
            fields,
            b"",
            _parse_digest(declared_digest)[1] if declared_digest else None,
        )
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    digest = (
        _verify_digest(fields, "warc-payload-digest", payload)
        or hashlib.sha1(payload).digest()
    )
    return Record(reader.offset, fields, payload, digest)


def _parse_header(header: str) -> dict[str, str]:
    version, *lines = header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("the header lacks its version or Content-Length")
    return fields


def _parse_digest(header_value: str) -> tuple[str, bytes]:
    """Parse an ``algorithm:value`` digest, encoded in Base32 or hex, into its algorithm and raw bytes."""
    algorithm, _, encoded = header_value.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    encoded = encoded.rstrip("=")
    if len(encoded) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(encoded)
    return algorithm, base64.b32decode(
        encoded + "=" * (-len(encoded) % 8), casefold=True
    )


def _verify_digest(
    fields: Mapping[str, str], name: str, content: bytes
) -> bytes | None:
    """Verify ``content`` against the digest in field ``name``. Return the digest, or None if the field is absent."""
    if name not in fields:
        return None
    algorithm, expected = _parse_digest(fields[name])
    if hashlib.new(algorithm, content).digest() != expected:
        raise ValueError(f"{name} does not match")
    return expected
