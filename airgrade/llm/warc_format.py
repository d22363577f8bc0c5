"""The Zstandard-compressed WARC file format: a dictionary frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

# Frame magic numbers in on-disk byte order. Skippable frames differ in the low four bits.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
_SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")

# WARC standard requirements for every record, plus the additional headers for each record type.
VERSIONS = (b"WARC/1.0", b"WARC/1.1")
MANDATORY_HEADERS = ("warc-record-id", "warc-date", "warc-type", "content-length")
MANDATORY_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "conversion": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}

MAX_RECORD_BYTES = 1 << 30

_BLANK_LINE = b"\r\n\r\n"
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
# A read of this size cannot decompress to more than 256 MiB.
_READ_BYTES = 1 << 13


class ArchiveError(ValueError):
    """Raised when a frame or record does not conform to the format."""


@dataclass
class Record:
    """The record at ``offset``. Header names are lowercased; ``error`` describes any failure."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_digest: str | None = None
    error: str | None = None


def dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that starts an archive and holds its compressed dictionary."""
    compressed = zstandard.compress(dictionary)
    return DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed


def header_block(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        header_block("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Decode and validate a seekable archive, holding one record in memory at a time.

    A corrupt frame yields a record with an ``error``, and reading resumes at the next frame.
    """
    decompressor = zstandard.ZstdDecompressor()
    while True:
        record = Record(stream.tell())
        magic = stream.read(4)
        if not magic:
            return
        try:
            if _SKIPPABLE_MAGIC.fullmatch(magic):
                content = _read_skippable_frame(stream, max_record_bytes)
                if magic == DICTIONARY_MAGIC:
                    decompressor = _build_decompressor(content)
                continue
            if magic != FRAME_MAGIC:
                raise ArchiveError("not a Zstandard frame")
            stream.seek(record.offset)
            content = _decompress_frame(stream, decompressor, max_record_bytes)
        except (ArchiveError, zstandard.ZstdError) as error:
            record.error = str(error)
            _seek_frame(stream, record.offset + 1)
        else:
            try:
                _parse_record(content, record)
            except ArchiveError as error:
                record.error = str(error)
        yield record


def _read_skippable_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    header = stream.read(4)
    size = int.from_bytes(header, "little")
    if len(header) < 4 or size > max_bytes or len(content := stream.read(size)) < size:
        raise ArchiveError("truncated skippable frame")
    return content


def _build_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decompress_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    decoder = decompressor.decompressobj()
    parts = []
    size = 0
    while not decoder.eof:
        chunk = stream.read(_READ_BYTES)
        if not chunk:
            raise ArchiveError("truncated frame")
        parts.append(decoder.decompress(chunk))
        size += len(parts[-1])
        if size > max_bytes:
            raise ArchiveError(f"record of more than {max_bytes} bytes")
    stream.seek(-len(decoder.unused_data), 1)
    return b"".join(parts)


def _seek_frame(stream: BinaryIO, position: int) -> None:
    """Seek to the first frame magic number at or after ``position``, or to the end of the stream."""
    while True:
        stream.seek(position)
        chunk = stream.read(_READ_BYTES)
        if FRAME_MAGIC in chunk:
            stream.seek(position + chunk.index(FRAME_MAGIC))
        if FRAME_MAGIC in chunk or len(chunk) < _READ_BYTES:
            return
        position += _READ_BYTES - len(FRAME_MAGIC) + 1


def _split_headers(data: bytes, strict: bool) -> tuple[bytes, dict[str, str], bytes]:
    """Split ``data`` into its start line, headers and body. Repeated headers are comma-joined."""
    raw_headers, separator, body = data.partition(_BLANK_LINE)
    start_line, *lines = re.sub(rb"\r\n[ \t]+", b" ", raw_headers).split(b"\r\n")
    if strict and not (separator and all(b":" in line for line in lines)):
        raise ArchiveError("malformed header")
    headers: dict[str, str] = {}
    for line in lines:
        name, _, value = line.decode(errors="replace").partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return start_line, headers, body


def _parse_record(content: bytes, record: Record) -> None:
    version, headers, body = _split_headers(content, strict=True)
    if version not in VERSIONS:
        raise ArchiveError("unknown WARC version")
    record.headers = headers
    record_type = headers.get("warc-type")
    for name in (*MANDATORY_HEADERS, *MANDATORY_BY_TYPE.get(record_type, ())):
        if not headers.get(name):
            raise ArchiveError(f"missing header {name}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise ArchiveError("malformed warc-date")
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise ArchiveError("malformed content-length")
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ArchiveError("content-length does not match the block")

    payload = block = body[:length]
    _verify(headers, "warc-block-digest", block)
    if headers.get("content-type", "").startswith("application/http"):
        _, record.http_headers, payload = _split_headers(block, strict=False)
    # These records do not contain the full payload, so its declared digest cannot be verified.
    is_partial = (
        record_type == "revisit"
        or "warc-truncated" in headers
        or "warc-segment-number" in headers
    )
    digest = _verify(headers, "warc-payload-digest", None if is_partial else payload)
    record.payload, record.payload_digest = payload, digest


def _verify(
    headers: Mapping[str, str], header_name: str, data: bytes | None
) -> str | None:
    """Return a digest header as hex, or None if absent, verifying it against ``data`` if given."""
    if header_name not in headers:
        return None
    algorithm, _, encoded = headers[header_name].partition(":")
    try:
        actual = hashlib.new(algorithm.lower().replace("-", ""), data or b"").digest()
        if len(encoded) == 2 * len(actual) and "=" not in encoded:
            expected = bytes.fromhex(encoded)
        else:
            expected = base64.b32decode(
                encoded + "=" * (-len(encoded) % 8), casefold=True
            )
    except (ValueError, TypeError) as error:
        raise ArchiveError(f"malformed {header_name}") from error
    if data is not None and expected != actual:
        raise ArchiveError(f"{header_name} does not match")
    return expected.hex()
