"""Encode and decode WARC 1.1 records (ISO 28500), gzipped individually for random access."""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
COMPRESSION_LEVEL = 4

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 1 << 15
_HEADER_TERMINATOR = b"\r\n\r\n"
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class WarcRecord:
    """A record's WARC ``headers``, keyed by lowercase name, and its ``payload`` (the HTTP body)."""

    headers: dict[str, str]
    payload: bytes

    def number(self, name: str) -> int | None:
        """Return a header's value as an integer, or None if the header is missing."""
        return int(self.headers[name]) if name in self.headers else None


def record_id(key: str) -> str:
    """Return a deterministic WARC record id derived from ``key``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, key).urn}>"


def encode_target_uri(url: str | None) -> str:
    """Make a URL header-safe by percent-encoding line breaks, spaces and non-ASCII characters."""
    return quote(url, safe=_URL_SAFE_CHARS) if url else UNKNOWN_URL


def encode_record(
    headers: dict[str, object], payload: bytes, payload_length: int
) -> bytes:
    """Encode an HTTP response as a WARC record in a single gzip member.

    ``payload_length`` sets the HTTP Content-Length, even for a revisit, whose ``payload`` is empty.
    """
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (payload_length, payload)
    )
    content_headers = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    fields = (
        f"{name}: {value}"
        for name, value in (headers | content_headers).items()
        if value is not None
    )
    header_bytes = "\r\n".join(["WARC/1.1", *fields]).encode()
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            header_bytes + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR
        )
        + compressor.flush()
    )


def decode_record(member: bytes | memoryview) -> WarcRecord:
    """Decode one gzip member. Raise ``ValueError`` on a bad checksum, length or payload digest."""
    try:
        header_bytes, _, body = zlib.decompress(member, _GZIP_WBITS).partition(
            _HEADER_TERMINATOR
        )
    except zlib.error as error:
        raise ValueError(f"damaged gzip member: {error}") from error
    version, *fields = header_bytes.decode().split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (f.partition(":") for f in fields)
    }
    content_length = int(headers.get("content-length", -1))
    if (
        not version.startswith("WARC/")
        or content_length < 0
        or body[content_length:] != _HEADER_TERMINATOR
    ):
        raise ValueError("not one whole WARC record")
    payload = body[:content_length].partition(_HEADER_TERMINATOR)[2]
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    can_verify_digest = headers.get("warc-type") == "response" and algorithm == "sha256"
    if can_verify_digest and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("the payload does not match its digest")
    return WarcRecord(headers, payload)


def split_members(file: BinaryIO) -> Iterator[bytes]:
    """Yield each gzip member in a file. Raise ``ValueError`` if one is corrupt or truncated."""
    buffer = b""
    while buffer := buffer or file.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_READ_CHUNK_BYTES)):
                raise ValueError("the last gzip member is cut off")
            try:
                decompressor.decompress(buffer)
            except zlib.error as error:
                raise ValueError(f"damaged gzip member: {error}") from error
            parts.append(buffer[: len(buffer) - len(decompressor.unused_data)])
            buffer = decompressor.unused_data
        yield b"".join(parts)
