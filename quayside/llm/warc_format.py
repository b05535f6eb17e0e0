"""Serialization and parsing of WARC 1.1 records and their Zstandard container, ``.warc.zst``.

An archive starts with a skippable frame that holds a compression dictionary. Each record is
compressed with that dictionary as a separate frame, so it can be read independently of the others.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from string import punctuation
from urllib.parse import quote

import zstandard

# Constants defined by the WARC and Zstandard specifications.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
EXTENSION_FRAME_MAGIC = 0x184D2A50
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
VERSION_LINE = b"WARC/1.1\r\n"
END_OF_SECTION = b"\r\n\r\n"

_SKIPPABLE_HEADER_FORMAT = "<II"
_SKIPPABLE_HEADER_BYTES = struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
EMPTY_FRAME = struct.pack(_SKIPPABLE_HEADER_FORMAT, EXTENSION_FRAME_MAGIC, 0)

# Training needs several samples, and a dictionary only helps if it is much smaller than its input.
_MIN_SAMPLES = 16
_MIN_DICTIONARY_BYTES = 1024
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 32
_READ_BYTES = 8 << 10


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format: ``sha1:`` followed by uppercase base32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int, payload_digest: str, date: str) -> str:
    """Return a deterministic record id that task retries and revisit records can recompute."""
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {payload_digest} {date}').urn}>"
    )


def build_target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters; use a URN if there is no URL."""
    return quote(url, safe=punctuation) if url else f"urn:page:{page_id}"


def build_page_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    date: str,
    original: tuple[int, str | None] | None,
) -> bytes:
    """Build a response record, or a revisit record if an ``original`` (page id, URL) is given."""
    digest = format_sha1_digest(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page_id, url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(headers, http_headers + payload)
    headers["WARC-Profile"] = REVISIT_PROFILE
    headers["WARC-Refers-To"] = record_id(original[0], digest, date)
    headers["WARC-Refers-To-Target-URI"] = build_target_uri(*original)
    headers["WARC-Refers-To-Date"] = date
    return _serialize_record(headers, http_headers)


def train_dictionary(
    records: Sequence[bytes], max_bytes: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary of at most ``max_bytes`` on one or more records."""
    target_size = sum(map(len, records)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE
    size = max(min(target_size, max_bytes), _MIN_DICTIONARY_BYTES)
    samples = list(records) * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, split_point=1.0, level=level
    )


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of an archive."""
    content = dictionary.as_bytes()
    return (
        struct.pack(_SKIPPABLE_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(content))
        + content
    )


def read_archive(archive: bytes | memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (lowercase keys) and content block. Raise on corrupt input."""
    buffer = bytearray()
    for content in _iter_frames(archive):
        buffer += content
        while (header_end := buffer.find(END_OF_SECTION)) >= 0:
            headers = _parse_header_fields(buffer[:header_end])
            start = header_end + len(END_OF_SECTION)
            end = start + int(headers["content-length"])
            if len(buffer) < end + len(END_OF_SECTION):
                break
            yield headers, bytes(buffer[start:end])
            del buffer[: end + len(END_OF_SECTION)]
    if buffer:
        raise ValueError("The archive ends inside a record.")


def _iter_frames(archive: bytes | memoryview) -> Iterator[bytes]:
    """Yield the decompressed content of each frame. Skippable frames yield empty bytes."""
    decompressor = zstandard.ZstdDecompressor(_read_embedded_dictionary(archive))
    position = 0
    while position < len(archive):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if position == len(archive):
                raise ValueError("The archive ends inside a frame.")
            chunk = archive[position : position + _READ_BYTES]
            parts.append(frame.decompress(chunk))
            position += len(chunk) - len(frame.unused_data)
        yield b"".join(parts)


def _parse_header_fields(header_bytes: bytearray) -> dict[str, str]:
    version, *lines = header_bytes.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("A record does not begin with a WARC version.")
    pairs = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    all_headers = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(f"{name}: {value}" for name, value in all_headers.items())
    return b"".join(
        [VERSION_LINE, header_text.encode(), END_OF_SECTION, block, END_OF_SECTION]
    )


def _read_embedded_dictionary(
    archive: bytes | memoryview,
) -> zstandard.ZstdCompressionDict | None:
    """Return the embedded dictionary, or None. The format allows it to be absent or compressed."""
    magic, size = struct.unpack_from(_SKIPPABLE_HEADER_FORMAT, archive)
    if magic != DICTIONARY_FRAME_MAGIC:
        return None
    content = bytes(archive[_SKIPPABLE_HEADER_BYTES : _SKIPPABLE_HEADER_BYTES + size])
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.decompress(content)
    return zstandard.ZstdCompressionDict(content)
