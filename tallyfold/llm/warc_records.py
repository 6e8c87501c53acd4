"""Serialize and parse WARC records, one gzip member per record. Writes WARC 1.1."""

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# Standard WARC profile for a revisit whose payload is identical to an earlier capture's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_WBITS = zlib.MAX_WBITS + 16
COMPRESSION_LEVEL = 3
READ_BYTES = 1 << 14


def _encode_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _make_record_id(capture: dict, sha1: bytes) -> str:
    name = f"{capture['page_id']} {capture['date']} {sha1.hex()} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{first_line}\r\n{''.join(lines)}\r\n".encode()


def _parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def serialize_record(capture: dict) -> bytes:
    """Serialize a capture as a response, or as a revisit with no payload if ``original`` is set."""
    sha1 = capture["sha1"]
    original = capture["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture["size"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else capture["payload"]
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(capture, sha1),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _encode_target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{_encode_digest(sha1)}",
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, sha1),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _format_header("WARC/1.1", fields) + block + b"\r\n\r\n",
        COMPRESSION_LEVEL,
        GZIP_WBITS,
    )


def iter_gzip_members(
    file: BinaryIO, start: int, end: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield each member's offset, compressed length and content. ``file`` must be at ``start``."""
    pending = b""
    while start < end:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        parts = []
        bytes_read = 0
        while not decompressor.eof:
            chunk = pending or file.read(READ_BYTES)
            pending = b""
            if not chunk:
                raise ValueError(f"the archive ends within the record at byte {start}")
            parts.append(decompressor.decompress(chunk))
            bytes_read += len(chunk)
        pending = decompressor.unused_data
        yield start, bytes_read - len(pending), b"".join(parts)
        start += bytes_read - len(pending)


def _verify_digest(
    fields: dict[str, str], http_headers: dict[str, str], payload: bytes
) -> str | None:
    """Return the payload digest, verifying it for responses that declare a base32 SHA-1.

    Chunked payloads are not verified because crawlers disagree on which bytes to hash.
    """
    expected = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] != RESPONSE:
        return expected or None
    actual = _encode_digest(hashlib.sha1(payload).digest())
    if (
        len(expected) == len(actual)
        and expected.upper() != actual
        and "transfer-encoding" not in http_headers
    ):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return expected or actual


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("-?[0-9]+", text) else None


def parse_record(data: bytes) -> dict | None:
    """Parse a response or revisit record. Return None for any other record type.

    Raises if the data is not exactly one record, or if the payload does not match its digest.
    """
    fields, body = _parse_header(data)
    content_length = int(fields["content-length"])
    if len(body) < content_length or body[content_length:].strip():
        raise ValueError(
            f"{fields['warc-record-id']} does not exactly fill its gzip member"
        )
    if fields["warc-type"] not in (RESPONSE, REVISIT):
        return None
    is_response = fields["warc-type"] == RESPONSE
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_header(body[:content_length]) if is_http else ({}, body[:content_length])
    )
    url = fields["warc-target-uri"]
    return {
        "page_id": _parse_int(fields.get("page-id")),
        "url": (
            url[1:-1] if data.startswith(b"WARC/1.0") and url.startswith("<") else url
        ),
        "captured_at": datetime.fromisoformat(fields["warc-date"]),
        "record_type": fields["warc-type"],
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": (
            len(payload)
            if is_response
            else _parse_int(http_headers.get("content-length"))
        ),
        "payload_digest": _verify_digest(fields, http_headers, payload),
        "payload": payload if is_response else None,
    }
