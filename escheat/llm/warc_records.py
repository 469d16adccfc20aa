"""Encode and decode WARC 1.1 records. Each record is a separate gzip member, which allows random access by offset."""

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Constants defined by the WARC standard.
VERSION = "WARC/1.1"
HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BLANK_LINE = b"\r\n\r\n"
CAPTURE_TYPES = ("response", "revisit")

PLACEHOLDER_URL = "about:invalid"
_GZIP_WBITS = 31
_READ_BYTES = 16_384


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(capture: Mapping) -> str:
    return quote(capture["url"] or PLACEHOLDER_URL, safe=string.punctuation)


def _record_id(capture: Mapping, digest: str) -> str:
    name = f"{_target_uri(capture)} {capture['date']} {capture['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_headers(start_line: str, headers: Mapping) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def encode_record(
    capture: Mapping, payload: bytes, original: Mapping | None = None
) -> bytes:
    """Encode a gzipped response record or, if ``original`` is given, a revisit record that omits the payload.

    A capture has a ``page_id``, a ``url`` and an ISO 8601 ``date``.
    """
    digest = payload_digest(payload)
    block = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": capture["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    header_bytes = _encode_headers(
        VERSION, headers | {"Content-Type": HTTP_RESPONSE, "Content-Length": len(block)}
    )
    return zlib.compress(header_bytes + block + BLANK_LINE, wbits=_GZIP_WBITS)


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _parse_payload_digest(headers: Mapping[str, str]) -> str | None:
    """Return the record's declared SHA-1 payload digest in Base32, converting from hex if needed."""
    algorithm, _, value = headers.get("warc-payload-digest", "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32encode(bytes.fromhex(value)).decode()
        if len(value) == 40
        else value.upper()
    )


def decode_record(record: bytes) -> dict | None:
    """Parse an uncompressed record. Return None if it is not a capture, e.g. a request or metadata record.

    A response's length and digest are computed from its payload as stored. Tools differ on what they hash when the
    payload has a transfer encoding, so the declared digest is not verified then. Fields a revisit omits are None.

    Raises:
        ValueError: the record doesn't match its declared length, or its payload doesn't match the declared digest.
    """
    headers, body = _split_headers(record)
    length = int(headers["content-length"])
    if body[length:] != BLANK_LINE:
        raise ValueError(
            f"record {headers['warc-record-id']} is not as long as it says"
        )
    if headers["warc-type"] not in CAPTURE_TYPES:
        return None
    is_response = headers["warc-type"] == "response"
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers, payload = (
        _split_headers(body[:length]) if is_http else ({}, body[:length])
    )
    digest = _parse_payload_digest(headers)
    if is_response and digest is None:
        digest = payload_digest(payload)
    elif (
        is_response
        and "transfer-encoding" not in http_headers
        and payload_digest(payload) != digest
    ):
        raise ValueError(
            f"the payload of record {headers['warc-record-id']} doesn't have its digest"
        )
    url = headers["warc-target-uri"]
    if record.startswith(b"WARC/1.0"):
        url = url.removeprefix("<").removesuffix(">")
    return {
        "page_id": _parse_int64(headers.get("warc-page-id")),
        "url": None if url == PLACEHOLDER_URL else url,
        "date": headers["warc-date"],
        "record_type": headers["warc-type"],
        "refers_to": _parse_int64(headers.get("warc-refers-to-page-id")),
        "payload_bytes": (
            len(payload)
            if is_response
            else _parse_int64(http_headers.get("content-length"))
        ),
        "payload_digest": digest,
        "payload_record": headers.get("warc-refers-to", headers["warc-record-id"]),
        "payload": payload if is_response else None,
    }


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each member of a gzip stream."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := pending or stream.read(_READ_BYTES)):
                raise ValueError(f"the record at offset {offset} is cut short")
            parts.append(decompressor.decompress(chunk))
            pending = decompressor.unused_data
            length += len(chunk) - len(pending)
        yield offset, length, b"".join(parts)
        offset += length
