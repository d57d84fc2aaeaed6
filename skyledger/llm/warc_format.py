"""WARC 1.1 records (ISO 28500), each in its own gzip member so that it can be read by offset."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 1 << 16


def encode_record(page: dict) -> bytes:
    """Encode a page as a gzipped response, or as a revisit with no payload if `original` is set."""
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}"
    )
    original = page["original"]
    block = http_headers.encode() + _BLANK_LINE + (b"" if original else page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_urn(page["record_id"]),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), page["url"]
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _format_urn(original["record_id"])
        headers["WARC-Refers-To-Page-ID"] = original["page_id"]
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return gzip.compress(record, compresslevel=4, mtime=0)


def decode_record(record: bytes) -> dict | None:
    """Parse a response or revisit, or return None for other types. Raise ValueError if corrupt."""
    raw_headers, _, rest = record.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    block = rest.removesuffix(_BLANK_LINE)
    if not raw_headers.startswith(b"WARC/") or headers.get("content-length") != str(
        len(block)
    ):
        raise ValueError("A gzip member is not one whole WARC record.")
    if headers.get("warc-type") not in ("response", "revisit"):
        return None

    http_headers, _, payload = block.partition(_BLANK_LINE)
    declared_digest = re.fullmatch(
        "sha256:([0-9a-f]{64})", headers.get("warc-payload-digest", "")
    )
    if headers["warc-type"] == "response":
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if declared_digest and declared_digest[1] != digest:
            raise ValueError(
                f"The payload of {headers['warc-record-id']} fails its digest."
            )
    else:
        size = _number(_parse_headers(http_headers), "content-length")
        digest = declared_digest and declared_digest[1]
        payload = None
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "url": headers["warc-target-uri"],
        "timestamp": re.sub(r"\D", "", headers["warc-date"]),
        "page_id": _number(headers, "warc-page-id"),
        "refers_to": _number(headers, "warc-refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each member's offset, compressed length and content, buffering one member at a time."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise ValueError(
                    f"An archive ends within the record at offset {offset}."
                )
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _number(headers: dict[str, str], name: str) -> int | None:
    return int(headers[name]) if name in headers else None


def _format_urn(record_id: bytes) -> str:
    return f"<{uuid.UUID(bytes=record_id, version=3).urn}>"
