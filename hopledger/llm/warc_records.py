"""Serialize and parse individual WARC 1.1 records (ISO 28500), and build their CDXJ index lines."""

import json
import zlib
from base64 import b32encode
from datetime import datetime
from hashlib import sha1
from string import punctuation
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from hopledger.llm.zip_directory import GZIP, ArchiveError

HEADER_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_OR_ZLIB_WBITS = 47
COMPRESSION_LEVEL = 1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_page_record(page: dict[str, Any], captured_at: datetime) -> bytes:
    """Serialize a page as one gzip member: a revisit record without payload if it has an `original`, else a response."""
    digest = b32encode(page["digest"]).decode()
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": headers["WARC-Date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    record = (
        _serialize_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + HEADER_END
    )
    return zlib.compress(record, COMPRESSION_LEVEL, GZIP)


def build_index_line(
    page: dict[str, Any], captured_at: datetime, filename: str, offset: int, length: int
) -> str:
    """Build the CDXJ line for a page's record. Lines sort by reversed host (top-level domain first), then by path."""
    uri = _encode_uri(page["url"])
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    mime = "warc/revisit" if page["original"] else "text/html"
    fields = {
        "url": uri,
        "mime": mime,
        "status": 200,
        "digest": f"sha1:{b32encode(page['digest']).decode()}",
    }
    location = {"filename": filename, "offset": offset, "length": length}
    return f"{','.join(reversed(host.split('.')))})/{path} {captured_at:%Y%m%d%H%M%S} {json.dumps(fields | location)}\n"


def parse_record(raw_record: bytes) -> dict[str, Any]:
    """Parse one record, compressed or not. A revisit record has no payload but declares its length and digest.

    Other payloads are decoded from HTTP chunking and compression before their length and digest are computed.
    """
    try:
        record = (
            zlib.decompress(raw_record, GZIP)
            if raw_record.startswith(GZIP_MAGIC)
            else raw_record
        )
        headers, remainder = _split_headers_and_body(record)
        block = remainder[: int(headers["content-length"])]
        if not record.startswith(b"WARC/") or len(block) != int(
            headers["content-length"]
        ):
            raise ValueError("it is not a whole WARC record")
        http_headers, body = (
            _split_headers_and_body(block)
            if headers.get("content-type", "").startswith("application/http")
            else ({}, block)
        )
        if headers["warc-type"] == "revisit":
            payload, size = None, _parse_optional_int(
                http_headers.get("content-length")
            )
            digest = (
                headers.get("warc-payload-digest", "").partition("sha1:")[2] or None
            )
        else:
            payload = _decode_http_body(body, http_headers)
            size, digest = len(payload), b32encode(sha1(payload).digest()).decode()
    except (KeyError, ValueError, zlib.error) as error:
        raise ArchiveError(f"damaged record: {error}") from error
    return {
        "page_id": _parse_optional_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "record_type": headers["warc-type"],
        "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _serialize_headers(start_line: str, headers: dict[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + HEADER_END


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(HEADER_END)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None


def _decode_http_body(body: bytes, http_headers: dict[str, str]) -> bytes:
    if http_headers.get("transfer-encoding", "").lower() == "chunked":
        chunks, pos = [], 0
        while size := int(
            body[pos : (start := body.index(b"\r\n", pos) + 2)].partition(b";")[0], 16
        ):
            chunks.append(body[start : start + size])
            pos = start + size + 2
        body = b"".join(chunks)
    is_compressed = body and http_headers.get("content-encoding", "").lower() in (
        "gzip",
        "deflate",
    )
    return zlib.decompress(body, GZIP_OR_ZLIB_WBITS) if is_compressed else body
