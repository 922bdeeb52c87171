"""Serialize and parse WARC 1.1 records (ISO 28500). Each record is written as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# Standard WARC profile for a revisit record whose payload duplicates that of another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PLACEHOLDER_URL = "about:blank"
_DOUBLE_CRLF = b"\r\n\r\n"


def _format_sha1(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _digest(content: bytes) -> str:
    return _format_sha1(hashlib.sha1(content).digest())


def _escape_uri(url: str | None) -> str:
    """Format a URL as a header value, percent-encoding spaces and control characters to prevent header injection."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else _PLACEHOLDER_URL
    )


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _build_gzip_member(
    record_type: str, headers: dict[str, object], block: bytes, gzip_level: int
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"".join(
            [b"WARC/1.1", header_text.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF]
        ),
        gzip_level,
        wbits=31,
    )


def build_warcinfo_member(file_name: str, date: str, gzip_level: int) -> bytes:
    """Build the `warcinfo` record that starts a WARC file."""
    headers = {
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        "warcinfo",
        headers,
        b"software: forgelake\r\nformat: WARC File Format 1.1\r\n",
        gzip_level,
    )


def build_page_member(page: dict, copy_index: int, date: str, gzip_level: int) -> bytes:
    """Build a response record, or a revisit if the page has an `original`. `copy_index` gives duplicate rows unique ids."""
    headers = {
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["digest"], date, copy_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_sha1(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % page["size"]
        + _DOUBLE_CRLF
    )
    if (original := page["original"]) is None:
        return _build_gzip_member(
            "response", headers, http_headers + page["payload"], gzip_level
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], page["digest"], date, 0
        ),
        "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member("revisit", headers, http_headers, gzip_level)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream, raising on truncated or corrupt records."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, but found {version[:40]!r}.")
        lines = iter(lambda: stream.readline().strip(), b"")
        fields = (line.partition(b":") for line in lines)
        headers = {
            name.decode().lower(): value.strip().decode() for name, _, value in fields
        }
        record_type = headers["warc-type"]
        record_id = headers["warc-record-id"]
        block = stream.read(int(headers["content-length"]))
        if (
            stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF
            or _digest(block) != headers["warc-block-digest"]
        ):
            raise ValueError(f"The record {record_id} is damaged.")
        if record_type not in ("response", "revisit"):
            continue
        payload = (
            block.partition(_DOUBLE_CRLF)[2] if record_type == "response" else None
        )
        digest = headers["warc-payload-digest"]
        if payload is not None and _digest(payload) != digest:
            raise ValueError(f"The payload of {record_id} does not have its digest.")
        yield {
            "record_id": record_id,
            "record_type": record_type,
            "page_id": (
                int(headers["warc-page-id"]) if "warc-page-id" in headers else None
            ),
            "url": headers["warc-target-uri"],
            "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
            "original_id": headers.get("warc-refers-to"),
            "payload": payload,
        }
