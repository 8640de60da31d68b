"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Extension header that links a record to its source row.
PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive fails length, digest or manifest validation."""


class Page(NamedTuple):
    """The ID and URL that identify a captured page. Either may be ``None``."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL, percent-encoded to printable ASCII so it is safe to use in a header."""
        return quote(self.url or "about:blank", safe=string.punctuation)


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, prefixed with ``sha1:``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warcinfo_record(archive_id: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, archive_id),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: recordflow\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page, payload: bytes, date: str, original: Page | None = None
) -> bytes:
    """Build a response record, or a revisit record without the payload if ``original`` is set."""
    payload_digest = digest(payload)
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _make_record_id(date, *page, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if page.page_id is not None:
        headers[PAGE_ID_FIELD] = str(page.page_id)
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_header = http_header % len(payload) + _BLANK_LINE
    if original is None:
        return _serialize_record(headers, http_header + payload)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(date, *original, payload_digest),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(headers, http_header)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's headers (lowercase keys) and any response payload, verifying digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {version[:20]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise CorruptArchiveError(
                f"record {headers.get('warc-record-id')} is cut off"
            )
        _verify_digest(headers, "warc-block-digest", block)
        payload = None
        if headers.get("warc-type") == "response":
            payload = block.partition(_BLANK_LINE)[2]
            _verify_digest(headers, "warc-payload-digest", payload)
        yield headers, payload


def _verify_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    if name in headers and headers[name] != digest(content):
        raise CorruptArchiveError(
            f"record {headers.get('warc-record-id')} has a wrong {name}"
        )


def _make_record_id(*key_parts: str | int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _serialize_record(headers: dict[str, str], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{key}: {value}" for key, value in headers.items())]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
