"""Build and parse WARC 1.1 records. Each record is a separate gzip member, so it can be read by byte range."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from datetime import UTC, datetime
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


class Capture(NamedTuple):
    """A single fetch of a page. ``digest`` is the hex-encoded SHA-256 of its payload."""

    page_id: int | None
    uri: str
    digest: str

    def record_id(self) -> str:
        return _record_id(f"{self.page_id} {self.uri} {self.digest}")


class Record(NamedTuple):
    """A parsed response or revisit record. A revisit has an empty ``payload`` and refers to the ``original`` capture."""

    capture: Capture
    payload: bytes
    original: Capture | None


def target_uri(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters for a header. A null or empty URL becomes "about:blank"."""
    return quote(url, safe=punctuation) if url else "about:blank"


def build_info_record(file_name: str, captured_at: datetime) -> bytes:
    """Build the ``warcinfo`` record written at the start of an archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name} {captured_at}"),
        "WARC-Date": _format_warc_date(captured_at),
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: trowel\r\nformat: WARC File Format 1.1\r\n"
    )


def build_capture_record(
    capture: Capture, payload: bytes, original: Capture | None, captured_at: datetime
) -> bytes:
    """Build a response record containing ``payload``, or a revisit with only HTTP headers if ``original`` is given."""
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id(),
        "WARC-Date": _format_warc_date(captured_at),
        "WARC-Target-URI": capture.uri,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": headers["WARC-Date"],
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    return _build_gzip_member(
        headers, http_header + _BLANK_LINE + (b"" if original else payload)
    )


def parse_record(gzip_member: bytes) -> Record:
    """Parse a response or revisit record. Raises ValueError if a response's payload does not match its digest."""
    header_bytes, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    payload = body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")

    def parse_capture(prefix: str) -> Capture:
        page_id = headers.get(f"{prefix}-Page-ID")
        return Capture(
            page_id and int(page_id), headers[f"{prefix}-Target-URI"], digest
        )

    if headers["WARC-Type"] == REVISIT:
        return Record(parse_capture("WARC"), payload, parse_capture("WARC-Refers-To"))
    if hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not have its digest."
        )
    return Record(parse_capture("WARC"), payload, None)


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    header_bytes = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )
