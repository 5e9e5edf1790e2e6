"""Serialize pages as WARC 1.1 records and parse them back.

A ``response`` record holds an HTTP response with the page as its payload. A ``revisit`` record
holds only the HTTP headers, and refers to the response with the same payload.
"""

import base64
import hashlib
import string
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)

# Constants defined by the WARC and HTTP standards.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCK_TYPE = "application/http; msgtype=response"
_BLANK_LINE = b"\r\n\r\n"

# Placeholder for a missing URL, because WARC-Target-URI is required.
_NO_URL = "urn:talkmart:no-url"


def record_id(page_id: int | None, variant: int, copy: int) -> str:
    """Build a page's record id. ``variant`` and ``copy`` distinguish pages with the same id."""
    return f"<urn:talkmart:page:{'' if page_id is None else page_id}:{variant % 2**64:016x}:{copy}>"


def format_record(page: Mapping[str, Any], date: str) -> bytes:
    """Serialize a page as a revisit record if it has an ``original``, otherwise as a response."""
    block = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": page["payload_bytes"],
        },
    )
    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": record_id(page["page_id"], page["variant"], page["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _NO_URL, safe=string.punctuation),
        "WARC-Payload-Digest": _format_digest(page["sha1"]),
    }
    if original := page["original"]:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = record_id(
            original["page_id"], original["variant"], copy=1
        )
    else:
        block += page["payload"]
    fields |= {"Content-Type": _BLOCK_TYPE, "Content-Length": len(block)}
    return b"".join((_format_header(_VERSION, fields), block, _BLANK_LINE))


def parse_record(data: bytes, offset: int) -> dict[str, Any]:
    """Parse the record at ``offset`` into a ``SCHEMA`` row. Raise on a payload digest mismatch."""
    fields, block_start = _parse_header(data, offset)
    http_fields, payload_start = _parse_header(data, block_start)
    payload = None
    if fields["WARC-Type"] == "response":
        payload = data[payload_start : block_start + int(fields["Content-Length"])]
        if (
            _format_digest(hashlib.sha1(payload).digest())
            != fields["WARC-Payload-Digest"]
        ):
            raise ValueError(
                f"The payload of {fields['WARC-Record-ID']} has another digest."
            )
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "url": (
            None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"]
        ),
        "refers_to": (
            _parse_page_id(fields["WARC-Refers-To"])
            if "WARC-Refers-To" in fields
            else None
        ),
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload,
    }


def _parse_page_id(identifier: str) -> int | None:
    digits = identifier.split(":")[-3]
    return int(digits) if digits else None


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _format_header(first_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = [first_line, *[f"{name}: {value}" for name, value in fields.items()]]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(data: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = data.index(_BLANK_LINE, offset)
    _first_line, *lines = data[offset:end].decode().split("\r\n")
    return dict([line.split(": ", 1) for line in lines]), end + len(_BLANK_LINE)
