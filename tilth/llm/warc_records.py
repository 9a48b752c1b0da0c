"""Serialization and parsing of WARC 1.1 response and revisit records."""

import re
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_UNKNOWN_URI = "about:blank"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, "
    "payload_digest string, refers_to string, payload binary"
)


def format_record(record: Mapping[str, Any], date: str) -> bytes:
    """Serialize a record with `RECORD_SCHEMA` fields. Revisits have HTTP headers but no body."""
    is_revisit = record["record_type"] == "revisit"
    block = (
        _HTTP_HEAD % record["payload_bytes"] + _BLANK_LINE + (record["payload"] or b"")
    )
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), record["url"] or _UNKNOWN_URI
        ),
        "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{record['refers_to']}>" if is_revisit else None,
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(content: bytes) -> dict[str, Any]:
    """Parse one serialized record into a dict of `RECORD_SCHEMA` fields."""
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields.get("Content-Length", -1))
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError(f"not a whole WARC record: {content[:80]!r}")
    is_revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": fields["WARC-Refers-To"].strip("<>") if is_revisit else None,
        "payload": None if is_revisit else body[:length].partition(_BLANK_LINE)[2],
    }
