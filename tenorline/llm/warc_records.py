"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import json
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Placeholders for pages without a URL or date, since WARC records require both.
NO_URL = "about:blank"
NO_DATE = "1970-01-01T00:00:00Z"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_info_record(file_name: str, first_record: bytes) -> bytes:
    """Build a file's leading warcinfo record. Its id is derived from the file name and first page record."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, digest(first_record)),
        "WARC-Date": NO_DATE,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: tenorline\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: dict, payload: bytes, occurrence: int, refers_to: dict | None
) -> bytes:
    """Build a response record, or a revisit record if the ``refers_to`` page stores the payload.

    ``occurrence`` gives duplicate pages distinct record ids.
    """
    payload_digest = digest(payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": _record_id(page, payload_digest, occurrence),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": payload_digest,
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if not refers_to:
        return _serialize_record(fields, http_header.encode() + payload)
    revisit_fields = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Truncated": "length",
        "WARC-Refers-To": _record_id(refers_to, payload_digest, 0),
        "WARC-Refers-To-Target-URI": _encode_target_uri(refers_to),
        "WARC-Refers-To-Date": refers_to["date"],
        "Refers-To-Page-ID": refers_to["id"],
    }
    return _serialize_record(fields | revisit_fields, http_header.encode())


def read_pages(file: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of a gzipped archive, verifying their block digests."""
    with gzip.GzipFile(fileobj=file, mode="rb") as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/1."):
                raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
            fields = _parse_header_fields(
                b"".join(iter(lambda: stream.readline() or b"\r\n", b"\r\n"))
            )
            block = stream.read(int(fields["content-length"]))
            if (
                stream.read(4) != b"\r\n\r\n"
                or digest(block) != fields["warc-block-digest"]
            ):
                raise ValueError(f"Record {fields['warc-record-id']} is damaged")
            if fields["warc-type"] in ("response", "revisit"):
                yield _parse_page(fields, block)


def _parse_page(fields: dict[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": fields["warc-target-uri"],
        "date": fields["warc-date"],
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "refers_to": refers_to,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": int(_parse_header_fields(http_header)["content-length"]),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        "payload": payload if fields["warc-type"] == "response" else None,
    }


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode().split("\r\n"))
    return {name.lower(): value.strip() for name, _, value in lines}


def _serialize_record(fields: dict, block: bytes) -> bytes:
    fields = fields | {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n",
        compresslevel=6,
        mtime=0,
    )


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(key_parts))}>"


def _encode_target_uri(page: dict) -> str:
    """Percent-encode the page URL so that whitespace and control characters cannot break the header."""
    return quote(page["url"] or NO_URL, safe=string.punctuation)
