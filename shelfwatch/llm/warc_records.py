"""Encode and decode WARC 1.1 records (ISO 28500). Each record is a separate gzip member, to allow random access."""

import base64
import hashlib
import zlib
from typing import NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_END_OF_HEADERS = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Capture(NamedTuple):
    """Metadata for one page fetch. The URI contains no whitespace, and the date is in ISO 8601 format."""

    page_id: int | None
    uri: str
    date: str


class Record(NamedTuple):
    """A decoded WARC record. A revisit has the full payload's size and digest, but not the payload itself."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def encode_record(
    capture: Capture, payload: bytes, original: Capture | None = None
) -> tuple[bytes, str]:
    """Encode a response, or a revisit if ``original`` is given. Return the gzip member and the payload's SHA-1."""
    digest = hashlib.sha1(payload).digest()
    block = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(capture, digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _format_record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = original.uri
        fields["WARC-Refers-To-Date"] = original.date
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_gzip_member(fields, block), digest.hex()


def encode_info(file_name: str, date: str) -> bytes:
    """Encode the ``warcinfo`` record at the start of a WARC file."""
    block = b"software: shelfwatch\r\nformat: WARC File Format 1.1\r\n"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:shelfwatch:archive:{date}:{file_name}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
        "Content-Length": len(block),
    }
    return _encode_gzip_member(fields, block)


def decode_record(gzip_member: bytes) -> Record:
    """Decode a response or revisit. Raises ``ValueError`` on corrupt data or a payload length or digest mismatch."""
    try:
        fields, rest = _split_headers(zlib.decompress(gzip_member, _GZIP_WBITS))
    except zlib.error as error:
        raise ValueError("The record is damaged.") from error
    http_headers, body = _split_headers(rest[: int(fields["Content-Length"])])
    size = int(http_headers["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(body), hashlib.sha1(body).digest()) != (size, digest):
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its headers."
        )
    return Record(
        page_id=_parse_page_id(fields["WARC-Record-ID"]),
        url=fields["WARC-Target-URI"],
        record_type=fields["WARC-Type"],
        refers_to=None if is_response else _parse_page_id(fields["WARC-Refers-To"]),
        payload_bytes=size,
        payload_digest=digest.hex(),
        payload=body if is_response else None,
    )


def _encode_gzip_member(fields: dict, block: bytes) -> bytes:
    return zlib.compress(
        _encode_headers("WARC/1.1", fields) + block + _END_OF_HEADERS,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def _encode_headers(first_line: str, fields: dict) -> bytes:
    return (
        "\r\n".join(
            [first_line, *[f"{name}: {value}" for name, value in fields.items()]]
        ).encode()
        + _END_OF_HEADERS
    )


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, rest = data.partition(_END_OF_HEADERS)
    return (
        dict([line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]]),
        rest,
    )


def _format_record_id(capture: Capture, digest: bytes) -> str:
    page_id = "" if capture.page_id is None else capture.page_id
    return f"<urn:shelfwatch:page:{digest.hex()}:{capture.date}:{page_id}>"


def _parse_page_id(record_id: str) -> int | None:
    page_id = record_id[record_id.rindex(":") + 1 : -1]
    return int(page_id) if page_id else None
