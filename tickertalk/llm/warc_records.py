"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
# WARC profile for a revisit record whose payload is identical to that of another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Page(NamedTuple):
    page_id: int
    url: str | None

    def target(self) -> str:
        """Return the URL with whitespace and control characters percent-encoded to prevent header injection."""
        return _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), self.url or _PLACEHOLDER_URL
        )


class Capture(NamedTuple):
    """A page read from an archive. A revisit has no `payload`, but reports the original's length and digest."""

    page_id: int
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None
    url: str | None
    payload: bytes | None


def build_warcinfo_record(file_stem: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_stem, date),
        "WARC-Date": date,
    }
    block = _encode_headers(
        {"software": "tickertalk", "format": "WARC File Format 1.1"}
    )
    return _build_gzip_member(
        {**headers, "Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    page: Page, payload: bytes, original: Page | None, date: str
) -> bytes:
    """Build a response record, or a revisit of an `original` with the same payload. Headers are deterministic."""
    digest = _digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page.page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original.page_id, digest, date),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_headers = _encode_headers(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    return _build_gzip_member(
        headers,
        b"".join(
            [
                b"HTTP/1.1 200 OK\r\n",
                http_headers,
                b"\r\n",
                b"" if original else payload,
            ]
        ),
    )


def read_captures(stream: BinaryIO) -> Iterator[Capture]:
    """Yield the pages in a decompressed WARC stream. Raise `ValueError` on a truncated record or digest mismatch."""
    while version := stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, headers[name] = line.decode().partition(": ")
        block = stream.read(int(headers.get("Content-Length", 0)))
        if (version, stream.read(4), headers.get("WARC-Block-Digest")) != (
            _VERSION,
            _BLANK_LINE,
            _digest(block),
        ):
            raise ValueError(f"damaged record {headers.get('WARC-Record-ID')}")
        if headers["WARC-Type"] != "warcinfo":
            yield _parse_capture(headers, block)


def _parse_capture(headers: Mapping[str, str], block: bytes) -> Capture:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_revisit = headers["WARC-Type"] == "revisit"
    digest = headers["WARC-Payload-Digest"]
    url = headers["WARC-Target-URI"]
    if not is_revisit and _digest(payload) != digest:
        raise ValueError(f"damaged payload in record {headers['WARC-Record-ID']}")
    return Capture(
        page_id=int(headers["Page-ID"]),
        payload_bytes=(
            int(http_headers.rpartition(b"Content-Length: ")[2])
            if is_revisit
            else len(payload)
        ),
        payload_digest=base64.b32decode(digest.removeprefix("sha1:")).hex(),
        record_type=headers["WARC-Type"],
        refers_to=int(headers["Refers-To-Page-ID"]) if is_revisit else None,
        url=None if url == _PLACEHOLDER_URL else url,
        payload=None if is_revisit else payload,
    )


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    header_bytes = _encode_headers(
        {**headers, "WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    )
    return zlib.compress(
        b"".join([_VERSION, header_bytes, b"\r\n", block, _BLANK_LINE]),
        level=4,
        wbits=_GZIP_WBITS,
    )


def _encode_headers(headers: Mapping[str, object]) -> bytes:
    return "".join([f"{name}: {value}\r\n" for name, value in headers.items()]).encode()


def _digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, ' '.join(map(str, parts))).urn}>"
