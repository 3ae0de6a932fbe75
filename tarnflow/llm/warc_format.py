"""Read and write WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "refers_to_record string, payload binary"
)

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_DEFAULT_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_UNSAFE_HEADER_CHARS = re.compile("[\x00-\x20\x7f]")


def compress(content: bytes, level: int) -> bytes:
    """Compress content into one gzip member. It has no timestamp, so output is deterministic."""
    return zlib.compress(content, level, _GZIP_WBITS)


def decompress(member: bytes) -> bytes:
    """Decompress one gzip member, raising an error if it is corrupt."""
    return zlib.decompress(member, _GZIP_WBITS)


def members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, length and content, keeping one in memory at a time."""
    bytes_read, pending = 0, b""
    while True:
        offset = bytes_read - len(pending)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            if not pending:
                pending = file.read(2**15)
                bytes_read += len(pending)
            if not pending:
                if chunks:
                    raise EOFError(
                        f"The archive ends within the record at byte {offset}"
                    )
                return
            chunks.append(decompressor.decompress(pending))
            pending = decompressor.unused_data
        yield offset, bytes_read - len(pending) - offset, b"".join(chunks)


def _format_target_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url or _DEFAULT_URL)


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def format_record(page: dict[str, Any], captured_at: str) -> bytes:
    """Serialize a page as a response, or as a revisit without payload if it has an ``original``."""
    payload = page["payload"]
    original = page["original"]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if original else payload)
    )
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": captured_at,
        }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def parse_record(record: bytes) -> tuple:
    """Parse a record into a ``RECORD_SCHEMA`` row, stripping HTTP headers from the payload."""
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    split_lines = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in split_lines}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("A gzip member does not hold exactly one WARC record")
    payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    url = headers.get("warc-target-uri")
    page_id = headers.get("page-id")
    return (
        headers.get("warc-record-id"),
        headers.get("warc-type"),
        int(page_id) if page_id else None,
        None if url == _DEFAULT_URL else url,
        headers.get("warc-date"),
        headers.get("warc-refers-to"),
        payload,
    )
