"""Encoding and decoding of WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
# Placeholder for null URLs, since response records require a target URI.
NO_URL = "urn:x-unknown:url"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 1 << 16
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def _target_uri(url: str | None) -> str:
    return (
        NO_URL
        if url is None
        else _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)
    )


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _parse_header_fields(block: bytes) -> dict[str, str]:
    lines = block.decode(errors="replace").split("\r\n")[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def encode(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
    date: str,
    level: int,
) -> bytes:
    """Encode a response record, or a revisit with no payload if ``original`` (``page_id`` and ``url``) is given."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n",
        level,
        _GZIP_WBITS,
    )


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. Revisit records have no payload, only its declared size and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    stated_bytes: int | None
    stated_digest: str | None
    payload: bytes | None

    @classmethod
    def parse(cls, data: bytes) -> Record:
        warc_header, _, body = data.partition(b"\r\n\r\n")
        fields = _parse_header_fields(warc_header)
        if not warc_header.startswith(b"WARC/") or len(body) < int(
            fields["content-length"]
        ):
            raise ValueError("Not a whole WARC record")
        payload = body[: int(fields["content-length"])]
        http_header = b""
        if fields.get("content-type", "").startswith("application/http"):
            http_header, _, payload = payload.partition(b"\r\n\r\n")
        is_revisit = fields["warc-type"] == REVISIT
        url = fields.get("warc-target-uri", NO_URL)
        digest = fields.get("warc-payload-digest", "")
        return cls(
            _parse_optional_int(fields.get("warc-page-id")),
            None if url == NO_URL else url,
            fields["warc-type"],
            _parse_optional_int(fields.get("warc-refers-to-page-id")),
            (
                _parse_optional_int(
                    _parse_header_fields(http_header).get("content-length")
                )
                if is_revisit
                else len(payload)
            ),
            digest.removeprefix("sha256:") if digest.startswith("sha256:") else None,
            None if is_revisit else payload,
        )

    @classmethod
    def decode(cls, member: bytes | memoryview) -> Record:
        return cls.parse(zlib.decompress(member, _GZIP_WBITS))


def scan_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, length, record) for each record in an archive, keeping one record in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_CHUNK_BYTES)):
                raise ValueError(f"The archive ends within the record at byte {offset}")
            parts.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, Record.parse(b"".join(parts))
        offset += length
