"""Record parsing and serialization for ARC (versions 1 and 2) and WARC 1.1 web archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# Record header patterns for each ARC version. Old crawlers left spaces in URLs, so the URL is
# everything before the other fields.
_URL_IP_DATE_TYPE = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<type>\S+)"
_CODE_CHECKSUM_LOCATION_OFFSET_FILE = rb"\S+ \S+ \S+ \S+ \S+"
_LENGTH = rb"(?P<length>\d{1,12})\r?\n"
_ARC_HEADERS = {
    1: re.compile(b" ".join([_URL_IP_DATE_TYPE, _LENGTH])),
    2: re.compile(
        b" ".join([_URL_IP_DATE_TYPE, _CODE_CHECKSUM_LOCATION_OFFSET_FILE, _LENGTH])
    ),
}
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_NOT_IN_URI = re.compile(rb"[^\x21-\x7e]")
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 20
# The media type of a block that holds an HTTP response.
HTTP_RESPONSE = "application/http; msgtype=response"
# The standard WARC profile for a revisit record with an identical payload.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record mapped to WARC fields.

    Attributes:
        file: The source ARC file.
        offset: The record's byte offset in the decompressed file.
        record_type: ``warcinfo`` for the version block, ``response`` for an HTTP response,
            ``resource`` for other content, and ``metadata`` for unparseable bytes.
        url: The URL, with spaces and other invalid bytes percent-encoded.
        ip: The server's IP address.
        date: The timestamp in WARC format, or the Unix epoch if it cannot be parsed.
        content_type: The media type of ``http_headers`` and ``payload`` together.
        http_headers: The response's status line, headers and terminating blank line.
        payload: The content after the HTTP headers.
        truncated: Whether the file ended before the declared length.
    """

    file: str
    offset: int
    record_type: str
    url: str | None = None
    ip: str | None = None
    date: str = "1970-01-01T00:00:00Z"
    content_type: str = "application/octet-stream"
    http_headers: bytes = b""
    payload: bytes = b""
    truncated: bool = False

    @property
    def record_id(self) -> str:
        """A deterministic record id, stable across conversions."""
        name = f"{self.file}#{self.offset} {self.date} {self.url}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def as_warc(self) -> bytes:
        """Serialize as a WARC record with the full content."""
        is_capture = self.record_type in ("response", "resource")
        target_fields = self._target_fields(digest(self.payload)) if is_capture else {}
        return self._written(
            self.record_type, target_fields, self.http_headers + self.payload
        )

    def as_revisit(self, original: ArcRecord, payload_digest: str) -> bytes:
        """Serialize as a WARC revisit of ``original``. Neither record needs its payload loaded."""
        revisit_fields = {
            **self._target_fields(payload_digest),
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.url,
            "WARC-Refers-To-Date": original.date,
        }
        return self._written("revisit", revisit_fields, self.http_headers)

    def _target_fields(self, payload_digest: str) -> dict[str, str | None]:
        return {
            "WARC-Target-URI": self.url,
            "WARC-IP-Address": self.ip,
            "WARC-Payload-Digest": payload_digest,
        }

    def _written(
        self, record_type: str, extra_fields: Mapping[str, str | None], block: bytes
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self.record_id,
            "WARC-Date": self.date,
            **extra_fields,
            "WARC-Truncated": self.truncated and "unspecified",
            "WARC-Block-Digest": digest(block),
            "Content-Type": self.content_type,
            "Content-Length": str(len(block)),
        }
        header = "".join(
            f"{name}: {value}\r\n" for name, value in fields.items() if value
        )
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def digest(content: bytes) -> str:
    """Return the Base32 SHA-1 digest with the ``sha1:`` prefix used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def iter_arc_records(file: str, content: bytes) -> Iterator[ArcRecord]:
    """Yield the records of an ARC file, which may be gzipped or a concatenation of several files.

    A version block sets the format of subsequent header lines, and each header's declared length
    determines where the next record starts. Unparseable lines are preserved as a separate record.
    """
    stream = _open_stream(content)
    version = 1
    offset = 0
    unparsed_lines = []
    for line in stream:
        versions = (2, 1) if line.startswith(b"filedesc:") else (version,)
        matches = (
            (candidate, _ARC_HEADERS[candidate].fullmatch(line))
            for candidate in versions
        )
        version, header = next((pair for pair in matches if pair[1]), (version, None))
        if header:
            yield from _wrap_unparsed_lines(file, offset, unparsed_lines)
            body = _read(stream, int(header["length"]))
            unparsed_lines = []
            yield _parse_arc_record(file, offset, header, body)
            offset += len(body)
        elif unparsed_lines or line.strip():
            unparsed_lines.append(line)
        offset += len(line)
    yield from _wrap_unparsed_lines(file, offset, unparsed_lines)


def iter_warc_records(
    file: str, content: bytes
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in a WARC file, with field names lowercased."""
    stream = _open_stream(content)
    for line in filter(bytes.strip, stream):
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{file} has {line[:40]!r} where a WARC record should begin."
            )
        fields = {}
        while field := stream.readline().strip():
            name, _, value = field.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, _read(stream, int(fields.get("content-length", 0)))


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. Non-HTTP content is returned as payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HTTP_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _parse_arc_record(
    file: str, offset: int, header: re.Match, body: bytes
) -> ArcRecord:
    url, ip, content_type = (
        _percent_encode(header[name]) for name in ("url", "ip", "type")
    )
    http_headers, payload = split_http(body)
    if url.startswith("filedesc:"):
        record_type = "warcinfo"
    elif http_headers:
        record_type = "response"
        content_type = HTTP_RESPONSE
    else:
        record_type = "resource"
    date = _to_warc_date(header["date"].decode())
    truncated = len(body) < int(header["length"])
    ip = None if ip in ("-", "0") else ip
    return ArcRecord(
        file,
        offset,
        record_type,
        url,
        ip,
        date,
        content_type,
        http_headers,
        payload,
        truncated,
    )


def _wrap_unparsed_lines(
    file: str, end_offset: int, lines: list[bytes]
) -> Iterator[ArcRecord]:
    if lines:
        content = b"".join(lines)
        yield ArcRecord(file, end_offset - len(content), "metadata", payload=content)


def _to_warc_date(digits: str) -> str:
    """Convert YYYYMMDDhhmmss to a WARC date. Early crawlers may omit seconds or add fractions."""
    digits = digits.ljust(14, "0")
    try:
        timestamp = datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))
        )
    except ValueError:
        return ArcRecord.date
    return f"{timestamp.isoformat()}Z"


def _percent_encode(field: bytes) -> str:
    return _NOT_IN_URI.sub(lambda match: b"%%%02X" % match[0][0], field).decode()


def _open_stream(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        return io.BufferedReader(gzip.GzipFile(fileobj=stream), _READ_BYTES)
    return stream


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot force a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
