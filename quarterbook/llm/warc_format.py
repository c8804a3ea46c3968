"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

Headers = Mapping[str, object]

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_LINE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_SHA1 = re.compile(
    r"sha-?1:(?:(?P<base16>[0-9a-f]{40})|(?P<base32>[a-z2-7]{32}))",
    re.IGNORECASE | re.ASCII,
)
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


class MalformedRecordError(ValueError):
    """Raised when the input is not a valid WARC record or HTTP message."""


def sanitize_header_uri(uri: str | None) -> str:
    """Percent-encode control characters and spaces for use in a header. A missing URI becomes ``about:blank``."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), uri or "about:blank")


def parse_sha1_digest(header: str | None) -> str | None:
    """Parse a base16 or base32 SHA-1 digest header into lowercase hex. Return ``None`` for any other digest."""
    match = _SHA1.fullmatch(header or "")
    if not match:
        return None
    return (
        match["base16"].lower()
        if match["base16"]
        else base64.b32decode(match["base32"], casefold=True).hex()
    )


def format_records(
    headers: Headers, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and its continuation records if the block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield _format_record(headers, block)
        return
    origin_id = headers["WARC-Record-ID"]
    yield _format_record({**headers, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin_id}#{segment_number}').urn}>",
            "WARC-Date": headers.get("WARC-Date"),
            "WARC-Target-URI": headers.get("WARC-Target-URI"),
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield _format_record(continuation_headers, block[start : start + segment_bytes])


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped archive. Header names are lowercased."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(archive))
        if archive.startswith(_GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    try:
        for version_line in stream:
            if version_line.isspace():
                continue
            if not version_line.startswith(b"WARC/"):
                raise MalformedRecordError("no WARC version line")
            headers = _parse_headers(iter(lambda: stream.readline().rstrip(_CRLF), b""))
            if not re.fullmatch("[0-9]{1,9}", headers.get("content-length", "")):
                raise MalformedRecordError("no usable Content-Length")
            block = stream.read(int(headers["content-length"]))
            if len(block) < int(headers["content-length"]):
                raise MalformedRecordError("record cut off")
            yield headers, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedRecordError("broken gzip stream") from error


def format_response(headers: Headers, payload: bytes | None, chunk_bytes: int) -> bytes:
    """Serialize an HTTP response with chunked transfer encoding, omitting the body if ``payload`` is ``None``."""
    if payload is None:
        return _format_header_block("HTTP/1.1 200 OK", headers)
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return (
        _format_header_block(
            "HTTP/1.1 200 OK", {**headers, "Transfer-Encoding": "chunked"}
        )
        + body
    )


def parse_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP message into headers and payload, decoding any chunked transfer encoding."""
    header_block, *rest = _BLANK_LINE.split(block, 1)
    headers = _parse_headers(iter(header_block.splitlines()[1:]))
    body = b"".join(rest)
    is_chunked = headers.get("transfer-encoding", "").lower().endswith("chunked")
    return headers, _decode_chunked(body) if is_chunked and body else body


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while size_line := _CHUNK_LINE.match(body, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if not body.startswith(_CRLF, end):
            break
        chunks.append(body[size_line.end() : end])
        offset = end + len(_CRLF)
    raise MalformedRecordError("broken chunked framing")


def _format_record(headers: Headers, block: bytes) -> bytes:
    return (
        _format_header_block("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + 2 * _CRLF
    )


def _format_header_block(start_line: str, headers: Headers) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    headers, name = {}, None
    for line in lines:
        if line.startswith((b" ", b"\t")) and name:
            headers[name] += " " + line.strip().decode(errors="replace")
        else:
            field, _, value = line.partition(b":")
            name = field.strip().lower().decode(errors="replace")
            headers[name] = value.strip().decode(errors="replace")
    return headers
