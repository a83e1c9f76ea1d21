"""Read and write WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from doorknock.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
# Archives store HTTP headers verbatim, and some servers end lines with a bare LF instead of CRLF.
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_READ_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 26
# Standard profile URI for revisit records whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def serialise_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Serialise a page as a gzip-compressed response record.

    If ``original`` gives the ``page_id`` and ``url`` of an earlier record, return a revisit record without the payload.
    """
    digest = _sha1_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    headers |= {
        "WARC-Block-Digest": _sha1_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def read_records(archive: BinaryIO) -> Iterator[dict]:
    """Yield the records of an archive in order, holding one in memory at a time.

    Each corrupt region yields one entry with only ``offset`` and ``problem``; reading resumes at the next valid record.
    """
    in_corrupt_region = False
    while archive.read(1):
        offset = archive.seek(-1, io.SEEK_CUR)
        try:
            record = _parse_record(*_inflate_record(archive))
        except (ValueError, zlib.error) as error:
            if not in_corrupt_region:
                yield {"offset": offset, "problem": f"unreadable: {error}"}
            in_corrupt_region = True
            _seek_next_member(archive, offset + 1)
        else:
            in_corrupt_region = False
            yield {"offset": offset, **record}


def _inflate_record(archive: BinaryIO) -> tuple[dict[str, str], bytes]:
    """Decompress one gzip member in chunks, stopping early if it exceeds its declared Content-Length."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    data = bytearray()
    headers, start, end = None, 0, _MAX_HEADER_BYTES
    while not decompressor.eof:
        chunk = archive.read(_READ_BYTES)
        if not chunk:
            raise ValueError("the archive is cut off")
        search_start = max(len(data) - len(_BLANK_LINE), 0)
        data += decompressor.decompress(chunk)
        if (
            headers is None
            and (header_end := data.find(_BLANK_LINE, search_start)) >= 0
        ):
            headers = _parse_headers(data[:header_end])
            start = header_end + len(_BLANK_LINE)
            if (
                not data.startswith(b"WARC/")
                or not headers.get("content-length", "").isdecimal()
            ):
                raise ValueError("no WARC header with a Content-Length")
            end = start + int(headers["content-length"])
        if len(data) > end + len(_BLANK_LINE):
            break
    if headers is None or data[end:] != _BLANK_LINE:
        raise ValueError("the record does not end where its Content-Length says")
    archive.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return headers, bytes(data[start:end])


def _seek_next_member(archive: BinaryIO, offset: int) -> None:
    while True:
        archive.seek(offset)
        data = archive.read(_READ_BYTES)
        if (magic_pos := data.find(_GZIP_MAGIC)) >= 0:
            archive.seek(offset + magic_pos)
        if magic_pos >= 0 or len(data) < _READ_BYTES:
            return
        offset += len(data) - len(_GZIP_MAGIC)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict keyed by lower-cased name, joining folded lines."""
    lines = re.sub(
        r"\n[ \t]+", " ", raw_headers.decode(errors="replace").replace("\r\n", "\n")
    ).split("\n")[1:]
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    record_type = headers.get("warc-type")
    declared_digest = headers.get("warc-payload-digest")
    http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, *body = _HTTP_HEAD_END.split(block, maxsplit=1)
        payload = b"".join(body)
    error = _get_digest_error("block", block, headers.get("warc-block-digest"))
    if record_type == "revisit":
        payload = None
        size = _parse_int64(_parse_headers(http_headers).get("content-length"))
        digest = declared_digest
    else:
        size, digest = len(payload), _sha1_digest(payload)
        if digest != declared_digest:
            error = error or _get_digest_error("payload", payload, declared_digest)
    url = headers.get("warc-target-uri")
    return {
        "record_type": record_type,
        "record_id": headers.get("warc-record-id"),
        "url": url and re.sub(r"^<(.*)>$", r"\1", url),
        "date": headers.get("warc-date"),
        "page_id": _parse_int64(headers.get("warc-page-id")),
        "refers_to": _parse_int64(headers.get("warc-refers-to-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest and _normalise_digest(digest),
        "problem": error,
    }


def _get_digest_error(
    digest_type: str, content: bytes, declared_digest: str | None
) -> str | None:
    """Verify an ``algorithm:value`` digest (base32 or hex). Return an error message, or None if valid or absent."""
    if declared_digest is None:
        return None
    algorithm, _, value = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return f"unknown {digest_type} digest"
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
    return (
        None if value.rstrip("=") in encoded_digests else f"wrong {digest_type} digest"
    )


def _normalise_digest(digest: str) -> str:
    """Strip the algorithm prefix and convert SHA-1 values to upper-case base32, so revisits match their responses."""
    algorithm, _, value = digest.rpartition(":")
    if algorithm.lower().replace("-", "") != "sha1":
        return value
    return (
        base64.b32encode(bytes.fromhex(value)).decode()
        if re.fullmatch("[0-9a-fA-F]{40}", value)
        else value.upper()
    )


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _format_target_uri(url: str | None) -> str:
    """Format a URL as a header value, which must be non-empty with no spaces, control characters or angle brackets."""
    return re.sub(
        r"[\x00-\x20\x7f<>]", lambda match: quote(match[0]), url or "about:blank"
    )
