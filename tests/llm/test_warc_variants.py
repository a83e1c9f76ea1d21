"""Test compatibility with WARC variants written by other tools. All records are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest

from doorknock.llm.warc import read_warc, restore_pages
from doorknock.llm.warc_format import read_records
from tests.support import rows

PAYLOAD = b"\n<p>one</p>\r\n\r\n<p>two</p>"
SHA1 = hashlib.sha1(PAYLOAD).digest()
SHA1_BASE32 = base64.b32encode(SHA1).decode()


def make_warc_record(
    record_type: str,
    url: str = "http://a.test/",
    digest: str = f"sha1:{SHA1_BASE32}",
    line_end: str = "\r\n",
) -> bytes:
    block = line_end.join(
        ["HTTP/1.0 200 OK", f"Content-Length: {len(PAYLOAD)}", "", ""]
    ).encode()
    block += PAYLOAD if record_type == "response" else b""
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: {digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress(
        "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"
    )


def read_single_record(archive: bytes) -> dict:
    (record,) = read_records(io.BytesIO(archive))
    return record


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_http_headers_end_at_first_empty_line(line_end):
    response, revisit = (
        read_single_record(make_warc_record(record_type, line_end=line_end))
        for record_type in ("response", "revisit")
    )
    assert (response["payload"], response["problem"]) == (PAYLOAD, None)
    assert revisit["payload_bytes"] == len(PAYLOAD)


@pytest.mark.parametrize(
    "digest",
    [f"sha1:{SHA1_BASE32}", f"SHA1:{SHA1_BASE32.lower()}", f"sha-1:{SHA1.hex()}"],
)
def test_revisit_digest_is_normalized_to_base32(digest):
    assert (
        read_single_record(make_warc_record("revisit", digest=digest))["payload_digest"]
        == SHA1_BASE32
    )


def test_strips_angle_brackets_from_target_uri():
    assert (
        read_single_record(make_warc_record("response", "<http://a.test/>"))["url"]
        == "http://a.test/"
    )


def test_restores_page_from_revisit_with_hex_digest(spark, folder):
    digest = f"sha1:{SHA1.hex()}"
    (folder / "1.warc.gz").write_bytes(
        make_warc_record("response", "<http://a.test/>", digest, "\n")
    )
    (folder / "2.warc.gz").write_bytes(
        make_warc_record("revisit", "<http://b.test/>", digest, "\n")
    )
    restored_df = restore_pages(read_warc(spark, str(folder)))
    assert rows(restored_df, "url html") == [
        (url, PAYLOAD.decode()) for url in ("http://a.test/", "http://b.test/")
    ]
