"""Test WARC round trips, format compliance and corruption detection."""

import base64
import gzip
import hashlib
import io
import zlib
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext

from doorknock.llm.documents import read_corpus_table
from doorknock.llm.jobs import archive_pages
from doorknock.llm.warc import read_warc, restore_pages, write_warc
from doorknock.llm.warc_format import serialise_page_record, read_records
from doorknock.sources.folders import new_file
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, at, read_table_records, rows

DATE = "2025-03-03T00:00:00Z"


def make_gzip_member(page_id: int, payload: bytes = b"<p>Hello</p>") -> bytes:
    return serialise_page_record(page_id, "https://example.org/", payload, None, DATE)


def make_corrupt_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(make_gzip_member(2)).replace(old, new, 1))


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, corpus_dir):
    pages = [
        (page["page_id"], (page["html"] or "").encode())
        for page in read_table_records(corpus_dir, "pages")
    ]
    expected = []
    for page_id, payload in pages:
        canonical_id = min(
            (i for i, other in pages if other == payload and i is not None),
            default=None,
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_same_rows(rows(archive_pages(spark, corpus_dir)), expected)


def test_pages_round_trip_across_many_small_archives(spark, odd_corpus, output):
    pages_df = with_conflicting_columns(read_corpus_table(spark, odd_corpus, "pages"))
    manifest = rows(
        write_warc(pages_df, output, at(0), min_revisit_bytes=5, archive_bytes=4000)
    )
    records_df = read_warc(spark, output)
    expected = [
        (page["page_id"], page["html"] or "")
        for page in read_table_records(odd_corpus, "pages")
    ]
    assert_same_rows(rows(restore_pages(records_df), "page_id html"), expected)
    assert rows(
        records_df.filter("record_type = 'revisit'"), "page_id url refers_to"
    ) == [(500, "about:blank", 5)]
    assert rows(records_df.filter("page_id = 501"), "url date") == [
        ("a%20b%0D%0Ac", DATE)
    ]
    assert len(manifest) > 10 and sum(n_records for _, n_records, _ in manifest) == len(
        expected
    )
    assert all(
        Path(path.removeprefix("file:")).stat().st_size == n_bytes
        for path, _, n_bytes in manifest
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output, at(0))


def test_task_retry_does_not_duplicate_records(spark, odd_corpus, output, monkeypatch):
    @contextmanager
    def write_and_fail_once(filesystem, path):
        with new_file(filesystem, path) as stream:
            yield stream
            if TaskContext.get().attemptNumber() == 0 and path.endswith("0002.warc.gz"):
                raise OSError("loss made up for the test")

    monkeypatch.setattr("doorknock.llm.warc.new_file", write_and_fail_once)
    pages_df = read_corpus_table(spark, odd_corpus, "pages")
    write_warc(pages_df, output, at(0), archive_bytes=4000)
    assert list(Path(output).glob(".*.part"))
    assert rows(read_warc(spark, output), "page_id") == rows(pages_df, "page_id")


def test_record_is_single_gzip_member_framed_by_content_length():
    payload = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + make_gzip_member(9)
    decompressor = zlib.decompressobj(31)
    header, _, rest = decompressor.decompress(
        make_gzip_member(1, payload) + make_gzip_member(2)
    ).partition(b"\r\n\r\n")
    assert decompressor.unused_data == make_gzip_member(2)
    assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
        b"Content-Length: %d" % (len(rest) - 4)
    )
    records = read_records(
        io.BytesIO(make_gzip_member(1, payload) + make_gzip_member(2))
    )
    actual = [(record["offset"], record["payload"]) for record in records]
    assert actual == [
        (0, payload),
        (len(make_gzip_member(1, payload)), b"<p>Hello</p>"),
    ]


def test_reads_record_from_third_party_writer():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: SHA-256:{digest}\r\ncontent-length:3"
    (record,) = read_records(
        io.BytesIO(gzip.compress(f"{header}\r\n\r\nabc\r\n\r\n".encode()))
    )
    assert (record["record_type"], record["payload"], record["problem"]) == (
        "resource",
        b"abc",
        None,
    )


# Synthetic corrupt records, keyed by the expected error prefix.
CORRUPT_MEMBERS = {
    "wrong block digest": make_corrupt_member(b"Hello", b"Jello"),
    "wrong payload digest": make_corrupt_member(
        b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A"
    ),
    "unreadable: the record does not end": make_corrupt_member(
        b"Hello", b"Hello" * 100_000
    ),
    "unreadable: no WARC header": make_corrupt_member(
        b"Content-Length: ", b"Content-Length: -"
    ),
    "unreadable: Error -3": make_gzip_member(2)[:-8] + bytes(8),
    "unreadable": b"junk\x1f\x8b\x08" * 3000,
}


@pytest.mark.parametrize("problem", CORRUPT_MEMBERS)
def test_reader_reports_corrupt_record_and_continues(problem):
    first, corrupt, last = read_records(
        io.BytesIO(make_gzip_member(1) + CORRUPT_MEMBERS[problem] + make_gzip_member(3))
    )
    assert corrupt["problem"].startswith(problem) and corrupt["offset"] == len(
        make_gzip_member(1)
    )
    assert [(record["page_id"], record["problem"]) for record in (first, last)] == [
        (1, None),
        (3, None),
    ]


def test_reader_reports_truncated_archive(spark, folder):
    (folder / "cut off.warc.gz").write_bytes(
        make_gzip_member(1) + make_gzip_member(2)[:-20]
    )
    actual = rows(read_warc(spark, folder), "page_id problem")
    assert actual == [(None, "unreadable: the archive is cut off"), (1, None)]
