"""Tests for reading folders of files as DataFrames."""

import os

import pytest
from pyspark.sql.functions import spark_partition_id

from doorknock.sources.folders import scan_attachments, scan_uploads
from tests.support import at, get_query_plan, rows


def test_scan_reads_all_top_level_files_without_recursing(spark, folder):
    contents = {"_first.pdf": b"1", "empty.pdf": b"", "with space é.pdf": b"\x00\xff"}
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    (folder / "inner").mkdir()
    (folder / "inner" / "deeper.pdf").write_bytes(b"2")
    assert dict(rows(scan_attachments(spark, str(folder)))) == contents


def test_scan_reads_single_file_with_modification_time(spark, folder):
    (folder / "list.csv").write_bytes(b"Email")
    (folder / "other.csv").write_bytes(b"Name")
    os.utime(folder / "list.csv", (0, at(90).timestamp()))
    uploads = scan_uploads(spark, str(folder / "list.csv"))
    assert rows(uploads, "file_name uploaded_at content") == [
        ("list.csv", at(90), b"Email")
    ]


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, folder):
    assert rows(scan_uploads(spark, str(folder))) == []
    with pytest.raises(FileNotFoundError):
        scan_uploads(spark, str(folder / "missing"))


def test_large_file_listing_is_snapshotted_and_not_inlined_in_query_plan(spark, folder):
    for number in range(5000):
        (folder / f"{number}.csv").write_text(str(number))
    uploads = scan_uploads(spark, str(folder))
    (folder / "late.csv").write_text("late")
    assert "LocalTableScan" not in get_query_plan(uploads)
    actual = rows(uploads.select("file_name", "content", spark_partition_id()))
    assert [row[:2] for row in actual] == sorted(
        (f"{number}.csv", b"%d" % number) for number in range(5000)
    )
    assert (
        len({partition_id for *_, partition_id in actual})
        == spark.sparkContext.defaultParallelism
    )
