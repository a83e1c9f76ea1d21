"""Tests for atomic writes to stored tables and for materializing intermediate results in the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from doorknock.sources import stored
from doorknock.sources.stored import StoredTable, read_stored_table
from doorknock.workspace import materialize, create_settings_table, get_shared_folder
from tests.support import rows

SCHEMA = "id bigint, value string"


@pytest.fixture
def table(spark, output):
    return StoredTable(spark, output, SCHEMA, ["id"])


@pytest.fixture
def frame(spark):
    return lambda *records: create_settings_table(spark, records, SCHEMA)


def test_new_table_with_schema_reads_as_empty(spark, table):
    assert not table.exists() and rows(table.read()) == []
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, table.folder)


def test_add_upserts_rows_by_key(spark, table, frame):
    table.add(frame((1, "a"), (2, "a"), (3, "a")))
    table.add(frame((2, "b"), (4, "b")))
    table.add(frame((2, None), (3, "c")))
    expected = [(1, "a"), (2, None), (3, "c"), (4, "b")]
    assert rows(table.read()) == expected
    assert rows(read_stored_table(spark, table.folder)) == expected


def test_unchanged_table_is_not_rewritten(table, frame):
    for records in ([(1, "a"), (2, "b")], [(2, "b"), (1, "a")], [(1, "a")]):
        table.replace_if_changed(frame(*records))
    assert rows(table.read()) == [(1, "a")] and len(table.superseded()) == 1


def test_failed_write_leaves_table_unchanged(spark, table, frame):
    table.replace(frame((1, "a")))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            spark.range(100).selectExpr(
                "id", "if(id = 99, raise_error('stopped midway'), 'b') AS value"
            )
        )
    assert rows(table.read()) == [(1, "a")]
    table.add(frame((2, "c")))
    assert rows(table.read()) == [(1, "a"), (2, "c")]


def test_replaying_increment_is_idempotent_after_compaction(spark, output, frame):
    log_table = StoredTable(spark, output, SCHEMA)
    log_table.add(frame((1, "a")), increment=0)
    log_table.add(frame((2, "b")), increment=1)
    log_table.compact()
    assert rows(log_table.add(frame((2, "b")), increment=1)) == [(2, "b")]
    assert rows(log_table.read()) == [(1, "a"), (2, "b")]


def test_upserts_are_compacted_without_deleting_superseded_versions(
    table, frame, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_UPSERTS", 2)
    for row_id, value in enumerate("abcd", 2):
        table.add(frame((1, value), (row_id, value)))
    assert rows(table.read()) == [(1, "d"), (2, "a"), (3, "b"), (4, "c"), (5, "d")]
    assert len(table.superseded()) == 3 and all(
        Path(path).is_dir() for path in table.superseded()
    )


def test_appends_are_idempotent_and_never_rewritten(spark, output, frame):
    log_table = StoredTable(spark, output, SCHEMA)
    for i in range(12):
        assert not log_table.holds(i)
        log_table.add(frame((i, "a"), (0, "same")), increment=i)
    assert log_table.holds(10) and rows(
        log_table.add(frame((10, "a"), (0, "same")), increment=10)
    ) == [(0, "same"), (10, "a")]
    assert rows(read_stored_table(spark, output)) == sorted(
        [(i, "a") for i in range(12)] + [(0, "same")] * 12
    )
    assert (
        len(list(Path(output, "_versions").iterdir())) == 12
        and not log_table.superseded()
    )


def test_uncommitted_version_does_not_hide_existing_rows(spark, output, frame):
    log_table = StoredTable(spark, output, SCHEMA)
    log_table.add(frame((0, "a")))
    Path(output, "_versions/version=000000002-full").mkdir()
    log_table.add(frame((1, "a")))
    assert (
        rows(log_table.read(), "id") == [(0,), (1,)]
        and len(log_table.superseded()) == 1
    )


def test_direct_parquet_read_never_mixes_versions(spark, table, frame):
    for value in "ab":
        table.replace(frame((1, value)))
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.folder)
    assert rows(spark.read.parquet(f"{table.folder}/{table.plain_folder()}")) == [
        (1, "b")
    ]


def test_add_unseen_inserts_only_rows_with_new_keys(spark, output, frame):
    log_table = StoredTable(spark, output)
    log_table.add_unseen(frame((1, "a"), (1, "b")), ["id"])
    log_table.add_unseen(frame((1, "c"), (2, "d")), ["id"])
    assert rows(log_table.read()) == [(1, "a"), (1, "b"), (2, "d")]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
