"""Tasks that are lost midway and run again change nothing in the result. The failures are made up for the tests."""

from contextlib import contextmanager
from pathlib import Path

from pyspark import TaskContext

from doorknock.operators.outbox import build_outbox
from doorknock.plans import files
from doorknock.sources import workbooks
from doorknock.sources.folders import new_file
from doorknock.sources.tables import read_table
from tests.brute_force import read_workbook_rows
from tests.support import rows, settings


def test_row_numbering_is_stable_across_task_retries(spark, awkward_data):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost")

    recipients_df = read_table(spark, awkward_data, "recipients")
    flaky_df = recipients_df.repartition(4).mapInArrow(fail_once, recipients_df.schema)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert rows(build_outbox(flaky_df)) == rows(build_outbox(recipients_df))


def test_export_task_retry_does_not_duplicate_workbooks(
    spark, awkward_data, output, monkeypatch
):
    @contextmanager
    def write_and_fail_once(*args):
        with new_file(*args) as stream:
            yield stream
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost")

    monkeypatch.setattr(workbooks, "new_file", write_and_fail_once)
    manifest = rows(
        files.write_workbooks(spark, awkward_data, output=output, max_rows=50),
        "path n_rows",
    )
    workbook_paths = sorted(str(path) for path in Path(output).rglob("*.xlsx"))
    assert manifest == [
        (path, len(read_workbook_rows(path)) - 1) for path in workbook_paths
    ]
    assert (
        sum(n_rows for _, n_rows in manifest)
        == read_table(spark, awkward_data, "contacts").count()
    )
