"""Test that streaming results match batch results regardless of arrival order, restarts and crashes."""

import os
import random
import time
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from doorknock.jobs import JOBS
from doorknock.sources.stored import StoredTable, read_stored_table
from doorknock.sources.tables import SCHEMAS
from doorknock.streaming import contacts, delivery
from doorknock.streaming.runner import StreamOptions
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    read_table_records,
    rows,
    run_sql,
    get_job_sql,
)

STREAMED_TABLES = {
    "stream_extract_listings": ["search_pages"],
    "stream_card_panels": ["search_pages", "panels"],
    "stream_contact_files": ["contact_files"],
    "stream_segment_selection": ["contacts"],
    "stream_outbox_intake": ["recipients"],
    "stream_hourly_outcomes": ["responses"],
    "stream_message_status": ["responses"],
    "stream_send_sessions": ["responses"],
    "stream_unanswered_messages": ["recipients", "responses"],
}
RESPONSE_COLUMNS = "response_id batch_id recipient_id status_code responded_at"


def get_latest_uploaded_records(data_dir: str) -> list[tuple]:
    keyed_rows = [
        (brute_force.address_key(row["email"]), row)
        for row in brute_force.read_uploaded_rows(data_dir)
    ]
    counts = Counter(key for key, _ in keyed_rows)
    columns = ("org_name", "category", "location", "file_id", "line_no", "uploaded_at")
    return [
        (key, *map(row.get, columns), counts[key])
        for key, row in dict(keyed_rows).items()
        if key
    ]


def inject_crash_after_next_write(patch: pytest.MonkeyPatch) -> None:
    """Make a stream fail after writing its rows but before committing its checkpoint."""
    original_write = StoredTable._write

    def write_and_crash(*args):
        original_write(*args)
        raise OSError("crash made up for the test")

    patch.setattr(StoredTable, "_write", write_and_crash)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_shuffled_stream_matches_batch_after_crash_and_restart(
    spark, awkward_data, tables, output, monkeypatch, name
):
    streamed_records = {}
    for table in SCHEMAS:
        records = read_table_records(awkward_data, table)
        random.Random(table).shuffle(records)
        if table in STREAMED_TABLES[name]:
            streamed_records[table] = records
        else:
            tables.add(table, records)

    def append_chunk(chunk_index: int) -> None:
        for table, records in streamed_records.items():
            tables.add(table, records[chunk_index::3])

    append_chunk(0)
    JOBS[name](spark, tables.path, output=output)
    append_chunk(1)
    append_chunk(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        inject_crash_after_next_write(patch)
        JOBS[name](spark, tables.path, output=output, intake=StreamOptions(max_files=1))
    result_df = JOBS[name](
        spark, tables.path, output=output, intake=StreamOptions(max_files=1)
    )

    statement = get_job_sql(name)
    expected = (
        rows(run_sql(awkward_data, statement))
        if statement
        else get_latest_uploaded_records(awkward_data)
    )
    assert_same_rows(rows(result_df), expected)


def test_unreadable_uploads_are_quarantined_without_stopping_the_stream(
    spark, sample_data, output
):
    latest_df = contacts.stream_contact_files(spark, sample_data, output=output)
    assert_same_rows(rows(latest_df), get_latest_uploaded_records(sample_data))
    unreadable_ids = [
        (file["file_id"],)
        for file in brute_force.parse_uploads(sample_data)
        if file["header"] is None
    ]
    assert_same_rows(
        rows(read_stored_table(spark, f"{output}/quarantined_uploads"), "file_id"),
        unreadable_ids,
    )


def test_deduplication_keeps_earliest_recipient_when_it_arrives_late(
    spark, tables, output
):
    for recipient in [
        (1, 7, "a@b.test", at(5)),
        (2, 7, " A@b.test", at(0)),
        (3, 7, "a@b.test", at(1)),
    ]:
        tables.add_rows(
            "recipients", "recipient_id batch_id email queued_at", [recipient]
        )
        decisions_df = contacts.stream_outbox_intake(spark, tables.path, output=output)
    assert rows(decisions_df, "recipient_id decision") == [
        (1, "duplicate"),
        (2, "queued"),
        (3, "duplicate"),
    ]
    assert rows(read_stored_table(spark, f"{output}/intake_outbox")) == [
        ("a@b.test", 2, 7, at(0))
    ]


def test_late_response_in_old_file_merges_two_sessions(spark, tables, output):
    tables.add_rows(
        "responses",
        RESPONSE_COLUMNS,
        [(1, 7, 1, 202, at(1)), (2, 7, 2, 202, at(1_201))],
    )
    assert delivery.stream_send_sessions(spark, tables.path, output=output).count() == 2
    os.utime(
        tables.add_rows("responses", RESPONSE_COLUMNS, [(3, 7, 3, 500, at(601))]),
        (10**9, 10**9),
    )
    assert rows(delivery.stream_send_sessions(spark, tables.path, output=output)) == [
        (7, at(1), at(1_201), 3, 2)
    ]


@contextmanager
def running(spark, job, data_dir: str, output: str) -> Iterator[Future]:
    """Run a streaming job in a background thread and stop all active queries on exit."""
    with ThreadPoolExecutor(1) as pool:
        try:
            yield pool.submit(
                job,
                spark,
                data_dir,
                output=output,
                intake=StreamOptions(every="1 second"),
            )
        finally:
            for query in spark.streams.active:
                query.stop()


def wait_for_rows(table: StoredTable, columns: str, expected: list[tuple]) -> None:
    deadline = time.monotonic() + 120
    while not (table.exists() and rows(table.read(), columns) == expected):
        assert time.monotonic() < deadline
        time.sleep(0.5)
    for query in table.spark.streams.active:
        query.processAllAvailable()


def test_running_stream_picks_up_new_files(spark, tables, output):
    with running(spark, delivery.stream_hourly_outcomes, tables.path, output) as future:
        for i in (1, 2):
            tables.add_rows("responses", RESPONSE_COLUMNS, [(i, 7, i, 202, at(i))])
            wait_for_rows(
                StoredTable(spark, f"{output}/hourly_outcomes"), "n_attempts", [(i,)]
            )
    assert rows(future.result(), "n_sent") == [(2,)]


def test_running_stream_merges_sessions(spark, tables, output):
    sessions_table = StoredTable(spark, f"{output}/send_sessions")
    with running(spark, delivery.stream_send_sessions, tables.path, output):
        tables.add_rows(
            "responses",
            RESPONSE_COLUMNS,
            [(1, 7, 1, 202, at(0)), (2, 7, 2, 202, at(900)), (3, 8, 3, 202, at(0))],
        )
        wait_for_rows(
            sessions_table,
            "batch_id n_attempts live",
            [(7, 1, True), (7, 1, True), (8, 1, True)],
        )
        tables.add_rows("responses", RESPONSE_COLUMNS, [(4, 7, 4, 202, at(450))])
        wait_for_rows(
            sessions_table,
            "batch_id n_attempts live",
            [(7, None, False), (7, 3, True), (8, 1, True)],
        )


def test_running_stream_flags_and_clears_overdue_messages(spark, tables, output):
    unanswered_table = StoredTable(spark, f"{output}/unanswered_messages")
    now = datetime.now(timezone.utc)
    timestamps = [at(0), now - timedelta(days=1, seconds=-10), now]
    recipients = [
        (recipient_id, queued_at, 7, "a@b.test")
        for recipient_id, queued_at in enumerate(timestamps, 1)
    ]
    with running(spark, delivery.stream_unanswered_messages, tables.path, output):
        tables.add_rows(
            "recipients", "recipient_id queued_at batch_id email", recipients
        )
        wait_for_rows(unanswered_table, "recipient_id", [(1,), (2,)])
        tables.add_rows("responses", RESPONSE_COLUMNS, [(1, 7, 1, 500, at(60))])
        wait_for_rows(unanswered_table, "recipient_id", [(2,)])


def test_blocklist_update_removes_queued_addresses_without_new_recipients(
    spark, tables, output
):
    recipients = [
        (1, 7, "a@b.test", at(0)),
        (2, 7, "A@b.test", at(1)),
        (3, 7, "c@b.test", at(2)),
    ]
    tables.add_rows("recipients", "recipient_id batch_id email queued_at", recipients)
    contacts.stream_outbox_intake(spark, tables.path, output=output)
    tables.add_rows("blocklist", "email", [("a@b.test",)])
    decisions_df = contacts.stream_outbox_intake(spark, tables.path, output=output)
    assert rows(decisions_df, "recipient_id decision") == [
        (1, "blocked"),
        (2, "blocked"),
        (3, "queued"),
    ]
    assert rows(
        read_stored_table(spark, f"{output}/intake_outbox"), "recipient_id"
    ) == [(3,)]


def test_segment_batches_reflect_blocklist_with_or_without_new_contacts(
    spark, tables, output
):
    def run_selection(new_ids: list[int], blocked_ids: list[int]) -> list[tuple]:
        if new_ids:
            tables.add_rows(
                "contacts",
                "row_id location category email",
                [(i, "a", "b", f"{i}@b") for i in new_ids],
            )
        tables.add_rows("blocklist", "email", [(f" {i}@B",) for i in blocked_ids])
        contacts.stream_segment_selection(spark, tables.path, output=output, limit=2)
        return rows(
            read_stored_table(spark, f"{output}/segment_batches"), "row_id n_eligible"
        )

    tables.add_rows(
        "campaign_terms",
        "term_id axis term_pattern",
        [(1, "location", "a"), (2, "category", "b")],
    )
    assert run_selection([2, 3, 4, 5], []) == [(2, 4), (3, 4)]
    assert run_selection([], [2]) == [(3, 3), (4, 3)]
    assert run_selection([1], [3, 4]) == [(1, 2), (5, 2)]
    assert run_selection([], [1, 5]) == []


def test_outbox_intake_micro_batches_do_not_reread_stored_rows(
    spark, tables, output, monkeypatch
):
    for i in range(3):
        tables.add_rows(
            "recipients",
            "recipient_id batch_id email queued_at",
            [(i, 7, "a@b.test", at(-i))],
        )
    read_counts = Counter()
    original_read = StoredTable.read
    monkeypatch.setattr(
        StoredTable,
        "read",
        lambda table: read_counts.update([table.folder]) or original_read(table),
    )
    contacts.stream_outbox_intake(
        spark, tables.path, output=output, intake=StreamOptions(max_files=1)
    )
    assert read_counts == {f"{output}/arrivals": 1, f"{output}/intake_outbox": 1}


def test_stream_preserves_spark_config_and_leaves_no_active_queries(spark, tables):
    original_conf = spark.conf.getAll
    delivery.stream_hourly_outcomes(spark, tables.path)
    assert spark.conf.getAll == original_conf and not spark.streams.active
