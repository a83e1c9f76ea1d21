"""From a table of requests to one outbox. All addresses are made up for the tests."""

import pytest

from doorknock.plans.outbox import hand_over_outbox
from doorknock.plans.selection import plan_requests
from doorknock.sources.stored import read_stored_table
from tests.support import at, rows

REQUEST_COLUMNS = "request_id location_pattern category_pattern"


@pytest.fixture
def town(tables):
    emails = [" blocked@b.test", "a@b.test", "A@b.test ", "c@b.test", "d@b.test"]
    contacts = [
        (i, "Évranne", "Arts" if i < 4 else "Sport", email)
        for i, email in enumerate(emails)
    ]
    tables.add_rows("contacts", "row_id location category email", contacts)
    requests = [
        (1, "évr", "arts"),
        (2, "évr", "arts"),
        (3, "", "arts"),
        (4, "(", "arts"),
        (5, "nne$", "sport"),
    ]
    tables.add_rows("contact_requests", REQUEST_COLUMNS, requests)
    tables.add_rows("blocklist", "email", [("blocked@b.test",)])
    tables.add_rows("attachments", "name content", [("a.pdf", b"pdf")])
    return tables


def test_deduplicates_by_email_and_records_empty_and_invalid_requests(
    spark, town, output
):
    plan_requests(spark, town.path, output=output, start=at(0))
    messages = rows(
        hand_over_outbox(spark, town.path, planned=output),
        "batch_id seq email not_before",
    )
    assert messages == [
        (1, 1, "a@b.test", at(0)),
        (1, 2, "c@b.test", at(120)),
        (5, 1, "d@b.test", at(240)),
    ]
    assert rows(read_stored_table(spark, f"{output}/empty_requests")) == [(2,)]
    assert rows(
        read_stored_table(spark, f"{output}/invalid_requests"), "request_id"
    ) == [(3,), (4,)]


def test_keeps_overlapping_batches_when_deduplication_is_disabled(spark, town):
    outbox_df = plan_requests(spark, town.path, one_per_address=False, limit=2)
    assert rows(outbox_df, "request_id row_id") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (5, 4),
    ]


def test_builds_single_outbox_from_thousands_of_requests(spark, tables):
    ids = range(5000)
    contacts = [(i, f"Town {i:04}", "Arts", f"{i // 2}@b.test") for i in ids]
    tables.add_rows("contacts", "row_id location category email", contacts)
    tables.add_rows(
        "contact_requests", REQUEST_COLUMNS, [(i, f"^town {i:04}", "arts") for i in ids]
    )
    tables.add_rows("attachments", "name content", [("a.pdf", b"pdf")])
    messages = rows(plan_requests(spark, tables.path), "request_id row_id offset_s")
    assert messages == [(i, i, 60 * i) for i in ids[::2]]
