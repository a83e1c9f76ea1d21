"""Loading the mailer's log and feeding it back. Addresses and broken bodies are made up for the tests."""

from doorknock.plans import delivery, selection
from doorknock.sources.stored import read_stored_table
from tests.support import at, rows

RESPONSE_COLUMNS = "response_id batch_id recipient_id status_code responded_at"


def test_incremental_log_ingestion_is_idempotent(spark, tables, output):
    tables.add_rows("recipients", "recipient_id batch_id email", [(1, 7, "a@b.test")])
    tables.add_rows(
        "responses", RESPONSE_COLUMNS, [(1, 7, 1, 500, at(0)), (2, 8, 1, 202, at(0))]
    )
    delivery.ingest_responses(spark, tables.path, output=output)
    tables.add_rows(
        "responses", RESPONSE_COLUMNS, [(1, 7, 1, 500, at(0)), (3, 7, 1, 202, at(9))]
    )
    for _ in range(2):
        delivery.ingest_responses(spark, tables.path, output=output)
        assert rows(
            read_stored_table(spark, f"{output}/responses"), "response_id outcome"
        ) == [(1, "failed"), (3, "sent")]
        assert rows(
            read_stored_table(spark, f"{output}/quarantined_responses"),
            "response_id problem",
        ) == [(2, "wrong_batch")]


def test_quarantined_responses_are_reprocessed_for_late_arriving_recipient(
    spark, tables, output
):
    def ingest_and_collect() -> list[list[tuple]]:
        delivery.ingest_responses(spark, tables.path, output=output)
        quarantined = read_stored_table(spark, f"{output}/quarantined_responses")
        return [
            rows(read_stored_table(spark, f"{output}/responses"), "response_id"),
            rows(quarantined, "response_id problem"),
        ]

    tables.add_rows(
        "responses", RESPONSE_COLUMNS, [(1, 7, 1, 202, at(0)), (2, 8, 1, 202, at(0))]
    )
    assert ingest_and_collect() == [
        [],
        [(1, "unknown_recipient"), (2, "unknown_recipient")],
    ]
    tables.add_rows("recipients", "recipient_id batch_id email", [(1, 7, "a@b.test")])
    assert ingest_and_collect() == [[(1,)], [(2, "wrong_batch")]]


def test_error_code_is_parsed_only_from_strictly_valid_bodies(spark, tables):
    bodies = {
        '{"error": {"code": "First", "code": "L\\u0061st"}}': "Last",
        '{"error": {"code": "A",}}': "",
        "{'error': {'code': 'A'}}": "",
        '{"error": {"code": "A"}, "n": NaN}': "",
        '{"error": {"code": "A"}}, {}': "",
        '{"Error": {"Code": "A"}}': "",
        '{"error": "{\\"code\\": \\"A\\"}"}': "",
        '{"error": {"code": ["A"]}}': "",
    }
    values = [(i, i, body) for i, body in enumerate(bodies)]
    tables.add_rows("responses", "response_id status_code response_text", values)
    reasons = delivery.failure_reasons(spark, tables.path)
    assert rows(reasons, "status_code error_code") == list(enumerate(bodies.values()))


def test_feedback_written_to_data_dir_excludes_sent_contacts_from_later_selections(
    spark, tables
):
    tables.add_rows(
        "contacts", "row_id email", [(1, "a@b.test"), (2, "b@b.test"), (3, "c@b.test")]
    )
    tables.add_rows("blocklist", "email", [("B@b.test ",)])
    tables.add_rows(
        "recipients",
        "recipient_id batch_id email",
        [(1, 7, " A@b.test"), (3, 7, "c@b.test")],
    )
    tables.add_rows(
        "responses", RESPONSE_COLUMNS, [(1, 7, 1, 202, at(0)), (2, 7, 3, 200, at(0))]
    )
    for _ in range(2):
        merged = delivery.blocklist_feedback(spark, tables.path, output=tables.path)
        assert rows(merged) == [
            ("a@b.test", "sent", at(0)),
            ("b@b.test", "blocklist", None),
        ]
    assert rows(selection.exclude_blocked(spark, tables.path), "row_id") == [(3,)]

    tables.add_rows("blocklist", "email", [("c@b.test",)])
    assert rows(selection.exclude_blocked(spark, tables.path)) == []


def test_stored_blocklist_retains_existing_addresses(
    spark, awkward_data, tables, output
):
    first = rows(delivery.blocklist_feedback(spark, awkward_data, output=output))
    assert (
        rows(delivery.blocklist_feedback(spark, awkward_data, output=output)) == first
    )
    assert rows(delivery.blocklist_feedback(spark, tables.path, output=output)) == first
