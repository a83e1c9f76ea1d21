"""The audit of saved batches, against a plain loop and on folders. All addresses and logs are made up for the tests."""

from collections import Counter
from pathlib import Path

from doorknock.operators.saved_batches import UNSAFE_RESULTS, AUDIT_RESULTS
from doorknock.plans import campaigns
from doorknock.plans.outbox import audit_saved_batches
from doorknock.sources.stored import read_stored_table
from tests.brute_force import address_key, parse_uploads
from tests.support import assert_same_rows, read_table_records, rows, make_workbook


def test_audit_of_uploaded_rows_and_files_matches_brute_force(spark, data_dir, output):
    blocked_emails = {
        address_key(entry["email"])
        for entry in read_table_records(data_dir, "blocklist")
    }
    accepted_ids = {
        entry["recipient_id"]
        for entry in read_table_records(data_dir, "responses")
        if entry["status_code"] == 202
    }
    sent_emails = {
        address_key(r["email"])
        for r in read_table_records(data_dir, "recipients")
        if r["recipient_id"] in accepted_ids
    }
    seen_emails = set()
    expected_files = []
    expected_unsafe_rows = []
    keys_by_result = {
        "no_address": {None},
        "blocked": blocked_emails,
        "mailed": sent_emails,
        "repeated": seen_emails,
    }
    status_by_result = {
        "blocked": "stale",
        "mailed": "stale",
        "repeated": "repeating",
        "clear": "clear",
    }
    for file in sorted(
        parse_uploads(data_dir), key=lambda file: (file["uploaded_at"], file["file_id"])
    ):
        counts = Counter()
        for line_no, record in enumerate(file["records"] or [], 1):
            key = address_key(record.get("Email"))
            result = next(
                (
                    candidate
                    for candidate, keys in keys_by_result.items()
                    if key in keys
                ),
                "clear",
            )
            seen_emails.add(key)
            counts[result] += 1
            if result in UNSAFE_RESULTS:
                expected_unsafe_rows.append((file["file_id"], line_no, key, result))
        default_status = "unreadable" if file["records"] is None else "empty"
        status = next(
            (status for result, status in status_by_result.items() if counts[result]),
            default_status,
        )
        expected_files.append(
            (
                file["file_id"],
                file["file_name"],
                *(counts[result] for result in AUDIT_RESULTS),
                status,
            )
        )

    assert expected_unsafe_rows
    assert_same_rows(
        rows(audit_saved_batches(spark, data_dir, output=output)), expected_files
    )
    assert_same_rows(
        rows(read_stored_table(spark, f"{output}/unsafe_lines")), expected_unsafe_rows
    )


def test_campaign_workbooks_become_stale_when_addresses_are_mailed_or_blocked(
    spark, tables, output
):
    def get_statuses() -> list[str]:
        audit_df = audit_saved_batches(spark, tables.path, saved=output, planned=output)
        return [status for _, status in rows(audit_df, "file_name status")]

    towns = ["Aby", "Bel", "Cor"]
    contacts = [(i, town, "Arts", f"{town}@b.test") for i, town in enumerate(towns)]
    tables.add_rows("contacts", "row_id location category email", contacts)
    tables.add_rows("attachments", "name content", [("a.pdf", b"pdf")])
    campaigns.plan_campaign(
        spark,
        tables.path,
        locations=towns,
        categories=["arts"],
        output=output,
        workbooks=True,
    )
    assert get_statuses() == ["clear"] * 3

    _, first_recipient_id = rows(
        read_stored_table(spark, f"{output}/outbox"), "batch_id recipient_id"
    )[0]
    tables.add_rows(
        "responses",
        "response_id recipient_id status_code",
        [(1, first_recipient_id, 202)],
    )
    tables.add_rows("blocklist", "email", [(" COR@b.test",)])
    assert get_statuses() == ["stale", "clear", "stale"]


def test_finds_files_recursively_without_manifest_and_leaves_them_unchanged(
    spark, tables, folder
):
    saved_files = {
        "old é/deep/_left.xlsx": make_workbook(
            [["Email"], ["a@b.test"], ["A@b.test "]]
        ),
        "list.csv": b"Email\nc@b.test\nnobody\n",
        "old é/list.csv": b"Phone\n1\n",
        "cut.xlsx": b"PK",
        "notes.txt": b"Email\nc@b.test\n",
    }
    for name, content in saved_files.items():
        Path(folder, "saved", name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, "saved", name).write_bytes(content)
    assert rows(
        audit_saved_batches(spark, tables.path, saved=f"{folder}/saved"),
        "file_name status n_clear",
    ) == [
        ("cut.xlsx", "unreadable", 0),
        ("list.csv", "clear", 1),
        ("old é/deep/_left.xlsx", "repeating", 1),
        ("old é/list.csv", "empty", 0),
    ]
    assert all(
        Path(folder, "saved", name).read_bytes() == content
        for name, content in saved_files.items()
    )
