"""Writing and maintaining the outbox. All addresses are made up for the tests."""

import json
from pathlib import Path

import pytest

from doorknock.operators.messages import MessageTemplate
from doorknock.plans import outbox, outputs
from doorknock.sources.stored import read_stored_table
from tests import brute_force
from tests.support import assert_same_rows, at, rows


@pytest.fixture
def lists(tables):
    recipients = [
        (1, 7, "A", "\ta@b.test"),
        (2, 7, "B", None),
        (3, 7, None, "c@b.test"),
        (4, 8, "D", "d@b.test"),
    ]
    tables.add_rows("recipients", "recipient_id batch_id org_name email", recipients)
    return tables


@pytest.fixture
def documents(folder):
    contents = {
        "b é.pdf": b"pdf",
        "_a.pdf": b"",
        ".hidden.pdf": b"1",
        "c.PDF": b"2",
        "old/d.pdf": b"3",
    }
    (folder / "documents" / "old").mkdir(parents=True)
    for name, content in contents.items():
        (folder / "documents" / name).write_bytes(content)
    return str(folder / "documents")


def test_loads_attachments_from_folder(spark, documents):
    encoded_df = outbox.encode_attachments(spark, "unused", documents=documents)
    assert rows(encoded_df, "pos name content_bytes") == [
        (1, "_a.pdf", ""),
        (2, "b é.pdf", "cGRm"),
    ]


def test_stored_outbox_has_one_row_per_recipient_with_payload(
    spark, lists, documents, output
):
    template = MessageTemplate('Say "hi" 100%', "<p>é\n</p>", "#file")
    for _ in range(2):
        outbox.build_outbox(
            spark,
            lists.path,
            output=output,
            documents=documents,
            letter=template,
            start=at(0),
            pause_s=5,
        )
    outbox_df = read_stored_table(spark, f"{output}/outbox")
    assert rows(outbox_df, "recipient_id not_before") == [
        (1, at(0)),
        (2, None),
        (3, at(5)),
        (4, at(10)),
    ]
    payloads = dict(rows(outbox_df, "recipient_id payload"))
    assert payloads[2] is None
    assert json.loads(payloads[1]) == {
        "message": {
            "subject": template.subject,
            "body": {"contentType": "HTML", "content": template.body},
            "toRecipients": [{"emailAddress": {"address": "a@b.test"}}],
            "importance": "high",
            "attachments": [
                {"@odata.type": "#file", "name": "_a.pdf", "contentBytes": ""},
                {"@odata.type": "#file", "name": "b é.pdf", "contentBytes": "cGRm"},
            ],
        },
        "saveToSentItems": True,
    }


def test_writes_nothing_without_attachments(spark, lists, output, caplog):
    assert rows(outbox.build_outbox(spark, lists.path, output=output)) == []
    assert rows(outbox.compose_messages(spark, lists.path)) == []
    assert not Path(output).exists() and "no PDF file" in caplog.text


def test_rejects_attachments_over_size_limit(spark, lists):
    lists.add_rows(
        "attachments",
        "name content",
        [("huge.pdf", bytes(MessageTemplate().max_attachment_bytes))],
    )
    with pytest.raises(ValueError, match="a message can carry"):
        outbox.compose_messages(spark, lists.path)
    assert (
        outbox.compose_messages(
            spark, lists.path, letter=MessageTemplate(max_attachment_bytes=1 << 30)
        ).count()
        == 3
    )


def test_output_partitions_are_sized_by_payload_bytes(
    spark, tables, output, monkeypatch
):
    monkeypatch.setattr(outputs, "PAYLOAD_BYTES_PER_TASK", 1_000_000)
    tables.add_rows(
        "recipients",
        "recipient_id batch_id email",
        [(i, 7, f"{i}@b.test") for i in range(1_000)],
    )
    tables.add_rows("attachments", "name content", [("a.pdf", bytes(30_000))])
    outbox.build_outbox(spark, tables.path, output=output)
    sizes_df = read_stored_table(spark, f"{output}/outbox").selectExpr(
        "input_file_name() AS file", "length(payload) AS size"
    )
    sizes = [size for _, size in rows(sizes_df.groupBy("file").sum("size"))]
    assert len(sizes) >= 40 and max(sizes) < 2_000_000


def test_creates_one_batch_per_uploaded_file(spark, data_dir, output):
    expected = []
    for file in brute_force.parse_uploads(data_dir):
        offset_s = 0
        for seq, record in enumerate(file["records"] or [], 1):
            name = record.get("Organisation Name", "your organisation")
            email = (record.get("Email") or "").strip()
            sendable = "@" in email
            batch_size = len(file["records"])
            expected.append(
                (
                    file["file_id"],
                    seq,
                    batch_size,
                    name or "",
                    email,
                    sendable,
                    offset_s if sendable else None,
                )
            )
            offset_s += 120 * sendable
    assert_same_rows(
        rows(outbox.outbox_from_files(spark, data_dir, output=output)), expected
    )
    assert (
        read_stored_table(spark, f"{output}/outbox")
        .filter("sendable = (payload IS NULL)")
        .isEmpty()
    )
    assert not read_stored_table(spark, f"{output}/unreadable_files").isEmpty()


def test_uploads_accepts_single_file_path(spark, folder, documents):
    (folder / "list.csv").write_text("Email\n12345\na@b.test\n")
    messages_df = outbox.outbox_from_files(
        spark, "unused", uploads=str(folder / "list.csv"), documents=documents
    )
    assert rows(messages_df, "seq org_name offset_s") == [
        (1, "your organisation", None),
        (2, "your organisation", 0),
    ]


def test_schedule_and_retry_queue_reflect_response_log(spark, lists, output):
    def refresh():
        outbox.resume_outbox(spark, lists.path, output=output, start=at(0))
        outbox.retry_queue(spark, lists.path, output=output)
        schedule = rows(
            read_stored_table(spark, f"{output}/schedule"),
            "recipient_id seq not_before",
        )
        return schedule, rows(
            read_stored_table(spark, f"{output}/retry_queue"), "recipient_id"
        )

    columns = "response_id recipient_id status_code responded_at"
    assert refresh() == ([(1, 1, at(0)), (3, 3, at(120)), (4, 1, at(240))], [])
    lists.add_rows("responses", columns, [(1, 1, 429, at(1_000))])
    assert refresh() == refresh() == ([(3, 3, at(1_120)), (4, 1, at(1_240))], [(1,)])
    lists.add_rows("responses", columns, [(2, 1, 202, at(900))])
    assert refresh()[1] == []


def test_withdraws_only_pending_blocked_messages(spark, lists, documents, output):
    outbox.build_outbox(spark, lists.path, output=output, documents=documents)
    before = rows(read_stored_table(spark, f"{output}/outbox"))
    lists.add_rows("responses", "response_id recipient_id status_code", [(1, 1, 500)])
    lists.add_rows(
        "blocklist", "email added_at", [("A@b.test", None), (" c@b.test", at(3))]
    )
    for _ in range(2):
        outbox.withdraw_blocked_messages(spark, lists.path, output=output)
        assert rows(read_stored_table(spark, f"{output}/outbox")) == [
            row for row in before if row[0] != 3
        ]
        assert rows(read_stored_table(spark, f"{output}/withdrawn_messages")) == [
            (3, 7, "c@b.test", at(3))
        ]
