"""End-to-end tests from planning jobs through the response log to reports and withdrawals, using synthetic data."""

import pytest

from doorknock.jobs import JOBS
from doorknock.plans import campaigns, delivery, outbox
from doorknock.sources.stored import read_stored_table
from tests.brute_force import read_workbook_rows
from tests.support import at, item, page, rows, state

NAMES = ["Ash", "Birch", "Cedar", "Dogwood", "Elm"]
PLANNING_JOBS = [
    "plan_segment",
    "plan_campaign",
    "outbox_from_files",
    "pages_to_outbox",
]
OUTBOX_SCHEMA = (
    "struct<recipient_id:bigint,batch_id:bigint,seq:bigint,row_id:bigint,org_name:string,email:string,"
    "sendable:boolean,offset_s:bigint,not_before:timestamp,letter:string,n_attachments:int,payload:string>"
)


@pytest.fixture
def town(tables):
    """Seed the same five organisations as contacts, recipients, an uploaded CSV file and listings."""
    orgs = [(i, name, f"{name.lower()}@b.test") for i, name in enumerate(NAMES)]
    contacts = [(*row, "Varnholt", "Youth & Learning") for row in orgs]
    tables.add_rows("contacts", "row_id org_name email location category", contacts)
    tables.add_rows(
        "campaign_terms",
        "term_id axis term_pattern",
        [(1, "location", "varn"), (2, "category", "youth")],
    )
    tables.add_rows(
        "recipients",
        "recipient_id org_name email batch_id",
        [(*row, 7) for row in orgs],
    )
    csv = "\n".join(
        ["Organisation Name,Email", *(f"{name},{email}" for _, name, email in orgs)]
    )
    tables.add_rows(
        "contact_files",
        "file_id file_name uploaded_at content",
        [(1, "list.csv", at(0), csv.encode())],
    )
    html = page(
        state([item(name, None, None, None, f"http://{name}") for name in NAMES])
    )
    tables.add_rows(
        "search_pages", "page_id search_id captured_at html", [(1, 1, at(0), html)]
    )
    tables.add_rows(
        "site_emails",
        "website email found_at",
        [(f"http://{name}", email, at(0)) for _, name, email in orgs],
    )
    tables.add_rows("attachments", "name content", [("a.pdf", b"pdf")])
    return tables


@pytest.mark.parametrize("planner", [*PLANNING_JOBS, "build_outbox"])
def test_planned_outbox_supports_report_resume_and_withdrawal(
    spark, town, output, planner
):
    JOBS[planner](spark, town.path, output=output)
    outbox_df = read_stored_table(spark, f"{output}/outbox").drop("segment_id")
    assert outbox_df.schema.simpleString() == OUTBOX_SCHEMA
    JOBS[planner](spark, town.path, output=output)
    assert rows(
        read_stored_table(spark, f"{output}/outbox").drop("segment_id")
    ) == rows(outbox_df)

    messages = rows(outbox_df, "seq batch_id recipient_id")
    responses = [(*messages[0], 202, at(0)), (*messages[1], 503, at(120))]
    town.add_rows(
        "responses",
        "response_id batch_id recipient_id status_code responded_at",
        responses,
    )
    assert rows(
        delivery.send_summary(spark, town.path, planned=output).drop("batch_id")
    ) == [(5, 1, 1, 0, 3, 1)]
    assert rows(
        delivery.send_report(spark, town.path, planned=output), "status line_no entry"
    ) == [
        ("failed", 1, "Birch (birch@b.test) – Error 503: "),
        *(
            ("pending", line_no, f"{name} ({name.lower()}@b.test)")
            for line_no, name in enumerate(NAMES[2:], 1)
        ),
        ("sent", 1, "Ash (ash@b.test)"),
    ]
    assert rows(
        outbox.retry_queue(spark, town.path, planned=output), "recipient_id"
    ) == [messages[1][2:]]

    town.add_rows("blocklist", "email", [("ash@b.test",), ("dogwood@b.test",)])
    outbox.withdraw_blocked_messages(spark, town.path, output=output)
    assert rows(read_stored_table(spark, f"{output}/outbox"), "seq") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    schedule_df = outbox.resume_outbox(spark, town.path, planned=output)
    assert rows(schedule_df, "seq not_before") == [(3, at(240)), (5, at(360))]
    handover_df = outbox.hand_over_outbox(spark, town.path, planned=output)
    pending_df = outbox_df.filter("seq IN (3, 5)").selectExpr(
        "*", "sha2(payload, 256) AS payload_sha256"
    )
    assert rows(handover_df) == rows(pending_df.select(handover_df.columns))


def test_stored_campaign_report_includes_every_segment(spark, town, output):
    campaigns.plan_campaign(
        spark,
        town.path,
        locations=["x", "holt"],
        categories=["&"],
        output=output,
        start=at(0),
    )
    messages = rows(
        read_stored_table(spark, f"{output}/outbox"), "seq batch_id recipient_id"
    )
    responses = [
        (*messages[0], 500),
        (9, *messages[0][1:], 202),
        (*messages[1], 200),
        (*messages[1], 200),
    ]
    town.add_rows(
        "responses", "response_id batch_id recipient_id status_code", responses
    )
    campaigns.campaign_report(spark, town.path, planned=output, output=output)
    assert rows(read_stored_table(spark, f"{output}/campaign_report")) == [
        (0, None, 0, None, 0, 0, 0),
        (1, "auto_holt_&.xlsx", 5, at(0), 1, 1, 3),
    ]
    assert read_stored_table(spark, f"{output}/send_rosters").count() == 5


@pytest.mark.parametrize("planner", PLANNING_JOBS)
def test_planning_without_attachments_clears_existing_outbox(
    spark, town, folder, output, planner
):
    JOBS[planner](spark, town.path, output=output)
    town.add_rows("blocklist", "email", [("ash@b.test",)])
    (folder / "no files").mkdir()
    assert (
        rows(
            JOBS[planner](
                spark, town.path, output=output, documents=str(folder / "no files")
            )
        )
        == []
    )
    assert read_stored_table(spark, f"{output}/outbox").isEmpty()


def test_replanning_updates_workbooks_and_keeps_recipient_ids_stable(
    spark, town, output
):
    def run_planner(**options) -> tuple[dict, list]:
        campaigns.plan_campaign(
            spark,
            town.path,
            locations=["x", "holt"],
            categories=["&"],
            output=output,
            **options,
        )
        [(path,)] = rows(
            read_stored_table(spark, f"{output}/segments/manifest"), "path"
        )
        return dict(
            rows(read_stored_table(spark, f"{output}/outbox"), "org_name recipient_id")
        ), read_workbook_rows(path)

    recipient_ids, workbook_rows = run_planner(workbooks=True)
    assert [row[0] for row in workbook_rows] == ["Organisation Name", *NAMES]
    town.add_rows("blocklist", "email", [("ash@b.test",)])
    assert run_planner() == (
        {name: recipient_ids[name] for name in NAMES[1:]},
        workbook_rows[:1] + workbook_rows[2:],
    )


def test_exceeding_max_terms_raises_instead_of_truncating(spark, town):
    with pytest.raises(ValueError, match="max_terms"):
        campaigns.plan_campaign(spark, town.path, max_terms=1)
