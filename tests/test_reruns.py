"""Tests that reruns leave no stale workbooks that could be mailed. Checks the files on disk, not the manifest.

All email addresses are synthetic.
"""

import json
from pathlib import Path

import pytest

from doorknock.jobs import JOBS
from doorknock.plans import campaigns
from doorknock.sources import workbooks
from doorknock.sources.workbooks import StaleWorkbooksError
from tests.brute_force import read_workbook_rows
from tests.support import rows

EXPORT_JOB_OPTIONS = {
    "write_segments": {},
    "plan_campaign": {"workbooks": True},
    "plan_segment": {"location": "Évranne", "category": "arts"},
    "select_for_requests": {},
}


@pytest.fixture
def town(tables):
    contacts = [(i, "Évranne", "Arts", f"{i}@b.test") for i in (1, 2)]
    tables.add_rows("contacts", "row_id location category email", contacts)
    terms = [
        (1, "location", "évranne|a/b %20"),
        (2, "location", "nowhere"),
        (3, "category", "arts"),
    ]
    tables.add_rows("campaign_terms", "term_id axis term_pattern", terms)
    tables.add_rows(
        "contact_requests",
        "request_id location_pattern category_pattern",
        [(1, "vr", "a"), (2, "(", "")],
    )
    tables.add_rows("attachments", "name content", [("a.pdf", b"pdf")])
    return tables


def read_exported_emails(folder: str) -> list[str]:
    sheets = [read_workbook_rows(str(path)) for path in Path(folder).rglob("*.xlsx")]
    return sorted(
        row[header.index("Email")] for header, *data_rows in sheets for row in data_rows
    )


def snapshot_folder(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("name", EXPORT_JOB_OPTIONS)
def test_rerun_overwrites_all_workbooks_or_fails_before_writing(
    spark, town, output, name
):
    def run_job(**options):
        return JOBS[name](
            spark, town.path, output=output, **EXPORT_JOB_OPTIONS[name], **options
        )

    run_job()
    town.add_rows("blocklist", "email", [("1@b.test",)])
    run_job()
    assert read_exported_emails(output) == ["2@b.test"]

    town.add_rows("blocklist", "email", [("2@b.test",)])
    before = snapshot_folder(output)
    with pytest.raises(StaleWorkbooksError, match="holds 1 workbook"):
        run_job()
    assert snapshot_folder(output) == before
    run_job(save_empty=True)
    assert read_exported_emails(output) == []


def test_stale_workbooks_from_other_segments_are_reported_and_left_unchanged(
    spark, town, output
):
    campaigns.write_segments(spark, town.path, output=output, locations=["vra", "nne"])
    with pytest.raises(StaleWorkbooksError) as exc_info:
        campaigns.plan_campaign(
            spark, town.path, output=output, locations=["vra"], save_empty=True
        )
    assert rows(exc_info.value.files) == [("segment_1/auto_nne_arts.xlsx",)]
    assert (
        len(read_exported_emails(output)) == 4 and not Path(output, "outbox").exists()
    )


def test_failed_export_is_marked_incomplete_until_rerun_succeeds(
    spark, town, output, monkeypatch
):
    def crash(*args):
        raise OSError("crash made up for the test")

    def is_complete() -> bool:
        return json.loads(Path(output, "segments/status.json").read_text())["complete"]

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(workbooks, "publish", crash)
        campaigns.write_segments(spark, town.path, output=output)
    assert not is_complete()
    counts_df = campaigns.write_segments(
        spark, town.path, output=output, save_empty=True
    )
    assert is_complete() and rows(counts_df, "segment_id n_rows") == [(0, 2), (1, 0)]
