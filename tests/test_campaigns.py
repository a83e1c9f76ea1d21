"""Planning campaigns. All addresses are made up for the tests."""

import json
from pathlib import Path

import pytest

from doorknock.plans import campaigns
from doorknock.sources.stored import read_stored_table
from tests.brute_force import eligible_by_segment, select_next_batch, read_workbook_rows
from tests.support import assert_same_rows, at, rows


@pytest.fixture
def town(tables):
    contacts = [
        (1, "Tessel Park", "Arts & Crafts", " One@b.test "),
        (2, "Tessel_Park", "Arts & Crafts", "two@b.test"),
    ]
    tables.add_rows("contacts", "row_id location category email", contacts)
    terms = [
        (1, "location", "Tessel Park"),
        (2, "location", "Tessel_Park"),
        (3, "category", "Arts & Crafts"),
    ]
    tables.add_rows("campaign_terms", "term_id axis term_pattern", terms)
    tables.add_rows("attachments", "name content", [("a.pdf", b"pdf")])
    return tables


@pytest.mark.parametrize("limit", [25, 1])
def test_later_rounds_exclude_previously_selected_recipients(spark, data_dir, limit):
    segments, expected = eligible_by_segment(data_dir), []
    for round_no in range(1, 5):
        already_selected = {row[-1] for row in expected}
        expected += [
            (round_no, segment_id, *recipient)
            for segment_id in segments
            for recipient in select_next_batch(
                segments[segment_id], already_selected, limit
            )
        ]
    assert_same_rows(
        rows(campaigns.campaign_rounds(spark, data_dir, limit=limit)), expected
    )


@pytest.mark.parametrize("limit", [25, 2])
def test_later_segments_exclude_previously_selected_recipients(spark, data_dir, limit):
    expected = []
    for segment_id, matches in sorted(eligible_by_segment(data_dir).items()):
        expected += [
            (segment_id, *recipient)
            for recipient in select_next_batch(
                matches, {row[-1] for row in expected}, limit
            )
        ]
    assert_same_rows(
        rows(campaigns.campaign_with_feedback(spark, data_dir, limit=limit)), expected
    )


def test_plan_segment_saves_output_and_overwrites_it_on_rerun(spark, town, output):
    options = {"location": "Tessel Park", "category": "Arts & Crafts", "output": output}
    campaigns.plan_segment(spark, town.path, **options)
    [(path,)] = rows(read_stored_table(spark, f"{output}/batch/manifest"), "path")
    assert (
        path.endswith("/auto_Tessel_Park_Arts_&_Crafts.xlsx")
        and read_workbook_rows(path)[1][3] == " One@b.test "
    )
    [(payload,)] = rows(read_stored_table(spark, f"{output}/outbox"), "payload")
    assert json.loads(payload)["message"]["toRecipients"] == [
        {"emailAddress": {"address": "One@b.test"}}
    ]

    town.add_rows("blocklist", "email", [("one@b.test",)])
    assert (
        rows(campaigns.plan_segment(spark, town.path, **options, save_empty=True)) == []
    )
    assert (
        read_stored_table(spark, f"{output}/outbox").isEmpty()
        and len(read_workbook_rows(path)) == 1
    )


def test_rejects_empty_and_invalid_terms(spark, town, output):
    with pytest.raises(ValueError, match="both a location and a category"):
        campaigns.plan_segment(spark, town.path, category="", output=output)
    with pytest.raises(ValueError, match="not a valid regular expression"):
        campaigns.plan_campaign(spark, town.path, locations=["Tessel ("], output=output)
    assert not Path(output).exists()


def test_plan_campaign_overwrites_previous_outbox(spark, town, output):
    options = {
        "locations": ["nowhere", "tessel", "_"],
        "categories": ["arts"],
        "start": at(0),
        "output": output,
    }
    campaigns.plan_campaign(spark, town.path, **options)
    outbox_df = read_stored_table(spark, f"{output}/outbox")
    assert rows(outbox_df, "segment_id row_id not_before") == [
        (1, 1, at(0)),
        (1, 2, at(120)),
        (2, 2, at(240)),
    ]
    assert {Path(path).parent.name for path in outbox_df.inputFiles()} == {
        "segment_id=1",
        "segment_id=2",
    }

    town.add_rows("blocklist", "email", [("two@b.test",)])
    campaigns.plan_campaign(spark, town.path, **options)
    assert rows(read_stored_table(spark, f"{output}/outbox"), "segment_id row_id") == [
        (1, 1)
    ]
    assert rows(read_stored_table(spark, f"{output}/empty_segments"), "segment_id") == [
        (0,),
        (2,),
    ]

    town.add_rows("blocklist", "email", [("one@b.test",)])
    campaigns.plan_campaign(spark, town.path, **options)
    assert (
        rows(read_stored_table(spark, f"{output}/outbox"), "segment_id payload") == []
    )


def test_write_segments_handles_slug_collisions_and_clears_stale_rows(
    spark, town, output
):
    def read_saved_row_ids():
        manifest = rows(
            read_stored_table(spark, f"{output}/segments/manifest"), "segment_id path"
        )
        return [
            (segment_id, [row[0] for row in read_workbook_rows(path)])
            for segment_id, path in manifest
        ]

    assert (
        len(
            set(rows(campaigns.write_segments(spark, town.path, output=output), "slug"))
        )
        == 1
    )
    assert read_saved_row_ids() == [(0, ["row_id", "1"]), (1, ["row_id", "2"])]
    town.add_rows("blocklist", "email", [("one@b.test",)])
    counts_df = campaigns.write_segments(
        spark, town.path, output=output, save_empty=True
    )
    assert rows(counts_df, "segment_id n_rows") == [(0, 0), (1, 1)]
    assert read_saved_row_ids() == [(0, ["row_id"]), (1, ["row_id", "2"])]
