"""Selecting contacts, singly and by stored request. All addresses are made up for the tests."""

from pathlib import Path

import pytest

from doorknock.plans import selection
from doorknock.sources.sheet_formats import UnreadableFileError
from doorknock.sources.stored import read_stored_table
from tests.brute_force import read_workbook_rows
from tests.support import rows, make_workbook

HEADER = [
    "Organisation Name",
    "Category",
    "Location",
    "Email",
    "Phone",
    "Website",
    "Sent",
]


@pytest.fixture
def sheets(folder):
    """Simulate a manually maintained data folder: a contacts workbook without optional columns and a CSV blocklist."""
    sheet_rows = [
        ["Email", "Location", "Category"],
        *([f"u{i}@b.test", "Varnholt", "Animal Care"] for i in range(30)),
    ]
    (folder / "contacts.xlsx").write_bytes(make_workbook(sheet_rows))
    (folder / "blocklist.csv").write_text("Email\nU0@B.TEST\nu1@b.test\n u2@b.test\n")
    return folder


def test_selection_from_spreadsheets_is_saved_in_order(spark, sheets):
    path = str(sheets / "results" / "next.xlsx")
    batch_df = selection.select_contacts(spark, str(sheets), output=path)
    assert rows(batch_df, "row_id org_name phone") == [
        (row_id, "", "") for row_id in range(3, 28)
    ]
    expected = [
        [None, "Animal Care", "Varnholt", f"u{i}@b.test", None, None, None]
        for i in range(2, 27)
    ]
    assert read_workbook_rows(path) == [HEADER, *expected]


def test_empty_selection_is_logged_and_not_saved(spark, sheets, caplog):
    path = sheets / "next.xlsx"
    assert (
        rows(
            selection.select_contacts(
                spark, str(sheets), keyword="nan", output=str(path)
            )
        )
        == []
    )
    assert not path.exists() and "nobody to approach" in caplog.text


def test_empty_selection_raises_when_stale_workbook_exists(spark, sheets):
    path = str(sheets / "next.xlsx")
    selection.select_contacts(spark, str(sheets), output=path)
    (sheets / "blocklist.csv").write_text(
        "\n".join(["Email", *(f"u{i}@b.test" for i in range(30))])
    )
    with pytest.raises(FileExistsError, match="earlier selection"):
        selection.select_contacts(spark, str(sheets), output=path)


def test_missing_required_column_raises(spark, sheets):
    (sheets / "contacts.xlsx").write_bytes(make_workbook([["Email", "Location"]]))
    with pytest.raises(ValueError, match="category"):
        selection.select_contacts(spark, str(sheets))


@pytest.mark.parametrize(
    ("content", "error"),
    [(b"\xff\xfe", UnreadableFileError), (b"Address\nx\n", ValueError)],
)
def test_invalid_blocklist_raises_unless_disabled(spark, sheets, content, error):
    (sheets / "blocklist.csv").write_bytes(content)
    with pytest.raises(error):
        selection.select_contacts(spark, str(sheets))
    assert rows(
        selection.select_contacts(spark, str(sheets), use_blocklist=False, limit=1),
        "row_id",
    ) == [(1,)]


def test_patterns_are_regular_expressions_unless_literal(spark, tables):
    contacts = [
        (1, "Kennel Club", "St. Orrel (north", "x", "@"),
        (2, "Kennel Club", "Sta Orrel", "x", "a@b.test"),
    ]
    tables.add_rows("contacts", "row_id org_name location category email", contacts)

    def select_row_ids(**options):
        return rows(
            selection.select_contacts(spark, tables.path, category="", **options),
            "row_id",
        )

    assert select_row_ids(location="st. orrel") == [(1,), (2,)]
    assert select_row_ids(location="st. orrel (", literal=True) == [(1,)]
    assert select_row_ids(location="", keyword="club sta") == [(2,)]
    with pytest.raises(ValueError, match="not a valid regular expression"):
        select_row_ids(location="st. orrel (")


def test_exports_matching_requests_and_quarantines_invalid_requests(
    spark, tables, output
):
    tables.add_rows(
        "contacts",
        "row_id location category email",
        [(2, "A", "x", "2@b"), (1, "A", "x", "1@b")],
    )
    requests = [
        (1, "a", "x", None),
        (2, "(", "x", None),
        (3, "a", None, "["),
        (4, "b", "x", ""),
    ]
    tables.add_rows(
        "contact_requests",
        "request_id location_pattern category_pattern keyword",
        requests,
    )
    selection.select_for_requests(spark, tables.path, output=output)
    assert rows(read_stored_table(spark, f"{output}/invalid_requests")) == [
        (2, "invalid location pattern: Unclosed group"),
        (3, "no category pattern; invalid keyword pattern: Unclosed character class"),
    ]
    [path] = Path(output).rglob("*.xlsx")
    assert path.name == "request_1.xlsx" and [
        row[3] for row in read_workbook_rows(str(path))
    ] == ["Email", "1@b", "2@b"]
