"""Reading uploads and writing workbooks. The damaged files here are made up for the tests."""

from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorknock.plans import files
from doorknock.sources.contact_files import HEADERS
from doorknock.sources.sheet_formats import (
    UnreadableFileError,
    build_workbook,
    read_csv,
    read_workbook,
    build_row_xml,
)
from doorknock.sources.stored import read_stored_table
from doorknock.sources.workbooks import BATCH_HEADERS, safe_file_name
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_table_records,
    rows,
    make_workbook,
    make_workbook_from_xml,
)

CELLS = st.text(max_size=8) | st.sampled_from(
    ["_x0041_", "_x005F_x0041_", "_x0041\x01", " a\r\n", "007", "=1+1"]
)


@pytest.mark.parametrize(
    ("job", "formats"),
    [
        (files.scan_workbooks, {True}),
        (files.scan_csv, {False}),
        (files.scan_contacts, {True, False}),
    ],
)
def test_scans_match_reference_readers(spark, data_dir, output, job, formats):
    columns = ["file_id", "line_no", *HEADERS]
    records = [
        row
        for row in brute_force.read_uploaded_rows(data_dir)
        if row["is_workbook"] in formats
    ]
    assert_same_rows(
        rows(job(spark, data_dir, output=output), " ".join(columns)),
        [tuple(map(x.get, columns)) for x in records],
    )
    unreadable = [
        f
        for f in brute_force.parse_uploads(data_dir)
        if f["header"] is None and f["is_workbook"] in formats
    ]
    assert rows(
        read_stored_table(spark, f"{output}/unreadable_files"), "file_id"
    ) == sorted((f["file_id"],) for f in unreadable)


def test_ingestion_reports_every_upload_and_is_idempotent(spark, data_dir, output):
    expected = []
    for file in brute_force.parse_uploads(data_dir):
        outcome = ("unreadable", None, None)
        if file["header"] is not None:
            missing = ",".join(
                name
                for name in ("Category", "Email", "Location")
                if name not in file["header"]
            )
            outcome = (
                "missing_columns" if missing else "loaded",
                missing,
                len(file["records"]),
            )
        expected.append(
            (file["file_id"], "xlsx" if file["is_workbook"] else "csv", *outcome)
        )
    loaded = [
        (file_id, i + 1)
        for file_id, _, status, _, n in expected
        if status == "loaded"
        for i in range(n)
    ]
    rejected = [
        (file_id, status, True)
        for file_id, _, status, _, _ in expected
        if status != "loaded"
    ]
    for _ in range(2):
        assert_same_rows(
            rows(files.ingest_contact_files(spark, data_dir, output=output)), expected
        )
        assert_same_rows(
            rows(
                read_stored_table(spark, f"{output}/uploaded_contacts"),
                "file_id line_no",
            ),
            loaded,
        )
        quarantined = read_stored_table(
            spark, f"{output}/quarantined_files"
        ).selectExpr("file_id", "status", "reason != ''")
        assert_same_rows(rows(quarantined), rejected)


def test_folder_ingestion_includes_empty_and_underscore_prefixed_files(
    spark, folder, output
):
    uploads = folder / "my uploads"
    uploads.mkdir()
    (uploads / "a.xlsx").write_bytes(
        make_workbook([["Email", "Location", "Category"], ["a@b.test"]])
    )
    (uploads / "_b é.csv").write_text("Category,Email,Location\n1,2,3\n4,5,6\n")
    (uploads / "empty.csv").write_text("")
    for _ in range(2):
        report = files.ingest_contact_files(
            spark, "unused", uploads=str(uploads), output=output
        )
        assert rows(report, "status n_rows") == [
            ("loaded", 1),
            ("loaded", 2),
            ("missing_columns", 0),
        ]
        assert read_stored_table(spark, f"{output}/uploaded_contacts").count() == 3


def test_read_workbook_handles_cell_types_gaps_and_sheet_order():
    first_sheet = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="inlineStr"><is><t>Far</t></is></c></row>'
        '<row r="3"><c r="B3"><v>0.10</v></c><c t="str"><f>A1</f><v>007</v></c><c r="E3" s="1"/></row>'
        '<row><c t="s"><v>1</v></c></row>'
        '<row r="9"><c r="A9" t="s"><v>2</v></c></row>'
    )
    shared = [
        "<t>NA</t>",
        "<r><t>a </t></r><r><rPr><b/></rPr><t>b_x000D_</t></r><rPh><t>hint</t></rPh>",
        "<t/>",
    ]
    content = make_workbook_from_xml(
        first_sheet, '<row r="1"><c r="A1"><v>9</v></c></row>', shared=shared
    )
    assert read_workbook(content) == [
        {0: "NA", 27: "Far"},
        {},
        {1: "0.10", 2: "007"},
        {0: "a b\r"},
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"Email\n",
        make_workbook([["a"]])[:-30],
        make_workbook([["a"]]).replace(b"<t>a</t>", b"<t>b</t>"),
        make_workbook_from_xml(),
        make_workbook_from_xml("<row>"),
        make_workbook_from_xml('<row r="1"><c t="s"><v>5</v></c></row>'),
        make_workbook_from_xml('<row r="99999999999"><c><v>5</v></c></row>'),
    ],
    ids=[
        "empty",
        "text",
        "cut off",
        "checksum",
        "no sheet",
        "broken xml",
        "unknown string",
        "impossible row",
    ],
)
def test_read_workbook_rejects_corrupt_files(content):
    with pytest.raises(UnreadableFileError):
        read_workbook(content)


def test_read_csv_handles_edge_cases():
    long_field = "x" * 200_000
    content = f'\ufeff\na,b\r\n"1,""\r\n",\n\n \nc\rd,\0,{long_field}'.encode()
    assert read_csv(content) == [
        {0: "a", 1: "b"},
        {0: '1,"\r\n', 1: ""},
        {0: " "},
        {0: "c\rd", 1: "\0", 2: long_field},
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.none() | CELLS, st.none() | CELLS), max_size=4))
def test_workbook_round_trip_preserves_text(data):
    data = [*data, ("last", "line")]
    xml = build_row_xml(
        pa.array(range(1, len(data) + 1)),
        [pa.array(column, pa.string()) for column in zip(*data)],
    )
    assert read_workbook(build_workbook([xml])) == [
        {i: cell for i, cell in enumerate(row) if cell} for row in data
    ]


def test_safe_file_name_prevents_path_traversal_and_truncates():
    assert safe_file_name("../a\\b:\n&É") == ".._a_b__&É"
    assert safe_file_name("a" + "🌱" * 300) == "a" + "🌱" * 49


def test_workbook_can_span_multiple_record_batches(spark, tables):
    tables.add_rows(
        "contacts",
        "row_id location phone",
        [(i, "AB"[i > 20_500], str(i)) for i in range(21_000)],
    )
    large, small = rows(files.write_workbooks(spark, tables.path))
    assert (large[:-1], small[:-1]) == (
        ("a", 1, 20_501, 0, 20_500),
        ("b", 1, 499, 20_501, 20_999),
    )
    assert [row[4] for row in brute_force.read_workbook_rows(large[-1])] == [
        "Phone",
        *map(str, range(20_501)),
    ]


def test_export_writes_every_contact_once_in_order(spark, data_dir, output):
    by_location = defaultdict(list)
    for contact in sorted(
        read_table_records(data_dir, "contacts"), key=lambda contact: contact["row_id"]
    ):
        by_location[(contact["location"] or "").strip().lower()].append(contact)
    parts = {
        (key, i // 100 + 1): group[i : i + 100]
        for key, group in by_location.items()
        for i in range(0, len(group), 100)
    }
    manifest = rows(files.write_workbooks(spark, data_dir, output=output, max_rows=100))
    assert [entry[:2] for entry in manifest] == sorted(parts)
    assert len(list(Path(output).rglob("*.xlsx"))) == len(parts) and not list(
        Path(output).rglob("*.part")
    )
    for key, file_no, n_rows, first_row_id, last_row_id, path in manifest:
        part = parts[key, file_no]
        assert (n_rows, first_row_id, last_row_id) == (
            len(part),
            part[0]["row_id"],
            part[-1]["row_id"],
        )
        expected_rows = [
            [contact[name] or None for name in BATCH_HEADERS] for contact in part
        ]
        assert brute_force.read_workbook_rows(path) == [
            list(BATCH_HEADERS.values()),
            *expected_rows,
        ]


def test_export_is_idempotent_and_writes_new_workbooks_when_contacts_change(
    spark, tables, output
):
    tables.add_rows("contacts", "row_id location", [(1, "a b"), (2, "A_B")])
    first = rows(files.write_workbooks(spark, tables.path, output=output))
    assert rows(files.write_workbooks(spark, tables.path, output=output)) == first
    assert len(list(Path(output).rglob("*.xlsx"))) == 2

    tables.add_rows("contacts", "row_id location", [(3, "a b")])
    second = rows(files.write_workbooks(spark, tables.path, output=output))
    assert rows(read_stored_table(spark, f"{output}/workbooks/manifest")) == second
    assert [
        len(brute_force.read_workbook_rows(entry[-1])) for entry in first + second
    ] == [2, 2, 3, 2]
