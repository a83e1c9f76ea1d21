"""The cell text of one CSV file or XLSX workbook, in and out. Tasks call these once per file."""

import csv
import io
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Iterable, Sequence
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.compute as pc

from doorknock.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_SHEET_ROWS = 1_048_576

# A row's cells by column number from 0; a missing number is a missing cell.
Cells = dict[int, str]

# What the standard library raises on damaged archives and XML, and what missing or misshapen parts lead to.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Workbooks spell characters that XML cannot hold as _xHHHH_.
_ESCAPED_CHAR_RE = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")
_SPECIAL_CHARS_PATTERN = r"[&<>\x00-\x08\x0b-\x1f" + chr(0xFFFE) + chr(0xFFFF) + "]"
_ESCAPE_PRECHECK_PATTERN = f"{_SPECIAL_CHARS_PATTERN}|_x"
_CHARS_TO_ESCAPE_RE = re.compile(f"{_SPECIAL_CHARS_PATTERN}|_(?=x[0-9a-fA-F]{{4}})")
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

# The fixed parts of a workbook with one sheet, as the Office Open XML standard lays them out.
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_OOXML_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_OOXML_SCHEMA_BASE_URL}/package/2006/relationships"><Relationship Id="rId1" '
    f'Type="{_OOXML_SCHEMA_BASE_URL}/officeDocument/2006/relationships/{{kind}}" Target="{{target}}"/></Relationships>'
)
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_SCHEMA_BASE_URL}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format(
        kind="officeDocument", target="xl/workbook.xml"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_OOXML_SCHEMA_BASE_URL}/spreadsheetml/2006/main" '
        f'xmlns:r="{_OOXML_SCHEMA_BASE_URL}/officeDocument/2006/relationships">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        kind="worksheet", target="worksheets/sheet1.xml"
    ),
}


class UnreadableFileError(Exception):
    """The file is not what its name says, or it is damaged."""


def read_csv(content: bytes) -> list[Cells]:
    """The records of UTF-8 CSV text, header first, without empty lines."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError as error:
        raise UnreadableFileError(
            f"not valid UTF-8: {error.reason} at byte {error.start}"
        ) from error
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    # Only LF and CRLF end a record, so a lone CR passes the parser as a code point that UTF-8 cannot hold.
    records = csv.reader(io.StringIO(re.sub("\r(?!\n)", "\ud800", text), newline=""))
    return [
        {i: field.replace("\ud800", "\r") for i, field in enumerate(record)}
        for record in records
        if record
    ]


def read_workbook(content: bytes) -> list[Cells]:
    """The rows of the first sheet in tab order, from row 1 to the last that holds a value."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            workbook_part = _read_relationships(archive, "")["officeDocument"]
            parts = _read_relationships(archive, workbook_part)
            first_tab = ElementTree.fromstring(archive.read(workbook_part)).findall(
                "{*}sheets/{*}sheet"
            )[0]
            sheet_id = [
                value for name, value in first_tab.items() if name.endswith("}id")
            ][0]
            shared = []
            if "sharedStrings" in parts:
                shared = [
                    _parse_rich_text(item)
                    for item in ElementTree.fromstring(
                        archive.read(parts["sharedStrings"])
                    )
                ]
            with archive.open(parts[sheet_id]) as sheet:
                return _parse_sheet_rows(sheet, shared)
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableFileError(f"not an intact workbook: {error}") from error


def build_row_xml(numbers: pa.Array, columns: Sequence[pa.Array]) -> pa.Array:
    """The XML of sheet rows, from their numbers and up to 26 columns of text; null and '' are blank cells."""
    if pc.max(numbers).as_py() > MAX_SHEET_ROWS:
        raise ValueError(f"a sheet holds at most {MAX_SHEET_ROWS} rows")
    numbers = numbers.cast(pa.string())
    cells = []
    for letter, texts in zip(
        string.ascii_uppercase[: len(columns)], columns, strict=True
    ):
        texts = texts.cast(pa.string()).fill_null("")
        special = pc.match_substring_regex(texts, _ESCAPE_PRECHECK_PATTERN)
        escaped = [
            _CHARS_TO_ESCAPE_RE.sub(_escape, text)
            for text in texts.filter(special).to_pylist()
        ]
        texts = pc.replace_with_mask(texts, special, pa.array(escaped, pa.string()))
        cell = _concat(
            f'<c r="{letter}',
            numbers,
            '" t="inlineStr"><is><t xml:space="preserve">',
            texts,
            "</t></is></c>",
        )
        cells.append(pc.if_else(pc.equal(texts, ""), "", cell))
    return _concat('<row r="', numbers, '">', *cells, "</row>")


def build_workbook(rows: Iterable[pa.Array]) -> bytes:
    """A workbook whose only sheet has these runs of ``row_xml``. They are compressed as they come."""
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        for name, xml in _STATIC_PARTS.items():
            archive.writestr(zipfile.ZipInfo(name), _XML_DECLARATION + xml)
        with archive.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_OOXML_SCHEMA_BASE_URL}/spreadsheetml/2006/main"><sheetData>'.encode()
            )
            for run in rows:
                sheet.write(
                    b"".join(run.cast(pa.binary()).to_numpy(zero_copy_only=False))
                )
            sheet.write(b"</sheetData></worksheet>")
    return content.getvalue()


def _concat(*pieces: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*pieces, "")


def _escape(match: re.Match) -> str:
    return _XML_ESCAPES.get(match[0]) or f"_x{ord(match[0]):04X}_"


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """The parts that a part refers to, both by relationship id and by kind."""
    folder, name = posixpath.split(part)
    parts = {}
    for link in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, link.attrib["Target"])
        ).lstrip("/")
        parts[link.attrib["Id"]] = parts[link.attrib["Type"].rsplit("/", 1)[-1]] = (
            target
        )
    return parts


def _parse_sheet_rows(sheet: BinaryIO, shared: list[str]) -> list[Cells]:
    filled, number = {}, 0
    for _, row in ElementTree.iterparse(sheet):
        if _get_local_name(row) != "row":
            continue
        number = int(row.get("r", number + 1))
        if not 1 <= number <= MAX_SHEET_ROWS:
            raise ValueError(f"there is no row {number} in a sheet")
        column = -1
        for cell in row:
            column = (
                _parse_column_index(cell.attrib["r"])
                if "r" in cell.attrib
                else column + 1
            )
            if text := _parse_cell_text(cell, shared):
                filled.setdefault(number, {})[column] = text
        row.clear()
    return [filled.get(number, {}) for number in range(1, max(filled, default=0) + 1)]


def _parse_column_index(cell_name: str) -> int:
    number = 0
    for letter in cell_name.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _parse_cell_text(cell: ElementTree.Element, shared: list[str]) -> str:
    for child in cell:
        if _get_local_name(child) == "is":
            return _parse_rich_text(child)
        if _get_local_name(child) == "v" and child.text:
            return (
                shared[int(child.text)]
                if cell.get("t") == "s"
                else _unescape(child.text)
            )
    return ""


def _parse_rich_text(item: ElementTree.Element) -> str:
    """A string's own text and that of its formatted runs, without phonetic hints."""
    pieces = [
        piece
        for child in item
        for piece in (child if _get_local_name(child) == "r" else [child])
    ]
    return _unescape(
        "".join(piece.text or "" for piece in pieces if _get_local_name(piece) == "t")
    )


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHAR_RE.sub(lambda code: chr(int(code[1], 16)), text)
        if "_x" in text
        else text
    )


def _get_local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]
