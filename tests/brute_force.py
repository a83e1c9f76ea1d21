"""Brute-force reference implementations for tests, built on different parsers than the library uses."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from html.parser import HTMLParser
from itertools import combinations
from pathlib import Path
from xml.dom import minidom

from doorknock.plans.shared_sql import ELIGIBLE
from doorknock.sources.contact_files import HEADERS
from tests.support import read_table_records, rows, run_sql


def address_key(email: str | None) -> str | None:
    return email.strip().lower() if email and "@" in email else None


def phone_key(phone: str | None) -> str | None:
    digits = re.sub("[^0-9]", "", phone or "")
    return digits[-9:] if len(digits) >= 9 else None


def parse_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Parse a workbook's first sheet into rows of equal length. Supports at most 26 columns."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        part_exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part_exists
            else []
        )

    def get_text(element, tag: str) -> str:
        raw_text = "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )
        return re.sub(
            "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), raw_text
        )

    rels = {
        rel.getAttribute("Id"): rel
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheet_path = rels[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ].getAttribute("Target")
    shared_strings = [
        get_text(entry, "t") for entry in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in find_elements("xl/" + sheet_path.removeprefix("/xl/"), "c"):
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else get_text(cell, "t") or get_text(cell, "v")
        )
        if value:
            cells[
                int(cell.getAttribute("r")[1:]) - 1,
                ord(cell.getAttribute("r")[0]) - ord("A"),
            ] = value
    n_rows, n_columns = (
        max((position[axis] + 1 for position in cells), default=0) for axis in (0, 1)
    )
    return [
        [cells.get((row, column)) for column in range(n_columns)]
        for row in range(n_rows)
    ]


def read_workbook_rows(path: str) -> list[list[str | None]]:
    """Read the rows of a workbook written by a job."""
    return parse_sheet_rows(Path(path.removeprefix("file:")).read_bytes())


def parse_uploads(data_dir: str) -> list[dict]:
    """Return each uploaded file with its parsed ``header`` and ``records``, both None if it is unreadable."""
    files = read_table_records(data_dir, "contact_files")
    for file in files:
        file["is_workbook"] = file["file_name"].endswith(".xlsx")
        try:
            if file["is_workbook"]:
                header, *data_rows = parse_sheet_rows(file["content"]) or [[]]
                records = [dict(zip(header[::-1], row[::-1])) for row in data_rows]
            else:
                reader = csv.DictReader(
                    io.StringIO(file["content"].decode("utf-8-sig"), newline="")
                )
                header, records = reader.fieldnames or [], list(reader)
        except (zipfile.BadZipFile, UnicodeDecodeError):
            header = records = None
        file.update(header=header, records=records)
    return files


def read_uploaded_rows(data_dir: str) -> list[dict]:
    """Return all data rows of the uploaded files, ordered by upload time."""
    return [
        {
            **file,
            "line_no": line_no,
            **{name: record.get(header) for name, header in HEADERS.items()},
        }
        for file in sorted(
            parse_uploads(data_dir),
            key=lambda file: (file["uploaded_at"], file["file_id"]),
        )
        for line_no, record in enumerate(file["records"] or [], 1)
    ]


def eligible_by_segment(data_dir: str) -> dict[int, list[tuple[int, str]]]:
    """Return each segment's eligible contacts as sorted ``(row_id, email_key)`` pairs."""
    segments = defaultdict(list)
    query = f"WITH {ELIGIBLE} SELECT segment_id, row_id, email_key FROM eligible"
    for segment_id, row_id, email_key in rows(run_sql(data_dir, query)):
        segments[segment_id].append((row_id, email_key))
    return segments


def select_next_batch(
    matches: list[tuple[int, str]], excluded_keys: set[str], limit: int
) -> list[tuple[int, int, str]]:
    """Return the first ``limit`` matches whose email key is not excluded, numbered from 1."""
    return [
        (seq, *match)
        for seq, match in enumerate(
            [m for m in matches if m[1] not in excluded_keys][:limit], 1
        )
    ]


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def similar_names(contacts: list[dict], threshold: float) -> list[tuple]:
    """Compare all name pairs within each location and return those with trigram Jaccard similarity >= threshold."""
    names_by_location = defaultdict(dict)
    for contact in sorted(contacts, key=lambda contact: contact["row_id"]):
        name, location = (
            " ".join((contact[column] or "").lower().split())
            for column in ("org_name", "location")
        )
        if location and len(name) >= 3:
            trigrams = {name[i : i + 3] for i in range(len(name) - 2)}
            names_by_location[location].setdefault(name, (contact["row_id"], trigrams))
    return [
        (id_a, id_b, location, similarity)
        for location, names in names_by_location.items()
        for (id_a, a), (id_b, b) in combinations(names.values(), 2)
        if (similarity := len(a & b) / len(a | b)) >= threshold
    ]


def greedy_set_cover(listings: list[tuple], n_picks: int) -> list[tuple]:
    """Greedily pick the searches that cover the most new organisations, given (search ID, name, address) rows."""
    orgs_by_search, covered, picks = defaultdict(set), set(), []
    for search_id, *organisation in listings:
        orgs_by_search[search_id].add(tuple(organisation))
    for pick_no in range(1, n_picks + 1):
        best_id = min(
            orgs_by_search,
            key=lambda search_id: (
                -len(orgs_by_search[search_id] - covered),
                search_id,
            ),
        )
        if newly_covered := orgs_by_search[best_id] - covered:
            covered |= newly_covered
            picks.append(
                (
                    pick_no,
                    best_id,
                    len(orgs_by_search[best_id]),
                    len(newly_covered),
                    len(covered),
                )
            )
    return picks


class ParsedPage(HTMLParser):
    """HTML parser that collects a page's link attributes and its button attributes and text."""

    def __init__(self, html: str | None):
        super().__init__()
        self.links = []
        self.buttons = []
        self.open_button = None
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag == "a":
            self.links.append(attributes)
        elif tag == "button":
            self.open_button = {**attributes, "#text": ""}
            self.buttons.append(self.open_button)

    def handle_endtag(self, tag):
        if tag == "button":
            self.open_button = None

    def handle_data(self, data):
        # Script and style content is never rendered, so exclude it from the button text.
        if self.open_button and not self.cdata_elem:
            self.open_button["#text"] += data

    def labels(self) -> list[str]:
        return [link["aria-label"] for link in self.links if "aria-label" in link]

    def panel_fields(self) -> tuple:
        def find_button_text(attribute: str, substring: str) -> str | None:
            texts = (
                button["#text"]
                for button in self.buttons
                if substring in button.get(attribute, "")
            )
            return next((" ".join(text.split()) for text in texts), None)

        address = find_button_text("data-item-id", "address")
        phone = find_button_text("data-item-id", "phone")
        website = next(
            (
                a.get("href", "")
                for a in self.links
                if "authority" in a.get("data-item-id", "")
            ),
            "",
        )
        return (
            address is not None,
            address or "",
            phone or "",
            website,
            find_button_text("jsaction", "pane.rating.category") or "",
        )
