"""Generate a small, complete dataset of edge cases.

All data is synthetic. Values are sampled from small pools, so ties, duplicates and skewed keys are common.
IDs are shuffled and may be negative or exceed 32 bits, and timestamps fall on the boundaries that jobs check.
"""

import csv
import io
import random
from pathlib import Path

from doorknock.sources.contact_files import HEADERS
from tests.support import (
    TableBuilder,
    at,
    item,
    page,
    make_panel_html,
    state,
    make_workbook,
)

NAMES = [
    "Kennel Club",
    "Kennel Clubs",
    "kennel  club",
    "École Verte",
    'The "Oak" & Ash',
    "森の家",
    "NA",
    "",
    " ",
    None,
]
LOCATIONS = ["Varnholt"] * 4 + [
    " VARNHOLT\u00a0",
    "Évranne",
    "ÉVRANNE / Varnholt",
    "Copper Weirs",
    "*",
    "",
    None,
]
CATEGORIES = [
    "Animal Care",
    "animal care\t",
    "Youth & Learning",
    "Youth & Learning, Animal Care",
    "Arts",
    "",
    None,
]
PHONES = [
    "+999 111 222 333",
    "(0)111-222-333",
    "999444555666",
    "444 555 667",
    "12345678",
    "n/a",
    "",
    None,
]
STREETS = ["1 Érable Road", "2 Mill Lane", "Unit 3\n4 ÉRABLE LANE", "\u2003", "", None]
WEBSITES = [f"https://site{i}.example/" for i in range(40)]
EDGE_CASE_EMAILS = [
    "@",
    "a@",
    "see website",
    "",
    None,
    "mailto:A@b.test; a@b.test",
    'x"y\\z@b.test\nuser1@mail.test',
    "Front desk <été@b.test>, a@@b.test",
]
RESPONSE_BODIES = [
    '{"error": {"code": "SlowDown", "message": "Later."}}',
    ' {"error": {"code": " Odd "}} ',
    '{"error": {"code": 7}}',
    '{"error": {"code": "Cut',
    '{"error": {"code": "Trailing"}} x',
    '[{"error": {"code": "InList"}}]',
    "<html>Bad gateway</html>",
    "",
    None,
]
PATHS = [(3, 2, 0, 0, 3), (3, 1, 0, 3), (3, 0, 0, 3), (3, 2, 0, 3), (4, 0)]
TIME_STEPS_S = [
    0,
    0,
    0.000001,
    119.999999,
    120,
    120,
    600,
    600.000001,
    3_480,
    3_600,
    86_400,
    86_400.000001,
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all tables into the folder and return its path."""
    rng = random.Random(seed)
    tables = TableBuilder(folder)
    for add_tables in (_add_lists, _add_mail_log, _add_pages, _add_uploads):
        add_tables(tables, rng)
    return tables.path


def _random_ids(rng: random.Random, n: int) -> list[int]:
    return [
        i * 2**33 if i % 7 == 0 else i for i in rng.sample(range(-n // 4, 2 * n), n)
    ]


def _random_email(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_EMAILS)
    address = (
        "desk@hub.test"
        if rng.random() < 0.33
        else f"user{rng.randrange(150)}@{rng.choice('aé')}.test"
    )
    return rng.choice(["{}", "{}", "{}", " {}", "{}\u00a0", "\x1c{}\n"]).format(
        rng.choice([address, address.upper()])
    )


def _random_contact(rng: random.Random) -> dict:
    return {
        "org_name": rng.choice(NAMES),
        "category": rng.choice(CATEGORIES),
        "location": rng.choice(LOCATIONS),
        "email": _random_email(rng),
        "phone": (
            rng.choice(PHONES) if rng.random() < 0.3 else f"0{rng.randrange(500):09d}"
        ),
        "website": rng.choice([rng.choice(WEBSITES), " ", "", None]),
        "address": rng.choice(STREETS),
        "sent": rng.choice(["Yes", "yes", "", None]),
    }


def _add_lists(tables: TableBuilder, rng: random.Random) -> None:
    contacts = [
        {"row_id": row_id, **_random_contact(rng)} for row_id in _random_ids(rng, 900)
    ]
    tables.add("contacts", contacts[:500])
    tables.add("contacts", contacts[500:])
    blocklist = [
        (_random_email(rng), rng.choice([None, at(0), at(3_600), at(86_400)]))
        for _ in range(60)
    ]
    blocklist = [entry for entry in blocklist if "hub" not in (entry[0] or "").lower()]
    tables.add_rows("blocklist", "email added_at", blocklist + blocklist[:10])
    terms = [
        ("location", pattern)
        for pattern in ("varnholt", "^évranne|weirs$", "Varnholt", "", "nowhere")
    ]
    terms += [
        ("category", pattern) for pattern in ("Animal Care", "youth . learning", "a/b")
    ]
    tables.add_rows(
        "campaign_terms",
        "term_id axis term_pattern",
        [(i, *t) for i, t in zip(_random_ids(rng, 8), terms)],
    )
    requests = [
        (request_id, *(rng.choice(pool) for pool in pools))
        for request_id in _random_ids(rng, 60)
        for pools in [
            (
                ["varnholt", "ÉVRANNE", "^ ?varn|weirs", "", "", "(", None],
                ["animal", "care|arts", "&", "", "", "[a", None],
                [
                    None,
                    None,
                    "",
                    "club varnholt",
                    "érable (road|lane)",
                    "nan",
                    "^ ",
                    "unit (3",
                ],
            )
        ]
    ]
    tables.add_rows(
        "contact_requests",
        "request_id location_pattern category_pattern keyword",
        requests,
    )
    attachments = {
        "b.pdf": bytes(range(200)),
        'É "1".pdf': b"1",
        "_a.pdf": b"",
        "c.PDF": b"2",
        ".d.pdf": b"3",
        "e/f.pdf": b"4",
    }
    tables.add_rows("attachments", "name content", attachments.items())


def _add_mail_log(tables: TableBuilder, rng: random.Random) -> None:
    batch_ids = [5] * 3 + [-1, 0, 6, 2**40]
    recipients = [
        {
            "recipient_id": i,
            "batch_id": rng.choice(batch_ids),
            **_random_contact(rng),
            "queued_at": at(rng.choice(TIME_STEPS_S)),
        }
        for i in _random_ids(rng, 400)
    ]
    tables.add("recipients", recipients)
    responses = []
    for response_id in _random_ids(rng, 600):
        recipient = recipients[0] if rng.random() < 0.2 else rng.choice(recipients)
        timestamp = at(
            rng.choice([0, 0, 0, -600, 35 * 86_400])
            + rng.choice(TIME_STEPS_S)
            + rng.choice(TIME_STEPS_S)
        )
        responses.append(
            {
                "response_id": response_id,
                "batch_id": (
                    recipient["batch_id"]
                    if rng.random() < 0.95
                    else rng.randrange(100, 120)
                ),
                "recipient_id": (
                    recipient["recipient_id"] if rng.random() < 0.95 else 9_999
                ),
                "status_code": rng.choice(
                    [202, 202, 202, 200, 400, 429, 499, 500, 599, 600]
                ),
                "response_text": rng.choice(RESPONSE_BODIES),
                "responded_at": timestamp,
                "logged_at": timestamp,
            }
        )
    tables.add("responses", responses)
    tables.add("responses", responses[:50] + responses[:1] * 200)


def _add_pages(tables: TableBuilder, rng: random.Random) -> None:
    search_ids = _random_ids(rng, 30)
    locations = [
        "Varnholt",
        "St Orrel's Bay, West",
        "../a/b",
        "Évranne + *~ 100%",
        "",
        None,
    ]
    terms = ["pet rescue", "", None]
    tables.add_rows(
        "searches",
        "search_id location term",
        [(i, rng.choice(locations), rng.choice(terms)) for i in search_ids],
    )
    names = (
        [f"Club {i}" for i in range(40)]
        + ["Club 0"] * 12
        + ["Ad · Shop", "Visit us", "", 'A "B" & C', "D; E"]
    )
    streets = ["1 Mill Lane", "1 Mill Lane", ""]
    phones = ["+999 111 222 333", "0444555666", ""]

    pages, panels = [], []
    for page_id in _random_ids(rng, 90):
        offset_s = rng.choice(TIME_STEPS_S) - 1
        items = [
            item(
                rng.choice([*names, 42, None]),
                rng.choice(streets),
                rng.choice([*phones, 7]),
                "Club",
                extras,
            )
            for extras in rng.choices(
                [[rng.choice(WEBSITES)], [[WEBSITES[0]], {"a": "http://x"}], None], k=30
            )
        ]
        items = [
            *items[: rng.choice([0, 0, 1, 4, 30])],
            *rng.choice([[], [7, "x", None]]),
        ]
        labels = [
            rng.choice(["{}", " {} , 4 stars"]).format(rng.choice(names))
            for _ in range(rng.choice([0, 5, 50]))
        ]
        html = rng.choice(
            [page(state(items, rng.choice(PATHS)), labels)] * 8
            + [page(None, labels), "", None]
        )
        pages.append(
            (
                page_id,
                rng.choice([search_ids[0]] * 12 + search_ids[:24] + [9_999]),
                at(offset_s),
                html,
            )
        )
        for card_pos in range(len(labels)):
            html = make_panel_html(
                rng.choice([*streets * 3, None]),
                rng.choice(phones),
                rng.choice([*WEBSITES, ""]),
            )
            row = (
                page_id,
                card_pos,
                at(offset_s + rng.choice([-1, 0, 3_600, 3_600.000001])),
                rng.choice([html] * 20 + [None]),
            )
            panels += [row] * rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
    tables.add_rows("search_pages", "page_id search_id captured_at html", pages)
    tables.add_rows("panels", "page_id card_pos captured_at html", panels)
    site_rows = [
        (rng.choice([*WEBSITES, "", None]), at(rng.choice([0, 1]))) for _ in range(120)
    ]
    tables.add_rows(
        "site_emails",
        "website found_at email",
        [
            (*row, rng.choice([_random_email(rng), f" New{rng.randrange(40)}@b.test"]))
            for row in site_rows
        ],
    )


def _add_uploads(tables: TableBuilder, rng: random.Random) -> None:
    files = []
    for file_id in _random_ids(rng, 40):
        columns = rng.sample(list(HEADERS), rng.choice([2, 7, 8, 8])) + rng.choice(
            [[], ["email"], ["notes"]]
        )
        lines = [[HEADERS.get(name, "Notes") for name in columns]]
        for _ in range(rng.choice([0, 3, 12])):
            cells = [{**_random_contact(rng), "notes": "x"}[name] for name in columns]
            lines.append(
                [
                    cell and cell.replace("\x1c", "\t")
                    for cell in cells[: rng.choice([0, 3, 9, 9, 9])]
                ]
            )
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(lines)
        file_name, content = rng.choice(
            [
                *[
                    ("list.xlsx", make_workbook(lines)),
                    ("list.csv", buffer.getvalue().encode("utf-8-sig")),
                ]
                * 4,
                ("list.txt", buffer.getvalue().encode()),
                ("cut off.xlsx", make_workbook(lines)[:300]),
                ("wrong encoding.csv", buffer.getvalue().encode("utf-16")),
                (rng.choice(["empty.csv", "empty.xlsx"]), b""),
            ]
        )
        files.append((file_id, file_name, at(rng.choice([0, 0, 60])), content))
    tables.add_rows("contact_files", "file_id file_name uploaded_at content", files)
