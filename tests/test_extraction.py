"""Listings from embedded state, cards and panels. The broken pages here are made up for the tests."""

import json
import random
import re
import time

import pytest

from doorknock import workspace
from doorknock.jobs import JOBS
from doorknock.operators.cards import extract_cards
from doorknock.operators.page_layout import PageLayout
from doorknock.plans import pages
from doorknock.sources.folders import scan_pages
from doorknock.sources.stored import read_stored_table
from tests.brute_force import ParsedPage, read_workbook_rows
from tests.support import (
    assert_same_rows,
    at,
    item,
    page,
    make_panel_html,
    read_table_records,
    rows,
    settings,
    state,
)

SINGLE_LISTING_JSON = json.dumps(state([item("A")]))


def script(state_json: str, suffix: str = ";window.APP_FLAGS=[];") -> str:
    return f"<script>window.APP_INITIALIZATION_STATE ={state_json}{suffix}</script>"


def add_pages(tables, htmls) -> None:
    tables.add_rows(
        "search_pages",
        "page_id search_id captured_at html",
        [(i, i, at(0), h) for i, h in enumerate(htmls)],
    )


def add_panels(tables, values) -> None:
    tables.add_rows("panels", "page_id card_pos html", values)


def test_locate_results_reports_parse_status(spark, tables):
    cases = [
        (None, ("no_state", None, None, None)),
        (script(SINGLE_LISTING_JSON, ""), ("no_state", None, None, None)),
        (
            script(f" \n{SINGLE_LISTING_JSON} ", "; \n window.APP_FLAGS"),
            ("found", "flags", 2, 1),
        ),
        (script(SINGLE_LISTING_JSON, "; var x;"), ("found", "semicolon", 2, 1)),
        (
            ";window.APP_FLAGS" + script(SINGLE_LISTING_JSON, ";"),
            ("found", "semicolon", 2, 1),
        ),
        (script(SINGLE_LISTING_JSON) + script("[]"), ("found", "flags", 2, 1)),
        (script(json.dumps(state([item("A; B")]))), ("found", "flags", 2, 1)),
        (
            script(json.dumps(state([item("A; B")])), ";"),
            ("bad_json", "semicolon", None, None),
        ),
        (script(SINGLE_LISTING_JSON + ";var x=1"), ("bad_json", "flags", None, None)),
        *(
            (script(text), ("bad_json", "flags", None, None))
            for text in (
                SINGLE_LISTING_JSON + "]",
                SINGLE_LISTING_JSON + ",1",
                SINGLE_LISTING_JSON + " 1",
                SINGLE_LISTING_JSON[:-1],
                "[1,]",
                "['a']",
                "[NaN]",
                "[01]",
                '["\t"]',
            )
        ),
        *(
            (script(text), ("no_list", "flags", None, None))
            for text in ("null", "7", '"x"', '{"3": 1}')
        ),
        (script(json.dumps(state("[1]"))), ("no_list", "flags", None, None)),
        (
            script('[{"a": 1, "a": {"b": "a", "b": 2}}' + SINGLE_LISTING_JSON[5:]),
            ("found", "flags", 2, 1),
        ),
        (
            script("[0,0,0,[[[0,0,0,[1,null]]],[[0,0,0,[]]],[[0,0,0,[1]]]]]"),
            ("found", "flags", 3, 2),
        ),
    ]
    add_pages(tables, [html for html, _ in cases])
    assert rows(pages.locate_results(spark, tables.path)) == [
        (i, *expected) for i, (_, expected) in enumerate(cases)
    ]


def test_extracts_fields_from_state_items(spark, tables):
    malformed = item("Shapes")
    malformed[183], malformed[178], malformed[13] = [None, "Main"], {"0": ["1"]}, "Text"
    items = [
        *(item(name) for name in (42, "", None, ["A"], "Ad · Shop")),
        [1, 2],
        "text",
        item(' Visit "É" ', 12, True, ["a", 1.5]),
        malformed,
        item(
            "Last",
            "http://a",
            None,
            None,
            ["x", [["http://b\\é"]]],
            {"u": ["http://c", {}]},
            "HTTP://d",
            '"http://e',
        ),
        item("Braces", "{", None, None, "http://a", '["http://b"]', {"}": "http://c"}),
    ]
    add_pages(tables, [page(state(items))])
    assert rows(
        pages.listings_from_state(spark, tables.path),
        "pos org_name address phone website category",
    ) == [
        (7, ' Visit "É" ', "12", "true", "", '["a",1.5]'),
        (8, "Shapes", "", "", "", ""),
        (9, "Last", "http://a", "", "http://b\\é", ""),
        (10, "Braces", "{", "", "http://a", ""),
    ]


def test_non_string_fields_are_preserved_as_json_text(spark, tables):
    items = [
        item("A", {"z": 1, "a": "é"}, 1.0, [2.0, 4.5]),
        item("B", {"street": "Main"}, False, []),
    ]
    state_json = json.dumps(state([*items, item("C", None, None, None, {"k": 1})]))
    add_pages(
        tables,
        [page(state(items)), script(state_json.replace('"k": 1', '"k": 1, "k": 2'))],
    )
    expected = [
        ("A", '{"z":1,"a":"é"}', "1.0", "[2.0,4.5]"),
        ("B", '{"street":"Main"}', "false", "[]"),
    ]
    for job in (pages.listings_from_state, pages.extract_listings):
        actual = rows(job(spark, tables.path), "org_name address phone category")
        assert_same_rows(actual, [*expected, *expected, ("C", "", "", "")])


@pytest.mark.parametrize(
    "name", ["extract_listings", "export_search_results", "stream_extract_listings"]
)
def test_no_html_is_shuffled(spark, tables, written_plans, monkeypatch, name):
    monkeypatch.setattr(workspace, "_SMALL_BYTES_PER_CORE", 0)
    tables.add_rows("searches", "search_id location", [(1, "Bay")])
    add_pages(tables, [None, page(None, ["Card"])])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        JOBS[name](spark, tables.path)
    [plan] = [plan for plan in written_plans if "APP_INITIALIZATION_STATE" in plan]
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput(.*)", plan, re.MULTILINE)
    assert not any("html" in columns for columns in shuffle_inputs)
    assert len(shuffle_inputs) == (4 if name == "export_search_results" else 2)
    assert name == "extract_listings" or re.search(
        r"PushedFilters.*LessThanOrEqual\(page_id,1\).*card_pos", plan
    )


def test_extraction_applies_limits_and_falls_back_to_cards(spark, tables, output):
    adverts_then_valid = [item("Ad · Shop")] * 5 + [item("Club")] * 25
    only_adverts_first = [
        0,
        0,
        0,
        [[[0, 0, 0, [item("Later path")]]], [[0, 0, 0, [item("Ad · Shop")]]]],
    ]
    add_pages(
        tables,
        [
            page(state(adverts_then_valid), ["Card"]),
            page(
                only_adverts_first, ["Visit us", ", 4 stars", "No button", "No panel"]
            ),
            page(None, ["Ad · Shop"] * 40 + ["Too late"]),
            page(None, ["Card"] * 30),
        ],
    )
    add_panels(
        tables,
        [
            (page_id, pos, make_panel_html(""))
            for page_id in (0, 2, 3)
            for pos in range(41)
        ],
    )
    add_panels(
        tables,
        [
            (1, 0, make_panel_html("x")),
            (1, 1, make_panel_html("x")),
            (1, 1, make_panel_html("x")),
            (1, 2, make_panel_html(None)),
        ],
    )
    assert rows(
        pages.extract_listings(spark, tables.path, output=output),
        "page_id pos org_name route",
    ) == [
        *((0, pos, "Club", "state") for pos in range(5, 25)),
        (1, 1, "", "cards"),
        *((3, pos, "Card", "cards") for pos in range(20)),
    ]
    assert rows(
        read_stored_table(spark, f"{output}/pages_without_listings"), "page_id"
    ) == [(2,)]
    assert rows(pages.extract_listings(spark, tables.path, limit=1), "page_id pos") == [
        (0, 5),
        (1, 1),
        (3, 0),
    ]


def test_extraction_supports_custom_page_layout(spark, tables):
    add_pages(tables, ['<script>data = {"hits": [["Club", "1 Lane"]]}; done</script>'])
    layout = PageLayout(
        state_variable="data",
        result_paths=("$.hits",),
        name_path="$[0]",
        address_path="$[1]",
    )
    assert rows(
        pages.extract_listings(spark, tables.path, layout=layout), "org_name address"
    ) == [("Club", "1 Lane")]


def random_markup(rng: random.Random) -> str:
    texts = [
        "Oak",
        " 1 < 2 ",
        "&amp;lt;",
        "&eacute;&#233;&#xE9;",
        "&nbsp;\n",
        "a & b",
        "&rsquo;",
        "森",
        ">",
    ]
    values = [
        "address",
        "x phone:1",
        "Address",
        "authority",
        "&#97;ddress",
        "pane.rating.category",
        "A, b>c",
        "",
        "&lt;",
    ]

    def make_start_tag(tag: str) -> str:
        names = rng.choices(
            [
                "aria-label",
                "ARIA-LABEL",
                "data-item-id",
                "jsaction",
                "href",
                "x-aria-label",
            ],
            k=4,
        )
        templates = [
            '{}="{}"',
            "{} = '{}'",
            "{}=phone",
            "{}",
            "{}=\"<a aria-label='{}'>\"",
        ]
        attributes = [
            rng.choice(templates).format(name, rng.choice(values)) for name in names
        ]
        return (
            f"<{rng.choice([tag, tag.upper()])}"
            + "".join(rng.choice(" \n") + text for text in attributes)
            + ">"
        )

    def make_filler() -> str:
        hidden = rng.choice(
            ["<!-- {} -->", "<script>'{}'</script>", "<STYLE>{}</style>"]
        ).format(make_start_tag("a"))
        return rng.choice(
            [
                *texts,
                hidden,
                f"<b>{rng.choice(texts)}</b>",
                "<br/>",
                make_start_tag("abbr"),
                make_start_tag("a") + "x</a>",
            ]
        )

    def make_button() -> str:
        return (
            make_start_tag("button")
            + "".join(make_filler() for _ in range(rng.randrange(4)))
            + "</button>"
        )

    return "".join(
        rng.choice([make_filler, make_button])() for _ in range(rng.randrange(12))
    )


def assert_matches_stdlib_parser(spark, data_dir: str) -> None:
    labels = [
        (record["page_id"], pos, label)
        for record in read_table_records(data_dir, "search_pages")
        for pos, label in enumerate(ParsedPage(record["html"]).labels())
    ]
    fields = {
        (p["page_id"], p["card_pos"], *ParsedPage(p["html"]).panel_fields())
        for p in read_table_records(data_dir, "panels")
    }
    assert_same_rows(
        rows(pages.extract_cards(spark, data_dir), "page_id card_pos label"), labels
    )
    assert_same_rows(rows(pages.extract_panel_fields(spark, data_dir)), fields)


def test_extraction_matches_stdlib_parser_on_stored_markup(spark, data_dir):
    assert_matches_stdlib_parser(spark, data_dir)


def test_extraction_matches_stdlib_parser_on_random_markup(spark, tables):
    rng = random.Random(7)
    htmls = [random_markup(rng) for _ in range(1_500)]
    add_pages(tables, htmls)
    add_panels(tables, [(i, 0, html) for i, html in enumerate(htmls)])
    assert_matches_stdlib_parser(spark, tables.path)


def test_query_parameters_are_not_decoded_as_html_entities(spark, tables):
    add_panels(
        tables, [(0, 0, make_panel_html("", website="/?a=1&copy=2&region=3&amp;b&#0;"))]
    )
    assert rows(pages.extract_panel_fields(spark, tables.path), "website") == [
        ("/?a=1&copy=2&region=3&b\ufffd",)
    ]


def test_long_and_truncated_pages_parse_in_linear_time(spark, tables):
    card = '<a aria-label="A">'
    truncated = [
        "<a " * 200_000,
        "<!--" * 200_000,
        '<a aria-label="B',
        "<script>" + card * 50_000,
        "<" * 500_000,
    ]
    long_state = page(
        state([item("A", 'x\\"' * 200_000, None, None, *[["y"]] * 50_000, "http://a")])
    )
    add_pages(tables, [card + suffix for suffix in truncated] + [long_state])
    start_time = time.monotonic()
    assert rows(pages.extract_cards(spark, tables.path), "page_id label") == [
        (i, "A") for i in range(5)
    ]
    assert rows(pages.listings_from_state(spark, tables.path), "org_name website") == [
        ("A", "http://a")
    ]
    assert time.monotonic() - start_time < 60


def test_exports_latest_page_per_search_to_separate_paths(spark, tables, output):
    tables.add_rows(
        "searches",
        "search_id location",
        [(1, "St Orrel's, Bay"), (2, "St Orrel's, Bay"), (3, "Empty")],
    )
    captures = [
        (10, 1, at(5), page(state([item("B", "1 Lane"), item("A")]))),
        (11, 1, at(0), page(state([item("Old")]))),
        (12, 2, at(0), page(state([item("C")]))),
        (13, 3, at(0), page(state([item("Replaced")]))),
        (14, 3, at(0), None),
    ]
    tables.add_rows("search_pages", "page_id search_id captured_at html", captures)
    pages.export_search_results(spark, tables.path, output=output)
    paths = dict(
        rows(
            read_stored_table(spark, f"{output}/search_results/manifest"),
            "search_id path",
        )
    )
    assert sorted(paths) == [1, 2] and all(
        path.endswith("/listings_St_Orrels_Bay.xlsx") for path in paths.values()
    )
    assert read_workbook_rows(paths[1]) == [
        ["Organisation Name", "Address", "Phone", "Website", "Category", "Source"],
        ["B", "1 Lane", None, None, None, "map search"],
        ["A", None, None, None, None, "map search"],
    ]
    assert read_workbook_rows(paths[2])[1][0] == "C"


def test_load_page_folder_preserves_content(spark, folder, output):
    captures = {2**40: "\ufeff<p>é\r\n🌱 </p>\n", -1: "same", 3: "same"}
    (folder / "captures").mkdir()
    (folder / "captures" / "notes.txt").write_text("no page")
    for page_id, html in captures.items():
        (folder / "captures" / f"{page_id}.html").write_bytes(html.encode())
    loaded = pages.load_page_folder(spark, str(folder / "captures"), output=output)
    assert rows(loaded, "page_id n_bytes n_chars") == sorted(
        (i, len(h.encode()), len(h)) for i, h in captures.items()
    )
    assert (
        dict(rows(read_stored_table(spark, f"{output}/pages"), "page_id html"))
        == captures
    )


def test_extracts_cards_from_non_utf8_page(spark, folder):
    (folder / "1.html").write_bytes(page(None, ["Café"]).encode("latin-1"))
    assert rows(extract_cards(scan_pages(spark, str(folder))), "name") == [
        ("Caf\ufffd",)
    ]
