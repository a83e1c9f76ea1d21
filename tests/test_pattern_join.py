"""Tests for regex pattern joins, checked against brute-force matching. All addresses are synthetic."""

import random
import re
from functools import cache

import pytest
from pyspark.sql.functions import concat, lit, rlike

from doorknock.functions.patterns import get_pattern_error, pattern_error_column
from doorknock.operators.pattern_join import (
    generate_candidate_pairs,
    extract_required_trigrams,
    join_patterns,
    search_texts,
    generate_text_candidates,
)
from doorknock.operators.requests import MatchedRequests
from doorknock.sources.tables import read_table
from doorknock.workspace import create_settings_table
from tests.support import assert_same_rows, get_query_plan, rows

LITERAL_FRAGMENTS = [*"aabbcc ÉéſİΣςK", "abc", "bca", "ÉCAB"]
REGEX_FRAGMENTS = [
    *r". ^ $ | | + * ? ( ) [ ] { } {0} {1,2} (ab|c) (?:bc) [a-c] [^]a] []b] [a[b]] \. \| \( \b \d \\ \Q \E".split(),
    *r"\x61 \p{L} \0141 \cA \1 (?x) (?-i) (?=abc) (?!abc) (?<n>a) # && ((abc)?|b)".split(),
]


def generate_random_strings(
    seed: int, fragments: list[str], n: int, fragment_limit: int
) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
            for _ in range(n)
        }
    )


def table(spark, column_name: str, values):
    return create_settings_table(spark, zip(values), f"{column_name} string")


def test_pattern_join_matches_filtered_cross_join(spark):
    patterns = generate_random_strings(
        0, LITERAL_FRAGMENTS * 4 + REGEX_FRAGMENTS, 2500, 7
    )
    errors = dict(
        rows(
            table(spark, "pattern", patterns).select(
                "pattern", pattern_error_column("pattern").alias("why")
            )
        )
    )
    assert all(
        bool(errors[pattern]) == bool(get_pattern_error(spark, pattern))
        for pattern in patterns[::10]
    )
    valid_patterns_df = table(
        spark,
        "pattern",
        [None, *(pattern for pattern in patterns if not errors[pattern])],
    )
    values_df = table(
        spark,
        "value",
        [
            None,
            *generate_random_strings(1, [*LITERAL_FRAGMENTS, *"sikσ.|(]1\n"], 200, 9),
        ],
    )
    expected = rows(
        values_df.crossJoin(valid_patterns_df).where(
            rlike("value", concat(lit("(?iUd)"), "pattern"))
        )
    )
    assert len(expected) > 10_000
    assert_same_rows(rows(join_patterns(values_df, valid_patterns_df)), expected)


def test_extracts_required_trigrams_from_pattern_literals(spark):
    expected = {
        "ÉVRA": [["évr", "vra"]],
        r"^st\. (or|ar)+rels?$": [["rel"]],
        "mill|[0-9]+ lane|x": [["mil", "ill"], [" la", "lan", "ane"], []],
        "(?x) m i l l": [[]],
        r"\Qa|b\E road": [[]],
    }
    trigrams_df = table(spark, "pattern", expected).withColumn(
        "grams", extract_required_trigrams("pattern")
    )
    assert dict(rows(trigrams_df)) == expected


def test_reports_common_regex_syntax_errors(spark):
    expected = {
        "a\\": "Trailing backslash",
        "((a": "Unclosed group",
        "[a-c": "Unclosed character class",
        "a)": "Unmatched closing ')'",
        "*a": "Dangling quantifier",
        "[z-a]": "Syntax error",
        "": None,
    }
    assert (
        dict(
            rows(
                table(spark, "pattern", expected).withColumn(
                    "why", pattern_error_column("pattern")
                )
            )
        )
        == expected
    )


def test_candidate_pairs_scale_with_matches_not_cartesian_product(spark):
    rng = random.Random(0)
    towns = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(3000)
    }
    values, patterns = (
        [f"{prefix}{town} cross" for town in towns]
        for prefix in ("Upper ", "^(upper|lower) ")
    )
    assert generate_candidate_pairs(
        table(spark, "value", values), table(spark, "pattern", patterns)
    ).count() < 2 * len(towns)


def test_multiple_matching_alternatives_do_not_duplicate_rows(spark):
    texts = [
        "Mill Lane, Érable Road",
        "Mill Lane, Érable Road",
        "érable lane",
        "Windmill",
        "ab",
        "",
    ]
    indexable_patterns = [
        "mill|road|lane",
        "ÉRABLE (road|lane)",
        "^mill",
        "mill|mill",
        "lane$",
        "nowhere",
    ]
    matches_df = search_texts(
        table(spark, "text", [*texts, None]),
        table(spark, "pattern", [*indexable_patterns, "ab|mill", ""]),
    )
    expected = [
        (text, pattern)
        for text in texts
        for pattern in ["", *indexable_patterns]
        if re.search(f"(?i){pattern}", text)
    ]
    assert_same_rows(rows(matches_df), expected)


def test_text_search_prunes_candidate_keywords(spark):
    rng = random.Random(0)
    streets = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(3000)
    }
    texts_df = table(
        spark, "text", [f"Youth Club Varnholt 12 {street} Road" for street in streets]
    )
    keywords_df = table(
        spark, "pattern", [f"{street} (road|lane)" for street in streets]
    )
    assert generate_text_candidates(texts_df, keywords_df).count() < 8 * len(streets)
    assert search_texts(texts_df, keywords_df).where("pattern != ''").count() == len(
        streets
    )


@pytest.mark.parametrize("n_requests", [120, 5000])
def test_request_matching_uses_constant_scan_count_without_collecting(
    spark, tables, written_plans, monkeypatch, n_requests
):
    rng = random.Random(n_requests)
    towns, categories, streets = (
        generate_random_strings(seed, "ka lo mi né ru sta".split(), 90, 5)
        for seed in range(3)
    )
    emails = [None, "none", *(f"{i}@b.test" for i in range(40))]
    contacts = [
        (
            i,
            *map(
                rng.choice, ([None, *towns], [None, *categories[:9]], streets, emails)
            ),
        )
        for i in range(600)
    ]
    contacts += [(i, towns[7], *contacts[i - 600][2:]) for i in range(600, 900)]

    def generate_pattern(words: list[str]) -> str | None:
        word, other = rng.choices(words, k=2)
        return rng.choice(
            [
                word,
                word.upper(),
                f"^{word}",
                f"{word}|{other}$",
                f"{word[:2]}.",
                f"({word}",
                None,
            ]
        )

    requests = [
        (
            i,
            generate_pattern(towns),
            generate_pattern(categories[:9]),
            rng.choice([None, generate_pattern(streets)]),
        )
        for i in range(n_requests)
    ]
    tables.add_rows("contacts", "row_id location category address email", contacts)
    tables.add_rows(
        "contact_requests",
        "request_id location_pattern category_pattern keyword",
        requests,
    )
    tables.add_rows("blocklist", "email", [(email.upper(),) for email in emails[2:12]])

    @cache
    def matches(pattern: str, text: str | None) -> bool:
        return text is not None and bool(re.search(pattern, text, re.IGNORECASE))

    expected_batches, expected_funnel = [], []
    for request_id, location, category, keyword in requests:
        if (
            location is None
            or category is None
            or "(" in f"{location}{category}{keyword}"
        ):
            expected_funnel.append((request_id, False, *[None] * 6))
            continue
        stages = [[contact for contact in contacts if matches(location, contact[1])]]
        stages.append(
            [
                contact
                for contact in stages[-1]
                if matches(keyword or "", f" {contact[1]} {contact[3]}")
            ]
        )
        stages.append(
            [contact for contact in stages[-1] if matches(category, contact[2])]
        )
        stages.append([contact for contact in stages[-1] if contact[4] in emails[2:]])
        stages.append([contact for contact in stages[-1] if contact[4] in emails[12:]])
        expected_funnel.append(
            (request_id, True, *map(len, stages), len(stages[-1][:3]))
        )
        expected_batches += [
            (request_id, seq, contact[0])
            for seq, contact in enumerate(stages[-1][:3], 1)
        ]

    table_names = ("contacts", "contact_requests", "blocklist")
    contacts_df, requests_df, blocklist_df = (
        read_table(spark, tables.path, name) for name in table_names
    )
    with monkeypatch.context() as patch:
        for method_name in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(type(contacts_df), method_name, None)
        matched = MatchedRequests.of(contacts_df, requests_df)
        batches_df = matched.batches(blocklist_df, limit=3)
        funnel_df = matched.funnel(blocklist_df, limit=3)
    assert (
        "".join(
            [*written_plans, get_query_plan(batches_df), get_query_plan(funnel_df)]
        ).count("/contacts.parquet]")
        == 4
    )
    assert_same_rows(rows(batches_df, "request_id seq row_id"), expected_batches)
    assert_same_rows(rows(funnel_df), expected_funnel)
