"""Test PII detection against reference regexes, and term disclosure scoring. All personal data is synthetic."""

import hashlib
import math
import random
import re

import pytest

from doorknock.llm.jobs import report_personal_data
from doorknock.llm.personal_data import (
    DisclosureConfig,
    find_mentions,
    find_personal_data,
    build_entity_form_pairs,
    find_risky_terms,
    sanitised_text,
)
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_table_records, rows


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    # Skip the email and IP patterns when "@" or "." is absent, as they would take quadratic time on very long texts.
    kinds = [
        kind
        for kind, required_char in zip(PII_PATTERNS, ["@", ".", "", ""])
        if required_char in text
    ]
    matches = [
        (kind, match)
        for kind in kinds
        for match in re.finditer(PII_PATTERNS[kind][0], text)
    ]
    return [
        (kind, *match.span())
        for kind, match in matches
        if PII_PATTERNS[kind][1](match[0])
    ]


def make_email_texts() -> list[str]:
    """Return four distinct texts with the same two rare names and email address, plus forty that share a stem."""
    pii_texts = [
        f"{generate_text(seed, 20)} ask Zephyrine Quillfeather at ZQ@example.org today"
        for seed in range(4)
    ]
    return pii_texts + [
        f"{generate_text(seed, 300)} ask at quiet times today" for seed in range(10, 50)
    ]


def test_report_lists_all_identifiers(spark, corpus_dir):
    expected = []
    for doc in read_table_records(corpus_dir, "documents"):
        spans = find_pii_spans(doc["text"] or "")
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialised.encode()).hexdigest(),
                serialised,
            )
        )
    report = [
        (*row[:6], re.sub(",?term:.*", "", row[6]))
        for row in rows(report_personal_data(spark, corpus_dir))
    ]
    assert_same_rows(report, expected)


def test_linear_time_patterns_match_reference_regexes(spark):
    parts = [
        *"@.. -+_(1aé😀\n",
        "a@b.c",
        "255",
        "256",
        "000000000007",
        "1.2.3",
        "4111 1111 1111 1111",
        "+49 30 1234",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)] + [
        "a@b.c_d@e.f"
    ]
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_pii_spans(text)
    ]
    mentions = find_mentions(documents(spark, texts)).select(
        "identity.doc_id", "kind", "start", "end"
    )
    assert {span[1] for span in expected} == set(PII_PATTERNS)
    assert_same_rows(rows(mentions), expected)


def test_disclosure_is_mutual_information_over_information_content(spark):
    docs = documents(
        spark, [*make_email_texts(), make_email_texts()[0], "Zephyrine alone"]
    )
    config = DisclosureConfig(threshold=0.9)
    risky_terms = rows(find_risky_terms(docs, find_mentions(docs), config))
    expected_score = math.log(5 * 46 / (5 * 6)) / math.log(46 / 5)
    assert risky_terms == [
        ("example", 1.0, "[term]"),
        ("org", 1.0, "[term]"),
        ("quillfeather", 1.0, "qui*"),
        ("zephyrine", pytest.approx(expected_score), "[term]"),
        ("zq", 1.0, "[term]"),
    ]


@pytest.mark.parametrize(
    "gaps, ending",
    [
        ([200, 200, 200], "zq@example.org"),
        ([2, 3, 4, 200, 200, 200], "zq@example.org"),
        ([2, 3, 4], "room 12 card 4111 1111 1111 1111"),
    ],
)
def test_sanitises_name_regardless_of_distance_from_entity(spark, gaps, ending):
    pii_texts = [
        f"Quillfeather {generate_text(seed, gap)} {ending}"
        for seed, gap in enumerate(gaps)
    ]
    pii_df = find_personal_data(documents(spark, pii_texts + make_email_texts()[4:]))
    sanitised = [text for _, text in rows(pii_df.select("doc_id", sanitised_text()))]
    assert [text.split()[0] for text in sanitised[: len(gaps)]] == ["qui*"] * len(gaps)


def test_distinct_texts_with_shared_footer_are_not_duplicates(spark):
    pii_texts = [
        f"{generate_text(seed, 50)} {generate_text(9, 20)} Quillfeather zq@example.org qz@example.org"
        for seed in range(3)
    ]
    pii_df = find_personal_data(
        documents(spark, pii_texts + make_email_texts()[4:])
    ).filter("doc_id < 3")
    assert [
        text[-20:] for _, text in rows(pii_df.select("doc_id", sanitised_text()))
    ] == ["qui* [email] [email]"] * 3


def test_term_gets_max_disclosure_across_entities(spark):
    rng = random.Random(1)
    names = [f"name{i}" for i in range(12)]
    records = [
        (int(rng.triangular(0, 40, 0)), frozenset(["the", *rng.sample(names, 3)]))
        for _ in range(400)
    ]
    docs = documents(
        spark,
        [
            f"{' '.join(sorted(context))} box{entity}@example.org"
            for entity, context in records
        ],
    )
    records = [
        (entity, context | {f"box{entity}", "example", "org"})
        for entity, context in records
    ]
    expected = {}
    for entity, word in {
        (entity, word) for entity, context in records for word in context
    }:
        with_entity = [context for other, context in records if other == entity]
        with_both = [context for context in with_entity if word in context]
        if len(set(with_both)) >= 3:
            information = math.log(len(records) / len(with_entity))
            score = (
                1
                + math.log(
                    len(with_both) / sum(word in context for _, context in records)
                )
                / information
            )
            expected[word] = max(score, expected.get(word, score))
    risky_terms = find_risky_terms(
        docs, find_mentions(docs), DisclosureConfig(threshold=-10)
    )
    assert dict(rows(risky_terms, "term disclosure")) == pytest.approx(expected)


def test_overlapping_address_lists_avoid_address_word_cross_product(spark):
    rng = random.Random(0)
    lines = [f"the member name{i} is at box{i}@example.org" for i in range(400)]
    docs = documents(
        spark,
        ["\n".join(rng.sample(lines, 200)) for _ in range(20)] + make_email_texts()[4:],
    )
    pairs, exclusive, _ = build_entity_form_pairs(
        docs, find_mentions(docs), DisclosureConfig()
    )
    assert pairs.count() == 0 and exclusive.count() == 800


def test_report_includes_sanitised_text(spark, folder):
    report = report_personal_data(
        spark, write_corpus(folder, documents=list(enumerate(make_email_texts())))
    )
    expected = [
        (doc_id, 1, 1, f"{generate_text(doc_id, 20)} ask [term] qui* at [email] today")
        for doc_id in range(4)
    ]
    expected += [
        (doc_id, 0, 0, text)
        for doc_id, text in enumerate(make_email_texts())
        if doc_id >= 4
    ]
    assert rows(report, "doc_id n_generalised n_removed sanitised") == expected


def test_risky_terms_are_generalised_or_removed_wherever_they_occur(spark):
    long_text = f"😀 {generate_text(5, 1500)}, ZEPHYRINE (quillfeather) <zephyrine@example.com> +1 4111 1111 1111 1111.5"
    docs = with_conflicting_columns(
        documents(
            spark, [long_text, "+1 (202) 192.0.2.17 end", None, *make_email_texts()]
        )
    )
    pii_df = find_personal_data(docs, DisclosureConfig(threshold=0.9))
    sanitised = [text for _, text in rows(pii_df.select("doc_id", sanitised_text()))]
    assert sanitised[:3] == [
        f"😀 {generate_text(5, 1500)}, [term] (qui*) <[email]> +1 4111 1111 1111 1111.5",
        "[phone][ip] end",
        None,
    ]
    assert sanitised[3] == f"{generate_text(0, 20)} ask [term] qui* at [email] today"
    assert sanitised[7:] == make_email_texts()[4:]
    assert_conflicting_columns_unchanged(pii_df)


@pytest.mark.parametrize(
    "n_words, numbers",
    [(20, [1] * 9), (4, [1, 2, 3]), (200, [1, 2, 3]), (60, range(50))],
)
def test_exact_and_near_duplicates_produce_no_risky_terms(spark, n_words, numbers):
    duplicates = [
        f"{generate_text(1, n_words)} issue {n} of the Quillfeather Gazette, write to zq@example.org"
        for n in numbers
    ]
    docs = documents(spark, duplicates + make_email_texts()[4:])
    assert rows(find_risky_terms(docs, find_mentions(docs))) == []
