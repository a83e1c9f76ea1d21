"""Test license scanning against a brute-force comparison of every block with every template."""

import json
import random
import re

import pytest

from doorknock.llm.jobs import report_licenses
from doorknock.llm.license_templates import NOTICES, LicenseTemplate
from doorknock.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_table_records, rows

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_report_includes_all_license_phrase_occurrences(spark, corpus_dir):
    expected = []
    for doc in read_table_records(corpus_dir, "documents"):
        words = tokenize_words(doc["text"])
        matches = [
            (pos, label)
            for phrase, label in LICENSE_PHRASES.items()
            for pos, word in enumerate(words)
            if phrase.startswith(word)
            and words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        ]
        positions = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        first_pos = min(positions, default=None)
        last_pos = max(positions, default=None)
        expected.append(
            (doc["doc_id"], len(words), len(matches), first_pos, last_pos, labels)
        )
    report = report_licenses(spark, corpus_dir).toArrow()
    assert_same_rows(
        rows(report, "doc_id n_words n_base first_word last_word base_labels"), expected
    )
    for base_labels, labels, score in rows(report, "base_labels labels score"):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0.8 <= score <= 1 if labels else score == 0


@pytest.mark.parametrize("tenths", [5, 7, 10])
def test_filters_keep_all_blocks_meeting_containment_threshold(spark, tenths):
    rng = random.Random(tenths)
    vocabulary = [f"w{i}" for i in range(24)]
    stride = 10
    templates = [
        LicenseTemplate(str(i), " ".join(rng.choices(vocabulary[:20], k=i % 10 + 1)))
        for i in range(20)
    ]
    tokenized_docs = [
        rng.choices(vocabulary, range(24, 0, -1), k=rng.randrange(70))
        for _ in range(60)
    ]
    expected = []
    for doc_id, words in enumerate(tokenized_docs):
        for start in range(0, len(words), stride):
            for template_id, template in enumerate(templates):
                template_words = set(template.text.split())
                n_shared = len(template_words & set(words[start : start + 2 * stride]))
                if 10 * n_shared >= tenths * len(template_words):
                    expected.append(
                        (doc_id, start, template_id, n_shared / len(template_words))
                    )
    scanned_df = scan_licenses(
        documents(spark, map(" ".join, tokenized_docs)), templates, tenths / 10, stride
    )
    matches_df = scanned_df.selectExpr("doc_id", "inline(matches)")
    assert_same_rows(
        rows(matches_df, "doc_id block_start template containment"), expected
    )


def test_matches_reworded_and_rewrapped_notice_but_not_scattered_keywords(spark):
    notice = next(template.text for template in NOTICES if template.label == "bsd")
    reworded = notice.replace("permitted", "allowed").replace(", ", ",\n * ")
    texts = [
        f"{generate_text(1, 45)} {reworded} {generate_text(2, 200)}",
        "The license is under review at MIT.",
    ]
    scanned_df = scan_licenses(with_conflicting_columns(documents(spark, texts)))
    assert rows(scanned_df.selectExpr("doc_id", "array_distinct(matches.label)")) == [
        (0, ["bsd"]),
        (1, []),
    ]


@pytest.mark.parametrize(
    "templates",
    [
        [],
        [LicenseTemplate("none", "?!")],
        [LicenseTemplate("long", generate_text(1, 49))],
    ],
)
def test_rejects_empty_or_oversized_templates(spark, templates):
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(documents(spark, []), templates)


def test_distinguishes_related_licenses_and_supports_custom_templates(spark, folder):
    lgpl_notice = next(
        notice.text for notice in NOTICES if notice.label == "gnu"
    ).replace("GNU", "GNU Lesser")
    expected = {
        lgpl_notice: "gnu,lgpl",
        "Photo: CC BY 4.0": "cc-by",
        "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
        "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
        generate_text(1, 70): "house",
    }
    (folder / "own.json").write_text(
        json.dumps([{"label": "house", "text": generate_text(1, 75)}])
    )
    data_dir = write_corpus(folder, documents=list(enumerate(expected)))
    report_df = report_licenses(
        spark, data_dir, templates=str(folder / "own.json"), stride=80
    )
    assert rows(report_df, "doc_id labels") == list(enumerate(expected.values()))
