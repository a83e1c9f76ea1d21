"""Replacing spelling variants in whole texts. The misspelt and corrupted texts are made up for the tests."""

import re

from doorknock.llm.jobs import group_spellings
from doorknock.llm.spelling import normalise_spelling
from doorknock.workspace import create_settings_table
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_records, rows

ROOTS = [("hous", "house"), ("house", "house"), ("cafe", "café"), ("ingle", "single")]


def apply_respelling(docs):
    return normalise_spelling(
        docs,
        create_settings_table(docs.sparkSession, ROOTS, "word string, root string"),
    )


def test_replaces_only_whole_words_and_preserves_case(spark):
    texts = {
        "Hous,\thous2 HOUS house housing 😀": "House,\thouse2 HOUSE house housing 😀",
        "CAFE Ingle shingle éhous": "CAFÉ Single shingle éhous",
        "hous " * 200_000: "house " * 200_000,
        "": "",
        None: None,
    }
    assert rows(apply_respelling(documents(spark, texts))) == list(
        enumerate(texts.values())
    )


def test_edge_cases_preserve_row_count_and_other_columns(spark):
    records = [(None, "hous"), (1, "cafe"), (1, "cafe"), (1, "tea")]
    docs = with_conflicting_columns(
        create_settings_table(spark, records, "doc_id bigint, text string")
    )
    assert rows(apply_respelling(docs), "doc_id text") == [
        (None, "house"),
        (1, "café"),
        (1, "café"),
        (1, "tea"),
    ]
    assert_conflicting_columns_unchanged(apply_respelling(docs))
    assert rows(apply_respelling(docs.limit(0))) == []


def test_preserves_invalid_utf8_bytes(spark):
    docs = create_settings_table(spark, [(b"hous \xff .",)], "text binary").selectExpr(
        "string(text) AS text"
    )
    assert rows(apply_respelling(docs).selectExpr("binary(text)")) == [
        (b"house \xff .",)
    ]


def test_writes_sample_documents_with_all_variants_replaced(spark, sample_data, output):
    roots = dict(rows(group_spellings(spark, sample_data, output=output), "word root"))

    def replace_variants(text: str) -> str:
        return re.sub(
            "[A-Za-zÀ-ÿ]+",
            lambda match: roots.get(match[0].encode().lower().decode(), match[0]),
            text,
        )

    records = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_records(sample_data, "documents")
    ]
    written = rows(spark.read.parquet(f"{output}/respelled"), "doc_id text")
    assert written != sorted(records)
    assert_same_rows(
        [(i, text.casefold()) for i, text in written],
        [(i, replace_variants(t).casefold()) for i, t in records],
    )
