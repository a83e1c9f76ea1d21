"""Test prefix token counts against encoding each prefix with the tokenizers library."""

import os
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doorknock.llm.jobs import count_document_tokens
from doorknock.llm.prefix_bpe import PrefixTokenCounter
from doorknock.llm.token_counts import (
    longest_prefix_within,
    tokens_in_prefix,
    truncate_to_budget,
    with_prefix_tokens,
)
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_records, rows

FRAGMENTS = [
    *"' s t re ve ll a A İ Σ ß é 1 ² ! . 😀 漢 <| |> <|endoftext|> <|startoftext|> tion ing </w>".split()
]
FRAGMENTS += [" ", "\n", " ", "\x1c", "\x85", "́", "̣", "ᄀ", "ᅡ", "Å", "̸"]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def n_tokens(tokenizer):
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    return lambda text: len(reference_tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(tokenizer) -> PrefixTokenCounter:
    return PrefixTokenCounter(Path(tokenizer).read_text(encoding="utf-8"))


def test_document_token_counts_match_reference_tokenizer(spark, corpus_dir, n_tokens):
    texts = [
        (doc["doc_id"], doc["text"] or "")
        for doc in read_table_records(corpus_dir, "documents")
    ]
    expected = [
        (doc_id, len(text.encode()), n := n_tokens(text), n > 2048)
        for doc_id, text in texts
    ]
    assert_same_rows(
        rows(
            count_document_tokens(spark, corpus_dir),
            "doc_id n_bytes n_tokens over_limit",
        ),
        expected,
    )


@settings(max_examples=600, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
@example(["<|endoftext|>\u0338", "a>\u0338"])
@example(["a" * 70, "!" * 70, "ha" * 35, "they'llsay''s 'resume"])
@example(
    [
        generate_text(1, 100),
        "Internationalisation of unbelievably thoughtful counterrevolutionaries",
    ]
)
def test_prefix_counts_match_encoding_each_prefix(counter, n_tokens, texts):
    for text, (normalized, prefix_counts) in zip(
        texts, counter.tables([text.encode() for text in texts]), strict=True
    ):
        assert prefix_counts.tolist() == [
            n_tokens(normalized[:end]) for end in range(len(normalized) + 1)
        ]
        assert prefix_counts[-1] == n_tokens(text)


def test_large_text_token_count_equals_sum_of_chunk_counts(counter, n_tokens):
    chunk = f"{generate_text(1, 100)} they'll <|endoftext|> "
    [(_, prefix_counts)] = counter.tables([chunk.encode() * 10_000])
    assert prefix_counts[:: len(chunk)].tolist() == list(
        range(0, n_tokens(chunk) * 10_001, n_tokens(chunk))
    )


def test_truncation_and_prefix_lookups_match_reference_tokenizer(
    spark, tokenizer, n_tokens
):
    texts = [
        None,
        "",
        "Thoughtfully international  cooperation",
        generate_text(1, 30),
        "😀漢字",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    prefixes = [
        [(text or "")[:end] for end in range(len(text or "") + 1)] for text in texts
    ]
    longest_prefixes = [
        [prefix for prefix in doc_prefixes if n_tokens(prefix) <= 3][-1]
        for doc_prefixes in prefixes
    ]
    truncated_df = truncate_to_budget(docs_df, tokenizer, 3)
    assert rows(truncated_df, "doc_id fit_text fit_tokens") == [
        (i, prefix, n_tokens(prefix)) for i, prefix in enumerate(longest_prefixes)
    ]
    assert_conflicting_columns_unchanged(truncated_df)
    result_df = with_prefix_tokens(docs_df, tokenizer).select(
        "doc_id",
        longest_prefix_within("prefix_tokens", 3),
        tokens_in_prefix("prefix_tokens", 9),
    )
    assert rows(result_df) == [
        (i, len(longest_prefixes[i]), n_tokens((text or "")[:9]))
        for i, text in enumerate(texts)
    ]


def test_rejects_unsupported_tokenizer(spark, tokenizer):
    with pytest.raises(ValueError, match="word ends"):
        with_prefix_tokens(
            documents(spark, []), str(Path(tokenizer).with_name("byte_bpe_50k.json"))
        )
