"""Test FM-index search against edit distance, and variant grouping against a pure Python reference."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from doorknock.llm import spelling
from doorknock.llm.fm_index import WordIndex, build_suffix_array
from doorknock.llm.jobs import group_spellings
from doorknock.workspace import create_settings_table
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows, read_table_records, rows


def tokenize_words(text: str | None) -> list[str]:
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_near_match(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def compute_expected_groups(counts: dict[str, int]) -> list[tuple]:
    """Compute the expected rows. Near matches share a key formed by deleting at most one character from each word."""
    deletion_index = defaultdict(set)
    neighbors = defaultdict(set)
    for word in counts:
        for i in range(len(word) + 1):
            deletion_index[word[:i] + word[i + 1 :]].add(word)
    for left, right in (
        pair
        for words in deletion_index.values()
        for pair in combinations(words, 2)
        if is_near_match(*pair)
    ):
        neighbors[left].add(right)
        neighbors[right].add(left)
    best_matches = {
        word: min(matches, key=lambda match: (-counts[match], match))
        for word, matches in neighbors.items()
    }
    preferred_forms = {
        word: form
        for word, form in best_matches.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    ]


def vocabulary(spark, counts: dict[str, int]):
    return create_settings_table(spark, counts.items(), "word string, n bigint")


@given(st.lists(st.integers(1, 3), max_size=200))
def test_suffixes_are_sorted(symbols):
    text = [0, *symbols]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:] + text[:i]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\x00é😀", min_size=1, max_size=6),
        min_size=1,
        max_size=60,
        unique=True,
    )
)
def test_search_returns_near_matches_sharing_prefix_or_suffix(words):
    index = WordIndex(words)
    for by_prefix in (True, False):
        actual = [
            pair
            for pairs in index.search(np.arange(len(words)), by_prefix)
            for pair in zip(*pairs)
        ]
        expected = []
        for query in words:
            prefix, suffix = query[: len(query) // 2], query[len(query) // 2 :]
            candidates = [
                word
                for word in words
                if (word.startswith(prefix) if by_prefix else word.endswith(suffix))
            ]
            expected += [
                (query, word)
                for word in candidates
                if is_near_match(query, word) and len(word) >= len(query)
            ]
        assert_same_rows(
            [(words[query], words[word]) for query, word in actual], expected
        )


def test_corpus_spelling_groups_match_reference(spark, corpus_dir):
    counts = Counter(
        word
        for doc in read_table_records(corpus_dir, "documents")
        for word in tokenize_words(doc["text"])
    )
    expected = compute_expected_groups(
        {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    )
    assert any(row[4] for row in expected)
    assert_same_rows(rows(group_spellings(spark, corpus_dir)), expected)


def test_oversized_block_is_split_without_losing_pairs(spark):
    rng = random.Random(0)
    suffixes = ["".join(rng.choices("abcé", k=rng.randint(1, 7))) for _ in range(1500)]
    counts = {
        word: 10 ** rng.randrange(6)
        for suffix in suffixes
        for word in (f"counter{suffix}", suffix)
    }
    assert_same_rows(
        rows(spelling.group_variants(vocabulary(spark, counts), block_words=100)),
        compute_expected_groups(counts),
    )
    assert max(
        rows(
            spelling._build_blocking_entries(vocabulary(spark, counts), 100)
            .groupBy("key")
            .count(),
            "count",
        )
    ) <= (100,)


def test_preferred_forms_require_10x_frequency_and_resolve_to_root(spark):
    chain = {"x" * (7 + i): 10**i for i in range(7)}
    ties = {"colour": 2, "colouz": 20, "coloué": 20, "grey": 2, "gray": 19}
    actual = {
        word: rest
        for word, *rest in rows(
            spelling.group_variants(vocabulary(spark, chain | ties))
        )
    }
    assert {actual[word][1] for word in chain} == {"x" * 13}
    assert actual["colour"] == ["colouz", "colouz", 2, 2, 20] and actual["grey"] == [
        None,
        "grey",
        2,
        1,
        None,
    ]


def test_handles_nulls_duplicates_and_very_long_words(spark):
    long_word = "".join(random.Random(0).choices("abc", k=3000))
    texts = [
        None,
        "",
        "ÉCOLIERS écoliers ÉColiers",
        "écoliers×",
        f"{long_word}-{long_word[1:]} " * 2,
        "y" * 10**6,
    ]
    docs_df = with_conflicting_columns(documents(spark, [*texts, texts[-1]]))
    result_df = spelling.group_variants(
        spelling.count_words(spelling.extract_words(docs_df))
    )
    expected = [
        (long_word, 2, 1),
        (long_word[1:], 2, 1),
        ("Écoliers", 2, 0),
        (texts[-1], 2, 0),
    ]
    assert_same_rows(rows(result_df, "word n n_near"), expected)
