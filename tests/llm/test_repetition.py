"""Test repetition metrics against naive word n-gram counts."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from doorknock.llm.jobs import judge_repetition
from doorknock.llm.repetition import measure_repetition
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_records, rows


def tokenize_words(text: str) -> list[str]:
    return [word.decode() for word in text.encode().split()]


def ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def test_base_metrics_match_reference(spark, corpus_dir):
    expected = []
    for doc in read_table_records(corpus_dir, "documents"):
        text = doc["text"] or ""
        words, lines = tokenize_words(text), [
            line for line in text.split("\n") if tokenize_words(line)
        ]
        counts = Counter(ngrams(words, 3))
        dup_positions = {
            i + offset
            for i, gram in enumerate(ngrams(words, 3))
            if counts[gram] > 1
            for offset in range(3)
        }
        metrics = (
            len(words),
            sum(map(len, words)),
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
        )
        expected.append(
            (
                doc["doc_id"],
                *metrics,
                len(dup_positions),
                len(words) < 50 or 2 * len(dup_positions) > len(words),
            )
        )
    result = rows(judge_repetition(spark, corpus_dir))
    assert_same_rows([row[:7] for row in result], expected)
    assert all(
        kept == (not failed_rules) and not (base_failed and kept)
        for *_, base_failed, kept, failed_rules in result
    )


def test_duplicate_ngram_chars_count_once_excluding_first_occurrence(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "bé", "😀😀😀"][: i % 3 + 1], k=rng.randrange(90)))
        for i in range(80)
    ]

    def count_dup_chars(words: list[str], n: int) -> int:
        grams = ngrams(words, n)
        dup_positions = {
            i + offset
            for i, gram in enumerate(grams)
            if gram in grams[:i]
            for offset in range(n)
        }
        return sum(len(words[i]) for i in dup_positions)

    expected = [
        (i, [count_dup_chars(tokenize_words(text), n) for n in range(5, 11)])
        for i, text in enumerate(texts)
    ]
    assert (
        rows(measure_repetition(documents(spark, texts)), "doc_id dup_ngram_chars")
        == expected
    )


def test_each_rule_type_rejects_violations_and_keeps_clean_text(spark):
    line = "-".join(generate_text(2, 60).split())
    texts = [
        generate_text(1, 200),
        generate_text(1, 49),
        f"{generate_text(1, 99)}\nok\nso\nok\nno\nok\nso",
        f"{line}\n{generate_text(1, 99)}\n{line}",
    ]
    texts += [f"{generate_text(1, 200)} {generate_text(1, 50)}"]
    result = measure_repetition(
        with_conflicting_columns(documents(spark, texts)).withColumn("kept", lit("old"))
    )
    assert rows(result, "doc_id kept failed_rules") == [
        (0, True, []),
        (1, False, ["too_short"]),
        (2, False, ["dup_lines"]),
        (3, False, ["dup_lines", "dup_line_chars"]),
        (4, False, [f"dup_{n}gram_chars" for n in range(5, 11)]),
    ]
    assert_conflicting_columns_unchanged(result)
