"""Text quality filters based on the fraction of duplicate lines and repeated word n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, get, size, when

from doorknock.llm.text_batches import (
    WHITESPACE_SPLIT_TABLE,
    EncodedWords,
    get_binary_buffers,
    compute_text_metrics,
    lengths_to_offsets,
    split_words,
    utf8_start_mask,
)
from doorknock.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_SYMBOLS = list(b"#*$%&|<>")
# An odd multiplier: 2**64 divided by the golden ratio.
_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, "
    "dup_line_chars bigint, n_repeat_words bigint, dup_ngram_chars array<bigint>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting short or repetitive text.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in windows of
    ``repeat_window`` words that occur more than once. The other rules cap the fraction of duplicate lines and of
    characters in duplicate lines or n-grams; ``max_dup_ngram_chars`` holds ``(n, threshold)`` pairs. Their defaults
    come from Rae et al., "Scaling language models" (2021), table A1.
    """

    min_words: int = 50
    repeat_window: int = 3
    max_repeat_percent: int = 50
    max_dup_lines: float = 0.30
    max_dup_line_chars: float = 0.20
    max_dup_ngram_chars: tuple[tuple[int, float], ...] = (
        (5, 0.15),
        (6, 0.14),
        (7, 0.13),
        (8, 0.12),
        (9, 0.11),
        (10, 0.10),
    )


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and the ``failed_rules``, ``base_failed`` and ``kept`` columns, without a shuffle.

    Words are split on ASCII whitespace, character counts are code points within words, and blank lines are ignored.
    ``n_repeat_words`` includes the first occurrence of a repeated window. ``n_dup_lines``, ``dup_line_chars`` and
    ``dup_ngram_chars`` (one entry per configured n) cover only subsequent occurrences, counting each character once.

    Null or empty text scores 0 on every metric and fails as too short. IDs are not used, and duplicate rows are scored
    independently. Input columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    lengths = [n for n, _ in rules.max_dup_ngram_chars]
    metrics_fn = partial(_compute_metrics, window=rules.repeat_window, lengths=lengths)
    with_metrics = docs.withColumns(compute_text_metrics(metrics_fn, _METRICS_SCHEMA))
    n_words = col("n_words")
    word_chars = col("word_chars")
    failures = {
        "too_short": n_words < rules.min_words,
        "repeat_words": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "dup_lines": col("n_dup_lines") > rules.max_dup_lines * col("n_lines"),
        "dup_line_chars": col("dup_line_chars") > rules.max_dup_line_chars * word_chars,
    }
    for i, (n, threshold) in enumerate(rules.max_dup_ngram_chars):
        failures[f"dup_{n}gram_chars"] = (
            get("dup_ngram_chars", i) > threshold * word_chars
        )
    result_cols = {
        "failed_rules": array_compact(
            array(*(when(failed, name) for name, failed in failures.items()))
        ),
        "base_failed": failures["too_short"] | failures["repeat_words"],
    }
    return with_metrics.withColumns(result_cols).withColumn(
        "kept", size("failed_rules") == 0
    )


def _compute_metrics(texts: list[bytes], window: int, lengths: Sequence[int]) -> dict:
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    data, offsets = get_binary_buffers(words.vocabulary)
    char_counts, symbol_counts = (
        np.diff(lengths_to_offsets(mask)[offsets])[words.ids]
        for mask in (utf8_start_mask(data), np.isin(data, _SYMBOLS))
    )
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": words.totals(char_counts),
        "n_symbols": words.totals(symbol_counts),
    }

    word_offsets = np.arange(len(char_counts) + 1)
    char_offsets = lengths_to_offsets(char_counts)
    ngram_chars = np.zeros((len(texts), len(lengths)), np.int64)
    for n, starts, is_duplicate in _find_repeated_ngrams(words, {window, *lengths}):
        if n == window:
            metrics["n_repeat_words"] = _ngram_coverage(words, starts, n, word_offsets)
        if n in lengths:
            ngram_chars[:, lengths.index(n)] = _ngram_coverage(
                words, starts[is_duplicate], n, char_offsets
            )
    line_metrics = zip(
        ("n_lines", "n_dup_lines", "dup_line_chars"),
        zip(*map(_count_repeated_lines, texts)),
    )
    return metrics | dict(line_metrics) | {"dup_ngram_chars": ngram_chars.tolist()}


def _find_repeated_ngrams(
    words: EncodedWords, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the start positions of n-grams repeated within a text, and a mask of non-first occurrences.

    Each text and distinct word is assigned a random 64-bit value, and a rolling hash extends each n-gram by one word
    at a time. Unique n-grams are pruned because they cannot be the prefix of a longer repeated n-gram.
    """
    rng = np.random.default_rng(0).bit_generator
    word_hashes = rng.random_raw(len(words.vocabulary))[words.ids]
    text_indices = words.owners()
    starts = np.arange(len(word_hashes))
    text_ends = words.bounds[text_indices + 1]
    hashes = rng.random_raw(len(words.bounds))[text_indices]
    for n in range(1, max(lengths) + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _ROLLING_HASH_BASE + word_hashes[starts + (n - 1)]
        if n in lengths:
            _, ngram_ids, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            is_repeated = counts[ngram_ids] > 1
            starts = starts[is_repeated]
            hashes = hashes[is_repeated]
            is_duplicate = np.ones(len(starts), bool)
            is_duplicate[np.unique(hashes, return_index=True)[1]] = False
            yield n, starts, is_duplicate


def _ngram_coverage(
    words: EncodedWords, starts: np.ndarray, n: int, prefix_sums: np.ndarray
) -> np.ndarray:
    """Return the words or characters per text covered by the n-grams at ``starts``, counting overlaps once."""
    ends = np.minimum(starts + n, np.append(starts[1:], len(words.ids)))
    cum_coverage = lengths_to_offsets(prefix_sums[ends] - prefix_sums[starts])
    return np.diff(cum_coverage[np.searchsorted(starts, words.bounds)])


def _count_repeated_lines(text: bytes) -> tuple[int, int, int]:
    seen, n_lines, dup_chars = set(), 0, 0
    for line in filter(bytes.strip, text.split(b"\n")):
        n_lines += 1
        if line in seen:
            dup_chars += len(b"".join(line.split()).decode(errors="replace"))
        seen.add(line)
    return n_lines, n_lines - len(seen), dup_chars
