"""Count tokens in texts and all their prefixes, so that budget checks and truncation need no re-encoding.

Counts match the ``tokenizers`` library without added BOS or EOS tokens; a special token inside a text counts as one
token. Prefix lengths are measured in code points of the NFC-normalised text, which is what the tokenizer reads, so
truncation never separates a letter from an accent that composes with it. Most text is already in NFC.

All three operators treat null text as empty, ignore ids and count duplicate rows separately. Input columns are kept
unless an output column of the same name replaces them, and empty input gives empty output. None of them shuffles.
"""

from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, get, least, lit, size, transform, when

from doorknock.functions.text import ColumnOrName
from doorknock.llm.prefix_bpe import PrefixTokenCounter
from doorknock.llm.text_batches import compute_text_metrics
from doorknock.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Each distinct word is processed once per batch, so larger batches are faster but use more memory.
_BATCH_BYTES = 4 << 20


def with_prefix_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``prefix_tokens``, an array whose element i (0-based) is the token count of the first i code points.

    Store this column to query it later with ``tokens_in_prefix`` and ``longest_prefix_within``, without a Python UDF.
    """
    counter = _load_prefix_counter(tokenizer)

    def count_prefix_tokens(texts: list[bytes]) -> dict:
        return {
            "prefix_tokens": [
                prefix_counts for _, prefix_counts in counter.tables(texts)
            ]
        }

    return docs.withColumns(
        compute_text_metrics(
            count_prefix_tokens, "prefix_tokens array<int>", _BATCH_BYTES
        )
    )


def tokens_in_prefix(prefix_tokens: ColumnOrName, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the whole text if it is shorter."""
    return get(prefix_tokens, least(lit(n_chars), size(prefix_tokens) - 1))


def longest_prefix_within(prefix_tokens: ColumnOrName, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens.

    Prefix counts are not monotonic: completing a word can reduce the count.
    """
    return array_max(
        transform(prefix_tokens, lambda count, n_chars: when(count <= budget, n_chars))
    )


def count_tokens(docs: DataFrame, tokenizer: str, budget: int) -> DataFrame:
    """Add ``n_tokens``, plus ``fit_chars`` and ``fit_tokens`` for the longest prefix within the budget.

    The values are read from the prefix counts inside the Python worker, so the full array is never transferred.
    """
    return _fit_to_budget(
        docs, tokenizer, budget, "n_tokens bigint, fit_chars bigint, fit_tokens bigint"
    )


def truncate_to_budget(docs: DataFrame, tokenizer: str, budget: int) -> DataFrame:
    """Add ``fit_text``, the longest prefix of the NFC-normalised text within the budget, and its ``fit_tokens``."""
    return _fit_to_budget(docs, tokenizer, budget, "fit_text string, fit_tokens bigint")


def _fit_to_budget(
    docs: DataFrame, tokenizer: str, budget: int, schema: str
) -> DataFrame:
    if budget < 0:
        raise ValueError("a budget cannot be negative")
    counter = _load_prefix_counter(tokenizer)

    def compute_budget_metrics(texts: list[bytes]) -> dict:
        rows = []
        for text, prefix_counts in counter.tables(texts):
            fit_chars = np.flatnonzero(prefix_counts <= budget)[-1]
            rows.append(
                (
                    prefix_counts[-1],
                    fit_chars,
                    prefix_counts[fit_chars],
                    text[:fit_chars],
                )
            )
        return dict(
            zip(("n_tokens", "fit_chars", "fit_tokens", "fit_text"), zip(*rows))
        )

    return docs.withColumns(
        compute_text_metrics(compute_budget_metrics, schema, _BATCH_BYTES)
    )


def _load_prefix_counter(tokenizer: str) -> PrefixTokenCounter:
    """Load the tokenizer file on the driver. Its merges are then serialised with the tasks."""
    return PrefixTokenCounter(Path(tokenizer).read_text(encoding="utf-8"))
