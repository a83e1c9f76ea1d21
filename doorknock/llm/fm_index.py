"""A bidirectional FM-index over a block of words, with two searches that together find all pairs at edit distance 1.

The indexed text is the concatenation of the words, each surrounded by delimiters. A match is represented by its suffix
array intervals in the forward and reversed text; keeping both in sync allows extension in either direction (Lam et al.,
"High throughput short read alignment via bi-directional BWT", 2009). Each step is vectorised over a batch of queries.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from doorknock.llm.text_batches import lengths_to_offsets
from doorknock.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_DELIMITER = 0
_BRANCHES_PER_BATCH = 1 << 21


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of the suffixes in sorted order, treating the text as cyclic."""
    rank, prefix_length = text.astype(np.int64), 1
    while True:
        bits = max(int(rank.max()).bit_length(), 1)
        key = rank.copy()
        for i in range(1, 63 // bits):
            key <<= bits
            key |= np.roll(rank, -i * prefix_length)
        prefix_length *= 63 // bits
        order = np.argsort(key)
        is_new_key = np.diff(key[order]) != 0
        if is_new_key.all() or prefix_length >= len(text):
            return order
        rank[order] = lengths_to_offsets(is_new_key)


class DirectionalIndex:
    """An FM-index over one direction of the text, supporting backward search (extending a match to the left).

    The Burrows-Wheeler transform is stored as a wavelet matrix, so its size is logarithmic in the alphabet size.
    """

    def __init__(self, text: np.ndarray):
        self.text = text
        self.delimiters = np.flatnonzero(text == _DELIMITER)
        suffix_array = build_suffix_array(text)
        self.word_at_rank = np.searchsorted(
            self.delimiters, suffix_array[: len(self.delimiters)]
        )
        symbols, self._levels = text[suffix_array - 1], []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_one = (symbols >> bit & 1).astype(bool)
            ones_before = lengths_to_offsets(is_one).astype(np.int32)
            self._levels.append((bit, ones_before, len(text) - ones_before[-1]))
            symbols = np.concatenate([symbols[~is_one], symbols[is_one]])
        run_starts = np.append(0, np.flatnonzero(symbols[1:] != symbols[:-1]) + 1)
        self._to_rank = lengths_to_offsets(np.bincount(text)).astype(np.int32)
        self._to_rank[symbols[run_starts]] -= run_starts

    def extend(
        self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Prepend a symbol to each match, returning the new intervals and the counts of smaller preceding symbols."""
        n_smaller = np.zeros_like(low)
        for bit, ones_before, n_zeros in self._levels:
            is_one = (symbols >> bit & 1).astype(bool)
            ones_low = ones_before[low]
            ones_high = ones_before[high]
            low, high = low - ones_low, high - ones_high
            n_smaller += (high - low) * is_one
            low = np.where(is_one, n_zeros + ones_low, low)
            high = np.where(is_one, n_zeros + ones_high, high)
        return low + self._to_rank[symbols], high + self._to_rank[symbols], n_smaller

    def branch(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Enumerate all one-symbol left extensions, returning the parent interval index, symbol and new interval."""
        parent = np.arange(len(low))
        symbols = np.zeros(len(low), np.int32)
        for bit, ones_before, n_zeros in self._levels:
            ones_low = ones_before[low]
            ones_high = ones_before[high]
            low = np.append(low - ones_low, n_zeros + ones_low)
            high = np.append(high - ones_high, n_zeros + ones_high)
            non_empty = np.flatnonzero(low < high)
            parent = np.tile(parent, 2)[non_empty]
            symbols = np.append(symbols, symbols | 1 << bit)[non_empty]
            low, high = low[non_empty], high[non_empty]
        return (
            parent,
            symbols,
            low + self._to_rank[symbols],
            high + self._to_rank[symbols],
        )


class WordIndex:
    """A bidirectional FM-index over distinct, non-empty words, each identified by its position in the input."""

    def __init__(self, words: Sequence[str]):
        self._lengths = np.array(list(map(len, words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbol_lookup = np.cumsum(np.bincount(code_points) > 0)
        symbols = symbol_lookup.astype(np.min_scalar_type(symbol_lookup[-1]))[
            code_points
        ]
        text = np.insert(symbols, lengths_to_offsets(self._lengths), _DELIMITER)
        self._forward = DirectionalIndex(text)
        self._mirrored = DirectionalIndex(text[::-1].copy())
        self._queries_at_once = max(_BRANCHES_PER_BATCH // int(symbol_lookup[-1]), 1)

    def search(
        self, queries: np.ndarray, first_half_exact: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, word) pairs where one half matches exactly and the other has one insertion or substitution.

        The first half of a word of length n has n // 2 symbols. Deletions are found as insertions into the shorter word.
        """
        last_id = len(self._lengths) - 1
        for start in range(0, len(queries), self._queries_at_once):
            batch = queries[start : start + self._queries_at_once]
            prefix_lengths = self._lengths[batch] // 2
            if first_half_exact:
                mirrored_matches = _search_one_edit(
                    self._mirrored, self._forward, last_id - batch, prefix_lengths
                )
                yield from (
                    (last_id - query, last_id - match)
                    for query, match in mirrored_matches
                )
            else:
                yield from _search_one_edit(
                    self._forward,
                    self._mirrored,
                    batch,
                    self._lengths[batch] - prefix_lengths,
                )


def _search_one_edit(
    index: DirectionalIndex,
    reverse_index: DirectionalIndex,
    queries: np.ndarray,
    n_exact: np.ndarray,
) -> Iterator[tuple]:
    """Match the last ``n_exact`` symbols of each query exactly, then search backward to its start with one edit.

    Each partial match is an array column of four values: the query, the position of its next symbol, and the
    interval bounds.
    """
    ends = index.delimiters[queries + 1]
    exact_states = np.array(
        [
            queries,
            ends - n_exact - 1,
            *_match_rightwards(index, reverse_index, ends - n_exact),
        ],
        np.int32,
    )
    edited_states = exact_states[:, :0]
    while exact_states.size or edited_states.size:
        query, position, low, high = edited_states
        expected = index.text[position]
        low, high, _ = index.extend(low, high, expected)
        is_complete = (low < high) & (expected == _DELIMITER)
        yield query[is_complete], index.word_at_rank[low[is_complete]]
        pending = np.array([query, position - 1, low, high])[
            :, (low < high) & ~is_complete
        ]

        parent, symbol, low, high = index.branch(*exact_states[2:])
        query, position = exact_states[:2, parent]
        expected = index.text[position]
        advanced = np.array([query, position - 1, low, high])
        # Skip insertions of the expected symbol: they are equivalent to matching it and inserting at a later step.
        is_mismatch = (symbol != expected) & (symbol != _DELIMITER)
        in_word = expected != _DELIMITER
        insertions = np.array([query, position, low, high])[:, is_mismatch]
        edited_states = np.hstack(
            [pending, advanced[:, is_mismatch & in_word], insertions]
        )
        exact_states = advanced[:, (symbol == expected) & in_word]


def _match_rightwards(
    index: DirectionalIndex, reverse_index: DirectionalIndex, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interval in ``index`` of the substring from each position through the next delimiter, inclusive."""
    low, reverse_low = np.zeros((2, len(positions)), np.int32)
    size = np.full(len(positions), len(index.text), np.int32)
    active = np.arange(len(positions))
    while len(active):
        symbols = index.text[positions]
        start = reverse_low[active]
        start, stop, n_smaller = reverse_index.extend(
            start, start + size[active], symbols
        )
        reverse_low[active], size[active] = start, stop - start
        low[active] += n_smaller
        active = active[symbols != _DELIMITER]
        positions = positions[symbols != _DELIMITER] + 1
    return low, low + size
