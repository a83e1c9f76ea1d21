"""Positional inverted index for one corpus segment, with phrase search for word windows (n-grams)."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorknock.llm.text_batches import (
    ALPHANUMERIC_SPLIT_TABLE,
    bounded_slices,
    dictionary_encode_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from doorknock.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Each posting is packed into one integer, with the term id in the high bits and the position in the low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_MAX_SENTINEL = 1 << 62
_CANDIDATES_PER_BATCH = 1 << 19


def invert(texts: Sequence[bytes]) -> dict:
    """Build an index segment: ``terms``, their ``frequencies``, and their sorted ``positions`` lists, concatenated.

    Positions are numbered continuously across texts. ``n_words`` holds each text's word count, giving the boundaries.
    """
    words = split_words(texts, ALPHANUMERIC_SPLIT_TABLE)
    postings = np.sort(
        words.ids.astype(np.int64) << _POSITION_BITS | np.arange(len(words.ids))
    )
    return {
        "n_words": np.diff(words.bounds),
        "terms": words.vocabulary,
        "frequencies": np.bincount(words.ids),
        "positions": postings.astype("<u4").tobytes(),
    }


class QueryWindows(NamedTuple):
    """The distinct windows of a block of test items, grouped by probe.

    A probe consists of a window's ``rarest`` and ``second`` rarest words and the signed ``gap`` between them.
    Overlapping windows usually share a probe, so one intersection can prune all of its ``n_windows``. A window is
    identified by its ``item``, ``width`` and ``start`` offset into ``words``, which holds ``vocabulary`` indices.
    """

    vocabulary: pa.Array
    words: np.ndarray
    rarest: np.ndarray
    second: np.ndarray
    gap: np.ndarray
    n_windows: np.ndarray
    item: np.ndarray
    start: np.ndarray
    width: np.ndarray


def build_query_windows(texts: Sequence[bytes], window_size: int) -> QueryWindows:
    """Build the distinct sliding windows of each item. An item shorter than ``window_size`` forms a single window.

    When two words are equally frequent, the longer one is treated as rarer.
    """
    words = split_words(texts, ALPHANUMERIC_SPLIT_TABLE)
    window_data = [np.zeros((6, 0), np.int64)]
    frequency_key = (np.bincount(words.ids) << 32) - pc.binary_length(
        words.vocabulary
    ).to_numpy()
    item_lengths = np.diff(words.bounds)
    widths = np.minimum(item_lengths, window_size)
    for width in np.unique(widths[widths > 0]):
        items = np.flatnonzero(widths == width)
        item = np.repeat(items, item_lengths[items] - width + 1)
        start = concat_ranges(words.bounds[items], item_lengths[items] - width + 1)
        window_keys = np.column_stack(
            [item.astype(np.int32), words.ids[start[:, None] + np.arange(width)]]
        )
        window_ids = dictionary_encode_bytes(
            window_keys, np.arange(len(window_keys) + 1) * window_keys[0].nbytes
        )[1]
        unique_idx = np.unique(window_ids, return_index=True)[1]
        rarity_order = np.argsort(
            frequency_key[window_keys[unique_idx, 1:]], axis=1, kind="stable"
        )
        rarest_pos = start[unique_idx] + rarity_order[:, 0]
        second_pos = start[unique_idx] + rarity_order[:, min(width, 2) - 1]
        probe = [words.ids[rarest_pos], words.ids[second_pos], second_pos - rarest_pos]
        window_data.append(
            [
                *probe,
                item[unique_idx],
                start[unique_idx],
                np.full(len(unique_idx), width),
            ]
        )
    window_data = np.hstack(window_data).astype(np.int32)
    window_data = window_data[:, np.lexsort(window_data[2::-1])]
    probe_starts = np.flatnonzero(np.diff(window_data[:3], prepend=-1).any(axis=0))
    n_windows = np.diff(probe_starts, append=window_data.shape[1]).astype(np.int32)
    return QueryWindows(
        words.vocabulary.cast(pa.binary()),
        words.ids,
        *window_data[:3, probe_starts],
        n_windows,
        *window_data[3:]
    )


class MatchSpans(NamedTuple):
    """Word ranges ``[start, end)`` of a ``text`` that are covered by matching windows of an ``item``."""

    text: np.ndarray
    item: np.ndarray
    start: np.ndarray
    end: np.ndarray
    exact: np.ndarray


class IndexSegment:
    """A searchable index segment, loaded from the output of ``invert``."""

    def __init__(
        self,
        n_words: np.ndarray,
        terms: pa.Array,
        frequencies: np.ndarray,
        positions: pa.Buffer,
    ):
        self._terms = terms
        self._frequencies = frequencies
        self._bounds = lengths_to_offsets(n_words)
        self._list_starts = lengths_to_offsets(frequencies)
        self._positions = np.frombuffer(positions, "<u4")
        postings = (
            np.repeat(np.arange(len(terms)) << _POSITION_BITS, frequencies)
            | self._positions
        )
        self._postings = np.concatenate([[-_MAX_SENTINEL], postings, [_MAX_SENTINEL]])

    def search(self, windows: QueryWindows, slop: int) -> Iterator[MatchSpans]:
        """Yield all spans where a window's words occur in order, with at most ``slop`` intervening words in total."""
        term_ids = (
            pc.index_in(windows.vocabulary, self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        matched_probes = self._probe(
            term_ids[windows.rarest], term_ids[windows.second], windows.gap, slop
        )
        candidates = concat_ranges(
            lengths_to_offsets(windows.n_windows)[matched_probes],
            windows.n_windows[matched_probes],
        )
        for width in np.unique(windows.width[candidates]):
            same_width = candidates[windows.width[candidates] == width]
            items = windows.item[same_width].astype(np.int64)
            terms = term_ids[
                windows.words[windows.start[same_width, None] + np.arange(width)]
            ]
            has_all_terms = (terms >= 0).all(axis=1)
            items = items[has_all_terms]
            terms = terms[has_all_terms]
            for batch in bounded_slices(
                self._frequencies[terms].min(axis=1), _CANDIDATES_PER_BATCH
            ):
                window_idx, anchor, position = self._intersect(terms[batch], slop)
                first, last = self._tightest_span(
                    terms[batch][window_idx], anchor, position
                )
                n_extra_words = last - first + 1 - terms.shape[1]
                is_match = (n_extra_words <= slop) & (
                    self._text_at(first) == self._text_at(last)
                )
                if is_match.any():
                    yield self._merge(
                        items[batch][window_idx[is_match]],
                        n_extra_words[is_match] == 0,
                        first[is_match],
                        last[is_match] + 1,
                    )

    def _probe(
        self, term_a: np.ndarray, term_b: np.ndarray, gap: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return the indices of the term pairs that occur ``gap`` positions apart, within ``slop``.

        Positions from the shorter posting list are shifted by the gap and looked up in the longer one.
        """
        present_idx = np.flatnonzero((term_a >= 0) & (term_b >= 0))
        term_a = term_a[present_idx]
        term_b = term_b[present_idx]
        gap = gap[present_idx]
        is_match = np.zeros(len(present_idx), bool)
        swap = self._frequencies[term_b] < self._frequencies[term_a]
        term_a, term_b, gap = (
            np.where(swap, term_b, term_a),
            np.where(swap, term_a, term_b),
            np.where(swap, -gap, gap),
        )
        for batch in bounded_slices(self._frequencies[term_a], _CANDIDATES_PER_BATCH):
            counts = self._frequencies[term_a[batch]]
            pair_idx = np.repeat(np.arange(batch.start, batch.stop), counts)
            expected = (
                self._positions[
                    concat_ranges(self._list_starts[term_a[batch]], counts)
                ].astype(np.int64)
                + gap[pair_idx]
            )
            is_match[
                pair_idx[
                    self._nearest(term_b[pair_idx], expected - slop, forwards=True)
                    <= expected + slop
                ]
            ] = True
        return present_idx[is_match]

    def _intersect(
        self, terms: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intersect each window's posting lists by position, within ``slop``, starting from its rarest term.

        Return each candidate's window index, the rarest term's offset in the window, and its position in the segment.
        """
        rarity_order = np.argsort(self._frequencies[terms], axis=1)
        rarest = terms[np.arange(len(terms)), rarity_order[:, 0]]
        window_idx = np.repeat(np.arange(len(terms)), self._frequencies[rarest])
        position = self._positions[
            concat_ranges(self._list_starts[rarest], self._frequencies[rarest])
        ].astype(np.int64)
        for offset in rarity_order.T[1:]:
            expected = position + offset[window_idx] - rarity_order[window_idx, 0]
            is_match = (
                self._nearest(
                    terms[window_idx, offset[window_idx]],
                    expected - slop,
                    forwards=True,
                )
                <= expected + slop
            )
            window_idx = window_idx[is_match]
            position = position[is_match]
        return window_idx, rarity_order[window_idx, 0], position

    def _tightest_span(
        self, terms: np.ndarray, anchor: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each match's first and last position, extending both ways from the anchor to each term's nearest posting."""
        first, last = position, position
        for offset in range(terms.shape[1]):
            last = np.where(
                offset > anchor,
                self._nearest(terms[:, offset], last + 1, forwards=True),
                last,
            )
        for offset in reversed(range(terms.shape[1])):
            first = np.where(
                offset < anchor,
                self._nearest(terms[:, offset], first, forwards=False),
                first,
            )
        return first, last

    def _nearest(
        self, terms: np.ndarray, positions: np.ndarray, forwards: bool
    ) -> np.ndarray:
        """Return each term's first position at or after the given one if ``forwards``, otherwise its last one before it.

        If there is no such position, the result lies outside the segment.
        """
        base = terms << _POSITION_BITS
        index = np.searchsorted(self._postings, base + positions)
        return self._postings.take(index if forwards else index - 1, mode="clip") - base

    def _text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, positions, "right") - 1

    def _merge(
        self, items: np.ndarray, exact: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> MatchSpans:
        """Merge overlapping matches per item, keeping exact and inexact matches separate."""
        group_keys = (items * 2 + exact) << _POSITION_BITS
        starts = np.sort(group_keys | starts)
        ends = np.sort(group_keys | ends)
        is_disjoint = starts[1:] >= ends[:-1]
        starts = starts[np.append(True, is_disjoint)]
        ends = ends[np.append(is_disjoint, True)]
        item, exact = np.divmod(starts >> _POSITION_BITS, 2)
        starts = starts & _POSITION_MASK
        ends = ends & _POSITION_MASK
        text_idx = self._text_at(starts)
        return MatchSpans(
            text_idx,
            item,
            starts - self._bounds[text_idx],
            ends - self._bounds[text_idx],
            exact == 1,
        )
