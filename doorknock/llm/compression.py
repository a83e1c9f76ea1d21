"""Train one zstandard dictionary for each of two text classes, and compress text windows with both.

zstandard's built-in trainer selects passages that cover the most frequent byte n-grams in its samples (Liao et al.,
"Effective construction of relative Lempel-Ziv dictionaries", 2016). Toxic text is mostly ordinary words, so that would
give both classes the same dictionary. This trainer uses the same greedy cover, but weights n-grams by class contrast.
"""

import heapq
from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import zstandard

from doorknock.llm.text_batches import ALPHANUMERIC_SPLIT_TABLE
from doorknock.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Minimum match length for the compressor. Shorter matches are mostly coincidental.
NGRAM_BYTES = 7
# zstandard stores a block uncompressed unless compression saves several bytes. Zero padding guarantees that saving.
PADDING = bytes(32)
# Setting a target length disables literal compression in the fast strategy, so output size depends only on matches.
ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "min_match": NGRAM_BYTES,
    "target_length": 1,
    "hash_log": 18,
}
_BATCH_SIZE = 1 << 16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class CompressionDictionaries(NamedTuple):
    """Raw content of the ordinary and toxic dictionaries, as newline-separated passages."""

    ordinary: bytes
    toxic: bytes


class CoverConfig(NamedTuple):
    """Training settings. A dictionary holds up to ``n_passages`` passages of ``passage_bytes`` each.

    An n-gram is discriminative if its document frequency in toxic texts is at least ``min_ratio`` times that in
    ordinary texts, with a log-likelihood ratio of at least ``min_evidence``.
    """

    n_passages: int = 512
    passage_bytes: int = 13
    min_ratio: float = 5.0
    min_evidence: float = 8.0


def normalise(text: bytes) -> bytes:
    """Lower-case A-Z, remove ASCII punctuation and pad each word with its own space on both sides.

    The padding makes a whole three-letter word long enough to match, but not three letters inside a word.
    """
    return b"  %b  " % b"  ".join(text.translate(ALPHANUMERIC_SPLIT_TABLE).split())


class WindowComparer:
    """Compresses every window of a text with both dictionaries."""

    def __init__(self, dictionaries: CompressionDictionaries, window_bytes: int):
        self._ordinary, self._toxic = (
            _build_compressor(content).compress for content in dictionaries
        )
        self._plain = zstandard.ZstdCompressor(
            compression_params=zstandard.ZstdCompressionParameters(**ZSTD_PARAMS)
        )
        self._step = window_bytes

    def savings(self, text: bytes) -> list[int]:
        """Return the bytes saved by the toxic dictionary for each distinct window; duplicates add no evidence.

        Windows overlap so that no n-gram is lost at a boundary.
        """
        text, window_size = normalise(text), self._step + NGRAM_BYTES - 1
        windows = dict.fromkeys(
            text[start : start + window_size] + PADDING
            for start in range(0, len(text), self._step)
        )
        return list(map(self._saving, windows))

    def _saving(self, window: bytes) -> int:
        ordinary_size = len(self._ordinary(window))
        toxic_size = len(self._toxic(window))
        # A dictionary can worsen the greedy parse. Inflation caused by the ordinary one is not evidence of toxicity.
        return (
            min(ordinary_size, len(self._plain.compress(window)))
            if ordinary_size > toxic_size
            else ordinary_size
        ) - toxic_size


def train_dictionaries(
    texts: Sequence[bytes],
    is_toxic: np.ndarray,
    weights: np.ndarray,
    config: CoverConfig,
) -> CompressionDictionaries:
    """Select toxic passages that cover the discriminative n-grams, and an equal number of ordinary passages.

    The toxic passages inevitably contain common n-grams too. The ordinary passages cover exactly those, most frequent
    first, so the toxic dictionary only saves bytes on content that ordinary text cannot explain. In both covers, any
    other n-gram in a passage is penalised by its frequency.
    """
    if is_toxic.all() or not is_toxic.any():
        return CompressionDictionaries(b"", b"")
    corpus = b"".join(normalise(text) + b"\n" for text in texts)
    text_ids = np.cumsum(
        np.frombuffer(corpus, np.uint8) == ord("\n"),
        dtype=np.min_scalar_type(len(texts)),
    )[:-1]
    weights_by_class = (weights * [~is_toxic, is_toxic]).astype(np.float32)
    ngram_ids, counts = _count_ngrams(corpus, text_ids, weights_by_class)
    ordinary_freq, toxic_freq = class_freqs = counts / weights_by_class.sum(
        axis=1, keepdims=True
    )
    overall_freq = counts.sum(axis=0) / weights_by_class.sum()
    log_likelihood_ratio = (
        counts * np.log(np.where(counts > 0, class_freqs / overall_freq, 1))
    ).sum(axis=0)
    is_discriminative = (toxic_freq >= config.min_ratio * ordinary_freq) & (
        log_likelihood_ratio >= config.min_evidence
    )
    toxic_scores = np.where(is_discriminative, toxic_freq, -overall_freq)

    passage_bytes = config.passage_bytes
    ngrams_per_passage = config.passage_bytes - NGRAM_BYTES + 1
    in_one_text = np.roll(text_ids, 1)[:-passage_bytes] == text_ids[passage_bytes:]
    in_toxic_text = is_toxic[text_ids[:-passage_bytes]]
    toxic_starts = _greedy_cover(
        ngram_ids,
        toxic_scores,
        in_one_text & in_toxic_text,
        ngrams_per_passage,
        config.n_passages,
        floor=0,
    )
    covered_ids = ngram_ids[toxic_starts[:, None] + np.arange(ngrams_per_passage)]
    ordinary_scores = -ordinary_freq
    ordinary_scores[covered_ids] = np.where(
        is_discriminative[covered_ids],
        -toxic_scores[covered_ids],
        ordinary_freq[covered_ids],
    )
    ordinary_starts = _greedy_cover(
        ngram_ids,
        ordinary_scores,
        in_one_text & ~in_toxic_text,
        ngrams_per_passage,
        len(toxic_starts),
        -np.inf,
    )
    passages_by_class = (
        [corpus[start : start + passage_bytes] for start in starts]
        for starts in (ordinary_starts, toxic_starts)
    )
    # Put the best passages last, where zstandard's match offsets are cheapest to encode.
    return CompressionDictionaries(
        *(b"\n".join(reversed(passages)) for passages in passages_by_class)
    )


def _count_ngrams(
    corpus: bytes, text_ids: np.ndarray, weights_by_class: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the n-gram at each byte offset, and each n-gram's weighted document count per class.

    Each hash carries its offset in the low bits, so a single sort groups the occurrences by n-gram and then by text.
    """
    offset_bits = len(corpus).bit_length()
    packed = (
        np.ndarray(len(text_ids), "<u8", corpus + PADDING, strides=1)
        & (1 << 8 * NGRAM_BYTES) - 1
    )
    packed *= _GOLDEN_RATIO
    packed &= (1 << 64) - (1 << offset_bits)
    packed |= np.arange(len(packed), dtype=np.uint32)
    packed.sort()
    ngram_ids = np.zeros(len(packed), np.int32)
    counts = np.zeros((2, len(packed)), np.float32)
    last_id = -1
    for start in range(0, len(packed), _BATCH_SIZE):
        hashes, offsets = np.divmod(
            np.append(packed[start - 1], packed[start : start + _BATCH_SIZE]),
            1 << offset_bits,
        )
        is_new_ngram = np.diff(hashes) != 0
        batch_text_ids = text_ids[offsets]
        ngram_ids[offsets[1:]] = batch_ngram_ids = last_id + np.cumsum(is_new_ngram)
        is_first_in_text = is_new_ngram | (np.diff(batch_text_ids) != 0)
        last_id = batch_ngram_ids[-1]
        for class_counts, text_weights in zip(counts, weights_by_class):
            np.add.at(
                class_counts,
                batch_ngram_ids[is_first_in_text],
                text_weights[batch_text_ids[1:][is_first_in_text]],
            )
    return ngram_ids, counts[:, : last_id + 1]


def _greedy_cover(
    ngram_ids: np.ndarray,
    scores: np.ndarray,
    is_valid_start: np.ndarray,
    width: int,
    limit: int,
    floor: float,
) -> np.ndarray:
    """Greedily select the best passages of ``width`` n-grams, rewarding each n-gram once, and return their offsets."""
    gains, starts = (
        np.full(len(is_valid_start) // width, -np.inf),
        np.arange(len(is_valid_start) // width) * width,
    )
    for batch in (
        slice(batch_start, batch_start + _BATCH_SIZE)
        for batch_start in range(0, len(starts), _BATCH_SIZE)
    ):
        offsets = starts[batch, None] + np.arange(width)
        prefix_sums = np.append(
            0,
            scores[ngram_ids[offsets[0, 0] : offsets[-1, -1] + width]].cumsum(
                dtype=float
            ),
        )
        passage_scores = np.where(
            is_valid_start[offsets],
            (prefix_sums[width:] - prefix_sums[:-width]).reshape(offsets.shape),
            -np.inf,
        )
        gains[batch], starts[batch] = passage_scores.max(axis=1), starts[
            batch
        ] + passage_scores.argmax(axis=1)
    gains, starts = gains[gains > floor], starts[gains > floor]
    # Lazy greedy: a passage's gain only decreases, so it is recomputed only when it reaches the top of the heap.
    candidates = ((-gains[i], starts[i]) for i in np.argsort(-gains, kind="stable"))
    heap = list(islice(candidates, 1))
    scores = scores.copy()
    selected_starts = []
    while heap and len(selected_starts) < limit:
        for candidate in islice(candidates, 1):
            heapq.heappush(heap, candidate)
        _, start = heapq.heappop(heap)
        passage_ngrams = list(set(ngram_ids[start : start + width].tolist()))
        current_gain = scores[passage_ngrams].sum(dtype=float)
        if current_gain > floor and heap and current_gain < -heap[0][0] - 1e-9:
            heapq.heappush(heap, (-current_gain, start))
        elif current_gain > floor:
            selected_starts.append(start)
            scores[passage_ngrams] = np.minimum(scores[passage_ngrams], 0)
    return np.array(selected_starts, np.int64)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**ZSTD_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
