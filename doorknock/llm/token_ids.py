"""Batch-encode texts to token ids that exactly match the output of the ``tokenizers`` library.

A byte-level tokenizer never merges across the space before a word, so texts are split there and each distinct chunk is
encoded once per batch. Ordinary words take a fast path through ``tiktoken``, which is several times faster and applies
the same merges for any vocabulary accepted by ``_extract_merge_ranks``. Other tokenizers encode whole texts.
"""

import json
from collections.abc import Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from doorknock.llm.text_batches import (
    get_binary_buffers,
    dictionary_encode_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from doorknock.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# The byte-level pre-tokenizer regex, and the bytes that represent themselves in a byte-level vocabulary.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 leading bytes that may start a whitespace or control character.
_MAYBE_WHITESPACE_MASK = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# An ordinary word is short and has only code points below U+0500, which all current Unicode versions classify the same.
_ORDINARY_BYTES, _ORDINARY_BELOW = 64, 0xD4


class TokenEncoder:
    """Batch encoder built from the contents of a tokenizer JSON file. It does not truncate or add special tokens."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._ranks = _extract_merge_ranks(tokenizer_json)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text. Invalid UTF-8 becomes U+FFFD."""
        valid_texts = [text.decode(errors="replace").encode() for text in texts]
        if self._ranks is None:
            return self._one_by_one(valid_texts)
        chunks, chunk_indices, text_offsets = _split_at_word_starts(valid_texts)
        is_ordinary = self._is_ordinary(chunks)
        ids, offsets = self._end_to_end(chunks.filter(is_ordinary))
        fallback_ids, fallback_offsets = self._one_by_one(
            chunks.filter(~is_ordinary).to_pylist()
        )
        ids, offsets = np.append(ids, fallback_ids), np.append(
            offsets, len(ids) + fallback_offsets[1:]
        )
        positions = (
            np.where(
                is_ordinary,
                is_ordinary.cumsum(),
                is_ordinary.sum() + (~is_ordinary).cumsum(),
            )
            - 1
        )
        starts = offsets[positions][chunk_indices]
        lengths = np.diff(offsets)[positions][chunk_indices]
        return (
            ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _bytes_per_id(self) -> np.ndarray:
        return np.bincount(
            list(self._ranks.values()), list(map(len, self._ranks))
        ).astype(np.int32)

    def _is_ordinary(self, chunks: pa.Array) -> np.ndarray:
        data, offsets = get_binary_buffers(chunks)
        starts, sizes = offsets[:-1], np.diff(offsets)
        is_word = (
            (sizes > 1)
            & (data[starts] == 0x20)
            & ~_MAYBE_WHITESPACE_MASK[data.take(starts + 1, mode="clip")]
        )
        is_ordinary = (
            is_word
            & (sizes <= _ORDINARY_BYTES)
            & (np.maximum.reduceat(data, starts) < _ORDINARY_BELOW)
        )
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            is_ordinary &= ~np.array(pc.match_substring(chunks, added_token.content))
        return is_ordinary

    def _end_to_end(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_binary_buffers(words)
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self._bytes_per_id[ids]), offsets
        )

    def _one_by_one(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
            for text in texts
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        ), lengths_to_offsets(list(map(len, id_lists)))


def _extract_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return None unless these ranks fully describe a plain byte-level BPE.

    The ranks are sufficient when ids increase in merge order and every token encodes to itself. In that case, two
    adjacent pieces that concatenate to a token are always the pair listed in that token's merge rule.
    """
    config = json.loads(tokenizer_json)
    reference_model = Tokenizer.from_str(tokenizer_json).model
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        return None
    byte_decoder = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
    )
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    tokens = [*map(chr, byte_decoder), *merged]
    if (
        any(len(reference_model.tokenize(token)) != 1 for token in tokens)
        or (np.diff(list(map(vocab.get, merged))) <= 0).any()
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }


def _split_at_word_starts(
    texts: Sequence[bytes],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into chunks and return the chunk dictionary, the dictionary indices and each text's chunk offset."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = lengths_to_offsets(list(map(len, texts)))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[:-2] |= (
        (data[:-1] == 0x20) & ~_MAYBE_WHITESPACE_MASK[data[1:]] & ~is_boundary[1:-1]
    )
    chunk_offsets = np.flatnonzero(is_boundary)
    return *dictionary_encode_bytes(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )
