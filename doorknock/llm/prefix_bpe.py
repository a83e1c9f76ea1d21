"""Exact byte-pair encoding (BPE) token counts for every prefix of a text, computed by dynamic programming.

Removing the last token from an encoding gives the encoding of the shorter prefix. It is therefore enough to derive
each prefix's last token from the last tokens of shorter prefixes, then add one to a previously computed count.
"""

import json
import re
import unicodedata
from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from doorknock.llm.text_batches import (
    get_binary_buffers,
    dictionary_encode_bytes,
    lengths_to_offsets,
    concat_ranges,
    utf8_start_mask,
)
from doorknock.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Required preprocessing before BPE merges: NFC normalization, lowercasing, and splitting into pieces by this pattern.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_EXPECTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_CONTRACTIONS = re.findall(r"'[a-z]+", _PRETOKENIZER_PATTERN)
_UNSEEN, _SPACE, _LETTER, _DIGIT, _SYMBOL = range(5)
# U+0130 is the only character that lowercases to two code points: it gains a combining dot.
_DOTTED_I, _COMBINING_DOT = 0x130, 0x307

# Token IDs are assigned in order: the 256 bytes, the 256 bytes with the end-of-word suffix, then the merges.
_ENDS_PIECE, _FIRST_MERGE = 256, 512
_MAX_CACHE_SIZE = 1 << 20
# Pieces never span whitespace, so very long texts can be processed in chunks split at whitespace.
_TEXT_CHUNK_PATTERN = re.compile(r"(?s).{1,5000000}[^ \n]*")


class MergeTable:
    """Ranked BPE merge rules and the recurrence that computes prefix token counts from them."""

    def __init__(self, merges: Sequence[Sequence[str]], end_of_word_suffix: str):
        # Byte-level vocabularies map printable bytes to themselves and all other bytes to U+0100 onwards.
        unprintable = [
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
        ]
        alphabet = [
            chr(256 + unprintable.index(byte)) if byte in unprintable else chr(byte)
            for byte in range(256)
        ]
        vocab = {
            text: i
            for i, text in enumerate(
                alphabet + [text + end_of_word_suffix for text in alphabet]
            )
        }
        self._merged = {}
        self._right = [-1] * _FIRST_MERGE
        self._length = [1] * _FIRST_MERGE
        for left, right in merges:
            if left + right in vocab or left not in vocab or right not in vocab:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} does not make a new token from earlier ones"
                )
            vocab[left + right] = self._merged[vocab[left], vocab[right]] = len(
                self._length
            )
            self._right.append(vocab[right])
            self._length.append(self._length[vocab[left]] + self._length[vocab[right]])
        self._joins = {}

    def prefix_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte of the sorted pieces, the token count of its piece truncated after that byte.

        Counts for a prefix shared with the previous piece are reused rather than recomputed.
        """
        lengths = np.diff(offsets)
        index = np.arange(len(data))
        piece_start = np.repeat(offsets[:-1], lengths)
        prev_piece_index = index - np.repeat(np.append(0, lengths)[:-1], lengths)
        cum_mismatches = lengths_to_offsets(
            (prev_piece_index >= piece_start) | (data[prev_piece_index] != data)
        )
        is_new = cum_mismatches[1:] > cum_mismatches[piece_start]
        counts = np.zeros(len(data), np.int32)
        counts[is_new] = self._extend(
            (index - piece_start + 1)[is_new].tolist(), data[is_new].tolist()
        )
        source_index = np.where(is_new, index, prev_piece_index)
        while not is_new[source_index].all():
            source_index = source_index[source_index]
        return counts[source_index]

    def _extend(self, ends: list[int], byte_values: list[int]) -> list[int]:
        """Append each byte to the first ``end - 1`` bytes of the current piece and return the resulting token counts.

        Each byte is repeatedly merged leftwards to find the prefix's last token. This is done twice: with the
        end-of-word suffix, which gives the count, and without it, which gives the state that longer prefixes use.
        """
        if len(self._joins) > _MAX_CACHE_SIZE:
            self._joins.clear()
        merge_cache = self._joins
        token_lengths = self._length
        vocab_size = len(self._length)
        last_token = [0] * (max(ends, default=0) + 1)
        count_at = [0] * (max(ends, default=0) + 1)
        counts = []
        for end, byte in zip(ends, byte_values):
            for token in (byte + _ENDS_PIECE, byte):
                start = end - 1
                while start:
                    cache_key = last_token[start] * vocab_size + token
                    merged = merge_cache.get(cache_key)
                    if merged is None:
                        merged = merge_cache[cache_key] = self._join(
                            last_token[start], token
                        )
                    if not merged:
                        break
                    token, start = merged, end - token_lengths[merged]
                counts.append(count_at[start] + 1)
            last_token[end], count_at[end] = token, counts.pop()
        return counts

    def _join(self, prev_token: int, token: int) -> int:
        """Return the result of the first merge of ``token`` with text ending in ``prev_token``, or 0 if none applies.

        Each right descendant of ``prev_token`` was the text's last token until a merge consumed it, so all of them
        are candidates.
        """
        first_merge, parent_token = 0, len(self._length)
        while prev_token >= 0:
            candidate = self._merged.get((prev_token, token), parent_token)
            if candidate < parent_token:
                first_merge = candidate
            parent_token = prev_token
            prev_token = self._right[prev_token]
        return first_merge


class PrefixTokenCounter:
    """Prefix token counter for a ``tokenizers`` file with a lowercasing, byte-level BPE and an end-of-word suffix."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        steps += (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        unsupported = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            steps != _EXPECTED_NORMALIZERS
            or not model.get("end_of_word_suffix")
            or any(unsupported)
        ):
            raise ValueError(
                "prefix counts need a lower-casing, byte-level BPE tokenizer with word ends"
            )
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(merge_pairs, model["end_of_word_suffix"])
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._lower = np.zeros(0, np.uint32)
        self._kind = np.zeros(0, np.uint8)

    def tables(self, texts: Sequence[bytes]) -> list[tuple[str, np.ndarray]]:
        """Return each NFC-normalized text with its token counts by prefix length, from 0 code points to all."""
        # Split on special tokens first so that NFC cannot compose one with a following combining mark.
        splits = [
            [
                *map(
                    _normalise_nfc, self._special.split(text.decode(errors="replace"))
                ),
                "",
            ]
            for text in texts
        ]
        # A special token counts as plain text until its last character, then as a single token.
        parts = [
            (plain, special)
            for split in splits
            for plain, special in zip(split[::2], split[1::2])
        ]
        chunks = _TEXT_CHUNK_PATTERN.finditer(
            "".join(f" {plain}{special}" for plain, special in parts)
        )
        deltas = np.concatenate([self._steps(chunk[0]) for chunk in chunks])
        part_deltas = np.split(
            deltas,
            lengths_to_offsets(
                [1 + len(plain) + len(special) for plain, special in parts]
            )[1:-1],
        )
        for (_, special), delta in zip(parts, part_deltas):
            if special:
                delta[-1] = 1 - delta[-len(special) : -1].sum()
        delta_iter = (delta[1:] for delta in part_deltas)
        text_deltas = (
            np.concatenate([[0], *islice(delta_iter, len(split) // 2)], dtype=np.int32)
            for split in splits
        )
        return [
            ("".join(split), np.cumsum(table, out=table))
            for split, table in zip(splits, text_deltas)
        ]

    def _steps(self, text: str) -> np.ndarray:
        """Return the change in token count contributed by each character."""
        codepoints = np.frombuffer(text.encode("utf-32-le"), "<u4")
        dotted_i_indices = np.flatnonzero(codepoints == _DOTTED_I)
        codepoints, char_classes = self._lower_and_classify(
            np.insert(codepoints, dotted_i_indices + 1, _COMBINING_DOT)
        )
        non_space = char_classes != _SPACE
        starts = np.flatnonzero(_piece_start_mask(codepoints, char_classes)[non_space])
        data = np.frombuffer(
            codepoints[non_space].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        pieces, piece_ids = dictionary_encode_bytes(
            data, np.append(np.flatnonzero(utf8_start_mask(data))[starts], len(data))
        )
        piece_deltas, piece_offsets, piece_lengths = self._piece_steps(pieces)
        deltas = np.zeros(len(codepoints), np.int32)
        deltas[non_space] = piece_deltas[
            concat_ranges(piece_offsets[piece_ids], piece_lengths[piece_ids])
        ]
        dot_indices = dotted_i_indices + 1 + np.arange(len(dotted_i_indices))
        deltas[dot_indices - 1] += deltas[dot_indices]
        return np.delete(deltas, dot_indices)

    def _piece_steps(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened per-character count deltas of distinct pieces, with each piece's offset and length."""
        order = pc.sort_indices(pieces).to_numpy()
        pieces = pieces.take(order)
        data, offsets = get_binary_buffers(pieces)
        counts = self._merges.prefix_counts(data, offsets)
        # A two-letter contraction truncated after its first letter splits into an apostrophe and that letter.
        is_long_contraction = pc.is_in(
            pieces,
            pa.array([text for text in _CONTRACTIONS if len(text) > 2], pieces.type),
        )
        counts[offsets[:-1][np.array(is_long_contraction)] + 1] = 2
        is_lead_byte = utf8_start_mask(data)
        counts = counts[np.roll(is_lead_byte, -1)]
        char_offsets = lengths_to_offsets(is_lead_byte)[offsets]
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[char_offsets[:-1]] = counts[char_offsets[:-1]]
        inverse_order = np.argsort(order)
        return deltas, char_offsets[inverse_order], np.diff(char_offsets)[inverse_order]

    def _lower_and_classify(
        self, codepoints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowercase form and character class of each code point, caching them on first use.

        Lookups use ``tokenizers`` because its Unicode tables may differ from Python's.
        """
        pad_width = (0, max(int(codepoints.max(initial=0)) + 1 - len(self._kind), 0))
        self._lower, self._kind = np.pad(self._lower, pad_width), np.pad(
            self._kind, pad_width
        )
        split = pre_tokenizers.Split(
            Regex(_PRETOKENIZER_PATTERN), "removed", invert=True
        ).pre_tokenize_str
        for codepoint in np.flatnonzero(
            np.bincount(codepoints[self._kind[codepoints] == _UNSEEN])
        ).tolist():
            lower = normalizers.Lowercase().normalize_str(chr(codepoint))[0]
            char_class = (
                _LETTER
                if len(split(f"a{lower}")) == 1
                else _SYMBOL if len(split(f"!{lower}")) == 1 else _DIGIT
            )
            self._lower[codepoint], self._kind[codepoint] = ord(lower), (
                char_class if split(lower) else _SPACE
            )
        return self._lower[codepoints], self._kind[codepoints]


def _normalise_nfc(text: str) -> str:
    return (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )


def _piece_start_mask(codepoints: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    is_start = np.append(
        np.diff(char_classes, prepend=np.uint8(_SPACE)).astype(bool)
        | (char_classes == _DIGIT),
        False,
    )
    apostrophes = np.flatnonzero(is_start[:-1] & (codepoints == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(contraction) <= len(codepoints)]
        for offset, char in enumerate(contraction):
            matches = matches[codepoints[matches + offset] == ord(char)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start[:-1]
