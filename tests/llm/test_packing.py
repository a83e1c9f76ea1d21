"""Test token chunks against the reference tokenizer, and bin packing against a brute-force search."""

import json
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from doorknock.llm import token_ids
from doorknock.llm.jobs import pack_documents
from doorknock.llm.packing import (
    tokenise_and_chunk,
    assign_sequence_positions,
    pack_sum_of_squares,
)
from doorknock.workspace import create_settings_table
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_table_records, rows


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_sequences(placements: list[tuple], capacity: int) -> int:
    """Count the sequences in sorted (sequence, offset, length) rows, asserting there are no gaps or overflows."""
    filled = defaultdict(int)
    for sequence, offset, length in placements:
        assert offset == filled[sequence] and offset + length <= capacity
        filled[sequence] += length
    return len(filled)


def test_packs_each_token_once_with_near_optimal_sequence_count(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc in read_table_records(corpus_dir, "documents"):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        for chunk_idx, end in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            start = max(end - 1024, 0)
            expected.append(
                (
                    doc["doc_id"],
                    chunk_idx,
                    start,
                    end - start,
                    zlib.crc32(np.array(ids[start:end], "<u4")),
                )
            )
    packed = pack_documents(spark, corpus_dir).toArrow()
    assert_same_rows(rows(packed, "doc_id piece start length ids_crc32"), expected)
    min_sequences = math.ceil(sum(chunk[3] for chunk in expected) / 1024)
    assert (
        count_sequences(rows(packed, "sequence_id offset length"), 1024)
        <= 1.01 * min_sequences
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    separators = [
        *"    \n\n\t\r",
        *map(chr, (0x00, 0x1C, 0x85, 0xA0, 0x180E, 0x2003, 0x3000)),
    ]
    parts = [
        *separators,
        *".,'1é€😀",
        "the",
        "'s",
        "'ll",
        "e" + chr(0x301),
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = token_ids.TokenEncoder(Path(get_tokenizer_path(name)).read_text())
    batches = [
        ["".join(rng.choices(parts, k=rng.randrange(25))).encode() for _ in range(300)]
        for _ in range(10)
    ]
    for texts in [[b""], [b" "], [b"bad \xff\xc3 bytes"], *batches]:
        ids, bounds = encoder.encode(texts)
        expected = [
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_common_character_splitting_matches_tokenizer():
    texts = [f"a {c}{c} a{c}s 1{c}2 .{c}, {c}'s {c}  b" for c in map(chr, range(0x540))]
    ids, _ = token_ids.TokenEncoder(Path(get_tokenizer_path()).read_text()).encode(
        [text.encode() for text in texts]
    )
    encodings = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    assert ids.tolist() == [
        token_id for encoding in encodings for token_id in encoding.ids
    ]


def test_rank_encoding_requires_vocabulary_consistent_with_merges():
    definition = json.loads(Path(get_tokenizer_path()).read_text())
    assert len(token_ids._extract_merge_ranks(json.dumps(definition))) == 50_256
    definition["model"]["merges"].reverse()
    assert token_ids._extract_merge_ranks(json.dumps(definition)) is None


def test_encoder_ignores_tokenizer_truncation_setting():
    definition = json.loads(Path(get_tokenizer_path()).read_text())
    definition["truncation"] = {
        "max_length": 4,
        "strategy": "LongestFirst",
        "stride": 0,
        "direction": "Right",
    }
    assert (
        len(token_ids.TokenEncoder(json.dumps(definition)).encode([b"a,b,c,d"])[0]) == 7
    )


@pytest.mark.parametrize("opens_early", [False, True])
def test_each_placement_minimises_sum_of_squares(opens_early):
    def sum_of_squares(gaps: dict) -> int:
        return sum(n * n for gap, n in Counter(gaps.values()).items() if gap)

    lengths = random.Random(1).choices(range(1, 21), k=400)
    gaps = {}
    for i, (length, (chosen, offset)) in enumerate(
        zip(lengths, pack_sum_of_squares(lengths, 20, opens_early))
    ):
        candidates = {sequence: gap for sequence, gap in gaps.items() if gap >= length}
        if opens_early or not candidates:
            candidates[i] = 20
        costs = {
            sequence: (sum_of_squares(gaps | {sequence: gap - length}), gap)
            for sequence, gap in candidates.items()
        }
        assert (
            costs[chosen] == min(costs.values()) and offset == 20 - candidates[chosen]
        )
        gaps[chosen] = candidates[chosen] - length


@pytest.mark.parametrize(
    "sizes, waste", [([25], 1.02), (range(1, 101), 1.04), (range(20, 42), 1.04)]
)
def test_grouped_packing_is_efficient_and_preserves_columns(spark, sizes, waste):
    lengths = random.Random(2).choices(sizes, k=4000)
    chunks = with_conflicting_columns(
        create_settings_table(
            spark, [(n, "x") for n in lengths], "length int, offset string"
        )
    )
    packed = assign_sequence_positions(chunks, capacity=100, group_pieces=1000)
    assert_conflicting_columns_unchanged(packed)
    assert rows(packed, "length") == [(length,) for length in sorted(lengths)]
    assert (
        count_sequences(rows(packed, "sequence_id offset length"), 100)
        <= waste * sum(lengths) / 100
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        assign_sequence_positions(
            create_settings_table(spark, [(length,), (5,)], "length int"), capacity=10
        )


def test_splits_only_documents_exceeding_capacity(spark):
    docs = with_conflicting_columns(
        documents(spark, [None, "", "a b c", "a b c d", "a b c d e f g"])
    )
    assert rows(
        tokenise_and_chunk(docs, get_tokenizer_path(), end_id=2, capacity=4),
        "doc_id piece start length",
    ) == [
        (0, 0, 0, 1),
        (1, 0, 0, 1),
        (2, 0, 0, 4),
        (3, 0, 0, 1),
        (3, 1, 1, 4),
        (4, 0, 0, 4),
        (4, 1, 4, 4),
    ]


def test_written_sequences_decode_to_original_documents(spark, folder, output):
    texts = {i: generate_text(i, 3 * i) for i in range(40)}
    data_dir = write_corpus(folder, documents=list(texts.items()))
    packed = pack_documents(spark, data_dir, capacity=64, end_id=50256, output=output)
    sequences = {
        sequence_id: rest
        for sequence_id, *rest in rows(spark.read.parquet(f"{output}/sequences"))
    }
    ids, layout = defaultdict(list), defaultdict(list)
    for doc_id, _, sequence, offset, length in rows(
        packed, "doc_id piece sequence_id offset length"
    ):
        ids[doc_id] += np.frombuffer(sequences[sequence][0], "<u4")[
            offset : offset + length
        ].tolist()
        layout[sequence].append((offset, doc_id, length))
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert {
        doc_id: tokenizer.decode(doc_tokens) for doc_id, doc_tokens in ids.items()
    } == texts
    for sequence_id, (tokens, doc_ids, lengths) in sequences.items():
        assert list(zip(doc_ids, lengths)) == [
            chunk[1:] for chunk in sorted(layout[sequence_id])
        ]
        assert np.frombuffer(tokens, "<u4")[sum(lengths) :].tolist() == [50256] * (
            64 - sum(lengths)
        )
