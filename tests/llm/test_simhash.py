"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from doorknock.llm.bit_slices import find_hamming_pairs
from doorknock.llm.jobs import group_near_duplicates
from doorknock.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    build_fingerprint_edges,
)
from doorknock.workspace import create_settings_table
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_records, rows, settings


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % (1 << 64)).bit_count()


def find_connected_components(nodes: set[int], edges) -> dict[int, set[int]]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def compute_expected_groups(values: set[int], radius: int) -> dict[int, set[int]]:
    return find_connected_components(
        values,
        (pair for pair in combinations(values, 2) if hamming_distance(*pair) <= radius),
    )


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate signed fingerprints, each within a few bits of one of three cluster centres."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(3)]
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(count)
    )
    return [(rng.choice(centres) ^ mask) - (1 << 63) for mask in masks]


def test_assigns_fingerprint_and_min_doc_id_of_component(spark, corpus_dir):
    fingerprints = [
        (doc["doc_id"], reference_simhash(doc["text"]))
        for doc in read_table_records(corpus_dir, "documents")
    ]
    groups = compute_expected_groups({value for _, value in fingerprints}, 3)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                (i for i, v in fingerprints if v in groups[value] and i is not None),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]
    assert_same_rows(rows(group_near_duplicates(spark, corpus_dir)), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 30, 63])
def test_bit_sliced_counters_match_reference_hamming_distance(radius):
    values = make_clustered_fingerprints(radius, 200)
    rng = np.random.default_rng(radius)
    starts, stops = rng.integers(0, 201, (2, 200))
    pairs = [
        pair
        for batch in find_hamming_pairs(np.array(values), starts, stops, radius)
        for pair in zip(*batch)
    ]
    assert pairs == [
        (i, j)
        for i in range(200)
        for j in range(starts[i], stops[i])
        if hamming_distance(values[i], values[j]) <= radius
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"tile_rows": 16}, {"max_distance": 2, "key_bands": 1, "tile_rows": 70}],
)
def test_skewed_buckets_preserve_connected_components(spark, options):
    values = set(make_clustered_fingerprints(0, 900))
    fingerprints_df = create_settings_table(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = rows(build_fingerprint_edges(fingerprints_df, SimHashConfig(**options)))
    assert find_connected_components(values, edges) == compute_expected_groups(
        values, SimHashConfig(**options).max_distance
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    records = [
        (7, long_text),
        (5, f"{long_text} more"),
        (None, long_text),
        (5, f"{long_text} more"),
        (7, short_text),
        (8, ""),
    ]
    records += [(None, null_id_text), (None, null_id_text), (9, None)]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(
            create_settings_table(spark, records, "doc_id bigint, text string")
        )
    )
    assert rows(deduplicated, "doc_id text") == [
        (None, null_id_text),
        (5, f"{long_text} more"),
        (7, short_text),
        (8, ""),
    ]
    assert_conflicting_columns_unchanged(deduplicated)
