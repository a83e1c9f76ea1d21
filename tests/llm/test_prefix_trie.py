"""The trie against a dictionary of all prefixes. All chat turns are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorknock.llm.jobs import report_shared_prefixes
from doorknock.llm.prefix_trie import build_trie, with_node_digests
from doorknock.llm.text_batches import lengths_to_offsets
from doorknock.llm.zfast_trie import ZFastTrie, two_fattest
from doorknock.workspace import create_settings_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, read_table_records, rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def build_expected_nodes(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    n_leaves = Counter()
    saved_chars = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            saved_chars[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        position = (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        counts = (len(ids), n_children[prefix], n_leaves[prefix], saved_chars[prefix])
        nodes.append(
            (*position, *counts, hashlib.sha256(terminal_ids.encode()).hexdigest())
        )
    return nodes


def test_two_fattest_returns_number_with_most_trailing_zeros():
    lows, highs = np.triu_indices(70, 1)
    expected = [
        max(range(low + 1, high + 1), key=lambda number: number & -number)
        for low, high in zip(lows, highs)
    ]
    assert two_fattest(lows, highs).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "ccccc"]), max_size=9).map("".join),
        min_size=1,
        max_size=40,
    )
)
def test_compacted_trie_has_only_root_branch_and_terminal_nodes(paths):
    hashes = [
        random.Random(f"{depth} {turn}").getrandbits(63)
        for path in paths
        for depth, turn in enumerate(path)
    ]
    trie = ZFastTrie(
        np.array(hashes, np.int64), lengths_to_offsets(list(map(len, paths)))
    )
    n_children = Counter(
        prefix[:-1]
        for prefix in {
            path[: depth + 1] for path in paths for depth in range(len(path))
        }
    )
    nodes = [
        paths[path_idx][:depth] for path_idx, depth in zip(trie.witness, trie.depth)
    ]
    assert sorted(nodes) == sorted(
        {"", *paths, *(prefix for prefix, n in n_children.items() if n > 1)}
    )
    for node, parent in list(zip(nodes, trie.parent))[1:]:
        assert nodes[parent] == max(
            (other for other in nodes if node[:-1].startswith(other)), key=len
        )
    exit_nodes, depths = trie.locate(np.arange(len(paths)))
    assert (
        [nodes[node] for node in exit_nodes]
        == [nodes[node] for node in trie.end]
        == paths
    )
    assert depths.tolist() == list(map(len, paths))


def test_sample_conversations_match_reference_trie(spark, sample_data):
    conversations = defaultdict(list)
    for row in sorted(
        read_table_records(sample_data, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert_same_rows(
        rows(report_shared_prefixes(spark, sample_data)),
        build_expected_nodes(conversations),
    )


@pytest.mark.parametrize("slice_conversations", [1, 3, 17, 1000])
def test_trie_is_independent_of_slice_size(spark, slice_conversations):
    rng = random.Random(slice_conversations)
    messages = [("user", "hi"), ("assistant", "hi"), ("user", "😀é"), ("us", "erhi")]
    conversations = {
        i: rng.choices(messages, [9, 1, 1, 1], k=rng.randrange(12))
        for i in range(-9, 999, 5)
    }
    conversations |= dict.fromkeys(range(950, 1050), messages[:3])
    records = [
        (i, 2 * turn, *content)
        for i, turns in conversations.items()
        for turn, content in enumerate(turns)
    ]
    rng.shuffle(records)
    ids = create_settings_table(spark, zip(conversations), "conv_id bigint")
    trie = build_trie(
        create_settings_table(spark, records, TURNS_SCHEMA), ids, slice_conversations
    )
    assert_same_rows(rows(with_node_digests(trie)), build_expected_nodes(conversations))
    assert (
        max(len(conv_ids) for (conv_ids,) in rows(trie.endings, "conv_ids"))
        <= slice_conversations
    )


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "x" * 1_000_000
    records = [
        *[(1, 5, "user", long_text + "a"), (1, None, None, None)],
        *[(2, 0, "", ""), (2, 1, "user", long_text + "b")],
        *[(3, 0, "user", "again")] * 2,
        *[
            (4, 0, "user", "one"),
            (4, 0, "user", "two"),
            (5, 7, "user", "two"),
            (5, 7, "user", "one"),
        ],
        (None, 0, "user", "nobody's"),
    ]
    expected = {
        1: [("", ""), ("user", long_text + "a")],
        2: [("", ""), ("user", long_text + "b")],
        3: [("user", "again")] * 2,
    }
    expected |= dict.fromkeys([4, 5], [("user", "one"), ("user", "two")])
    trie = build_trie(
        with_conflicting_columns(create_settings_table(spark, records, TURNS_SCHEMA))
    )
    assert_same_rows(rows(with_node_digests(trie)), build_expected_nodes(expected))


def test_handles_very_long_conversations(spark):
    turns = spark.range(200_000).selectExpr(
        "id % 2 AS conv_id",
        "id div 2 AS turn",
        "'user' AS role",
        "if(id = 140001, 'no', 'yes') AS text",
    )
    nodes = build_trie(turns).nodes
    assert nodes.count() == 1 + 70_000 + 2 * 30_000
    assert rows(nodes.filter("depth = 0 OR n_children = 2"), "depth saved_chars") == [
        (0, 210_000),
        (70_000, 3),
    ]
