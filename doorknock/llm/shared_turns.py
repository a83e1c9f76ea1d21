"""Deduplicate shared conversation prefixes using a prefix trie, and reconstruct the full conversations.

A node is keyed by its ``owner``, the minimum ID of the conversations that pass through it, and its ``depth``. Nodes
with the same owner form one contiguous path segment, whose parent node has a smaller owner.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, min_by, sequence

from doorknock.functions.text import null_to_empty
from doorknock.llm.prefix_trie import NODE_KEY, PrefixTrie, turn_hashes
from doorknock.operators.joins import join_lookup
from doorknock.operators.ordering import add_group_row_number, add_global_position
from doorknock.workspace import materialize

_NODE_KEY_COLUMNS = ["owner", "depth"]


class DeduplicatedTurns(NamedTuple):
    """Conversations stored as two DataFrames, with each shared prefix stored only once.

    ``turns`` has one row per non-root node: ``owner``, ``depth``, ``parent_owner``, and the ``role`` and ``text`` of
    its last turn. ``ends`` maps each ``conv_id`` to the ``owner`` and ``depth`` of its terminal node.
    """

    turns: DataFrame
    ends: DataFrame


def deduplicate_turns(turns: DataFrame, trie: PrefixTrie) -> DeduplicatedTurns:
    """Join each trie node to its role and text in the ``turns`` the trie was built from.

    Nulls, ties, duplicate rows, extra columns and empty input are handled as in ``build_trie``. The texts of a very
    long conversation are distributed across tasks like any other rows.
    """
    nodes = trie.nodes.selectExpr(
        *NODE_KEY, "conv_id AS owner", "depth", "parent_conv_id AS parent_owner"
    )
    hashed_turns = turns.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("bigint").alias("owner"),
        "turn",
        *turn_hashes(),
        *(null_to_empty(name).alias(name) for name in ("role", "text")),
    )
    numbered = add_group_row_number(
        add_global_position(hashed_turns, hashed_turns.columns[:-2]), ["owner"], "depth"
    )
    ends = join_lookup(trie.endings, nodes, NODE_KEY, "inner").select(
        explode("conv_ids").alias("conv_id"), *_NODE_KEY_COLUMNS
    )
    return DeduplicatedTurns(
        nodes.join(numbered, _NODE_KEY_COLUMNS).select(
            *_NODE_KEY_COLUMNS, "parent_owner", "role", "text"
        ),
        ends,
    )


def restore_turns(deduped: DeduplicatedTurns) -> DataFrame:
    """Reconstruct every conversation in ``ends`` as rows of ``conv_id``, zero-based ``turn``, ``role`` and ``text``.

    Uses pointer jumping: each iteration doubles the number of resolved segments per path. Texts are joined only at
    the end. Conversations without turns produce no rows.
    """
    segments = materialize(
        deduped.turns.groupBy("owner").agg(
            F.min("depth").alias("top"), min_by("parent_owner", "depth").alias("above")
        )
    )
    jumps = segments.filter("top > 1").selectExpr(
        "owner", "above", "top - 1 AS left_at"
    )
    resolved = deduped.ends.filter("depth > 0").select("conv_id", *_NODE_KEY_COLUMNS)
    while not jumps.isEmpty():
        ancestors = join_lookup(resolved, jumps, "owner", "inner").select(
            "conv_id", "above", "left_at"
        )
        resolved = materialize(resolved.union(ancestors))
        first_hops = jumps.selectExpr("owner AS below", "above AS owner")
        jumps = materialize(
            join_lookup(first_hops, jumps, "owner", "inner").selectExpr(
                "below AS owner", "above", "left_at"
            )
        )
    path_nodes = join_lookup(resolved, segments, "owner").withColumn(
        "depth", explode(sequence("top", "depth"))
    )
    return join_lookup(path_nodes, deduped.turns, _NODE_KEY_COLUMNS).selectExpr(
        "conv_id", "depth - 1 AS turn", "role", "text"
    )
