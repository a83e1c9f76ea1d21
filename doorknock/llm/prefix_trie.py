"""Build a prefix trie over conversation turns to estimate the savings from a shared prefix cache.

Turns are hashed map-side, so no text is shuffled. The hashed conversations are sorted and split into equal-sized
slices regardless of prefix skew, and one task builds the z-fast trie of each slice. Each slice also includes
("borrows") the last conversation of the previous slice. Adjacent tries therefore overlap in exactly one path, and
their union is their sum minus that path. Only nodes on these boundary paths are merged across slices; all other
nodes are already final.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, struct, xxhash64

from doorknock.functions.text import null_to_empty
from doorknock.llm.text_batches import lengths_to_offsets, concat_ranges
from doorknock.llm.zfast_trie import ROOT, ZFastTrie
from doorknock.operators.joins import join_lookup
from doorknock.operators.ordering import POSITION, add_global_position
from doorknock.workspace import (
    get_fixed_partition_count,
    materialize,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

SLICE_CONVERSATIONS = 50_000
NODE_KEY = ("slice", "signature")

# Sentinel slice ID for nodes that may appear in multiple slices.
_SHARED_SLICE = -1
_DIGESTS_PER_BATCH = 10_000
_EDGE_SCHEMA = (
    "slice bigint, signatures array<bigint>, chars_to_go array<bigint>, bottom bigint, borrowed_to bigint, "
    "parent_slice bigint, parent_signature bigint, parent_conv_id bigint, conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_below bigint, conv_ids array<bigint>"
)


class PrefixTrie(NamedTuple):
    """A trie stored as two DataFrames that join on ``NODE_KEY``.

    ``nodes`` has one row per distinct prefix of turns, including the empty prefix. A node's members are the
    conversations with that prefix: ``conv_id`` is their minimum ID and ``n_convs`` their count. Each row also has
    ``depth``, ``parent_conv_id`` (null for the root), ``n_children``, the subtree's ``n_leaves``, and ``saved_chars``,
    the number of code points saved by storing each turn of the subtree only once.

    ``endings`` holds the sorted ``conv_ids`` of the members that end at each node, in chunks of at most one slice.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    slice_conversations: int = SLICE_CONVERSATIONS,
) -> PrefixTrie:
    """Build a prefix trie from a DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Turns are equal if their role and full text match. ``conversations`` may supply additional ``conv_id`` values;
    those without turns end at the root. ``slice_conversations`` caps the slice size and does not affect the result.
    Each conversation is collected into a single row, at 24 bytes per turn.

    A null role or text is treated as empty, and a null turn number sorts first. Rows with the same turn number,
    including duplicates, are all kept and ordered by hash. Rows with a null ``conv_id`` are dropped, and other columns
    are ignored. An input with no conversations produces no nodes, not even a root.
    """
    ordered = add_global_position(
        materialize(_build_paths(turns, conversations)), ["path", "conv_id"]
    )
    slice_size = min(
        math.ceil(ordered.count() / get_fixed_partition_count(turns.sparkSession)) or 1,
        slice_conversations,
    )
    sliced = ordered.selectExpr(
        "*",
        f"explode(sequence({POSITION} div {slice_size}, ({POSITION} + 1) div {slice_size})) AS slice",
    )
    members = sliced.selectExpr(
        "slice",
        f"{POSITION} - slice * {slice_size} AS place",
        "conv_id",
        "path.step",
        "path.chars",
    )
    edges = materialize(
        members.groupBy("slice").applyInArrow(_build_compacted_edges, _EDGE_SCHEMA)
    )
    endings = edges.selectExpr(
        "slice", "element_at(signatures, -1) AS signature", "conv_ids"
    )
    return PrefixTrie(
        _merge_slices(_expand_edges(edges)), endings.filter("size(conv_ids) > 0")
    )


def with_node_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated IDs that end at each node.

    SHA-256 cannot be computed in parallel, so each node's endings are streamed in order through a single task. They
    are never all held in memory at once.
    """
    id_chunks = trie.endings.selectExpr(
        *NODE_KEY,
        "conv_ids[0] AS lowest",
        "binary(array_join(conv_ids, ',')) AS listed",
    )
    sorted_chunks = (
        id_chunks.repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, "lowest")
        .drop("lowest")
    )
    digests = sorted_chunks.mapInArrow(
        _compute_digests, "slice bigint, signature bigint, ends_sha256 string"
    )
    nodes_with_digests = trie.nodes.join(digests, list(NODE_KEY), "left").drop(
        *NODE_KEY
    )
    return nodes_with_digests.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def turn_hashes() -> list[Column]:
    """Return two hashes of ``role`` and ``text``: ``sorts`` is the sort key and ``step`` is the trie edge label.

    Distinct turns are conflated only if both hashes collide, or if one collides within a single slice.
    """
    return [
        xxhash64(lit(name), null_to_empty("role"), null_to_empty("text")).alias(name)
        for name in ("sorts", "step")
    ]


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Collect each conversation's hashed turns into an ordered ``path`` array."""
    conv_id = col("conv_id").cast("bigint")
    chars = length(null_to_empty("text")).alias("chars")
    hashed = turns.select(conv_id, struct("turn", *turn_hashes(), chars).alias("turn"))
    if conversations is not None:
        hashed = hashed.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    path_sql = "transform(sort_array(collect_list(turn)), (t, no) -> struct(t.sorts, xxhash64(no, t.step), t.chars))"
    path_col = expr(path_sql).cast(
        "array<struct<sorts: bigint, step: bigint, chars: bigint>>"
    )
    return (
        hashed.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(path_col.alias("path"))
    )


def _build_compacted_edges(members: pa.Table) -> pa.Table:
    """Build one slice's trie and return a row for each node's incoming edge. The root gets its own edge at depth 0."""
    members = members.sort_by("place")
    steps, chars = (members[name].combine_chunks() for name in ("step", "chars"))
    offsets = lengths_to_offsets(steps.value_lengths().to_numpy())
    conv_ids = members["conv_id"].to_numpy()
    trie = ZFastTrie(steps.flatten().to_numpy(), offsets)
    is_overlap = members["place"].to_numpy() < 0
    is_root = np.arange(len(trie.depth)) == ROOT

    def count_per_node(nodes: np.ndarray) -> np.ndarray:
        return np.bincount(nodes, minlength=len(is_root))

    n_convs = trie.gather(count_per_node(trie.end))
    n_children = count_per_node(trie.parent[~is_root])
    min_conv_id = np.full(len(is_root), conv_ids.max())
    np.minimum.at(min_conv_id, trie.end, conv_ids)
    min_conv_id = trie.gather(min_conv_id, np.minimum)
    in_prev_slice, in_next_slice = (
        trie.gather(count_per_node(ends)) > 0
        for ends in (trie.end[is_overlap], trie.end[-1:])
    )
    slice_ids = np.where(
        in_prev_slice | in_next_slice, _SHARED_SLICE, members["slice"][0].as_py()
    )

    parent_depth = trie.depth[trie.parent]
    start = offsets[trie.witness]
    n_steps = trie.depth - parent_depth + is_root
    char_offsets = lengths_to_offsets(chars.flatten().to_numpy())
    edge = np.repeat(np.arange(len(is_root)), n_steps)
    depth = concat_ranges(trie.depth - n_steps + 1, n_steps)
    remaining_chars = (
        char_offsets[(start + trie.depth)[edge]]
        - char_offsets[start[edge] + np.maximum(depth - 1, 0)]
    )
    saved_chars = (n_convs - 1) * (
        char_offsets[start + trie.depth] - char_offsets[start + parent_depth]
    )
    local_end_nodes = trie.end[~is_overlap]
    ending_ids = conv_ids[~is_overlap][local_end_nodes.argsort(stable=True)]
    return pa.table(
        {
            "slice": slice_ids,
            "signatures": pa.ListArray.from_arrays(
                lengths_to_offsets(n_steps), trie.signature(trie.witness[edge], depth)
            ),
            "chars_to_go": pa.ListArray.from_arrays(
                lengths_to_offsets(n_steps), remaining_chars
            ),
            "bottom": trie.depth,
            "borrowed_to": pa.array(
                np.full(len(is_root), trie.lengths[0]), mask=~in_prev_slice
            ),
            "parent_slice": pa.array(slice_ids[trie.parent], mask=is_root),
            "parent_signature": trie.signature(trie.witness, parent_depth),
            "parent_conv_id": pa.array(min_conv_id[trie.parent], mask=is_root),
            "conv_id": min_conv_id,
            "n_convs": n_convs,
            "n_children": n_children,
            "n_leaves": trie.gather((n_children == 0).astype(np.int64)),
            "saved_below": trie.gather(saved_chars) - saved_chars,
            "conv_ids": pa.ListArray.from_arrays(
                lengths_to_offsets(count_per_node(local_end_nodes)), ending_ids
            ),
        }
    )


def _expand_edges(edges: DataFrame) -> DataFrame:
    """Explode compacted edges into one node per depth. Intermediate nodes have the edge's members and one child."""
    exploded = edges.selectExpr(
        "*", "posexplode(arrays_zip(signatures, chars_to_go)) AS (no, step)"
    )
    return exploded.withColumn(
        "depth", expr("bottom - size(signatures) + no + 1")
    ).selectExpr(
        "slice",
        "step.signatures AS signature",
        "depth",
        "if(no = 0, parent_slice, slice) AS parent_slice",
        "if(no = 0, parent_signature, signatures[no - 1]) AS parent_signature",
        "if(no = 0, parent_conv_id, conv_id) AS parent_conv_id",
        "conv_id",
        "n_convs",
        "if(depth = bottom, n_children, 1) AS n_children",
        "n_leaves",
        "saved_below + (n_convs - 1) * step.chars_to_go AS saved_chars",
        "borrowed_to",
    )


def _merge_slices(nodes: DataFrame) -> DataFrame:
    """Aggregate shared nodes, subtract the double-counted overlap, and update their children's ``parent_conv_id``."""
    shared_groups = nodes.filter(col("slice") == _SHARED_SLICE).groupBy(
        *NODE_KEY, "depth", "parent_slice", "parent_signature"
    )
    merged = materialize(
        shared_groups.agg(
            F.min("conv_id").alias("conv_id"),
            expr("sum(n_convs) - count(borrowed_to) AS n_convs"),
            expr("sum(n_children) - count_if(depth < borrowed_to) AS n_children"),
            expr("sum(n_leaves) - count(borrowed_to) AS n_leaves"),
            F.sum("saved_chars").alias("saved_chars"),
        )
    )
    all_nodes = nodes.filter(col("slice") != _SHARED_SLICE).unionByName(
        merged, allowMissingColumns=True
    )
    parents = merged.select(*NODE_KEY, "conv_id").toDF(
        "parent_slice", "parent_signature", "merged_conv_id"
    )
    return join_lookup(all_nodes, parents, parents.columns[:2]).select(
        *NODE_KEY,
        "conv_id",
        "depth",
        coalesce("merged_conv_id", "parent_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_chars",
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_id_chunks(rows: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(rows)[-1])
        for *_, id_chunk in rows:
            hasher.update(b"," + id_chunk)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    digests = (
        (*key, hash_id_chunks(group)) for key, group in groupby(rows, itemgetter(0, 1))
    )
    while output_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*output_rows))), [*NODE_KEY, "ends_sha256"]
        )
