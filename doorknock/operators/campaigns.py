"""Strategies for allocating a campaign's contacts to its segments.

All functions take ``matches``: one row per segment and eligible contact, with ``segment_id``, ``row_id`` and
``email_key``.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    sort_array,
)

from doorknock.operators.joins import join_lookup
from doorknock.operators.ordering import (
    top_one_per_group,
    top_n_per_group,
    add_group_row_number,
    add_global_position,
)
from doorknock.operators.segments import first_per_segment
from doorknock.operators.selection import BATCH_LIMIT
from doorknock.workspace import materialize

MATCH_COLUMNS = ("segment_id", "row_id", "email_key")
SELECTION_COLUMNS = ("segment_id", "seq", "row_id", "email_key")


def select_deduplicated_batches(
    matches: DataFrame, limit: int = BATCH_LIMIT
) -> DataFrame:
    """Select batches after deduplicating by address, keeping the first match by ``segment_id`` and ``row_id``."""
    deduplicated = top_one_per_group(
        matches.select(*MATCH_COLUMNS), ["email_key"], ["segment_id", "row_id"]
    )
    return first_per_segment(deduplicated, limit).select(*SELECTION_COLUMNS)


def assign_waves(matches: DataFrame, limit: int = BATCH_LIMIT) -> DataFrame:
    """Assign each match a ``wave`` within its segment and a ``seq`` within that wave."""
    order_cols = ["segment_id", "row_id"]
    numbered = add_group_row_number(
        add_global_position(materialize(matches.select(*order_cols)), order_cols),
        ["segment_id"],
        "place",
    )
    return numbered.selectExpr(
        *order_cols,
        f"(place - 1) div {limit} + 1 AS wave",
        f"int((place - 1) % {limit} + 1) AS seq",
    )


def select_batches_by_round(
    matches: DataFrame, n_segments: int, n_rounds: int, limit: int = BATCH_LIMIT
) -> DataFrame:
    """Select batches for successive campaign rounds, excluding addresses selected in earlier rounds."""
    if n_rounds < 1:
        raise ValueError("plan at least one round")
    remaining = _prune_candidates(matches, (n_rounds - 1) * n_segments * limit, limit)
    rounds = []
    for round_no in range(1, n_rounds + 1):
        selected = first_per_segment(remaining, limit).select(
            lit(round_no).alias("round_no"), *SELECTION_COLUMNS
        )
        if round_no < n_rounds:
            selected = materialize(selected)
            remaining = remaining.join(selected, "email_key", "left_anti")
        rounds.append(selected)
    return reduce(DataFrame.unionByName, rounds)


def select_batches_sequentially(
    matches: DataFrame, n_segments: int, limit: int = BATCH_LIMIT
) -> DataFrame:
    """Select batches in segment order, excluding addresses selected by earlier segments.

    Uses fixed-point iteration instead of one job per segment: all segments select in parallel, then reselect
    without the addresses claimed by an earlier segment, until the selection stops changing. After n iterations
    the first n segments are final, so this converges to exactly the sequential result. It needs only as many
    iterations as the longest chain of segments that displace each other.
    """
    candidates = _prune_candidates(matches, max(n_segments - 1, 0) * limit, limit)
    selected = materialize(first_per_segment(candidates, limit))
    while True:
        claims = selected.groupBy("email_key").agg(
            F.min("segment_id").alias("claimed_by")
        )
        available = join_lookup(candidates, claims, "email_key").filter(
            "claimed_by IS NULL OR claimed_by >= segment_id"
        )
        updated = materialize(
            first_per_segment(available, limit).select(*SELECTION_COLUMNS)
        )
        changes = (
            selected.unionByName(updated)
            .groupBy("segment_id", "row_id")
            .count()
            .filter("count = 1")
        )
        if changes.isEmpty():
            return updated
        selected = updated


def compute_segment_overlap(matches: DataFrame) -> DataFrame:
    """Return the shared address count and Jaccard similarity of each pair of overlapping segments.

    Addresses are first aggregated into counts per distinct set of segments. Only those few sets, each bounded
    by the size of the segment grid, are exploded into segment pairs. Pairing a segment with itself gives its
    audience size.
    """
    memberships = (
        matches.groupBy("email_key")
        .agg(sort_array(collect_set("segment_id")).alias("segments"))
        .groupBy("segments")
        .count()
    )
    pairs = (
        memberships.withColumn("segment_a", explode("segments"))
        .withColumn(
            "segment_b", explode(expr("filter(segments, other -> other >= segment_a)"))
        )
        .groupBy("segment_a", "segment_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    audience_size = expr("max(if(segment_a = segment_b, n_shared, NULL))")
    with_sizes = pairs.withColumns(
        {
            f"n_{side}": audience_size.over(Window.partitionBy(f"segment_{side}"))
            for side in "ab"
        }
    )
    return with_sizes.filter("segment_a < segment_b").withColumn(
        "jaccard", expr("n_shared / (n_a + n_b - n_shared)")
    )


def _prune_candidates(matches: DataFrame, max_excluded: int, limit: int) -> DataFrame:
    """Keep the matches that could still be selected after excluding any ``max_excluded`` addresses.

    At least ``limit`` of a segment's first ``max_excluded + limit`` distinct addresses remain, so its batch
    fills before any later address is reached, and no batch can hold more than ``limit`` rows per address.
    Pruning never changes the selection, and the output size depends on the campaign, not on the master list.
    """
    group_cols = ["segment_id", "email_key"]
    addresses = (
        top_n_per_group(matches.select(*MATCH_COLUMNS), group_cols, ["row_id"], limit)
        .groupBy(*group_cols)
        .agg(
            F.min("row_id").alias("first_row_id"),
            collect_list("row_id").alias("row_ids"),
        )
    )
    candidates = top_n_per_group(
        addresses, ["segment_id"], ["first_row_id"], max_excluded + limit
    )
    return materialize(
        candidates.select(*group_cols, explode("row_ids").alias("row_id"))
    )
