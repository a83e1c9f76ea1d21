"""Greedy maximum coverage: select a small set of searches that covers the most organisations."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bit_or, broadcast, col, count, count_if, desc, isnull

from doorknock.operators.directory import ORGANISATION_KEY
from doorknock.operators.joins import join_lookup
from doorknock.workspace import materialize, create_settings_table

# Each candidate uses one bit of a 64-bit mask. The driver accepts at most 2 ** FALLBACK_CANDIDATES overlap counts:
# if MAX_CANDIDATES candidates produce more, the pass falls back to the top FALLBACK_CANDIDATES.
MAX_CANDIDATES = 62
FALLBACK_CANDIDATES = 16


class SelectedSearch(NamedTuple):
    """A selected search, with the number of organisations it lists and the number it newly covers."""

    search_id: int
    n_listed: int
    n_new: int


def search_cover(listings: DataFrame, max_searches: int = 20) -> DataFrame:
    """Greedily select the searches that add the most uncovered organisations, breaking ties by lowest id.

    One pass over the data usually selects many searches. It computes every search's marginal gain and the
    overlaps between the top candidates. Marginal gains never increase, so candidates can be selected from the
    overlap counts while they outrank the best non-candidate, which gives exactly the greedy result.
    """
    spark = listings.sparkSession
    coverage = materialize(listings.select("search_id", *ORGANISATION_KEY).distinct())
    selected: list[SelectedSearch] = []
    while len(selected) < max_searches:
        flagged = _mark_covered(coverage, [search.search_id for search in selected])
        gains = flagged.groupBy("search_id").agg(
            count("*").alias("n_listed"), count_if("open").alias("n_new")
        )
        top_searches = (
            gains.filter("n_new > 0")
            .orderBy(desc("n_new"), "search_id")
            .take(MAX_CANDIDATES + 1)
        )
        if not top_searches:
            break
        selected += _select_next_searches(
            flagged.filter("open"), top_searches, max_searches - len(selected)
        )

    totals = np.cumsum([search.n_new for search in selected]).tolist()
    rows = [
        (rank, *search, total)
        for rank, (search, total) in enumerate(zip(selected, totals), 1)
    ]
    return create_settings_table(
        spark,
        rows,
        "pick_no int, search_id bigint, n_listed bigint, n_new bigint, n_covered bigint",
    )


def _mark_covered(coverage: DataFrame, selected_ids: list[int]) -> DataFrame:
    """Add an ``open`` flag that is true when no selected search covers the row's organisation."""
    covered = (
        coverage.filter(col("search_id").isin(selected_ids))
        .groupBy(*ORGANISATION_KEY)
        .count()
    )
    return join_lookup(coverage, covered, ORGANISATION_KEY).withColumn(
        "open", isnull("count")
    )


def _count_overlaps(uncovered: DataFrame, candidates: list[Row]) -> list[Row] | None:
    """Count uncovered organisations per bitmask of candidates listing them; return None if there are too many masks."""
    bit_rows = [(candidate.search_id, 1 << n) for n, candidate in enumerate(candidates)]
    candidate_bits = create_settings_table(
        uncovered.sparkSession, bit_rows, "search_id bigint, bit bigint"
    )
    counts = (
        uncovered.join(broadcast(candidate_bits), "search_id")
        .groupBy(*ORGANISATION_KEY)
        .agg(bit_or("bit").alias("bits"))
        .groupBy("bits")
        .count()
        .take(2**FALLBACK_CANDIDATES + 1)
    )
    return counts if len(counts) <= 2**FALLBACK_CANDIDATES else None


def _select_next_searches(
    uncovered: DataFrame, top_searches: list[Row], limit: int
) -> list[SelectedSearch]:
    """Select between one and ``limit`` searches, stopping when a non-candidate could be the next greedy choice."""
    for n_candidates in (MAX_CANDIDATES, FALLBACK_CANDIDATES):
        candidates, non_candidates = (
            top_searches[:n_candidates],
            top_searches[n_candidates:],
        )
        if overlaps := _count_overlaps(uncovered, candidates):
            break
    masks, counts = np.array(overlaps, dtype=np.int64).T
    threshold = (
        (non_candidates[0].n_new, -non_candidates[0].search_id)
        if non_candidates
        else (0, float("inf"))
    )
    selected = []
    while len(selected) < limit:
        scores = [
            (int(counts @ (masks >> n & 1)), -row.search_id)
            for n, row in enumerate(candidates)
        ]
        best = scores.index(max(scores))
        if scores[best] < threshold:
            break
        selected.append(
            SelectedSearch(
                candidates[best].search_id, candidates[best].n_listed, scores[best][0]
            )
        )
        counts = np.where(masks >> best & 1, 0, counts)
    return selected
