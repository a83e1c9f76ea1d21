"""Mix sources to target weights by upsampling and downsampling their documents.

The source table stays distributed, so sources can be as fine-grained as individual websites.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from doorknock.functions.text import ColumnOrName, null_to_empty
from doorknock.functions.values import nested_literal
from doorknock.llm.documents import identity, nest_row, seeded_fraction, unnest_row
from doorknock.operators.joins import join_lookup
from doorknock.operators.ordering import POSITION, add_global_position
from doorknock.workspace import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings with ``weights`` assigned round-robin. To weight sources by name, call ``plan_mixture`` directly."""

    weights: tuple[float, ...] = (1, 2, 3)
    share: float = 1.0
    max_rate: float = 3.0

    def plan(self, docs: DataFrame, size: ColumnOrName) -> DataFrame:
        """Return the target size and sampling rate of each source. ``size`` is the token count per document."""
        return plan_mixture(
            assign_weights_round_robin(compute_source_sizes(docs, size), self.weights),
            self.share,
            self.max_rate,
        )


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return regexp_count(null_to_empty("text"), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def compute_source_sizes(docs: DataFrame, size: ColumnOrName) -> DataFrame:
    """Sum document sizes per ``source``, treating null as its own source. Duplicate rows are all counted."""
    return materialize(
        docs.groupBy("source").agg(coalesce(F.sum(size), lit(0)).alias("source_size"))
    )


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add a ``weight`` column by cycling through ``weights``, with sources in code point order and nulls last."""
    indexed = add_global_position(
        sources.withColumn("unnamed", isnull("source")), ["unnamed", "source"]
    )
    weight = get(
        nested_literal(list(weights), "array<double>"),
        (col(POSITION) % len(weights)).cast("int"),
    )
    return indexed.select("source", "source_size", weight.alias("weight"))


def plan_mixture(
    sources: DataFrame, share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add the ``target`` size and sampling ``rate``, given one row per ``source`` with ``source_size`` and ``weight``.

    A budget of ``share`` times the total size is allocated by weight. Each target is capped at ``max_rate`` times its
    source's size. The excess is redistributed by weight until no target exceeds its cap, and is dropped only if all
    sources are capped. A source with no size, or with a null or non-positive weight, gets a target and rate of 0.
    """
    sources = sources.withColumn("weight", greatest("weight", lit(0.0)))
    cap = col("source_size") * float(max_rate)
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= col("weight") * size_per_weight
        budget_expr = F.sum(
            col("source_size") * float(share) - when(is_capped, cap).otherwise(0)
        )
        weight_expr = F.sum(when(~is_capped, col("weight")))
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped), budget_expr, weight_expr
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped
    with_targets = sources.withColumn(
        "target", least(cap, col("weight") * size_per_weight)
    )
    return materialize(
        with_targets.withColumn(
            "rate", coalesce(try_divide("target", "source_size"), lit(0.0))
        )
    )


def count_copies(
    docs: DataFrame, plan: DataFrame, seed: int = 0, draw_by: Column | None = None
) -> DataFrame:
    """Add the number of ``copies`` to sample of each row, and its source's ``source_size``, ``target`` and ``rate``.

    The rate is rounded stochastically: its integer part, plus one with probability equal to its fractional part. The
    draw is a seeded hash of ``draw_by`` (id and text by default), so it is deterministic across reruns and task retries.

    Null ids and null or empty texts are sampled normally, and duplicate rows get the same count. Sources missing from
    the plan get zero copies. All input columns are preserved, except that the four output columns are overwritten.
    """
    draw = seeded_fraction("mix", seed, identity() if draw_by is None else draw_by)
    rates = plan.select(
        struct("source").alias("stratum"), "source_size", "target", "rate"
    )
    with_rates = join_lookup(
        nest_row(docs, stratum=struct("source"), draw=draw), rates, "stratum"
    )
    copies = expr("coalesce(int(floor(rate)) + int(draw < rate - floor(rate)), 0)")
    return unnest_row(
        with_rates.withColumn("copies", copies),
        "source_size",
        "target",
        "rate",
        "copies",
    )


def mix_sources(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Resample the documents, emitting each row unchanged the number of times given by ``count_copies``."""
    with_copies = count_copies(
        nest_row(docs, source=col("source"), identity=identity()),
        plan,
        seed,
        col("identity"),
    )
    return unnest_row(
        with_copies.select("row", explode(array_repeat(lit(True), "copies")))
    )
