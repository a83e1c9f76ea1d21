"""Shards that each have the corpus's mixture of sources, in built-in functions only."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from doorknock.functions.values import nested_literal
from doorknock.llm.documents import identity, nest_row, seeded_fraction, unnest_row
from doorknock.operators.joins import join_lookup
from doorknock.operators.ordering import POSITION, add_global_position
from doorknock.workspace import get_fixed_partition_count, materialize

# Stretches are dealt to tasks by hash, so there must be several per task for the tasks to come out even.
_RANGES_PER_TASK = 16


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    source: str = "source",
    shuffle_by: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard, both from 0 and without gaps.

    The rows of each source are shuffled by a seeded hash of ``shuffle_by`` (by default id and text) and ranked.
    Sorting all rows by rank over source size interleaves the sources in proportion, and that sequence is cut into
    shards whose row counts are at most one apart. So every shard, and every stretch of one, has the mixture of the
    whole. No task sees a whole source or shard, and the result does not depend on how the input is partitioned.
    Both sorts move only row numbers; the rows themselves are stored, and shuffled once to meet their slots.

    A null source is a source of its own; null ids and null, empty or long texts are placed like any other. Repeated
    rows each get a slot and are dealt to different shards. With fewer rows than shards, some shards stay empty.
    All columns are kept, except earlier ones called ``shard`` or ``slot``.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    draw = xxhash64(
        lit(f"shuffle {seed}"), identity() if shuffle_by is None else shuffle_by
    )
    stratum = struct(col(source).alias("name"))
    numbered = materialize(
        nest_row(docs, row_no=monotonically_increasing_id(), stratum=stratum, draw=draw)
    )
    ranked = _rank_within_sources(numbered.drop("row"), n_shards)
    # Each source has a phase of its own, or all sources of one row would meet in the middle of the sequence.
    fraction = (col("rank") + seeded_fraction("phase", seed, "stratum")) / col("n_rows")
    placed, total = _rank_by_fraction(
        ranked.select("row_no", "stratum", fraction.alias("fraction"))
    )
    cut = placed.withColumn(
        "shard", expr(f"int(place * {n_shards} div {max(total, 1)})")
    )
    cut = cut.withColumn(
        "slot", expr(f"place - (shard * {total}L + {n_shards - 1}) div {n_shards}")
    )
    return unnest_row(
        numbered.select("row_no", "row").join(cut, "row_no"), "shard", "slot"
    )


def write_shards(sharded: DataFrame, folder: str, rows_per_file: int = 100_000) -> None:
    """Write ``shard=<n>/run=<m>`` folders, each with one file of consecutive slots in order, to a new folder.

    All rows and columns are written as they are, nulls and repeats too. If the rows have a column ``run``, the folders
    are named ``run_`` instead, or with more underscores. No rows give a folder without shards.
    """
    run = "run"
    while run in map(str.lower, sharded.columns):
        run += "_"
    runs = sharded.withColumn(run, expr(f"slot div {rows_per_file}"))
    arranged = runs.repartition("shard", run).sortWithinPartitions("shard", run, "slot")
    arranged.write.partitionBy("shard", run).parquet(folder)


def _rank_within_sources(drawn: DataFrame, n_hands: int) -> DataFrame:
    """Add each row's ``rank`` in its shuffled source, and that source's ``n_rows``.

    Repeated rows draw the same number. Their ``row_no`` breaks the tie, which spreads very many of them over
    tasks, and the sorted rows are then dealt out like cards, which moves neighbours a whole hand apart.
    """
    placed = add_global_position(drawn, ["stratum", "draw", "row_no"])
    sources = placed.groupBy("stratum").agg(
        F.min(POSITION).alias("first"), count("*").alias("n_rows")
    )
    hand = f"({POSITION} - first) % {n_hands}"
    turn = f"({POSITION} - first) div {n_hands}"
    rank = expr(
        f"({hand}) * (n_rows div {n_hands}) + least({hand}, n_rows % {n_hands}) + {turn}"
    )
    return join_lookup(placed, materialize(sources), "stratum").withColumn("rank", rank)


def _rank_by_fraction(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add each row's ``place`` in the order of ``fraction``, and count the rows.

    Fractions are evenly spaced, so equal stretches of them hold nearly equal numbers of rows without any sampling.
    One count per stretch is collected.
    """
    n_stretches = get_fixed_partition_count(rows.sparkSession) * _RANGES_PER_TASK
    rows = rows.withColumn("stretch", (col("fraction") * n_stretches).cast("int"))
    counts = dict(rows.groupBy("stretch").count().collect())
    starts = nested_literal(
        list(accumulate((counts.get(no, 0) for no in range(n_stretches)), initial=0)),
        "array<bigint>",
    )
    in_stretch = (
        row_number().over(Window.partitionBy("stretch").orderBy("fraction", "stratum"))
        - 1
    )
    return rows.withColumn("place", get(starts, "stretch") + in_stretch), sum(
        counts.values()
    )
