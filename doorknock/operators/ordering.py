"""Skew-resistant ranking, row numbering and lag operations.

A window partitioned by batch or email address sorts each group in a single task, and one group can hold a
third of a table. These functions instead split the sorted table into evenly sized partitions, regardless of
group boundaries. Every ``order_by`` must define a total order, so that row numbers are deterministic across
task retries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from doorknock.functions.text import ColumnOrName
from doorknock.functions.values import nested_literal
from doorknock.operators.joins import join_lookup
from doorknock.workspace import materialize

POSITION = "position"

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1
_NUM_SALTS = 256
_BLOCK_ROWS = 4096


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "seq",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes small limits down to each task before the shuffle. Larger limits are first applied to salted
    subgroups, in which case ``order_by`` must contain only plain columns.
    """

    def take_top_n(source: DataFrame, *keys: ColumnOrName) -> DataFrame:
        ranked = source.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked.filter(col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, *group_by, pmod(xxhash64(*order_by), lit(_NUM_SALTS)))
    return take_top_n(df, *group_by)


def top_one_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. Each task shuffles only its local top row per group."""
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def add_global_position(
    df: DataFrame, order_by: Sequence[str], among: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``position``, the zero-based index of each row in the globally sorted table.

    ``among`` maps additional output column names to boolean flag columns. Each output column holds the row's
    zero-based index among the flagged rows, or null if the row is not flagged.

    Rows are range-partitioned, numbered within each partition and materialized, which pins the sampled range
    boundaries. Only per-partition counts are collected to the driver, to compute the partition offsets.
    """
    among = among or {}
    local_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    partitioned = df.repartitionByRange(*order_by)
    for name, flag in among.items():
        partitioned = partitioned.sortWithinPartitions(
            desc(flag), *order_by
        ).withColumn(name, local_index)
        partitioned = partitioned.withColumn(name, when(col(flag), col(name)))
    partitioned = partitioned.sortWithinPartitions(*order_by)
    materialized = materialize(
        partitioned.withColumns({POSITION: local_index, "_slice": spark_partition_id()})
    )
    if len(materialized.inputFiles()) > 1:
        materialized = _add_partition_offsets(materialized, [POSITION, *among])
    return materialized.drop("_slice")


def add_group_row_number(
    df: DataFrame, group_by: Sequence[str], number_col: str, size_col: str | None = None
) -> DataFrame:
    """Number each group's rows from 1 in ``number_col``, and optionally add the group size as ``size_col``.

    ``df`` must come from ``add_global_position`` with an ordering that keeps each group contiguous. Group keys
    must not be null.
    """
    aggregates = [F.min(POSITION).alias("_first")] + (
        [count("*").alias(size_col)] if size_col else []
    )
    joined = join_lookup(df, df.groupBy(*group_by).agg(*aggregates), group_by)
    return joined.withColumn(number_col, expr(f"{POSITION} - _first + 1")).drop(
        "_first"
    )


def add_previous_row(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding ``position`` if that row is in the same group.

    The window is partitioned into fixed-size blocks of positions. The last row of each block is duplicated
    into the next block so that the lag works across block boundaries.
    """
    current_block = expr(f"{POSITION} div {_BLOCK_ROWS}")
    next_row_block = expr(f"({POSITION} + 1) div {_BLOCK_ROWS}")
    block_window = Window.partitionBy("_block").orderBy(POSITION)
    previous = lag(struct(*columns)).over(block_window)
    if group_by:
        previous = when(
            lag(struct(*group_by)).over(block_window) == struct(*group_by), previous
        )
    return (
        df.withColumn("_block", explode(sequence(current_block, next_row_block)))
        .withColumn("previous", previous)
        .filter(current_block == col("_block"))
        .drop("_block")
    )


def _add_partition_offsets(df: DataFrame, index_cols: Sequence[str]) -> DataFrame:
    """Convert zero-based partition-local indexes to global indexes by adding cumulative partition offsets."""
    counts = df.groupBy("_slice").agg(*(count(name).alias(name) for name in index_cols))
    sizes = {row["_slice"]: row for row in counts.collect()}
    global_indexes = {}
    for name in index_cols:
        preceding_sizes = (
            sizes[i][name] if i in sizes else 0 for i in range(max(sizes, default=0))
        )
        offsets = nested_literal(
            list(accumulate(preceding_sizes, initial=0)), "array<bigint>"
        )
        global_indexes[name] = get(offsets, "_slice") + col(name)
    return df.withColumns(global_indexes)
