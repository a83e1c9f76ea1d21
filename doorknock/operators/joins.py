"""Skew-tolerant lookup joins, and a prefilter that reduces join input."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    get,
    isnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

from doorknock.functions.values import nested_literal

_KEY_HASH = "_key_hash"
_BLOOM_FILTER_WORDS = 1 << 14


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_by: str | None = None
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, allowing Spark to split skewed partitions.

    No join hint is used: Spark broadcasts a side that is small enough and shuffles both otherwise. Adaptive
    query execution (AQE) splits a skewed partition across tasks only if the join reads both sides directly
    from a shuffle and no downstream step relies on its partitioning. Grouping by the join key just before or
    after the join silently disables that optimisation. Adding the key's hash to the join keys gives the join
    its own partitioning, so the split is always allowed.

    Rows with a null key match nothing but would all go to one task. If there may be many, set ``nulls_by``
    to an id column to salt them across partitions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = row_hash = xxhash64(*keys)
    if nulls_by:
        row_hash = when(
            reduce(operator.or_, map(isnull, keys)), xxhash64(nulls_by)
        ).otherwise(key_hash)
    left = df.withColumn(_KEY_HASH, row_hash)
    right = lookup_df.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def build_id_prefilter(ids: DataFrame, column: str) -> Column:
    """Build a Bloom-style predicate on an integer column that accepts every non-null value in ``ids``.

    It combines a range check, which lets Parquet skip whole row groups, with a fixed-size bitmap. It runs in the scan,
    so large rows are discarded without a shuffle. False positives are rare unless there are millions of ids, but an
    exact join must follow.
    """
    word_index = shiftright(column, 6).bitwiseAND(_BLOOM_FILTER_WORDS - 1).cast("int")
    bit_index = col(column).bitwiseAND(63)
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
    word_stats = (
        ids.dropna(subset=column)
        .groupBy(word_index)
        .agg(bit_or(bit_mask), F.min(column), F.max(column))
        .collect()
    )
    if not word_stats:
        return lit(False)
    indices, masks, min_ids, max_ids = zip(*word_stats)
    mask_by_index = dict(zip(indices, masks))
    bitmap = nested_literal(
        [mask_by_index.get(index, 0) for index in range(max(indices) + 1)],
        "array<bigint>",
    )
    return col(column).between(min(min_ids), max(max_ids)) & (
        get(bitmap, word_index).bitwiseAND(bit_mask) != 0
    )
