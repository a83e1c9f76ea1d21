"""Down-weight near-duplicate texts so that statistics count each cluster once without dropping any rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from doorknock.functions.values import bind_once
from doorknock.operators.joins import join_lookup

_SHINGLE_WORDS = 5
_SKETCH_SIZE = 32


def sketch(words: Column) -> Column:
    """Return the bottom-k MinHash sketch of a word array's five-word shingles; a shorter array is a single shingle."""

    def hash_shingles(tokens: Column) -> Column:
        starts = sequence(lit(0), greatest(size(tokens) - _SHINGLE_WORDS, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(tokens, start + offset) for offset in range(_SHINGLE_WORDS))
            ),
        )

    return F.slice(
        sort_array(array_distinct(bind_once(words, hash_shingles))), 1, _SKETCH_SIZE
    )


def weight_near_duplicates(
    texts: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute a ``weight`` and ``family`` per group, given one row with a ``sketch`` for each distinct ``text_hash``.

    A text is a near duplicate if one other text shares most of its sketch hashes, and its unique hashes amount to at
    most a fifth, or to the shingles around one changed word. Its weight is one over the number of texts that share the
    remaining hashes. A cluster of near duplicates therefore weighs about 1 in total, while texts that only share
    passages weigh 1 each. ``family`` is the text's most widely shared hash.
    """
    shingle_hashes = texts.select(
        *group_columns, "text_hash", explode("sketch").alias("mark")
    )
    shingle_stats = shingle_hashes.groupBy(*group_columns, "mark").agg(
        count("*").alias("n"),
        F.min("text_hash").alias("lowest"),
        F.max("text_hash").alias("highest"),
    )
    text_stats = (
        join_lookup(shingle_hashes, shingle_stats, [*group_columns, "mark"])
        .groupBy(*group_columns, "text_hash")
        .agg(
            expr("sort_array(collect_list(n)) AS counts"),
            expr(
                "sort_array(collect_list(if(lowest = text_hash, highest, lowest))) AS partners"
            ),
            expr("max_by(mark, (n, mark)) AS family"),
        )
    )
    has_majority_match = "2 * size(array_remove(partners, partners[int(size(counts) / 2)])) < size(counts)"
    max_unique_hashes = f"greatest(int(size(counts) / 5), if(size(counts) > {2 * _SHINGLE_WORDS}, {_SHINGLE_WORDS}, 0))"
    return text_stats.selectExpr(
        *group_columns,
        "text_hash",
        f"if({has_majority_match}, 1 / counts[{max_unique_hashes}], 1) AS weight",
        "family",
    )
