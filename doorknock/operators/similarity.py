"""Exact similarity join on organisation names that compares only names sharing rare trigrams.

Uses prefix filtering with token combinations (Wang et al., "Local similarity search for unstructured
text", 2016). Each name's trigrams are sorted from rare to common. If a name must share all but ``slack`` of them
with a match, the k rarest shared trigrams lie within its first ``slack + k``. Every k-combination of that
prefix is therefore used as a join key, and no similar pair is missed. A higher k produces more keys but far
smaller groups, so k grows with the number of names in the location.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    format_string,
    get,
    least,
    levenshtein,
    lit,
    lower,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from doorknock.functions.text import collapse_spaces, jaccard, trigrams
from doorknock.functions.values import nested_literal, expand_struct
from doorknock.operators.joins import join_lookup
from doorknock.workspace import materialize

# A location's join keys combine one more trigram for each threshold that its name count exceeds.
LOCATION_SIZE_THRESHOLDS = (4_000, 150_000, 5_000_000, 200_000_000)

# Approximate cap on the key combinations per name. Very long names use a smaller k to stay near it.
MAX_COMBINATIONS = 500

# Number of hash buckets for trigram frequencies. Any ordering gives exact results; a good one only keeps groups small.
NUM_FREQUENCY_BUCKETS = 1 << 15

# Names sharing a join key are compared in tiles of about this many rows per side, which can run on separate tasks.
NAMES_PER_TILE = 1024
_SAMPLES_PER_TILE = 32


def find_similar_names(
    contacts: DataFrame,
    threshold: float = 0.8,
    size_thresholds: tuple[int, ...] = LOCATION_SIZE_THRESHOLDS,
    tile_names: int = NAMES_PER_TILE,
) -> DataFrame:
    """Return all pairs of distinct names in a location whose trigram Jaccard similarity is at least ``threshold``.

    Each distinct name in a location is represented by its lowest ``row_id``.
    """
    if not 0.01 <= threshold <= 1:
        raise ValueError("the threshold must lie between 0.01 and 1")
    names = materialize(_distinct_names(contacts))
    pairs = _generate_candidate_pairs(
        names, Fraction(math.floor(threshold * 100), 100), size_thresholds, tile_names
    )
    for side in "ab":
        pairs = join_lookup(
            pairs,
            names.toDF(*(f"{name}_{side}" for name in names.columns)),
            f"row_id_{side}",
            "inner",
        )
    return (
        pairs.select(
            "*",
            expand_struct(struct(jaccard("grams_a", "grams_b").alias("similarity"))),
        )
        .filter(
            expr("location_key_a = location_key_b") & (col("similarity") >= threshold)
        )
        .selectExpr(
            "row_id_a", "row_id_b", "location_key_a AS location_key", "similarity"
        )
    )


def match_by_edit_distance(
    input_names: DataFrame,
    known_names: DataFrame,
    max_edits: int,
    tile_names: int = NAMES_PER_TILE,
) -> DataFrame:
    """Match each input ``name`` to every ``known_name`` with the same ``key`` that is within ``max_edits`` edits.

    One edit changes at most three trigrams, so the rarest trigram shared by a matching pair is among the first
    ``3 * max_edits + 1`` of both names. Only names sharing one of those are compared. Every name also gets an empty
    sentinel trigram, which sorts last and allows very short names to match. Both inputs must be deduplicated.
    """
    names = input_names.selectExpr("key", "name", "true AS is_typed").union(
        known_names.selectExpr("key", "name", "false")
    )
    grams = names.withColumn(
        "gram", explode(array_append(trigrams(format_string("  %s  ", "name")), ""))
    )
    gram_counts = join_lookup(grams, materialize(grams.groupBy("gram").count()), "gram")
    rarity_rank = row_number().over(
        Window.partitionBy("key", "name", "is_typed").orderBy("count", desc("gram"))
    )
    rarest_grams = gram_counts.withColumn("place", rarity_rank).filter(
        col("place") <= 3 * max_edits + 1
    )
    key_exprs = [
        "key AS given_key",
        "xxhash64(key, gram) AS key",
        "xxhash64(name) AS row_id",
    ]
    keyed_names = materialize(rarest_grams.selectExpr(*key_exprs, "name", "is_typed"))
    left, right = tile_skewed_keys(
        keyed_names.filter("is_typed"), keyed_names.filter("NOT is_typed"), tile_names
    )
    # Spark's size estimates do not account for explode, so without the hint it might broadcast the tiles.
    candidates = left.join(
        right.selectExpr("key", "name AS known_name").hint("shuffle_merge"), "key"
    )
    matches = candidates.filter(levenshtein("name", "known_name", max_edits) >= 0)
    return matches.selectExpr("given_key AS key", "name", "known_name").distinct()


def tile_skewed_keys(
    left: DataFrame, right: DataFrame, tile_names: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the ``key`` on both sides to reduce skew, so that each pair that shared a key still joins exactly once.

    Rows of a skewed key are hashed into buckets, and each pair of left and right buckets gets its own key.
    Skew is estimated from a sample of the names, which affects only load balancing.
    """
    sample_interval = max(tile_names // _SAMPLES_PER_TILE, 1)
    sampled = left.union(right).filter(f"pmod(hash(row_id), {sample_interval}) = 0")
    n_parts = expr(f"ceil(count(*) * {sample_interval} / {tile_names}) AS n_parts")
    skewed_keys = materialize(sampled.groupBy("key").agg(n_parts).filter("n_parts > 1"))

    def salt_keys(df: DataFrame, salt_columns: str) -> DataFrame:
        return (
            join_lookup(df, skewed_keys, "key")
            .fillna({"n_parts": 1})
            .selectExpr(
                "*",
                "pmod(xxhash64(row_id), n_parts) AS own",
                "explode(sequence(0, n_parts - 1)) AS other",
            )
            .withColumn("key", expr(f"xxhash64(key, {salt_columns})"))
            .select(df.columns)
        )

    return salt_keys(left, "own, other"), salt_keys(right, "other, own")


def _distinct_names(contacts: DataFrame) -> DataFrame:
    """Deduplicate normalized names per location, returning the lowest ``row_id`` and 64-bit trigram hashes of each."""
    location, name = (
        collapse_spaces(lower(column)) for column in ("location", "org_name")
    )
    return (
        contacts.select(
            "row_id",
            expand_struct(struct(location.alias("location_key"), name.alias("name"))),
        )
        .filter("location_key != '' AND length(name) >= 3")
        .groupBy("location_key", "name")
        .agg(F.min("row_id").alias("row_id"))
        .select(
            "row_id",
            "location_key",
            transform(trigrams("name"), lambda gram: xxhash64(gram)).alias("grams"),
        )
    )


def _generate_candidate_pairs(
    names: DataFrame,
    threshold: Fraction,
    size_thresholds: tuple[int, ...],
    tile_names: int,
) -> DataFrame:
    """Return the pairs that share a join key and pass cheap pre-filters that never reject a similar pair."""
    max_k = len(size_thresholds) + 1
    profiles = materialize(_build_name_profiles(names, threshold, size_thresholds))

    # For threshold t, the shorter name of a pair shares at least 2t / (1 + t) of its trigrams, and the longer one t.
    # The shorter name determines the pair's k, so the longer one generates keys for every k that a match could have.
    size = col("size")
    candidate_k_values = transform(
        sequence(_min_overlap(size, threshold), size),
        lambda n: _combination_size(n, threshold, max_k),
    )
    shorter_profiles = profiles.withColumn(
        "k", _combination_size(size, threshold, max_k)
    )
    longer_profiles = profiles.withColumn(
        "k", explode(array_distinct(candidate_k_values))
    )
    shorter, longer = tile_skewed_keys(
        _generate_join_keys(shorter_profiles, 2 * threshold / (1 + threshold), max_k),
        _generate_join_keys(longer_profiles, threshold, max_k),
        tile_names,
    )

    # Each bit that differs between two signatures implies a trigram present in only one of the names.
    hamming_distance = "bit_count(s.signature ^ l.signature)"
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    # Spark's size estimates do not account for explode, so without the hint it might broadcast the keys.
    return (
        longer.alias("l")
        .join(shorter.alias("s").hint("shuffle_merge"), "key")
        .filter("s.size < l.size OR (s.size = l.size AND s.row_id < l.row_id)")
        .filter(
            f"{hamming_distance} * {max_diff_ratio.denominator}L <= (s.size + l.size) * {max_diff_ratio.numerator}L"
        )
        .selectExpr(
            "least(s.row_id, l.row_id) AS row_id_a",
            "greatest(s.row_id, l.row_id) AS row_id_b",
        )
        .distinct()
    )


def _build_name_profiles(
    names: DataFrame, threshold: Fraction, size_thresholds: tuple[int, ...]
) -> DataFrame:
    """Compute each name's ``size``, its ``prefix`` of rarest trigrams, a 64-bit ``signature``, and its location's k."""
    bucket_expr = f"int(gram & {NUM_FREQUENCY_BUCKETS - 1})"
    bucket_counts = dict(
        names.selectExpr("explode_outer(grams) AS gram")
        .groupBy(expr(bucket_expr))
        .count()
        .collect()
    )
    log_frequencies = nested_literal(
        [
            round(8 * math.log1p(bucket_counts.get(bucket, 0)))
            for bucket in range(NUM_FREQUENCY_BUCKETS)
        ],
        "array<bigint>",
    )

    def build_sort_key(gram: Column) -> Column:
        log_frequency = get(
            log_frequencies, gram.bitwiseAND(NUM_FREQUENCY_BUCKETS - 1).cast("int")
        )
        return shiftleft(log_frequency, 54) + shiftrightunsigned(gram, 10)

    k_expr = sum(((count("*") > size).cast("int") for size in size_thresholds), lit(1))
    large_locations = materialize(
        names.groupBy("location_key").agg(k_expr.alias("depth")).filter("depth > 1")
    )
    size = F.size("grams")
    location_k = coalesce("depth", lit(1))
    prefix_length = size - _min_overlap(size, threshold) + location_k
    return join_lookup(names, large_locations, "location_key").select(
        "row_id",
        xxhash64("location_key").alias("location"),
        location_k.alias("location_depth"),
        size.alias("size"),
        F.slice(sort_array(transform("grams", build_sort_key)), 1, prefix_length).alias(
            "prefix"
        ),
        expr(
            "aggregate(grams, 0L, (bits, gram) -> bits ^ shiftleft(1L, int(gram & 63))) AS signature"
        ),
    )


def _min_overlap(size: Column, overlap_ratio: Fraction) -> Column:
    """Return ``ceil(overlap_ratio * size)``, using integer arithmetic so rounding errors cannot drop a pair."""
    scaled = size.cast("long") * overlap_ratio.numerator + (
        overlap_ratio.denominator - 1
    )
    return call_function("div", scaled, lit(overlap_ratio.denominator)).cast("int")


def _combination_size(size: Column, threshold: Fraction, max_k: int) -> Column:
    """Return k for pairs in the row's location whose shorter name has ``size`` trigrams."""
    k_limit = lit(1)
    for k in range(2, max_k + 1):
        max_slack = max(
            s
            for s in range(MAX_COMBINATIONS)
            if math.comb(s + k, k) <= MAX_COMBINATIONS
        )
        k_limit = k_limit + (
            size * float((1 - threshold) / threshold) <= max_slack
        ).cast("int")
    return least("location_depth", k_limit, _min_overlap(size, threshold))


def _generate_join_keys(
    profiles: DataFrame, overlap_ratio: Fraction, max_k: int
) -> DataFrame:
    """Hash the location with each k-combination of the prefix, for names that must overlap by ``overlap_ratio``."""
    slack = col("size") - _min_overlap(col("size"), overlap_ratio)
    keys = profiles.withColumns(
        {"slack": slack, "key": xxhash64("location", "k"), "place": lit(-1)}
    )
    for level in range(max_k):
        positions = expr(
            f"if({level} < k, sequence(place + 1, slack + {level}), array(int(NULL)))"
        )
        keys = keys.withColumn("place", explode(positions))
        keys = keys.withColumn("key", expr("xxhash64(key, get(prefix, place))"))
    return keys.select("key", "row_id", "size", "signature")
