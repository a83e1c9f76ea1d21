"""Near-duplicate detection with SimHash (Charikar, 2002), using exact search within a maximum Hamming distance.

Fingerprints are bucketed as in Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007),
then compared within each bucket in bit-sliced form.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, struct

from doorknock.llm.bit_slices import BITS, find_hamming_pairs
from doorknock.llm.documents import identity, nest_row, unnest_row
from doorknock.llm.text_batches import compute_text_metrics
from doorknock.operators.components import connected_components
from doorknock.operators.joins import join_lookup
from doorknock.operators.ordering import top_one_per_group
from doorknock.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """Configuration for fingerprinting and comparing documents.

    ``key_bands`` and ``tile_rows`` affect only performance. The 64 bits are split into ``max_distance + key_bands``
    bands, so near-duplicate fingerprints match in at least ``key_bands`` of them; higher values give more, smaller
    buckets. Buckets with more than ``tile_rows`` fingerprints are compared in tiles of about that height and width.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    key_bands: int = 2
    tile_rows: int = 4096

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.key_bands, self.tile_rows) < 1:
            raise ValueError("shingle_words, key_bands and tile_rows must be positive")
        if not 0 <= self.max_distance <= BITS - self.key_bands:
            raise ValueError(f"max_distance must be from 0 to {BITS - self.key_bands}")


def group_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum ID in its connected component.

    Text with no words has fingerprint 0 and is matched like any other. Duplicate rows each produce an output row. Null
    IDs are skipped when labeling a component, so ``component_id`` is null only if all of its IDs are null. Columns
    other than ``doc_id`` and ``text`` are ignored. Empty input returns no rows.
    """
    fingerprinted, representatives = _find_representatives(docs, config)
    members = join_lookup(
        fingerprinted, representatives.drop("identity"), "fingerprint"
    )
    return members.select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group of near duplicates, preserving all columns.

    The row with the lowest ID is kept. Null IDs sort last, ties are broken by text hash, and exact duplicates are
    reduced to one row. All texts with no words fall into one group.
    """
    _, representatives = _find_representatives(docs, config)
    deduped = top_one_per_group(
        nest_row(docs, identity=identity()), ["identity"], ["identity.text_hash"]
    )
    return unnest_row(
        deduped.join(
            representatives.filter("leader = identity").select("identity"),
            "identity",
            "left_semi",
        )
    )


def fingerprint(config: SimHashConfig = SimHashConfig()) -> Column:
    """Return the SimHash of ``text``: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Text shorter than a shingle counts as one shingle.
    """

    def compute_fingerprints(texts: list[bytes]) -> dict:
        return {
            "fingerprint": [
                _simhash(text, config.shingle_words, config.seed) for text in texts
            ]
        }

    return compute_text_metrics(compute_fingerprints, "fingerprint bigint")[
        "fingerprint"
    ]


def build_fingerprint_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``a``, ``b``) giving distinct fingerprints the same connectivity as all near-duplicate pairs.

    Oversized buckets are split into parts by hash, and each pair of parts is compared in its own tile, so no match is
    missed. Tasks emit only a spanning forest of their matches rather than every pair.
    """
    masks = array(*(lit(mask).cast("bigint") for mask in _build_band_masks(config)))
    with_masks = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    bucketed = with_masks.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    candidate_buckets = bucketed.groupBy("bucket").count().filter("count > 1")
    part_counts = candidate_buckets.selectExpr(
        "bucket", f"ceil(count / {config.tile_rows}) AS n_parts"
    )
    tiled = (
        join_lookup(bucketed, part_counts, "bucket", "inner")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), n_parts) AS part",
            "explode(sequence(0, n_parts - 1)) AS other",
        )
        .selectExpr(
            "struct(bucket, least(part, other) AS low, greatest(part, other) AS high) AS tile",
            "part <= other AS is_probe",
            "part >= other AS is_partner",
            "fingerprint",
        )
    )
    partitioned = tiled.repartition("tile").sortWithinPartitions(
        "tile.bucket", "tile", "is_partner"
    )
    return partitioned.mapInArrow(
        partial(_link_tiles, radius=config.max_distance), "a bigint, b bigint"
    )


def _find_representatives(
    docs: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each distinct fingerprint's minimum ``identity`` and component ``leader``."""
    fingerprinted = materialize(
        docs.select(
            identity().alias("identity"), fingerprint(config).alias("fingerprint")
        )
    )
    min_identity = F.min(struct(isnull("identity.doc_id"), "identity"))["identity"]
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(min_identity.alias("identity"))
    )
    components = connected_components(build_fingerprint_edges(distinct, config)).toDF(
        "fingerprint", "component"
    )
    matched = materialize(distinct.join(components, "fingerprint"))
    with_leaders = join_lookup(
        matched,
        matched.groupBy("component").agg(min_identity.alias("leader")),
        "component",
    )
    representatives = distinct.join(
        with_leaders.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return fingerprinted, representatives.withColumn(
        "leader", coalesce("leader", "identity")
    )


def _simhash(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(seed))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while chunk := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _build_band_masks(config: SimHashConfig) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``key_bands`` bands."""
    n_bands = config.max_distance + config.key_bands
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-(1 << BITS - 1)]
    band_masks = [sum(bit_values[band::n_bands]) for band in range(n_bands)]
    return [
        sum(combination) for combination in combinations(band_masks, config.key_bands)
    ]


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Build edges for all tiles in a batch at once, buffering the last tile as it may continue in the next batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_start = _tile_starts(rows)[-1]
        pending = [rows[last_start:]]
        if last_start:
            yield _build_spanning_edges(rows[:last_start], radius)
    yield from (_build_spanning_edges(rows, radius) for rows in pending)


def _tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    changed = np.logical_or.reduce(
        [np.diff(field.to_numpy()) != 0 for field in rows["tile"].flatten()]
    )
    return np.flatnonzero(np.append(True, changed))


def _build_spanning_edges(rows: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Compare each probe with later partner rows in its tile, and link matched fingerprints to a union-find root."""
    fingerprints, is_probe, is_partner = (
        np.array(rows[name]) for name in ("fingerprint", "is_probe", "is_partner")
    )
    tile_starts = _tile_starts(rows)
    tile_sizes = np.diff(tile_starts, append=len(rows))
    stops = np.repeat(tile_starts + tile_sizes, tile_sizes)
    n_partners = np.repeat(
        np.add.reduceat(is_partner, tile_starts, dtype=np.int64), tile_sizes
    )
    starts = np.where(
        is_probe, np.maximum(stops - n_partners, np.arange(len(rows)) + 1), stops
    )

    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(nodes))
    for probes, partners in find_hamming_pairs(fingerprints, starts, stops, radius):
        a, b = node_ids[probes], node_ids[partners]
        while (needs_union := root[a] != root[b]).any():
            a, b = root[a[needs_union]], root[b[needs_union]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    is_non_root = nodes != nodes[root]
    return pa.record_batch([nodes[is_non_root], nodes[root][is_non_root]], ["a", "b"])
