"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 at a time."""

from collections.abc import Iterator

import numpy as np

from doorknock.llm.text_batches import bounded_slices, concat_ranges
from doorknock.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

BITS = 64
_LANES = 64
_PRUNE_INTERVAL_PLANES = 8
_BLOCKS_PER_BATCH = 1 << 14
_LANE_PREFIX_MASKS = np.array(
    [(1 << count) - 1 for count in range(_LANES + 1)], np.uint64
)


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in bounded batches, all pairs (i, j) with ``starts[i] <= j < stops[i]`` within the Hamming radius."""
    planes = _to_bit_planes(fingerprints)
    first_block = starts // _LANES
    n_blocks = np.where(stops > starts, (stops - 1) // _LANES - first_block + 1, 0)
    for batch in bounded_slices(n_blocks, _BLOCKS_PER_BATCH):
        probe_indices = np.repeat(np.arange(batch.start, batch.stop), n_blocks[batch])
        blocks = concat_ranges(first_block[batch], n_blocks[batch])
        start_masks, stop_masks = (
            _LANE_PREFIX_MASKS.take(
                bounds[probe_indices] - blocks * _LANES, mode="clip"
            )
            for bounds in (starts, stops)
        )
        match_indices, match_masks = _compare_blocks(
            planes,
            fingerprints[probe_indices],
            blocks,
            stop_masks & ~start_masks,
            radius,
        )
        rows, lanes = np.nonzero(_unpack_bits(match_masks))
        yield probe_indices[match_indices[rows]], blocks[
            match_indices[rows]
        ] * _LANES + lanes


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: lane l of ``planes[b, k]`` is bit b of fingerprint 64 k + l."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def _compare_blocks(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    active_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's active lanes; return the indices of matching probes and their lane masks.

    Each lane has a bit-sliced counter, with one word per counter bit. Its initial value makes it overflow exactly
    when the distance exceeds the radius, which deactivates the lane. Blocks with no active lanes are pruned.
    """
    n_counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << n_counter_bits) - 1 - radius
    counter_bits = [
        np.full(len(probes), _LANE_PREFIX_MASKS[-1] * (initial_count >> position & 1))
        for position in range(n_counter_bits)
    ]
    active_indices = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[b, blocks] ^ (-(probes >> b & 1)).view(np.uint64)
            for b in (bit, bit + 1)
        )
        # A carry-save adder consumes two planes at once, and only its carry propagates to the higher counter bits.
        partial_sum = diff_a ^ diff_b
        counter_bits[0], carry = (
            counter_bits[0] ^ partial_sum,
            diff_a & diff_b | counter_bits[0] & partial_sum,
        )
        for position in range(1, n_counter_bits):
            counter_bits[position], carry = (
                counter_bits[position] ^ carry,
                counter_bits[position] & carry,
            )
        active_masks = active_masks & ~carry
        if (bit + 2) % _PRUNE_INTERVAL_PLANES == 0:
            remaining = np.flatnonzero(active_masks)
            active_indices, probes, blocks, active_masks, *counter_bits = (
                v[remaining]
                for v in (active_indices, probes, blocks, active_masks, *counter_bits)
            )
            if not len(remaining):
                break
    return active_indices, active_masks
