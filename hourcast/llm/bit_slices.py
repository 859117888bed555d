"""Bit-sliced Hamming distance: compare a 64-bit fingerprint with 64 others per machine word."""

import numpy as np

_LANES = 64
_ALL_LANES = ~np.uint64(0)
_PLANES_PER_CHECK = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose blocks of 64 fingerprints into bit planes.

    Lane ``i`` of ``[bit, block]`` holds that bit of the block's ``i``-th fingerprint.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    transposed_bits = np.ascontiguousarray(_bits(padded).T)
    return np.packbits(transposed_bits, axis=1, bitorder="little").view("<u8")


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``i < j < stops[i]`` with a Hamming distance of at most ``radius``.

    Each comparison of a fingerprint with a block tracks 64 distances in a vertical counter, one
    word per binary digit. Counters are biased to overflow once the distance exceeds the radius,
    which deactivates the lane. A comparison is pruned once it has no active lanes.
    """
    planes = to_bit_planes(fingerprints)
    query_idx, block_idx, active_lanes = _build_block_comparisons(stops)
    num_digits = max(1, radius.bit_length())
    bias = (1 << num_digits) - 1 - radius
    counter = np.zeros((num_digits, len(query_idx)), np.uint64)
    counter[[digit for digit in range(num_digits) if bias >> digit & 1]] = _ALL_LANES

    for first_bit in range(0, 64, _PLANES_PER_CHECK):
        queries = fingerprints[query_idx]
        for bit in range(first_bit, first_bit + _PLANES_PER_CHECK, 2):
            diff_a, diff_b = (
                planes[b][block_idx] ^ (queries >> b & 1) * _ALL_LANES
                for b in (bit, bit + 1)
            )
            active_lanes &= ~_carry_save_add(counter, diff_a, diff_b)
        active_idx = np.flatnonzero(active_lanes)
        query_idx, block_idx, active_lanes, counter = (
            query_idx[active_idx],
            block_idx[active_idx],
            active_lanes[active_idx],
            counter[:, active_idx],
        )

    match_idx, lane = np.nonzero(_bits(active_lanes))
    return query_idx[match_idx], block_idx[match_idx] * _LANES + lane


def _carry_save_add(
    counter: np.ndarray, plane_a: np.ndarray, plane_b: np.ndarray
) -> np.ndarray:
    """Add two bit planes to the counters with a carry-save adder and return the overflow mask."""
    partial_sum = plane_a ^ plane_b
    carry = plane_a & plane_b | partial_sum & counter[0]
    counter[0] ^= partial_sum
    for digit in counter[1:]:
        digit ^= carry
        carry &= ~digit
    return carry


def _build_block_comparisons(
    stops: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, block index and candidate lane mask of each required comparison."""
    with_candidates = np.flatnonzero(np.arange(len(stops)) + 1 < stops)
    first_block = (with_candidates + 1) // _LANES
    block_counts = (stops[with_candidates] - 1) // _LANES - first_block + 1
    query_idx = np.repeat(with_candidates, block_counts)
    block_idx = np.repeat(
        first_block - np.cumsum(block_counts) + block_counts, block_counts
    ) + np.arange(len(query_idx))
    lanes_before = np.maximum(query_idx + 1 - block_idx * _LANES, 0).astype(np.uint64)
    lanes_after = np.maximum((block_idx + 1) * _LANES - stops[query_idx], 0).astype(
        np.uint64
    )
    return (
        query_idx,
        block_idx,
        (_ALL_LANES << lanes_before) & (_ALL_LANES >> lanes_after),
    )


def _bits(values: np.ndarray) -> np.ndarray:
    octets = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little")
