"""Bit-sliced Hamming radius search over 64-bit fingerprints, at 64 comparisons per machine word.

Fingerprints are transposed in blocks of 64: bit plane ``p`` of a block is one word that holds
bit ``p`` of each fingerprint. A probe is compared with a block plane by plane, and the 64 distances
accumulate in bit-sliced counters. A block is pruned once all its counters have overflowed, which
for unrelated fingerprints takes a quarter of the planes.
"""

import numpy as np

from isotherm.llm.batches import slice_by_size, sizes_to_offsets

WORD_BITS = 64
ALL_BITS_MASK = np.uint64(2**WORD_BITS - 1)
PLANES_BETWEEN_CHECKS = 8
COMPARISONS_PER_STEP = 1 << 15


def find_spanning_edges(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each non-root fingerprint to the first one in its connected component.

    Fingerprints are connected if they share a bucket and are within Hamming distance ``radius``.
    A bucket's rows must be contiguous. There is at most one edge per row, however many pairs match.
    """
    bucket_sizes = np.diff(
        np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1], True])
    )
    fingerprints = fingerprints[np.repeat(bucket_sizes > 1, bucket_sizes)]
    bucket_sizes = bucket_sizes[bucket_sizes > 1]
    planes = _to_bit_planes(fingerprints)
    rows = np.arange(len(fingerprints))
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    # Each row is compared with the later rows of its bucket; count the blocks those rows span.
    block_counts = np.where(
        rows + 1 < bucket_ends,
        (bucket_ends - 1) // WORD_BITS - (rows + 1) // WORD_BITS + 1,
        0,
    )
    roots = rows.copy()
    for batch in slice_by_size(block_counts, COMPARISONS_PER_STEP):
        probes = np.repeat(rows[batch], block_counts[batch])
        block_offsets = np.arange(len(probes)) - np.repeat(
            sizes_to_offsets(block_counts[batch])[:-1], block_counts[batch]
        )
        blocks = (probes + 1) // WORD_BITS + block_offsets
        block_starts = blocks * WORD_BITS
        lane_masks = _lane_mask_from(probes + 1 - block_starts) & ~_lane_mask_from(
            bucket_ends[probes] - block_starts
        )
        hits, match_masks = _match_within_radius(
            fingerprints[probes], planes, blocks, lane_masks, radius
        )
        hit_idx, lane_idx = np.nonzero(_unpack_bits(match_masks))
        roots = _union_components(
            roots, probes[hits[hit_idx]], block_starts[hits[hit_idx]] + lane_idx
        )
    is_non_root = roots != rows
    return fingerprints[is_non_root], fingerprints[roots[is_non_root]]


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of bits, least significant bit first."""
    word_bytes = words.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(word_bytes, axis=1, bitorder="little")


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so ``planes[p, b]`` holds bit ``p`` of each one in block ``b``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % WORD_BITS)))
    return np.ascontiguousarray(np.packbits(bits, axis=0, bitorder="little").T).view(
        "<u8"
    )


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    return np.where(
        start_lane < WORD_BITS,
        ALL_BITS_MASK << start_lane.clip(0, WORD_BITS - 1).astype(np.uint64),
        0,
    )


def _match_within_radius(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of probe-block pairs that match, and bitmasks of their matching lanes."""
    counter_bits = max(radius.bit_length(), 1)
    # Bias the counters so that they overflow exactly when the radius is exceeded.
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(probes), ALL_BITS_MASK * (bias >> bit & 1))
        for bit in range(counter_bits)
    ]
    active_indices = np.arange(len(probes))
    for start_plane in range(0, WORD_BITS, PLANES_BETWEEN_CHECKS):
        for plane in range(start_plane, start_plane + PLANES_BETWEEN_CHECKS, 2):
            a, b = (
                planes[p].take(blocks) ^ (-(probes >> p & 1)).view(np.uint64)
                for p in (plane, plane + 1)
            )
            # A carry-save adder sums two planes with a single carry propagation.
            partial_sum = a ^ b
            counters[0], carry = counters[0] ^ partial_sum, (a & b) | (
                counters[0] & partial_sum
            )
            for bit in range(1, counter_bits):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            lane_masks = lane_masks & ~carry
        remaining = np.flatnonzero(lane_masks)
        active_indices, probes, blocks, lane_masks = (
            active_indices[remaining],
            probes[remaining],
            blocks[remaining],
            lane_masks[remaining],
        )
        counters = [counter[remaining] for counter in counters]
    return active_indices, lane_masks


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a fully compressed union-find forest; return each row's lowest connected row."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
