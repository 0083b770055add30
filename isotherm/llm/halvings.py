"""Batched hierarchical softmax over a balanced binary tree of the symbols in each class.

An internal node's id is the first symbol of its right subtree, so no node has id 0. Nearby symbols
share most of their path, so one small matrix multiplication covers several of them.
``node_weights`` has one row per internal node, and ``hidden`` has one column per text position.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from isotherm.llm.batches import segment_arange, sizes_to_offsets, put_rows

# A tile is eight adjacent targets, so one byte per target packs into a single uint64.
TILE_DTYPE = np.dtype("<u8")
TILE_SIZE = TILE_DTYPE.itemsize
BYTE_PREFIX_SUM_MULTIPLIER = 0x0101010101010101
# Slot counts are padded to this multiple because tiles of equal width share one matmul call.
SLOT_MULTIPLE = 12
# Number of weight rows per block, small enough to stay in the CPU cache until multiplied.
NODES_PER_BLOCK = 4096


class Ways(NamedTuple):
    """Root-to-leaf paths, indexed by level and target.

    ``forks`` holds node ids. ``turns`` holds directions: 1 right, -1 left, or 0 past the leaf.
    """

    forks: np.ndarray
    turns: np.ndarray

    @classmethod
    def to(cls, targets: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> "Ways":
        """Build paths to the sorted ``targets``, given the start and size of each one's class."""
        targets, starts, sizes = (
            values.astype(np.int32) for values in (targets, starts, sizes)
        )
        shape = (int(sizes.max(initial=2) - 1).bit_length(), len(targets))
        nodes = np.zeros(shape, np.int32)
        is_right = np.zeros(shape, bool)
        is_internal = np.zeros(shape, bool)
        first_active = np.searchsorted(
            np.maximum.accumulate(sizes), 1 << np.arange(shape[0]), "right"
        )
        for level, first in enumerate(first_active.tolist()):
            start, size = starts[first:], sizes[first:]
            np.greater(size, 1, out=is_internal[level, first:])
            half = size >> 1
            node = np.add(start, half, out=nodes[level, first:])
            go_right = np.greater_equal(
                targets[first:], node, out=is_right[level, first:]
            ).astype(np.int32)
            start += half * go_right
            size += go_right
            size >>= 1
        return cls(nodes, (is_right.view(np.int8) * 2 - 1) * is_internal.view(np.int8))

    def log_probabilities(
        self, node_weights: np.ndarray, hidden: np.ndarray
    ) -> np.ndarray:
        """Return the within-class log probability of the target at each position.

        Every target must occupy the same number of consecutive positions.
        """
        num_levels, num_targets = self.forks.shape
        columns = hidden.reshape(len(hidden), num_targets, -1).swapaxes(0, 1)
        margins = np.empty((num_levels, num_targets, columns.shape[2]), hidden.dtype)
        for start in range(0, num_targets, block_size := NODES_PER_BLOCK // num_levels):
            block = slice(start, start + block_size)
            weights = node_weights.take(self.forks[:, block].T, axis=0)
            # Multiplying by a single column is twice as fast when that column is contiguous.
            activations = (
                columns[block].copy() if columns.shape[2] == 1 else columns[block]
            )
            np.matmul(weights, activations, out=margins[:, block].swapaxes(0, 1))
        margins *= np.multiply(self.turns, 0.5, dtype=margins.dtype)[:, :, None]
        margins.reshape(self.turns.size, -1)[np.flatnonzero(self.turns == 0)] = np.inf
        # sigmoid(2m) = exp(2 min(m, 0)) (1 + tanh |m|) / 2, so each path needs only one logarithm.
        linear, product = 0, 0.5**num_levels
        for level_margins in margins.reshape(num_levels, -1):
            linear += np.minimum(level_margins, 0)
            product *= 1 + np.tanh(
                np.abs(level_margins, out=level_margins), out=level_margins
            )
        return 2 * linear + np.log(product)

    def slopes(
        self, node_weights: np.ndarray, hidden: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return distinct nodes, their weights, and loss gradients for the weights and ``hidden``.

        Requires one position per target and a target count that is a multiple of ``TILE_SIZE``.
        """
        tiles = _Tiles(self.forks, self.turns)
        weights = node_weights.take(tiles.forks, axis=0)
        columns = tiles.stacked(hidden)
        buffer = np.empty((len(weights), TILE_SIZE), weights.dtype)
        for group, slots, shape in tiles.groups:
            margins = buffer[slots].reshape(shape)
            np.matmul(weights[slots].reshape(shape), columns[group], out=margins)
        errors = (np.tanh(buffer.take(tiles.cells) * 0.5) - tiles.turns) * 0.5
        buffer.fill(0)
        buffer.reshape(-1)[tiles.cells] = errors
        d_weights = np.empty_like(weights)
        d_columns = np.empty_like(columns)
        for group, slots, shape in tiles.groups:
            d_margins = buffer[slots].reshape(shape)
            np.matmul(weights[slots].reshape(shape).mT, d_margins, out=d_columns[group])
            np.matmul(d_margins, columns[group].mT, out=d_weights[slots].reshape(shape))
        first_slots = tiles.merge(d_weights)
        node_arrays = [
            rows.take(first_slots, axis=0) for rows in (tiles.forks, weights, d_weights)
        ]
        return *node_arrays, tiles.unstacked(d_columns)[:, : hidden.shape[1]]


class _Tiles:
    """Tiled path layout, with one slot per node visited in a tile and tiles sorted by width.

    ``forks`` holds each slot's node id, or 0 for padding. For each branch on a path, ``cells``
    holds its flat index into a (slot, position in tile) matrix and ``turns`` holds its direction.
    When a node spans adjacent tiles, ``earlier`` and ``later`` hold its slot in each tile.
    """

    def __init__(self, nodes: np.ndarray, directions: np.ndarray):
        is_visited = directions != 0
        starts_slot = np.ones(directions.shape, bool)
        np.not_equal(nodes[:, 1:], nodes[:, :-1], out=starts_slot[:, 1:])
        continuations = (
            np.flatnonzero(is_visited[:, ::TILE_SIZE] > starts_slot[:, ::TILE_SIZE])
            * TILE_SIZE
        )
        starts_slot[:, ::TILE_SIZE] = True
        starts_slot &= is_visited
        counts = _running_counts(starts_slot)
        widths = np.maximum(counts[-1, TILE_SIZE - 1 :: TILE_SIZE], 1, dtype=np.int16)
        widths += -widths % SLOT_MULTIPLE
        self.order = np.argsort(widths, kind="stable")
        self.ranks = np.empty(len(widths), np.intp)
        self.ranks[self.order] = np.arange(len(widths))
        self.groups = list(_group_tiles_by_width(widths))

        offsets = sizes_to_offsets(widths[self.order])
        base_indices = (offsets[self.ranks, None] - 1) * TILE_SIZE + np.arange(
            TILE_SIZE
        )
        cells = np.multiply(counts, TILE_SIZE, dtype=np.int32)
        cells += base_indices.ravel().astype(np.int32)
        self.cells = cells[is_visited].astype(np.intp)
        self.turns = directions[is_visited]
        self.forks = np.zeros(offsets[-1], np.intp)
        first_indices = np.flatnonzero(starts_slot)
        self.forks.put(
            cells.take(first_indices) // TILE_SIZE, nodes.take(first_indices)
        )
        self.earlier, self.later = (
            cells.take([continuations - 1, continuations]).astype(np.intp) // TILE_SIZE
        )

    def stacked(self, matrix: np.ndarray) -> np.ndarray:
        """Split the columns into one matrix per tile, stacked in slot order."""
        indices = self.order[:, None] + np.arange(len(matrix)) * len(self.order)
        return matrix.reshape(-1, TILE_SIZE).take(indices, axis=0)

    def unstacked(self, stack: np.ndarray) -> np.ndarray:
        indices = self.ranks * stack.shape[1] + np.arange(stack.shape[1])[:, None]
        return (
            stack.reshape(-1, TILE_SIZE).take(indices, axis=0).reshape(len(indices), -1)
        )

    def merge(self, slot_values: np.ndarray) -> np.ndarray:
        """Sum each node's rows pairwise into its first slot, in place, and return those slots."""
        run_offsets = np.flatnonzero(
            np.diff(self.forks.take(self.later), prepend=0, append=0) != 0
        )
        dst_slots = self.earlier
        src_slots = self.later
        distances = segment_arange(np.diff(run_offsets)) + 1
        while len(src_slots):
            is_odd = distances & 1 == 1
            odd = is_odd.nonzero()[0]
            even = (~is_odd).nonzero()[0]
            sums = slot_values.take(dst_slots[odd], axis=0)
            sums += slot_values.take(src_slots[odd], axis=0)
            put_rows(slot_values, dst_slots[odd], sums)
            dst_slots = dst_slots[even - 1]
            src_slots = src_slots[even]
            distances = distances[even] >> 1
        is_first_slot = self.forks > 0
        is_first_slot[self.later] = False
        return np.flatnonzero(is_first_slot)


def _running_counts(flags: np.ndarray) -> np.ndarray:
    """Return inclusive prefix sums of the flags within each tile, accumulated across levels.

    Counts fit in a byte for up to 31 levels. Multiplying by ``BYTE_PREFIX_SUM_MULTIPLIER`` adds
    each byte of a word to all the more significant bytes.
    """
    counts = flags.view(TILE_DTYPE) * BYTE_PREFIX_SUM_MULTIPLIER
    totals = (counts[:-1] >> 56) * BYTE_PREFIX_SUM_MULTIPLIER
    for previous, total in pairwise(totals):
        total += previous
    counts[1:] += totals
    return counts.astype(TILE_DTYPE, copy=False).view(np.uint8)


def _group_tiles_by_width(
    widths: np.ndarray,
) -> Iterator[tuple[slice, slice, tuple[int, int, int]]]:
    """Yield the tile slice, slot slice and stacked shape for each width, in ascending order."""
    tile = slot = 0
    for width, count in enumerate(np.bincount(widths).tolist()):
        if count:
            yield slice(tile, tile + count), slice(slot, slot + count * width), (
                count,
                width,
                -1,
            )
            tile, slot = tile + count, slot + count * width
