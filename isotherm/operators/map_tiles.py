"""Executor-side kriging: select the source cells for each tile and solve its linear systems.

Points are unit vectors, and distances between them are angles.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_SIDE = 32
TARGETS_PER_STEP = 128
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Tiling:
    """A grid of ``degrees``-wide cells, split into ``side`` x ``side`` tiles in row-major order."""

    degrees: float
    side: int = TILE_SIDE

    @property
    def across(self) -> int:
        return -(-round(360 / self.degrees) // self.side)

    @property
    def count(self) -> int:
        return self.across * -(-round(180 / self.degrees) // self.side)

    def suppliers(self, cell_counts: pa.Table, num_neighbours: int) -> pa.Table:
        """For each tile, find the tiles that may contain its cells' nearest occupied cells.

        ``cell_counts`` holds one month's ``count`` of occupied cells per ``source`` tile. The
        nearest tiles that together contain ``num_neighbours`` cells give an upper bound on the
        search distance, and tiles entirely beyond that bound are pruned.
        """
        sources = cell_counts["source"].to_numpy()
        counts = cell_counts["count"].to_numpy()
        centres, radii = self._circles(np.arange(self.count))
        candidates = []
        for centre, radius in zip(centres, radii):
            distances = _angles(centres[sources], centre)
            order = np.argsort(upper_bounds := distances + radii[sources])
            cutoff = min(
                np.searchsorted(np.cumsum(counts[order]), num_neighbours),
                len(order) - 1,
            )
            candidates.append(
                sources[
                    distances - radii[sources]
                    <= upper_bounds[order[cutoff]] + 2 * radius
                ]
            )
        tiles = np.repeat(np.arange(self.count), list(map(len, candidates)))
        months = pa.repeat(cell_counts["month_start"][0], len(tiles))
        return pa.table(
            [months, tiles, np.concatenate(candidates)],
            ["month_start", "tile", "source"],
        )

    def centres(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return _unit_vectors(
            (rows + 0.5) * self.degrees - 90, (columns + 0.5) * self.degrees - 180
        )

    def _circles(self, tiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and radius of each tile's bounding circle.

        The farthest point from the centre is a corner, unless the tile is wider than 180 degrees.
        """
        span = self.side * self.degrees
        south = tiles // self.across * span - 90
        west = tiles % self.across * span - 180
        height = np.minimum(span, 90 - south)
        width = np.minimum(span, 180 - west)
        centres = _unit_vectors(south + height / 2, west + width / 2)
        corners = [
            _angles(centres, _unit_vectors(lat, west))
            for lat in (south, south + height)
        ]
        return (
            centres,
            np.where(width > 180, np.pi, np.maximum(*corners)) + ROUNDING_TOLERANCE,
        )


def krige(
    targets: np.ndarray,
    samples: np.ndarray,
    values: np.ndarray,
    noise: np.ndarray,
    sill: float,
    range_in_radii: float,
    num_neighbours: int,
) -> np.ndarray:
    """Return each target's kriging estimate and explained variance from its nearest ``samples``."""
    k = min(num_neighbours, len(samples))

    def covariance(cosines: np.ndarray) -> np.ndarray:
        return sill * np.exp(-np.sqrt(np.abs(2 - 2 * cosines)) / range_in_radii)

    def solve_batch(batch: np.ndarray) -> np.ndarray:
        pivot = batch[len(batch) // 2]
        distances = _angles(samples, pivot)
        radius = _angles(batch, pivot).max() + ROUNDING_TOLERANCE
        candidates = np.flatnonzero(
            distances <= np.partition(distances, k - 1)[k - 1] + 2 * radius
        )
        cosines = batch @ samples[candidates].T
        # Break distance ties by sample index so the result does not depend on the candidate set.
        sort_keys = np.rint(cosines * -(2.0**38)).astype(np.int64) * 2**24 + candidates
        top_k = np.argpartition(sort_keys, k - 1, axis=1)[:, :k]
        nearest = candidates[top_k]
        sample_cov = covariance(samples[nearest] @ samples[nearest].transpose(0, 2, 1))
        sample_cov += noise[nearest][..., None] * np.eye(k)
        target_cov = covariance(np.take_along_axis(cosines, top_k, axis=1))
        weights = np.linalg.solve(sample_cov, target_cov[..., None])[..., 0]
        return np.stack(
            [
                (weights * values[nearest]).sum(axis=1),
                (weights * target_cov).sum(axis=1),
            ]
        )

    batches = np.split(targets, range(TARGETS_PER_STEP, len(targets), TARGETS_PER_STEP))
    return np.hstack([solve_batch(batch) for batch in batches])


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _angles(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip((points * other_points).sum(axis=1), -1, 1))
