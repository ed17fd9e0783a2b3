"""A vector-approximation file (VA-file; Weber, Schek and Blott, 1998) for nearest-centroid search.

Each vector component is quantized to a grid cell. Lookup tables store the minimum and maximum squared distance to
every centroid for each dimension and cell, so bounding a vector's distances requires only table lookups.
"""

from dataclasses import dataclass

import numpy as np

# Relative tolerance on the distance bounds, well above double-precision rounding error.
_ROUNDING_TOLERANCE = 1e-11


def _abs_diff(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the absolute differences of 64-bit integers as uint64, which cannot overflow."""
    return np.maximum(left, right).astype(np.uint64) - np.minimum(left, right).astype(
        np.uint64
    )


@dataclass(frozen=True)
class CellGrid:
    """A quantization grid. Cell c of dimension d covers the integers ``lows[d, c]`` to ``highs[d, c]``, inclusive."""

    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def from_marks(cls, edges: np.ndarray) -> "CellGrid":
        """Build a grid from each dimension's ascending bin edges: the cell starts, followed by the maximum value.

        Duplicate edges are spread apart so that no cell is wasted.
        """
        steps = np.arange(edges.shape[1] - 1).astype(object)
        max_values = edges[:, -1:].astype(object)
        running_max = np.maximum.accumulate(edges[:, :-1] - steps, axis=1)
        reverse_running_min = np.minimum.accumulate(
            (edges[:, :-1] - steps)[:, ::-1], axis=1
        )[:, ::-1]
        lows = np.clip(
            (running_max + reverse_running_min) // 2 + steps, edges[:, :1], max_values
        )
        lows[:, 0] = edges[:, 0].tolist()
        highs = np.maximum(np.hstack([lows[:, 1:] - 1, max_values]), lows)
        return cls(lows.astype(np.int64), highs.astype(np.int64))

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell index of each vector component. The vectors must lie within the grid."""
        cells = [
            np.searchsorted(lows, values, "right") - 1
            for lows, values in zip(self.lows, vectors.T, strict=True)
        ]
        return np.array(cells, np.uint8).T

    def distance_tables(self, centroids: np.ndarray) -> np.ndarray:
        """Return squared distance bounds, indexed by dimension, cell, bound (0 lower, 1 upper) and centroid."""
        lows = self.lows[:, :, None]
        highs = self.highs[:, :, None]
        centroid_coords = centroids.T[:, None, :]
        lower_bounds = _abs_diff(centroid_coords, np.clip(centroid_coords, lows, highs))
        upper_bounds = np.maximum(
            _abs_diff(centroid_coords, lows), _abs_diff(centroid_coords, highs)
        )
        return np.stack([lower_bounds, upper_bounds], axis=2).astype(float) ** 2


def candidate_centroid_mask(cells: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """For each vector, flag the centroids whose lower distance bound does not exceed the smallest upper bound."""
    bounds = np.zeros((len(cells), *tables.shape[2:]))
    for table, dimension_cells in zip(tables, cells.T, strict=True):
        bounds += table[dimension_cells]
    return bounds[:, 0] <= bounds[:, 1].min(axis=1, keepdims=True) * (
        1 + _ROUNDING_TOLERANCE
    )


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return exact row-wise squared Euclidean distances, using Python integers if int64 could overflow."""
    diffs = _abs_diff(vectors, centroids)
    fits_int64 = int(diffs.max(initial=0)) ** 2 * diffs.shape[1] < 2**63
    return (diffs.astype(np.int64 if fits_int64 else object) ** 2).sum(axis=1)
