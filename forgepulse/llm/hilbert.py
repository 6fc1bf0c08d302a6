"""Orderings of vectors along shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

_AXES = 12
_BITS = 5
# Shift each grid by up to this fraction of its side so that cell boundaries differ between curves.
_MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute each grid cell's Hilbert index from its ``bits``-bit coordinates in the last axis.

    Uses the transposition method (Skilling, 2004), vectorized over all cells.
    """
    axes = np.moveaxis(cells, -1, 0).astype(np.uint16, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & low_bits_mask & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask

    keys = np.zeros(cells.shape[:-1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each with a low-dimensional random projection and a grid shift."""

    centre: np.ndarray
    projection: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> "Curves":
        """Centre on the median and scale by median absolute deviation, for robustness to outliers."""
        rng = np.random.default_rng(seed)
        dimension = sample.shape[1]
        n_axes = min(_AXES, dimension)
        directions = np.hstack(
            np.linalg.qr(rng.normal(size=(n_curves, dimension, n_axes)))[0]
        )
        centre = np.median(sample, axis=0)
        median_abs_dev = np.median(np.abs((sample - centre) @ directions), axis=0)
        projection = directions / np.where(median_abs_dev > 0, 1.8 * median_abs_dev, 1)
        return cls(centre, projection, rng.uniform(0, _MAX_SHIFT, (n_curves, n_axes)))

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return each point's Hilbert index on each curve."""
        projected = np.nan_to_num((points - self.centre) @ self.projection)
        normalized = (
            1 + np.tanh(projected.reshape(len(points), *self.shifts.shape))
        ) / 2
        cells = (normalized + self.shifts) / (1 + _MAX_SHIFT) * 2**_BITS
        return hilbert_keys(np.minimum(cells, 2**_BITS - 1), _BITS)
