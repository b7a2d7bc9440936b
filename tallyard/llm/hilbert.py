"""Locality-preserving sort keys from shifted Hilbert curves over random projections."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 60
_MAX_AXES = 15
_MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell. Coordinates run along the first axis.

    Based on Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask

    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def project_to_sphere(
    vectors: np.ndarray, is_query: np.ndarray, radius: float
) -> np.ndarray:
    """Map vectors to a unit sphere where the nearest neighbour has the largest inner product.

    Queries are normalised. Other vectors are divided by `radius`, an upper bound on their norms,
    and an extra dimension brings them to unit length (Neyshabur and Srebro, 2015).
    """
    divisors = np.where(is_query, np.linalg.norm(vectors, axis=1), radius)
    scaled = vectors / np.maximum(divisors, np.finfo(float).tiny)[:, None]
    extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_coordinate])


@dataclass(frozen=True)
class HilbertCurves:
    """The projection direction, mean, standard deviation and shift for each axis and curve."""

    directions: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int = 0) -> HilbertCurves:
        rng = np.random.default_rng(seed)
        n_dimensions = sample.shape[1]
        shape = (n_curves, n_dimensions, min(n_dimensions, _MAX_AXES))
        directions = np.linalg.qr(rng.normal(size=shape)).Q.transpose(2, 0, 1)
        projected = directions @ sample.T
        means = projected.mean(2, keepdims=True)
        stds = projected.std(2, keepdims=True)
        shifts = rng.uniform(0, _MAX_SHIFT, means.shape)
        return cls(directions, means, np.maximum(stds, 1e-9), shifts)

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys, with one row per point and one column per curve."""
        bits = _KEY_BITS // len(self.directions)
        z_scores = (self.directions @ points.T - self.centres) / self.spreads
        # Approximate the normal CDF so that points are distributed evenly across cells.
        quantiles = (1 + np.tanh(0.85 * z_scores)) / 2
        cells = np.nan_to_num((quantiles + self.shifts) / (1 + _MAX_SHIFT)) * 2**bits
        return hilbert_keys(cells, bits).T
