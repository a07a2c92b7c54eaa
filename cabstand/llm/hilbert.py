"""Shifted Hilbert curves over random projections of a vector space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KEY_BITS = 60
_MAX_AXES = 12
_MAX_BITS_PER_AXIS = 30
_MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each cell, given as a column of coordinates below ``2 ** bits`` (Skilling, 2004)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axes[0] ^= swap_mask | low_mask * is_bit_set
            axis ^= swap_mask
    keys, parity = np.zeros((2, cells.shape[1]), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves over one vector space, each with its own random projection and grid shift.

    Nearby points separated by a cell boundary on one curve are likely to share a cell on another. All arrays are
    indexed by curve and axis.
    """

    directions: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int = 0) -> HilbertCurves:
        """Fit random curves, scaling each axis with the sample's median and IQR for robustness to outliers."""
        rng = np.random.default_rng(seed)
        num_dims = sample.shape[1]
        num_axes = min(_MAX_AXES, num_dims)
        directions = np.linalg.qr(
            rng.standard_normal((num_curves, num_dims, num_axes))
        ).Q.transpose(0, 2, 1)
        q1, median, q3 = np.quantile(
            directions @ sample.T, [0.25, 0.5, 0.75], axis=2, keepdims=True
        )
        shifts = _MAX_SHIFT * rng.random((num_curves, num_axes, 1))
        return cls(directions, median, np.where(q3 > q1, q3 - q1, 1), shifts)

    def keys(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the Hilbert keys of ``vectors``, one array per curve."""
        bits = min(_MAX_BITS_PER_AXIS, _KEY_BITS // self.directions.shape[1])
        for directions, centres, spreads, shifts in zip(
            self.directions, self.centres, self.spreads, self.shifts
        ):
            # tanh maps a near-Gaussian projection roughly uniformly onto [0, 1], which keeps the cells balanced.
            normalized = 0.5 + 0.5 * np.tanh(
                np.nan_to_num((directions @ vectors.T - centres) / spreads)
            )
            yield hilbert_keys((normalized + shifts) / (1 + _MAX_SHIFT) * 2**bits, bits)
