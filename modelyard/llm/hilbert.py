"""Shifted Hilbert curves over random projections of a set of vectors."""

from dataclasses import dataclass

import numpy as np

NUM_AXES = 10
BITS_PER_AXIS = 6
# Maximum shift of a curve along an axis, as a fraction of the axis length.
MAX_SHIFT = 0.2


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell (Skilling, 2004). ``cells[i]`` holds the coordinates on axis i."""
    axes = [axis.astype(np.int64) for axis in cells]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            # If the bit is set, invert the first axis's lower bits. Otherwise, swap them with this axis's lower bits.
            is_set = axis >> bit & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code, so each key bit is the cumulative XOR of the bits so far.
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """An ensemble of Hilbert orderings. Neighbors that land far apart on one curve are likely to be close on another."""

    center: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> "Curves":
        """Draw orthogonal axes per curve, biased towards the sample's high-variance directions and scaled to unit variance."""
        rng = np.random.default_rng(seed)
        center = sample.mean(axis=0)
        centered = sample - center
        random_directions = rng.standard_normal((num_curves, sample.shape[1], NUM_AXES))
        axes = np.linalg.qr(centered.T @ (centered @ random_directions)).Q
        std_devs = (centered @ axes).std(axis=1, keepdims=True)
        shifts = rng.uniform(0, MAX_SHIFT, std_devs.shape)
        return cls(center, axes / np.where(std_devs > 0, std_devs, 1), shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys, with one row per vector and one column per curve."""
        # tanh spreads values roughly uniformly over the grid and keeps outliers within its bounds.
        normalized = (1 + np.tanh((vectors - self.center) @ self.projections)) / 2
        cells = np.nan_to_num((normalized + self.shifts) / (1 + MAX_SHIFT)) * (
            1 << BITS_PER_AXIS
        )
        return hilbert_keys(cells.T, BITS_PER_AXIS)
