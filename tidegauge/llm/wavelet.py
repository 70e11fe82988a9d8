"""A wavelet tree for vectorized range-successor queries.

The tree is stored level by level, as in Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015).
Each level uses two bits per value.
"""

from typing import NamedTuple, Self

import numpy as np

from tidegauge.llm import arrays

NO_SUCCESSOR = 1 << 62


class _Level(NamedTuple):
    """A bit vector of one bit per value, in 64-bit words, with prefix popcounts for rank queries."""

    words: np.ndarray
    ones_before: np.ndarray
    zeros: int

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        packed = np.packbits(bits, bitorder="little")
        words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        ones_before = arrays.lengths_to_offsets(np.bitwise_count(words))
        return cls(words, ones_before, len(bits) - int(ones_before[-1]))

    def children(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map ranges to their left (0-bit) and right (1-bit) child ranges on the next level."""
        mask = (np.uint64(1) << (bounds & 63).astype(np.uint64)) - np.uint64(1)
        rank1 = self.ones_before[bounds >> 6] + np.bitwise_count(
            self.words[bounds >> 6] & mask
        )
        return bounds - rank1, self.zeros + rank1


class WaveletTree:
    """An index over a sequence of non-negative integers."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = {}
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            is_set = values & (1 << bit) != 0
            self._levels[bit] = _Level.of(is_set)
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def successors(self, ranges: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
        """Return each range's smallest value at or above its lower bound, or ``NO_SUCCESSOR``.

        ``ranges`` has two rows: inclusive starts and exclusive ends.

        One traversal follows the bits of the lower bound. A fallback traversal restarts whenever
        the first skips a non-empty right subtree, and descends to that subtree's minimum.
        """
        exact_ranges = np.where(lower_bounds >> len(self._levels) == 0, ranges, 0)
        fallback_ranges = np.zeros_like(ranges)
        fallback_values = np.zeros_like(lower_bounds)
        for bit, level in self._levels.items():
            left, right = level.children(fallback_ranges)
            fallback_ranges = np.where(_is_non_empty(left), left, right)
            fallback_values |= np.where(_is_non_empty(left), 0, 1 << bit)

            left, right = level.children(exact_ranges)
            goes_left = lower_bounds >> bit & 1 == 0
            exact_ranges = np.where(goes_left, left, right)
            skips_right = goes_left & _is_non_empty(right)
            fallback_ranges = np.where(skips_right, right, fallback_ranges)
            fallback_values = np.where(
                skips_right, (lower_bounds >> bit | 1) << bit, fallback_values
            )
        next_greater = np.where(
            _is_non_empty(fallback_ranges), fallback_values, NO_SUCCESSOR
        )
        return np.where(_is_non_empty(exact_ranges), lower_bounds, next_greater)


def _is_non_empty(ranges: np.ndarray) -> np.ndarray:
    return ranges[0] < ranges[1]
