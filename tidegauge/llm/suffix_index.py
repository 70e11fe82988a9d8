"""A suffix array over a batch of texts, for finding repeated substrings within a text.

Suffixes are sorted by prefix doubling, re-sorting only those that are still tied (Larsson and
Sadakane, 2007). Ranks are stored after every third doubling. They identify every substring whose
length is a power of eight, so longest common extension queries take only a few steps.
"""

import numpy as np

from tidegauge.llm import arrays
from tidegauge.llm.wavelet import WaveletTree

# A long periodic run stays tied until the last doubling, and each stored level costs four bytes
# per symbol.
_DOUBLINGS_PER_STORED_LEVEL = 3


class SuffixIndex:
    """A suffix array over integer symbols. The last symbol must be a unique sentinel.

    ``levels`` is the number of lengths 1, 2, 4, ... at which some substring is repeated.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        suffix_array = np.arange(len(symbols), dtype=np.int32)
        ranks = np.zeros(len(symbols), np.int32)
        tied = suffix_array.copy()
        self._ranks = {}
        self._repeated_blocks = []
        group_sizes = _sort_ties(suffix_array, ranks, tied, symbols)
        while len(tied := tied[group_sizes > 1]):
            level = len(self._repeated_blocks)
            suffixes = suffix_array[tied]
            group_sizes = group_sizes[group_sizes > 1]
            length = 1 << level
            is_aligned = suffixes % length == 0
            block_starts = suffixes[is_aligned]
            group_starts = ranks[suffixes[is_aligned]]
            self._repeated_blocks.append(
                (
                    block_starts,
                    np.stack([group_starts, group_starts + group_sizes[is_aligned]]),
                )
            )
            if level % _DOUBLINGS_PER_STORED_LEVEL == 0:
                self._ranks[length] = ranks.copy()
            keys = ranks[suffixes].astype(np.int64) << 32 | ranks[suffixes + length]
            group_sizes = _sort_ties(suffix_array, ranks, tied, keys)
        self.levels = len(self._repeated_blocks)
        self._places = WaveletTree(suffix_array)

    def repeated_blocks(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and suffix array ranges of the aligned blocks of
        ``2 ** level`` symbols that occur more than once."""
        return self._repeated_blocks[level]

    def next_occurrences(self, ranges: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each block's first occurrence at or after a position, or ``NO_SUCCESSOR``."""
        return self._places.successors(ranges, positions)

    def agreement_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of distinct positions."""
        match_lengths = np.zeros(len(left), np.int64)
        for length, ranks in reversed(self._ranks.items()):
            pairs = np.flatnonzero(
                ranks[left + match_lengths] == ranks[right + match_lengths]
            )
            while len(pairs):
                match_lengths[pairs] = offsets = match_lengths[pairs] + length
                pairs = pairs[
                    ranks[left[pairs] + offsets] == ranks[right[pairs] + offsets]
                ]
        return match_lengths

    def agreement_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length before each position pair (``left < right``)."""
        match_lengths = np.zeros(len(left), np.int64)
        for length, ranks in reversed(self._ranks.items()):
            pairs = np.arange(len(left))
            while len(pairs := pairs[match_lengths[pairs] + length <= left[pairs]]):
                offsets = match_lengths[pairs] + length
                pairs = pairs[
                    ranks[left[pairs] - offsets] == ranks[right[pairs] - offsets]
                ]
                match_lengths[pairs] += length
        return match_lengths


def _sort_ties(
    suffix_array: np.ndarray, ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort the ``tied`` suffix array entries in place by key and return each entry's group size.

    Each suffix's rank is updated to the start index of its group.
    """
    suffix_array[tied] = suffixes = suffix_array[tied][np.argsort(keys)]
    group_offsets = arrays.run_offsets(np.sort(keys)).astype(np.int32)
    group_sizes = np.diff(group_offsets)
    ranks[suffixes] = np.repeat(tied[group_offsets[:-1]], group_sizes)
    return np.repeat(group_sizes, group_sizes)
