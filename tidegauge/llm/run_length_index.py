"""Run-length Burrows-Wheeler transform (BWT) index of short strings, with matching statistics.

The layout is the r-index of Gagie, Navarro and Prezza (JACM 2020): a run-length encoded BWT, with
the suffix array sampled only at run boundaries. Matching statistics are streamed from it as in
Boucher et al., "PHONI" (DCC 2021). Each index covers one batch of strings within a task.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidegauge.llm import arrays
from tidegauge.llm.texts import Texts

_SYMBOL_BITS = 9


@dataclass(frozen=True)
class RunLengthIndex:
    """An r-index over a batch of strings.

    ``symbols`` holds each byte plus 1, with a 0 terminator after each string. ``starts`` holds each
    string's offset in ``symbols``.

    For each BWT run, ``run_symbols`` is its symbol, ``run_rows`` its first row, and ``run_targets``
    the last-to-first (LF) mapping of that row. ``first_samples`` and ``last_samples`` are the
    suffix array samples at its boundaries. ``mapped_order`` lists the runs sorted by target.
    """

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    run_symbols: np.ndarray
    run_rows: np.ndarray
    run_targets: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray
    mapped_order: np.ndarray

    @classmethod
    def build(cls, strings: Texts) -> Self:
        """Build the index. Requires at least one string."""
        symbols = _encode_symbols(strings)
        suffix_array = _build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        run_offsets = arrays.run_offsets(bwt)
        mapped_order = np.argsort(bwt[run_offsets[:-1]], kind="stable")
        targets = np.empty(len(mapped_order), np.int64)
        targets[mapped_order] = arrays.lengths_to_offsets(
            np.diff(run_offsets)[mapped_order]
        )[:-1]
        return cls(
            symbols=symbols,
            starts=strings.offsets[:-1] + np.arange(len(strings)),
            lengths=strings.lengths,
            run_symbols=bwt[run_offsets[:-1]],
            run_rows=run_offsets[:-1],
            run_targets=targets,
            first_samples=suffix_array[run_offsets[:-1]],
            last_samples=suffix_array[run_offsets[1:] - 1],
            mapped_order=mapped_order,
        )

    def matching_statistics(self, patterns: Texts) -> np.ndarray:
        """Return the length of the longest match starting at each byte of ``patterns``.

        Patterns are scanned backwards in lockstep, each tracking the BWT row of its current match.
        If that row's symbol equals the next byte, the match is extended by one. Otherwise it jumps
        to the nearest boundary of a run of that byte, above or below, choosing the one whose sample
        has the longer common prefix.
        """
        size, order = len(self.symbols), self.mapped_order
        symbols = np.append(self.symbols, _encode_symbols(patterns))
        find_runs = _make_run_lookup(self.run_rows, size)
        compute_lcp = _make_lcp_function(symbols, int(patterns.lengths.max(initial=0)))
        run_keys = self.run_symbols[order].astype(np.int64) * size + order
        targets = np.append(self.run_targets[order], size)
        first_suffixes = self.first_samples[order] - 1
        last_suffixes = self.last_samples[order] - 1

        pattern_ids = np.argsort(-patterns.lengths, kind="stable")
        ends = patterns.offsets[1:][pattern_ids]
        rows, lengths = np.zeros((2, len(patterns)), np.int64)
        all_lengths = np.zeros(len(patterns.data), np.int32)
        for step, active in enumerate(_unread(patterns.lengths), 1):
            rows = rows[:active]
            lengths = lengths[:active] + 1
            byte_offsets = ends[:active] - step
            positions = byte_offsets + pattern_ids[:active] + size
            runs = find_runs(rows)
            next_symbols = symbols[positions]
            rows = self.run_targets[runs] + rows - self.run_rows[runs]

            misses = np.flatnonzero(self.run_symbols[runs] != next_symbols)
            successors = np.searchsorted(
                run_keys, next_symbols[misses] * np.int64(size) + runs[misses]
            )
            runs_below = np.minimum(successors, len(order) - 1)
            lcp_above = compute_lcp(
                positions[misses], last_suffixes[successors - 1], step
            )
            lcp_below = compute_lcp(positions[misses], first_suffixes[runs_below], step)
            rows[misses] = np.where(
                lcp_above > lcp_below, targets[successors] - 1, targets[runs_below]
            )
            lengths[misses] = np.maximum(lcp_above, lcp_below)
            all_lengths[byte_offsets] = lengths
        return all_lengths

    def neighbour_matches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's lexicographic predecessor and the length of their common prefix.

        This chains all occurrences of a substring through matches at least as long as it. Strings
        are scanned backwards in lockstep. Within a run the match is extended by one. At a run head
        it jumps to the last sample of the preceding run, and its length is computed from the text.
        """
        size = len(self.symbols)
        max_length = int(self.lengths.max())
        prev_samples = np.empty_like(self.last_samples)
        prev_samples[self.mapped_order] = np.roll(
            self.last_samples[self.mapped_order], 1
        )
        # Terminators sort in string order, so the last one precedes the smallest non-empty suffix.
        prev_samples[self.run_targets == len(self.starts)] = size

        all_predecessors, all_lengths = np.zeros((2, size), np.int32)
        rows = np.argsort(-self.lengths, kind="stable")
        positions = (self.starts + self.lengths)[rows]
        predecessors = self.starts[rows] - 1
        lengths = np.zeros(len(rows), np.int32)
        find_runs = _make_run_lookup(self.run_rows, size)
        compute_lcp = _make_lcp_function(self.symbols, max_length)
        for step, active in enumerate(_unread(self.lengths), 1):
            rows = rows[:active]
            positions = positions[:active] - 1
            predecessors = predecessors[:active] - 1
            lengths = lengths[:active] + 1
            runs = find_runs(rows)
            offsets_in_run = rows - self.run_rows[runs]
            rows = self.run_targets[runs] + offsets_in_run
            heads = np.flatnonzero(offsets_in_run == 0)

            predecessors[heads] = prev_samples[runs[heads]] - 1
            lengths[heads] = compute_lcp(positions[heads], predecessors[heads], step)
            all_predecessors[positions], all_lengths[positions] = predecessors, lengths
        return all_predecessors, all_lengths


def _encode_symbols(strings: Texts) -> np.ndarray:
    return np.insert(strings.data.astype(np.uint16) + 1, strings.offsets[1:], 0)


def _unread(lengths: np.ndarray) -> np.ndarray:
    """Count the strings still active at each scan step: those of length at least 1, 2 and so on."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]


def _make_lcp_function(
    symbols: np.ndarray, max_length: int
) -> Callable[..., np.ndarray]:
    """Return a function that computes the longest common prefix (LCP) lengths of suffix pairs.

    Most pairs differ within eight bytes, so a single machine word is compared first.
    """
    ends = np.flatnonzero(symbols == 0)
    suffix_lengths = (
        np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(symbols))
    ).astype(np.int32)
    data = np.pad(symbols.astype(np.uint8), (0, max_length + 8))
    words = np.ndarray(len(symbols), "<u8", data, strides=1).copy()
    windows = sliding_window_view(data, max_length + 1)

    def compute_lcp(
        left: np.ndarray, right: np.ndarray, left_length: int
    ) -> np.ndarray:
        diff_bits = words.take(left) ^ words.take(right)
        lcp = (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3).astype(np.int32)
        long_matches = np.flatnonzero(diff_bits == 0)
        mismatches = windows[left[long_matches]] != windows[right[long_matches]]
        mismatches[:, left_length] = True
        lcp[long_matches] = mismatches.argmax(axis=1)
        return np.minimum(np.minimum(lcp, left_length), suffix_lengths.take(right))

    return compute_lcp


def _make_run_lookup(
    starts: np.ndarray, size: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a constant-time row-to-run lookup using rank queries on a bit vector of run starts."""
    is_run_start = np.zeros(-(-size // 64) * 64, bool)
    is_run_start[starts] = True
    words = np.packbits(is_run_start, bitorder="little").view("<u8")
    base_ranks = arrays.lengths_to_offsets(np.bitwise_count(words)) - 1

    def find_runs(rows: np.ndarray) -> np.ndarray:
        prefix_bits = words[rows >> 6] << (~rows & 63).view(np.uint64)
        return base_ranks[rows >> 6] + np.bitwise_count(prefix_bits)

    return find_runs


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array. Suffixes end at their string's terminator, and the sort is stable.

    As in Larsson and Sadakane (2007), only tied suffixes are re-sorted. The sort key packs as many
    ranks of later suffixes as fit in one machine word.
    """
    size = len(symbols)
    bits = len(symbols).bit_length()
    depth = (63 - bits) // _SYMBOL_BITS
    ranks_per_key = 63 // bits
    keys = np.zeros(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = np.arange(size)
    in_string = np.ones(size, bool)
    for next_symbols in sliding_window_view(np.pad(symbols, (0, depth - 1)), size):
        in_string &= next_symbols > 0
        keys <<= _SYMBOL_BITS
        keys |= next_symbols * in_string
    keys = np.sort(keys << bits | rows)
    suffix_array = keys & ((1 << bits) - 1)
    keys -= suffix_array * in_string[suffix_array]
    while True:
        group_offsets = arrays.run_offsets(keys)
        ranks[suffix_array[rows]] = np.repeat(
            rows[group_offsets[:-1]], np.diff(group_offsets)
        )
        rows = np.delete(rows, group_offsets[:-1][np.diff(group_offsets) == 1])
        if not len(rows):
            return suffix_array
        tied_suffixes, keys = suffix_array[rows], 0
        for i in range(ranks_per_key):
            keys = keys << bits | ranks.take(tied_suffixes + i * depth, mode="clip")
        order = np.argsort(keys)
        suffix_array[rows], keys, depth = (
            tied_suffixes[order],
            keys[order],
            depth * ranks_per_key,
        )
