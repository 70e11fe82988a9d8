"""An Aho-Corasick automaton over integer symbols, stored in flat arrays at 13 bytes per state.

States are numbered in breadth-first order, sorted by (parent, symbol) within each level. The sorted
array of those pairs therefore serves as the complete transition table.
"""

from typing import NamedTuple, Self

import numpy as np

from tidegauge.llm import arrays

_ROOT_STATE = 0
_LANE_SYMBOLS = 48


class AhoCorasickAutomaton(NamedTuple):
    """Stores each state's incoming edge, failure link, and whether it or a suffix is a pattern.

    ``finals`` holds the accepting state of each distinct pattern, and ``lengths`` its length.
    """

    edges: np.ndarray
    failures: np.ndarray
    reports: np.ndarray
    finals: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[Self, np.ndarray]:
        """Build an automaton from ranges of ``symbols``; also return each range's pattern id."""
        states = np.full(len(starts), _ROOT_STATE)
        levels = [np.array([-1])]
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            edge_keys = states[active] << 32 | symbols[starts[active] + depth]
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            states[active] = sum(map(len, levels)) + edge_indices
            levels.append(edges)
        level_offsets = arrays.lengths_to_offsets([len(level) for level in levels])
        edges = np.concatenate(levels)
        levels.clear()

        finals, first_idx, pattern_ids = np.unique(
            states, return_index=True, return_inverse=True
        )
        failures = np.zeros(len(edges), np.int32)
        has_match = np.zeros(len(edges), bool)
        automaton = cls(
            edges, failures, has_match, finals, lengths[first_idx].astype(np.int32)
        )
        has_match[finals] = True
        for level in map(slice, level_offsets[2:-1], level_offsets[3:]):
            parents, edge_symbols = np.divmod(edges[level], 1 << 32)
            failures[level] = automaton._advance(failures[parents], edge_symbols)
            has_match[level] |= has_match[failures[level]]
        return automaton, pattern_ids

    def matches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and pattern id of every match within each list of symbols.

        Negative symbols never match. The segments between them are split into lanes that advance
        in lockstep. Each lane overlaps the previous one enough to reach the correct state.
        """
        results = [np.empty((2, 0), np.int64)]
        unknown_positions = np.flatnonzero(symbols < 0)
        starts = np.sort(np.concatenate([offsets[:-1], unknown_positions + 1]))
        lengths = np.sort(np.concatenate([offsets[1:], unknown_positions])) - starts
        min_len, max_len = (
            self.lengths[[0, -1]] if len(self.lengths) else (len(symbols) + 1, 0)
        )
        lengths[lengths < min_len] = 0
        segments, lane_starts, lane_lengths = arrays.split_ranges(
            starts, lengths, _LANE_SYMBOLS
        )
        positions = np.maximum(lane_starts - max_len + 1, starts[segments])
        lanes = np.stack(
            np.broadcast_arrays(
                positions, lane_starts, lane_starts + lane_lengths, _ROOT_STATE
            )
        )
        while lanes.size:
            positions, lane_starts, lane_ends, states = lanes
            states[:] = self._advance(states, symbols[positions])
            positions += 1
            results += self._reported(
                np.stack([positions, states])[:, positions > lane_starts]
            )
            lanes = lanes[:, positions < lane_ends]
        return tuple(np.concatenate(results, axis=1))

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next states, following failure links until an edge matches the symbol."""
        next_states = np.full(len(states), _ROOT_STATE)
        pending = np.arange(len(states))
        while len(pending):
            edge_keys = states.astype(np.int64) << 32 | symbols[pending]
            children = np.searchsorted(self.edges, edge_keys, "right") - 1
            has_edge = self.edges[children] == edge_keys
            next_states[pending[has_edge]] = children[has_edge]
            needs_fallback = ~has_edge & (states != _ROOT_STATE)
            states = self.failures[states[needs_fallback]]
            pending = pending[needs_fallback]
        return next_states

    def _reported(self, cursors: np.ndarray) -> list[np.ndarray]:
        """Expand (position, state) pairs to (position, pattern id) for each match ending there."""
        results = []
        while (cursors := cursors[:, self.reports[cursors[1]]]).size:
            pattern_ids = np.searchsorted(self.finals, cursors[1], "right") - 1
            results.append(
                np.stack([cursors[0], pattern_ids])[
                    :, self.finals[pattern_ids] == cursors[1]
                ]
            )
            cursors[1] = self.failures[cursors[1]]
        return results
