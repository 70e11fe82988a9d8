"""Vectorized byte-pair encoding (BPE) merges over a batch of strings.

Strings of similar length form the rows of a padded matrix. Each round merges the leftmost
lowest-rank pair in every row, compacts the rows, and removes those with no merges left.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np

from tidegauge.llm import arrays
from tidegauge.llm.texts import Texts

# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
_NO_MERGE = np.iinfo(np.int32).max

_STALE, _FREE = -1, -1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_CELLS_PER_MATRIX = 1 << 18


@dataclass(frozen=True)
class MergeTable:
    """Hash table with linear probing that maps each token pair to its merged token.

    A token's id is its rank. ``byte_tokens`` holds the ids of the 256 single-byte tokens.
    """

    byte_tokens: np.ndarray
    keys: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Self:
        """Build the table from every possible split of a token into two tokens."""
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        capacity = 4 << len(pairs).bit_length()
        byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        table = cls(
            byte_tokens,
            np.full(capacity, _FREE),
            np.full(capacity, _NO_MERGE, np.int32),
        )
        keys = np.fromiter(pairs, np.int64)
        merged = np.fromiter(pairs.values(), np.int32)
        slots = table._home_slots(keys)
        while len(keys):
            is_free = table.keys[slots] == _FREE
            table.keys[slots[is_free]] = keys[is_free]
            collided = table.keys[slots] != keys
            table.merged[slots[~collided]] = merged[~collided]
            keys = keys[collided]
            merged = merged[collided]
            slots = (slots[collided] + 1) % capacity
        return table

    def merge(self, strings: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the flattened token ids with per-string offsets."""
        parent_idx = [np.empty(0, np.int64)]
        tokens = [np.empty(0, np.int32)]
        for string_idx, matrix in self._matrices(strings):
            for rows, finished in self._rounds(matrix):
                is_token = finished != _NO_MERGE
                parent_idx.append(np.repeat(string_idx[rows], is_token.sum(axis=1)))
                tokens.append(finished[is_token])
        parent_idx = np.concatenate(parent_idx)
        offsets = arrays.lengths_to_offsets(
            np.bincount(parent_idx, minlength=len(strings))
        )
        return np.concatenate(tokens)[np.argsort(parent_idx, kind="stable")], offsets

    def _matrices(self, strings: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group strings into power-of-two length buckets and yield indices and token matrices.

        Every matrix row ends in padding.
        """
        lengths = strings.lengths
        buckets = np.frexp(lengths)[1]
        for bucket in arrays.distinct(buckets).tolist():
            bucket_rows = np.flatnonzero(buckets == bucket)
            max_rows = _CELLS_PER_MATRIX >> bucket or 1
            for string_idx in np.split(
                bucket_rows, range(max_rows, len(bucket_rows), max_rows)
            ):
                batch_bytes = Texts.of(strings.to_arrow().take(string_idx)).data
                yield string_idx, _pad_to_matrix(
                    self.byte_tokens[batch_bytes], lengths[string_idx]
                )

    def _rounds(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge a token matrix to completion, yielding the rows that finish in each round."""
        rows = np.arange(len(tokens))
        ranks = np.where(tokens == _NO_MERGE, tokens, _STALE)
        while len(rows):
            flat_tokens = tokens.ravel()
            stale = _places(ranks == _STALE)
            ranks.ravel()[stale] = self._ranks(
                flat_tokens[stale], flat_tokens[stale + 1]
            )
            min_ranks = ranks.min(axis=1)
            is_active = min_ranks != _NO_MERGE
            yield rows[~is_active], tokens[~is_active]

            positions = self._next_merges(
                tokens, ranks, np.where(is_active, min_ranks, _STALE)
            )
            flat_tokens[positions], flat_tokens[positions + 1] = (
                ranks.ravel()[positions],
                _NO_MERGE,
            )
            ranks.ravel()[positions] = ranks.ravel()[positions - 1] = _STALE
            keep_mask = (tokens != _NO_MERGE) & is_active[:, None]
            rows = rows[is_active]
            lengths = keep_mask.sum(axis=1)[is_active]
            tokens = _pad_to_matrix(tokens[keep_mask], lengths)
            ranks = _pad_to_matrix(ranks[keep_mask], lengths)

    def _next_merges(
        self, tokens: np.ndarray, ranks: np.ndarray, min_ranks: np.ndarray
    ) -> np.ndarray:
        """Return the flat position of each row's leftmost lowest-rank pair.

        Later pairs of the same rank are included as long as subsequent rounds would select them
        anyway, that is, until a merge creates a lower-rank pair. This lets a long run of one
        repeated byte finish in few rounds.
        """
        positions = _select_non_overlapping(_places(ranks == min_ranks[:, None]))
        rows = positions // tokens.shape[1]
        flat_tokens = tokens.ravel()

        non_last_idx = _places(rows[:-1] == rows[1:])
        starts = positions[non_last_idx]
        merged = min_ranks[rows[non_last_idx]]
        prev_tokens = np.where(
            positions[non_last_idx - 1] == starts - 2, merged, flat_tokens[starts - 1]
        )
        new_rank = np.minimum(
            self._ranks(prev_tokens, merged),
            self._ranks(merged, flat_tokens[starts + 2]),
        )
        cutoffs = np.full(len(tokens), tokens.size)
        np.minimum.at(
            cutoffs, rows[non_last_idx][new_rank < merged], starts[new_rank < merged]
        )
        return positions[positions <= cutoffs[rows]]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = np.empty(len(left), np.int32)
        for start in range(0, len(ranks), _CELLS_PER_MATRIX):
            batch = slice(start, start + _CELLS_PER_MATRIX)
            ranks[batch] = self._look_up(
                left[batch].astype(np.int64) << 32 | right[batch]
            )
        return ranks

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home_slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self.keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys != _FREE)]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return self.merged[slots]

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        unused_bits = np.uint64(65 - len(self.keys).bit_length())
        return (keys.view(np.uint64) * _GOLDEN_RATIO >> unused_bits).view(np.int64)


def _places(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(mask).astype(np.int32)


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Select every other pair in each run of overlapping pairs, starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(positions == np.roll(positions, 1) + 1, 0, positions)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _pad_to_matrix(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pad flattened lists into the rows of a matrix one column wider than the longest list."""
    is_filled = np.arange(lengths.max(initial=0) + 1) < lengths[:, None]
    matrix = np.full(is_filled.shape, _NO_MERGE, np.int32)
    matrix[is_filled] = values
    return matrix
