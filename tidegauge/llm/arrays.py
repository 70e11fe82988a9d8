"""NumPy and Arrow helpers for processing data within a single task.

A list of lists is represented as flat values and ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def parent_indices_to_offsets(parent_indices: np.ndarray, num_lists: int) -> np.ndarray:
    """Convert sorted parent list indices to the offsets of ``num_lists`` lists."""
    return np.searchsorted(parent_indices, np.arange(num_lists + 1))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather_list_indices(
    offsets: np.ndarray, list_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each selected value's list position in ``list_indices`` and its flat index."""
    lengths = offsets[list_indices + 1] - offsets[list_indices]
    return np.repeat(np.arange(len(list_indices)), lengths), concat_ranges(
        offsets[list_indices], lengths
    )


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, ...]:
    """Split ranges into chunks up to ``max_length``, returning range indices, starts and lengths."""
    chunk_counts = -(-lengths // max_length)
    range_indices = np.repeat(np.arange(len(starts)), chunk_counts)
    chunk_offsets = (
        concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_length
    )
    return (
        range_indices,
        starts[range_indices] + chunk_offsets,
        np.minimum(lengths[range_indices] - chunk_offsets, max_length),
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return offsets that group each run of equal values into a list."""
    return np.append(run_starts(values), len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Faster than ``np.unique``, which hashes integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def lookup_indices(
    lookup_values: pa.Array | np.ndarray, values: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the index of each value in ``lookup_values``, or -1 if it is not found."""
    value_set = (
        pa.array(lookup_values)
        if isinstance(lookup_values, np.ndarray)
        else lookup_values
    )
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def merge_spans_by_list(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply ``merge_spans`` within each list, returning parent list indices, starts and ends."""
    parent_indices = np.searchsorted(offsets, starts, "right") - 1
    starts, ends = merge_spans(starts + parent_indices, ends + parent_indices)
    parent_indices = (
        np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
    )
    return parent_indices, starts - parent_indices, ends - parent_indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge connected components along the given edges, labeling each by its smallest node ID."""
    labels = labels.copy()
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Iterate over ranges of one or more consecutive lists with about ``chunk_size`` values each."""
    return pairwise(run_offsets(offsets[:-1] // chunk_size).tolist())


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` into tables of about ``target_bytes``, never splitting a key."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * target_bytes // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            buffer.append(batch.slice(start, rows_per_slice))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= target_bytes:
                table = pa.Table.from_batches(buffer)
                if last_group_start := run_starts(table[key].to_numpy())[-1]:
                    yield table.slice(0, last_group_start).combine_chunks()
                buffer = table.slice(last_group_start).to_batches()
                buffered_bytes = 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
