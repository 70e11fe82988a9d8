"""Exact substring deduplication across documents using run-length indexes.

A full corpus index does not fit on one machine, so the index is sharded by content. A *window* is a
substring of the minimum match length, and its *minimizer* is the smallest hash of its substrings of
about half that length. Identical windows have the same minimizer regardless of position. A
*segment* is a range of text whose windows share a minimizer.

1. Documents are hash-partitioned into *batches* of a few megabytes, which report their minimizers.
2. Segments whose minimizer occurs more than once are shuffled to that minimizer's *shard*.
3. Each shard builds run-length indexes over the segments of each minimizer's earliest document,
   streams later segments against them, and flags windows with long enough matching statistics.
4. Later segments with unmatched windows may still duplicate each other. They are indexed together,
   and long matches are resolved to the first document that contains each window.
5. Duplicate spans are shuffled back to their batches, where they are merged and removed.

Hashes only determine partitioning; the result is exact. To avoid skew, segments with a hot
minimizer are repartitioned by window, and a batch sends each window's bytes for one document only.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.llm import arrays
from tidegauge.llm.relay import (
    BUNDLE_SCHEMA,
    ShuffleRouter,
    get_node_id,
    unpack_bundles,
)
from tidegauge.llm.run_length_index import RunLengthIndex
from tidegauge.llm.texts import Texts

# Records shuffled between batches and shards. "pack" is a batch ID and "anchor" is a minimizer.
_INT = pa.int32()
_ANCHOR_SCHEMA = pa.schema({"to": _INT, "pack": _INT, "anchor": _INT, "count": _INT})
_REPEAT_SCHEMA = pa.schema(
    {"to": _INT, "shard": _INT, "anchor": _INT, "is_crowded": pa.bool_()}
)
_SPAN_SCHEMA = pa.schema({"to": _INT, "start": _INT, "length": pa.int16()})
_SEGMENT_SCHEMA = pa.schema(
    {
        "to": _INT,
        "pack": _INT,
        "anchor": _INT,
        "start": _INT,
        "length": pa.int16(),
        "id": pa.int64(),
        "data": pa.binary(),
    }
)
_RESULT_SCHEMA = (
    "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)

_HASH_BYTES = 8
_SLICE_BYTES = 1 << 15
_BATCH_BYTES = 3 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 50,
    pack_bytes: int = 4 << 20,
    crowded_pieces: int = 50_000,
    fan_out: int = 1024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer key, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    in an input document with a smaller key. Spans are the maximal removed ranges, half-open and
    zero-based. They may split a character; use ``make_valid_utf8`` to convert ``kept`` to text.
    ``pack_bytes`` (batch size), ``crowded_pieces`` (hot minimizer threshold) and the ``fan_out`` of
    the ``ShuffleRouter`` control task size and do not affect the result.

    Null text is treated as empty. Repeats within a document are preserved, so rows sharing a key,
    including duplicate rows, are not deduplicated against each other and are all returned. Rows
    with a null key are excluded from matching. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    if not _HASH_BYTES <= min_bytes <= 1 << 14:
        raise ValueError(f"min_bytes must be between {_HASH_BYTES} and {1 << 14}")
    texts = documents.select(
        named(key).cast("long").alias("id"), named(text).cast("binary").alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 16)).first()[0] or 1
    )
    router = ShuffleRouter(math.ceil(total_bytes / pack_bytes), fan_out)
    stages = _DedupStages(min_bytes, crowded_pieces, router)

    def group_by_batch() -> GroupedData:
        """Group documents by batch. Every call plans the same shuffle, so Spark runs it once."""
        batch_id = F.pmod(F.xxhash64("id", "text"), F.lit(router.stations))
        return router.grouped(
            texts.select(batch_id, "id", "text").toDF("station", "id", "text")
        )

    minimizers = group_by_batch().applyInArrow(
        lambda rows: stages.list_anchors(rows), BUNDLE_SCHEMA
    )
    repeats = router.delivered(minimizers, _ANCHOR_SCHEMA).applyInArrow(
        lambda x: stages.repeats(x), BUNDLE_SCHEMA
    )
    with_repeats = group_by_batch().cogroup(router.delivered(repeats, _REPEAT_SCHEMA))
    segments = with_repeats.applyInArrow(
        lambda rows, bundles: stages.send_pieces(rows, bundles), BUNDLE_SCHEMA
    )
    spans = router.delivered(segments, _SEGMENT_SCHEMA).applyInArrow(
        lambda x: stages.mark(x), BUNDLE_SCHEMA
    )
    with_spans = group_by_batch().cogroup(router.delivered(spans, _SPAN_SCHEMA))
    result = with_spans.applyInArrow(
        lambda rows, bundles: stages.cut(rows, bundles), _RESULT_SCHEMA
    )
    return result.withColumnRenamed("id", key)


def flag_repeated_windows(
    segments: pa.Array, group_ids: np.ndarray, doc_ids: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Flag each window, in segment order, that also occurs in a segment with a smaller document ID.

    Segments that share a window must have the same zero-based ID in ``group_ids``.
    """
    window_counts = pc.binary_length(segments).to_numpy() - window_bytes + 1
    is_repeated = np.zeros(window_counts.sum(), bool)
    is_later = _min_per_group(doc_ids, group_ids)[group_ids] < doc_ids
    queries = Texts.of(segments.filter(is_later))
    match_lengths = RunLengthIndex.build(
        Texts.of(segments.filter(~is_later))
    ).matching_statistics(queries)
    window_starts = arrays.concat_ranges(queries.offsets[:-1], window_counts[is_later])
    is_repeated[np.repeat(is_later, window_counts)] = (
        match_lengths[window_starts] >= window_bytes
    )

    is_unresolved = is_later & ~np.logical_and.reduceat(
        is_repeated, arrays.lengths_to_offsets(window_counts)[:-1]
    )
    is_unresolved &= np.bincount(group_ids, is_unresolved)[group_ids] > 1
    if is_unresolved.any():
        index = RunLengthIndex.build(Texts.of(segments.filter(is_unresolved)))
        is_repeated[np.repeat(is_unresolved, window_counts)] |= _flag_repeats_in_index(
            index, doc_ids[is_unresolved], window_bytes
        )
    return is_repeated


def _flag_repeats_in_index(
    index: RunLengthIndex, doc_ids: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Flag each indexed window that also occurs in an indexed string with a smaller document ID."""
    neighbours, match_lengths = index.neighbour_matches()
    matched = np.flatnonzero(match_lengths >= window_bytes)
    positions, edges = np.unique([matched, neighbours[matched]], return_inverse=True)
    components = arrays.union_components(np.arange(len(positions)), *edges)
    min_doc_ids = np.repeat(doc_ids, index.lengths + 1)
    min_doc_ids[positions] = _min_per_group(min_doc_ids[positions], components)[
        components
    ]
    window_counts = index.lengths - window_bytes + 1
    return min_doc_ids[arrays.concat_ranges(index.starts, window_counts)] < np.repeat(
        doc_ids, window_counts
    )


@dataclass(frozen=True)
class _DocumentBatch:
    """Documents sorted by key, nulls last, so that every stage sees the same order."""

    number: int
    ids: pa.ChunkedArray
    texts: Texts

    @classmethod
    def of(cls, rows: pa.Table) -> Self:
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        return cls(get_node_id(rows), rows["id"], Texts.of(rows["text"]))

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.texts.offsets, positions, "right") - 1

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ids.fill_null(0).to_numpy()[self.document_at(positions)]

    def follows_a_copy(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Flag segments, given in order, that duplicate one from an earlier document in the batch."""
        codes, _ = self.texts.excerpts(starts, lengths).encoded()
        doc_ids = self.id_at(starts)
        return _min_per_group(doc_ids, codes)[codes] < doc_ids


@dataclass(frozen=True)
class _DedupStages:
    """Deduplication stages, each run on a single batch or shard.

    A *route* packs a shard ID into the high 32 bits and a minimizer into the low 32 bits.
    """

    window: int
    crowded_pieces: int
    relay: ShuffleRouter

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        batch = _DocumentBatch.of(rows)
        routes, counts = np.unique(self._pieces(batch)[2], return_counts=True)
        return self._sent(
            batch.number, _ANCHOR_SCHEMA, *_unpack_routes(routes, batch.number), counts
        )

    def repeats(self, bundles: pa.Table) -> pa.Table:
        """Send each batch its minimizers that occur more than once, flagging the hot ones."""
        shard_id = get_node_id(bundles)
        records = unpack_bundles(bundles, _ANCHOR_SCHEMA)
        codes = records["anchor"].dictionary_encode().indices.to_numpy()
        totals = np.bincount(codes, records["count"].to_numpy())[codes]
        records = records.filter(totals > 1)
        is_hot = totals[totals > 1] > self.crowded_pieces
        shard_ids = np.full(len(records), shard_id)
        return self._sent(
            shard_id,
            _REPEAT_SCHEMA,
            records["pack"],
            shard_ids,
            records["anchor"],
            is_hot,
        )

    def send_pieces(self, rows: pa.Table, bundles: pa.Table) -> pa.Table:
        """Emit segments with repeated minimizers, omitting the bytes of known local duplicates."""
        batch = _DocumentBatch.of(rows)
        repeats = unpack_bundles(bundles, _REPEAT_SCHEMA)
        starts, lengths, routes = self._pieces(batch)
        shard_ids = repeats["shard"].to_numpy()
        minimizers = repeats["anchor"].to_numpy()
        indices = arrays.lookup_indices(
            shard_ids.astype(np.int64) << 32 | minimizers.view(np.uint32), routes
        )
        starts, lengths, routes, indices = (
            x[indices >= 0] for x in (starts, lengths, routes, indices)
        )
        is_hot = np.asarray(repeats["is_crowded"])[indices]
        is_duplicate = is_hot.copy()
        is_duplicate[is_hot] = batch.follows_a_copy(starts[is_hot], lengths[is_hot])

        needs_split = is_hot & ~is_duplicate
        window_starts = arrays.concat_ranges(
            starts[needs_split], lengths[needs_split] - self.window + 1
        )
        window_lengths = np.full_like(window_starts, self.window)
        window_routes = self._routes(
            _hash_substrings(_uint64_view(batch.texts.data), window_starts, self.window)
        )
        is_duplicate = np.append(
            is_duplicate[~needs_split],
            batch.follows_a_copy(window_starts, window_lengths),
        )
        starts, lengths = np.append(starts[~needs_split], window_starts), np.append(
            lengths[~needs_split], window_lengths
        )
        routes = np.append(routes[~needs_split], window_routes)

        # Known duplicates need no lookup, so any shard can return their spans.
        routes[is_duplicate] = batch.number << 32
        data = batch.texts.excerpts(starts, lengths * ~is_duplicate).to_arrow()
        route_columns = _unpack_routes(routes, batch.number)
        return self._sent(
            batch.number,
            _SEGMENT_SCHEMA,
            *route_columns,
            starts,
            lengths,
            batch.id_at(starts),
            data,
        )

    def mark(self, bundles: pa.Table) -> pa.Table:
        """Emit the span of each segment covered by windows that occur in earlier documents.

        All windows in a segment overlap, so each segment yields at most one span.
        """
        segments = unpack_bundles(bundles, _SEGMENT_SCHEMA)
        batch_ids, minimizers, starts, lengths, doc_ids = (
            segments[name].to_numpy()
            for name in ("pack", "anchor", "start", "length", "id")
        )
        payload_sizes = pc.binary_length(segments["data"]).to_numpy()
        span_starts = np.zeros_like(lengths)
        span_ends = lengths.copy()
        unresolved = np.flatnonzero(payload_sizes)
        unresolved = unresolved[np.argsort(minimizers[unresolved])]
        group_offsets = arrays.run_offsets(minimizers[unresolved])
        byte_offsets = arrays.lengths_to_offsets(payload_sizes[unresolved])[
            group_offsets
        ]
        for start, end in arrays.iter_chunk_ranges(byte_offsets, _BATCH_BYTES):
            chunk = unresolved[group_offsets[start] : group_offsets[end]]
            group_ids = arrays.offsets_to_parent_indices(group_offsets[start : end + 1])
            is_repeated = flag_repeated_windows(
                segments["data"].take(chunk), group_ids, doc_ids[chunk], self.window
            )
            window_counts = payload_sizes[chunk] - self.window + 1
            window_starts = arrays.concat_ranges(0, window_counts)
            segment_offsets = arrays.lengths_to_offsets(window_counts)[:-1]
            span_starts[chunk] = np.minimum.reduceat(
                np.where(is_repeated, window_starts, self.window), segment_offsets
            )
            span_ends[chunk] = np.maximum.reduceat(
                np.where(is_repeated, window_starts + self.window, 0), segment_offsets
            )
        span_columns = (
            x[span_ends > span_starts]
            for x in (batch_ids, starts + span_starts, span_ends - span_starts)
        )
        return self._sent(get_node_id(bundles), _SPAN_SCHEMA, *span_columns)

    def cut(self, rows: pa.Table, bundles: pa.Table) -> pa.Table:
        batch = _DocumentBatch.of(rows)
        duplicate_spans = unpack_bundles(bundles, _SPAN_SCHEMA)
        texts = batch.texts
        starts = duplicate_spans["start"].to_numpy()
        ends = starts + duplicate_spans["length"].to_numpy()
        doc_indices, starts, ends = arrays.merge_spans_by_list(
            texts.offsets, starts, ends
        )
        span_offsets = arrays.parent_indices_to_offsets(doc_indices, len(texts))
        boundaries = np.concatenate(
            [[0], np.stack([starts, ends], axis=1).ravel(), [len(texts.data)]]
        )
        is_kept = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_before = arrays.lengths_to_offsets(ends - starts)[span_offsets]
        deduplicated = Texts(texts.data[is_kept], texts.offsets - removed_before)
        doc_starts = texts.offsets[doc_indices]
        spans = arrays.to_struct_array(start=starts - doc_starts, end=ends - doc_starts)
        return pa.table(
            {
                "id": batch.ids,
                "n_bytes": texts.lengths,
                "spans": arrays.to_list_array(span_offsets, spans),
                "kept": deduplicated.to_arrow().cast(pa.binary()),
            }
        )

    def _sent(
        self, sender: int, schema: pa.Schema, *columns: np.ndarray | pa.Array
    ) -> pa.Table:
        records = pa.record_batch(list(columns), names=schema.names).cast(schema)
        return self.relay.bundled(records, sender)

    def _pieces(
        self, batch: _DocumentBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start, length and route. Every window is in exactly one segment."""
        ngram_bytes = max(_HASH_BYTES, self.window // 2 - 1)
        ngrams_per_window = self.window - ngram_bytes + 1
        changes, minimizers = _find_anchor_changes(
            batch.texts.data, ngram_bytes, ngrams_per_window
        )
        offsets = batch.texts.offsets
        has_key = batch.ids.is_valid().to_numpy()
        limits = (
            offsets[:-1]
            + np.maximum(batch.texts.lengths - self.window + 1, 0) * has_key
        )
        boundaries = arrays.distinct(np.concatenate([changes, offsets, limits]))
        in_bounds = boundaries[:-1] < limits[batch.document_at(boundaries[:-1])]
        starts = boundaries[:-1][in_bounds]
        window_counts = np.diff(boundaries)[in_bounds]
        routes = self._routes(minimizers[np.searchsorted(changes, starts, "right") - 1])
        parent_indices, starts, window_counts = arrays.split_ranges(
            starts, window_counts, ngrams_per_window
        )
        return starts, window_counts + self.window - 1, routes[parent_indices]

    def _routes(self, hashes: np.ndarray) -> np.ndarray:
        return (arrays.mix64(hashes) % np.uint64(self.relay.stations << 32)).astype(
            np.int64
        )


def _uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes at each position as a uint64."""
    count = max(len(data) - _HASH_BYTES + 1, 0)
    return (
        np.ndarray(count, "<u8", data, strides=1) if count else np.empty(0, np.uint64)
    )


def _hash_substrings(
    words: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the substrings of ``length`` bytes that begin at ``starts``."""
    hashes = np.uint64(0)
    for offset in [*range(0, length - _HASH_BYTES, _HASH_BYTES), length - _HASH_BYTES]:
        hashes = (hashes ^ (hashes >> 32) ^ words[offset:][starts]) * _HASH_MULTIPLIER
    return hashes


def _find_anchor_changes(
    data: np.ndarray, ngram_bytes: int, ngrams_per_window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the sliding-window minimizer changes, and its new values."""
    positions = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.uint64)]
    num_windows = len(data) - ngram_bytes - ngrams_per_window + 2
    for start in range(0, num_windows, _SLICE_BYTES):
        num_ngrams = min(_SLICE_BYTES, num_windows - start) + ngrams_per_window - 1
        aligned = _uint64_view(
            data[start : start + num_ngrams + ngram_bytes - 1]
        ).copy()
        min_hashes = _hash_substrings(aligned, slice(num_ngrams), ngram_bytes)
        width = 1
        while step := min(width, ngrams_per_window - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        changes = arrays.run_starts(min_hashes)
        positions.append(start + changes)
        minimizers.append(min_hashes[changes])
    positions = np.concatenate(positions)
    minimizers = np.concatenate(minimizers)
    changes = arrays.run_starts(minimizers)
    return positions[changes], minimizers[changes]


def _min_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group, indexed by group ID."""
    minimums = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def _unpack_routes(
    routes: np.ndarray, batch_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the destination shard, source batch and minimizer of each outgoing record."""
    return routes >> 32, np.full(len(routes), batch_id), routes.astype(np.int32)
