"""License notice detection using an exact set-similarity join of text blocks with templates.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(WWW 2008), adapted for containment. One pass counts the template words across the corpus to
define a global token order, rarest first. The templates are then shipped to the executors, so the
join itself requires no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.llm import arrays
from tidegauge.llm.frames import with_derived_columns
from tidegauge.llm.license_notices import PHRASES, TEMPLATES
from tidegauge.llm.texts import ALPHANUMERIC_RUNS, Texts, Words, make_text_udf

# Zero-based, half-open word ranges, with the fraction of the notice's distinct words they contain.
NOTICES_TYPE = "array<struct<label: string, first_word: long, end_word: long, containment: double>>"

_BATCH_BYTES = 2 << 20


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    min_containment: float = 0.9,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``phrase_notices``, ``template_notices``, ``labels`` and ``score``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A phrase
    matches wherever its words appear consecutively. A template matches every block that contains
    at least ``min_containment`` of its distinct words, in any order. Blocks are sliding windows
    with a stride of one word and a width of ``floor(template length / min_containment)``.
    Overlapping matches of a template are merged into one notice with their highest containment.

    ``labels`` holds the sorted, distinct phrase and template labels. A template's label is
    suppressed if most of its notice overlaps a better match, or an equally good match with more
    words, because headers for different license versions are nearly identical. ``score`` is the
    highest containment: 1 for a phrase match, and 0 if nothing matches.

    Null or empty texts have no words. Texts are never truncated, and duplicate rows are preserved.
    Other columns pass through unless their names collide with an output column. Empty input
    produces empty output.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    notices = [*phrases, *templates]
    notice_words = Texts.of(
        pa.array([notice_text for _, notice_text in notices], pa.string())
    )
    notice_words = notice_words.words(ALPHANUMERIC_RUNS)
    if not notice_words.counts.all():
        raise ValueError("every phrase and template needs a word")

    text_col = named(text).cast("string")
    texts = documents.select(text_col.alias("text"))
    vocabulary = _sort_by_frequency(
        notice_words.spellings.encoded()[1].to_arrow(), texts
    )
    tokens = arrays.lookup_indices(vocabulary, notice_words.spellings.to_arrow())
    tokens = [tokens[start:end] for start, end in pairwise(notice_words.offsets)]
    scanner = _LicenseScanner(
        vocabulary,
        pa.array([label for label, _ in notices], pa.string()),
        tokens[: len(phrases)],
        _build_template_indexes(
            dict(enumerate(tokens[len(phrases) :], len(phrases))), min_containment
        ),
    )
    schema = f"n_words long, phrases {NOTICES_TYPE}, templates {NOTICES_TYPE}, best {NOTICES_TYPE}"

    def derive_columns(result: Column) -> dict[str, Column]:
        matches = F.concat(result["phrases"], result["best"])
        return {
            "n_words": result["n_words"],
            "phrase_notices": result["phrases"],
            "template_notices": result["templates"],
            "labels": distinct_labels(matches),
            "score": F.coalesce(F.array_max(matches["containment"]), F.lit(0.0)),
        }

    scan_udf = make_text_udf(scanner.scan, schema, _BATCH_BYTES)
    return with_derived_columns(documents, scan_udf(text_col), derive_columns)


def distinct_labels(notices: Column) -> Column:
    """Return the sorted, distinct labels in an array of notices."""
    return F.sort_array(F.array_distinct(notices["label"]))


@dataclass(frozen=True)
class _TemplateIndex:
    """Sorted token sets for templates of one block width, with an inverted index on their prefixes.

    ``prefix_offsets`` delimits each token's postings: the entries of ``tokens`` within a prefix.
    """

    width: int
    notices: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray
    needed: np.ndarray
    prefix_entries: np.ndarray
    prefix_offsets: np.ndarray

    @classmethod
    def build(
        cls, width: int, templates: dict[int, np.ndarray], min_containment: float
    ) -> Self:
        sets = [arrays.distinct(tokens) for tokens in templates.values()]
        threshold = Fraction(str(min_containment))
        min_overlaps = np.array([math.ceil(threshold * len(tokens)) for tokens in sets])
        tokens = np.concatenate(sets)
        offsets = arrays.lengths_to_offsets([len(x) for x in sets])
        parents = arrays.offsets_to_parent_indices(offsets)
        entries = np.flatnonzero(
            offsets[parents + 1] - np.arange(len(tokens)) >= min_overlaps[parents]
        )
        entries = entries[np.argsort(tokens[entries], kind="stable")]
        prefix_offsets = arrays.parent_indices_to_offsets(
            tokens[entries], tokens.max() + 1
        )
        return cls(
            width,
            np.array(list(templates)),
            tokens,
            offsets,
            min_overlaps,
            entries,
            prefix_offsets,
        )

    def join(
        self, words: Words, positions: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return (notice id, start word, end word, overlap, template size) for each matching span.

        ``positions`` indexes the in-vocabulary ``tokens``; no other word can add to an overlap.
        Blocks are only generated around tokens that appear in a template's prefix.
        """
        in_prefix = np.append(np.diff(self.prefix_offsets) > 0, False)
        anchors = positions[in_prefix.take(tokens[positions], mode="clip")]
        text_starts, text_ends = (
            words.offsets[words.text_of(anchors) + side] for side in (0, 1)
        )
        max_starts = np.minimum(
            anchors, np.maximum(text_ends - self.width, text_starts)
        )
        span_starts, span_ends = arrays.merge_spans(
            np.maximum(anchors - self.width + 1, text_starts), max_starts + 1
        )
        starts = arrays.concat_ranges(span_starts, span_ends - span_starts)
        chunks = np.array_split(starts, len(starts) * self.width // _BATCH_BYTES + 1)
        return _merge_overlapping_blocks(
            np.concatenate([self._matches(words, tokens, chunk) for chunk in chunks])
        )

    def _matches(
        self, words: Words, tokens: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        def get_block_ends(blocks: np.ndarray) -> np.ndarray:
            return np.minimum(
                blocks + self.width, words.offsets[words.text_of(blocks) + 1]
            )

        widths = get_block_ends(starts) - starts
        block_tokens = tokens[arrays.concat_ranges(starts, widths)]
        keys = arrays.distinct(
            (np.repeat(starts, widths) << 32 | block_tokens)[block_tokens >= 0]
        )
        blocks, templates = self._candidates(keys >> 32, keys & 0xFFFFFFFF)

        pairs, entries = arrays.gather_list_indices(self.offsets, templates)
        in_block = (
            arrays.lookup_indices(keys, blocks[pairs] << 32 | self.tokens[entries]) >= 0
        )
        overlaps = np.bincount(pairs[in_block], minlength=len(blocks))
        sizes = np.diff(self.offsets)[templates]
        rows = np.stack(
            [self.notices[templates], blocks, get_block_ends(blocks), overlaps, sizes],
            axis=1,
        )
        return rows[overlaps >= self.needed[templates]]

    def _candidates(
        self, blocks: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block-template pairs that pass the prefix, length and positional filters."""
        block_offsets = arrays.run_offsets(blocks)
        parents = arrays.offsets_to_parent_indices(block_offsets)
        block_sizes = np.diff(block_offsets)[parents]
        suffix_sizes = block_offsets[parents + 1] - np.arange(len(blocks))
        in_prefix = (suffix_sizes >= self.needed.min()) & (
            tokens < len(self.prefix_offsets) - 1
        )
        probes = np.flatnonzero(in_prefix)
        probe_indices, postings = arrays.gather_list_indices(
            self.prefix_offsets, tokens[probes]
        )
        probes = probes[probe_indices]
        entries = self.prefix_entries[postings]
        templates = np.searchsorted(self.offsets, entries, "right") - 1

        min_overlaps = self.needed[templates]
        passes_length = block_sizes[probes] >= min_overlaps
        passes_position = (
            np.minimum(suffix_sizes[probes], self.offsets[templates + 1] - entries)
            >= min_overlaps
        )
        pairs = arrays.distinct(
            (blocks[probes] << 32 | templates)[passes_length & passes_position]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class _LicenseScanner:
    """Matches texts against all phrases and templates.

    A token is a word's index in ``vocabulary``. Phrase labels come first in ``labels``.
    """

    vocabulary: pa.Array
    labels: pa.Array
    phrases: list[np.ndarray]
    indexes: list[_TemplateIndex]

    def scan(self, texts: Texts) -> pa.StructArray:
        words = texts.words(ALPHANUMERIC_RUNS)
        tokens = arrays.lookup_indices(self.vocabulary, words.spellings.to_arrow())
        positions = np.flatnonzero(tokens >= 0)
        matches = [index.join(words, positions, tokens) for index in self.indexes]
        matches = np.concatenate([np.empty((0, 5), np.int64), *matches])
        return arrays.to_struct_array(
            n_words=words.counts,
            phrases=self._notices(
                words, list(self._phrase_rows(words, positions, tokens))
            ),
            templates=self._notices(words, [matches]),
            best=self._notices(words, [matches[~_is_suppressed(matches)]]),
        )

    def _phrase_rows(
        self, words: Words, positions: np.ndarray, tokens: np.ndarray
    ) -> Iterator[np.ndarray]:
        for notice_id, phrase in enumerate(self.phrases):
            starts = positions[tokens[positions] == phrase[0]]
            starts = starts[
                starts + len(phrase) <= words.offsets[words.text_of(starts) + 1]
            ]
            windows = tokens[starts[:, None] + np.arange(len(phrase))]
            starts = starts[(windows == phrase).all(axis=1)]
            yield np.stack(
                np.broadcast_arrays(notice_id, starts, starts + len(phrase), 1, 1),
                axis=1,
            )

    def _notices(self, words: Words, matches: list[np.ndarray]) -> pa.ListArray:
        rows = np.concatenate([np.empty((0, 5), np.int64), *matches])
        notice_ids, starts, ends, overlaps, sizes = rows[
            np.lexsort((rows[:, 0], rows[:, 1]))
        ].T
        text_indices = words.text_of(starts)
        text_starts = words.offsets[text_indices]
        structs = arrays.to_struct_array(
            label=self.labels.take(notice_ids),
            first_word=starts - text_starts,
            end_word=ends - text_starts,
            containment=overlaps / sizes,
        )
        return arrays.to_list_array(
            arrays.parent_indices_to_offsets(text_indices, len(words.counts)), structs
        )


def _merge_overlapping_blocks(blocks: np.ndarray) -> np.ndarray:
    """Merge overlapping blocks that match the same template into one row."""
    notice_ids, starts, ends, *_ = (
        blocks := blocks[np.lexsort((blocks[:, 1], blocks[:, 0]))]
    ).T
    run_starts = np.flatnonzero(
        (np.diff(notice_ids, prepend=-1) > 0) | (starts >= np.roll(ends, 1))
    )
    merged = np.maximum.reduceat(blocks, run_starts)
    merged[:, 1] = starts[run_starts]
    return merged


def _is_suppressed(matches: np.ndarray) -> np.ndarray:
    """Return a mask of the matches that are more than half covered by a better match."""
    order = np.argsort(matches[:, 1])
    _, starts, ends, overlaps, sizes = matches[order].T
    indices = np.arange(len(order))
    counts = np.searchsorted(starts, ends) - indices - 1
    earlier = np.repeat(indices, counts)
    later = arrays.concat_ranges(indices + 1, counts)
    left = np.append(earlier, later)
    right = np.append(later, earlier)
    shared_words = np.minimum(ends[left], ends[right]) - np.maximum(
        starts[left], starts[right]
    )
    margin = overlaps[right] * sizes[left] - overlaps[left] * sizes[right]
    is_worse = np.where(margin == 0, sizes[right] > sizes[left], margin > 0)
    return np.isin(
        indices, order[left[is_worse & (2 * shared_words > (ends - starts)[left])]]
    )


def _build_template_indexes(
    templates: dict[int, np.ndarray], min_containment: float
) -> list[_TemplateIndex]:
    by_width: dict[int, dict[int, np.ndarray]] = {}
    for notice_id, tokens in templates.items():
        by_width.setdefault(len(tokens) // Fraction(str(min_containment)), {})[
            notice_id
        ] = tokens
    return [
        _TemplateIndex.build(width, group, min_containment)
        for width, group in by_width.items()
    ]


def _sort_by_frequency(vocabulary: pa.Array, texts: DataFrame) -> pa.Array:
    """Sort the vocabulary by ascending corpus frequency. Each task emits one count per word."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            batch_texts = Texts.of(batch["text"])
            for start, end in arrays.iter_chunk_ranges(
                batch_texts.offsets, _BATCH_BYTES
            ):
                words = batch_texts.part(start, end).words(ALPHANUMERIC_RUNS)
                tokens = arrays.lookup_indices(vocabulary, words.spellings.to_arrow())
                counts += np.bincount(tokens[tokens >= 0], minlength=len(counts))
        yield pa.record_batch({"token": np.arange(len(counts)), "count": counts})

    partial_counts = texts.mapInArrow(count_tokens, "token long, count long")
    totals = dict(partial_counts.groupBy("token").sum("count").collect())
    order = sorted(range(len(vocabulary)), key=lambda token: totals.get(token, 0))
    return vocabulary.take(pa.array(order, pa.int64()))
