"""Detect periodic runs (consecutively repeated word sequences) of any period in texts.

A run repeats its period at least twice, so its first part contains an aligned block of a quarter to
a half of the period that recurs one period later. For each block of power-of-two length, a
range-successor query on the suffix array therefore searches the window two to four block lengths
ahead. Overlapping occurrences form arithmetic progressions, in which only a few terms can yield a
period. This is the internal pattern matching of Kociumaka, Radoszewski, Rytter
and Waleń (SODA 2015). Texts are processed within their partitions, without a shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidegauge.functions.columns import named
from tidegauge.llm import arrays
from tidegauge.llm.frames import with_derived_columns
from tidegauge.llm.suffix_index import SuffixIndex
from tidegauge.llm.texts import CASED_NON_BLANK_RUNS, Texts, Words, make_text_udf

# start (zero-based), length and period are in words. The character fields give a half-open range
# in the original text.
RUNS_TYPE = """array<struct<start: long, length: long, period: long,
    first_character: long, end_character: long>>"""

_OUTPUT_COLUMN_TYPES = {"n_words": "long", "runs": RUNS_TYPE, "collapsed": "string"}
_BLOCKS_PER_BATCH = 1 << 16


def find_periodic_runs(
    documents: DataFrame, min_words: int = 12, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``runs`` (sorted by start, then period) and the ``collapsed`` text.

    Words are split on ASCII whitespace and are case-sensitive. A run is a periodic span that cannot
    be extended in either direction and is at least ``min_words`` and twice its smallest period in
    length. Runs may overlap or nest. ``collapsed`` removes the words after each run's first period
    and joins the remaining words with single spaces.

    A null or empty text has no words, no runs and an empty ``collapsed``. Texts are never truncated
    and need about 130 bytes of memory per word. Duplicate rows each get a result, and runs never
    cross text boundaries. Other columns pass through unless they share a name with an output
    column. Empty input produces empty output.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _OUTPUT_COLUMN_TYPES.items()
    )
    runs_udf = make_text_udf(partial(describe_runs, min_words=min_words), schema)
    result_col = runs_udf(named(text).cast("string"))
    return with_derived_columns(
        documents,
        result_col,
        lambda value: {name: value[name] for name in _OUTPUT_COLUMN_TYPES},
    )


def describe_runs(texts: Texts, min_words: int) -> pa.StructArray:
    """Compute the output columns of ``find_periodic_runs`` for a batch of texts."""
    words = texts.words(CASED_NON_BLANK_RUNS)
    starts, ends, periods = _find_runs(SuffixIndex(_encode_words(words)), min_words)
    text_idx = (
        np.searchsorted(words.offsets + np.arange(len(words.offsets)), starts, "right")
        - 1
    )
    starts, ends = starts - text_idx, ends - text_idx
    first_character, end_character = words.characters(starts, ends)
    runs = arrays.to_struct_array(
        start=starts - words.offsets[text_idx],
        length=ends - starts,
        period=periods,
        first_character=first_character,
        end_character=end_character,
    )
    return arrays.to_struct_array(
        n_words=words.counts,
        runs=arrays.to_list_array(
            arrays.parent_indices_to_offsets(text_idx, len(texts)), runs
        ),
        collapsed=_remove_word_ranges(words, starts + periods, ends),
    )


def _encode_words(words: Words) -> np.ndarray:
    """Encode each text's words as integers followed by a sentinel. No two texts share a symbol."""
    codes, _ = words.spellings.encoded()
    sentinels = np.arange(len(words.counts)) << 32
    return np.insert(
        np.repeat(sentinels, words.counts) + codes + 1, words.offsets[1:], sentinels
    )


def _find_runs(index: SuffixIndex, min_words: int) -> np.ndarray:
    """Return the starts, ends and periods of all runs, sorted by start, then period."""
    # Half of a run's words recur one period later, so even short periods have blocks at this level.
    min_level = ((min_words + 3) // 4).bit_length() - 1
    run_batches = [np.empty((3, 0), np.int64)]
    for level in range(min_level, index.levels):
        window = range(1 if level == min_level else (2 << level) - 1, (4 << level) - 1)
        for positions, periods in _candidates(index, level, window):
            starts, ends = _find_periodic_spans(index, positions, periods)
            is_run = ends - starts >= np.maximum(2 * periods, min_words)
            run_batches.append(
                _keep_smallest_period(np.stack([starts, ends, periods])[:, is_run])
            )
    runs = _keep_smallest_period(np.concatenate(run_batches, axis=1))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _candidates(
    index: SuffixIndex, level: int, window: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the block positions at ``level`` with their candidate periods within ``window``."""
    all_blocks, all_ranges = index.repeated_blocks(level)
    block_length = 1 << level
    for start in range(0, len(all_blocks), _BLOCKS_PER_BATCH):
        batch = slice(start, start + _BLOCKS_PER_BATCH)
        blocks = all_blocks[batch].astype(np.int64)
        ranges = all_ranges[:, batch]
        current = index.next_occurrences(ranges, blocks + window.start)
        while (in_window := current < blocks + window.stop).any():
            blocks = blocks[in_window]
            ranges = ranges[:, in_window]
            current = current[in_window]
            yield blocks, current - blocks
            successors = index.next_occurrences(ranges, current + 1)
            if len(
                overlap_idx := np.flatnonzero(successors - current <= block_length // 2)
            ):
                periodic_blocks = blocks[overlap_idx]
                first_pos = current[overlap_idx]
                steps = (successors - current)[overlap_idx]
                span = _find_periodic_spans(index, first_pos, steps)
                last_pos = np.minimum(
                    span[1] - block_length, periodic_blocks + window.stop - 1
                )
                block_idx, occurrences = _select_candidate_occurrences(
                    index, periodic_blocks, first_pos, last_pos, steps, span
                )
                yield periodic_blocks[block_idx], occurrences - periodic_blocks[
                    block_idx
                ]
                successors[overlap_idx] = index.next_occurrences(
                    ranges[:, overlap_idx], last_pos + 1
                )
            current = successors


def _select_candidate_occurrences(
    index: SuffixIndex,
    blocks: np.ndarray,
    first_pos: np.ndarray,
    last_pos: np.ndarray,
    steps: np.ndarray,
    span: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the progression index and position of each occurrence that could yield a run.

    Each progression lies in a periodic ``span``, and its block also lies in one. If the spans are
    the same, their period is already smaller than any occurrence would give. If they are separate,
    a run must align their starts or their ends. Only if they touch or overlap can every occurrence
    yield a run.
    """
    (start, end), (block_span_start, block_span_end) = span, _find_periodic_spans(
        index, blocks, steps
    )
    aligned = blocks + np.stack([start - block_span_start, end - block_span_end])
    is_aligned = (
        (start > block_span_end) & (first_pos < aligned) & (aligned <= last_pos)
    )
    counts = np.where(
        (block_span_start < start) & (start <= block_span_end),
        (last_pos - first_pos) // steps,
        0,
    )
    adjacent_idx = np.repeat(np.arange(len(blocks)), counts)
    occurrences = first_pos[adjacent_idx] + steps[adjacent_idx] * arrays.concat_ranges(
        np.ones_like(counts), counts
    )
    return np.append(adjacent_idx, np.nonzero(is_aligned)[1]), np.append(
        occurrences, aligned[is_aligned]
    )


def _find_periodic_spans(
    index: SuffixIndex, positions: np.ndarray, periods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the maximal span with the given period around each position."""
    shifted = positions + periods
    match_before = index.agreement_before(positions, shifted)
    match_after = index.agreement_after(positions, shifted)
    return positions - match_before, shifted + match_after


def _keep_smallest_period(runs: np.ndarray) -> np.ndarray:
    starts, ends, periods = runs
    span_keys = starts << 32 | ends
    order = np.lexsort((periods, span_keys))
    return runs[:, order[arrays.run_starts(span_keys[order])]]


def _remove_word_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.StringArray:
    """Remove the given word ranges and join each text's remaining words with spaces."""
    starts, ends = arrays.merge_spans(starts, ends)
    keep_mask = np.ones(len(words.spellings), bool)
    keep_mask[arrays.concat_ranges(starts, ends - starts)] = False
    remaining_words = words.spellings.to_arrow().filter(keep_mask).cast(pa.binary())
    words_by_text = arrays.to_list_array(
        arrays.lengths_to_offsets(keep_mask)[words.offsets], remaining_words
    )
    return pc.binary_join(words_by_text, pa.scalar(b" ")).view(pa.string())
