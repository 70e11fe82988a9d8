"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

The automaton indexes every sliding window of words (n-gram) in the benchmark's questions and
answers. Each text is normalised and scanned once within its partition, without a shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import array_sum, named
from tidegauge.llm import arrays
from tidegauge.llm.automaton import AhoCorasickAutomaton
from tidegauge.llm.frames import with_derived_columns
from tidegauge.llm.texts import ALPHANUMERIC_RUNS, Texts, make_text_udf
from tidegauge.scratch import materialize

# Zero-based, half-open ranges of word positions and of character positions in the original text.
SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    max_benchmark_bytes: int = 64 << 20,
) -> DataFrame:
    """Find benchmark matches and add ``n_words``, ``spans``, ``n_hit`` and ``item_ids`` columns.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each
    ``item_texts`` column, such as a question or an answer, is split into sliding windows of
    ``window_words`` words; a shorter text forms a single window. ``n_hit`` counts the words in the
    matched ``spans``, and ``item_ids`` is the sorted list of items with a match in the document.

    The automaton is about 20 times the size of its input texts. ``max_benchmark_bytes`` bounds the
    broadcast: a larger benchmark is sharded across several automata, one materialized pass each.

    Null or empty document and item texts have no words. Items with a null id still match but are
    not listed. Duplicate items count once, and duplicate documents are preserved. Texts are never
    truncated. Columns with the same name as an output column are overwritten; others pass through.
    Either input may be empty.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    passages = F.explode(F.array(*[named(name).cast("string") for name in item_texts]))
    items_df = benchmark.select(named(item_id).alias("id"), passages.alias("text"))
    total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / max_benchmark_bytes)

    def match_shard(shard: int) -> Column:
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(num_shards)) == shard
        )
        return _find_window_matches(named(text).cast("string"), shard_df, window_words)

    # Accumulate intermediate matches in "spans", since the output overwrites that column anyway.
    scanned_df = documents.withColumn("spans", match_shard(0))
    matches = F.col("spans")
    for shard in range(1, num_shards):
        materialized_df = materialize(scanned_df, "contamination")
        scanned_df = with_derived_columns(
            materialized_df,
            match_shard(shard),
            lambda new_matches: {"spans": _merge_matches(matches, new_matches)},
        )
    span_lengths = F.transform(
        matches["spans"], lambda span: span["end_word"] - span["first_word"]
    )
    return scanned_df.withColumns(
        {
            "n_words": matches["n_words"],
            "n_hit": array_sum(span_lengths),
            "item_ids": F.sort_array(
                F.array_distinct(F.array_compact(matches["item_ids"]))
            ),
            "spans": matches["spans"],
        }
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the ``spans`` reported by ``find_contamination`` from a text."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(text).cast("long"))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(segments, ""))


@dataclass(frozen=True)
class WindowAutomaton:
    """Matches benchmark word windows. ``item_offsets`` groups the ``items`` indices by window."""

    automaton: AhoCorasickAutomaton
    vocabulary: pa.Array
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def build(cls, ids: pa.Array, texts: Texts, window_words: int) -> Self:
        """Build an automaton over all word windows in the texts."""
        words = texts.words(ALPHANUMERIC_RUNS)
        codes, vocabulary = words.spellings.encoded()
        window_lengths = np.minimum(words.counts, window_words)
        window_counts = np.where(
            window_lengths > 0, words.counts - window_lengths + 1, 0
        )
        item_idx = np.repeat(np.arange(len(texts)), window_counts)
        starts = arrays.concat_ranges(words.offsets[:-1], window_counts)
        automaton, window_ids = AhoCorasickAutomaton.build(
            codes, starts, window_lengths[item_idx]
        )
        window_ids, item_idx = np.divmod(
            arrays.distinct(window_ids << 32 | item_idx), 1 << 32
        )
        item_offsets = arrays.run_offsets(window_ids).astype(np.int32)
        return cls(
            automaton,
            vocabulary.to_arrow(),
            item_offsets,
            item_idx.astype(np.int32),
            ids,
        )

    def scan(self, texts: Texts) -> pa.StructArray:
        """Return each text's word count, merged match spans, and matching item ids."""
        words = texts.words(ALPHANUMERIC_RUNS)
        codes = arrays.lookup_indices(self.vocabulary, words.spellings.to_arrow())
        ends, window_ids = self.automaton.matches(codes, words.offsets)
        starts = ends - self.automaton.lengths[window_ids]
        item_ids = self._items(words.text_of(starts), window_ids, len(texts))

        text_idx, starts, ends = arrays.merge_spans_by_list(words.offsets, starts, ends)
        char_starts, char_ends = words.characters(starts, ends)
        offsets = words.offsets[text_idx]
        spans = arrays.to_struct_array(
            first_word=starts - offsets,
            end_word=ends - offsets,
            start=char_starts,
            end=char_ends,
        )
        spans = arrays.to_list_array(
            arrays.parent_indices_to_offsets(text_idx, len(texts)), spans
        )
        return arrays.to_struct_array(
            n_words=words.counts, spans=spans, item_ids=item_ids
        )

    def _items(
        self, text_idx: np.ndarray, window_ids: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        pairs = arrays.distinct(text_idx << 32 | window_ids)
        pair_idx, entry_idx = arrays.gather_list_indices(
            self.item_offsets, pairs & 0xFFFFFFFF
        )
        offsets = arrays.parent_indices_to_offsets(pairs[pair_idx] >> 32, num_texts)
        return arrays.to_list_array(offsets, self.item_ids.take(self.items[entry_idx]))


def _find_window_matches(
    text: Column, items_df: DataFrame, window_words: int
) -> Column:
    table = items_df.toArrow()
    ids = table["id"].combine_chunks()
    automaton = WindowAutomaton.build(ids, Texts.of(table["text"]), window_words)
    id_type = items_df.schema["id"].dataType.simpleString()
    result_schema = f"n_words long, spans {SPANS_TYPE}, item_ids array<{id_type}>"
    # Broadcast plain arrays, since broadcast variables do not serialize class definitions.
    state_arrays, *other_fields = vars(automaton).values()
    broadcast = items_df.sparkSession.sparkContext.broadcast(
        [tuple(state_arrays), *other_fields]
    )

    def scan(texts: Texts) -> pa.StructArray:
        return WindowAutomaton(
            AhoCorasickAutomaton(*broadcast.value[0]), *broadcast.value[1:]
        ).scan(texts)

    return make_text_udf(scan, result_schema)(text)


def _merge_matches(matches: Column, new_matches: Column) -> Column:
    """Combine the matches from two passes over a text, merging overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField(
            "end_word", F.greatest(last["end_word"], span["end_word"])
        )
        extended = extended.withField("end", F.greatest(last["end"], span["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        should_merge = span["first_word"] <= last["end_word"]
        return F.when(should_merge, merged).otherwise(F.array_append(acc, span))

    spans = F.sort_array(F.concat(matches["spans"], new_matches["spans"]))
    return F.struct(
        matches["n_words"].alias("n_words"),
        F.aggregate(spans, F.array().cast(SPANS_TYPE), merge_span).alias("spans"),
        F.concat(matches["item_ids"], new_matches["item_ids"]).alias("item_ids"),
    )
