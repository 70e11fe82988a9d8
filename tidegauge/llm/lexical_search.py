"""Exact top-k BM25 search that prunes documents using sketch-based upper bounds.

Queries are broadcast in blocks of bounded size. For each batch of documents, a task looks up all
of a block's terms in the sketches to get an upper bound on every score. Each query's candidates
are then rescored exactly, highest bound first, until the next bound is below its k-th best score.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.llm import arrays, max_sketch
from tidegauge.llm.search_index import SearchIndex, decode_impacts, extract_terms
from tidegauge.llm.texts import Texts, make_text_udf
from tidegauge.operators.ranking import top_per_group
from tidegauge.operators.totals import union_inputs
from tidegauge.scratch import ScratchWorkspace, materialize

_HIT_SCHEMA = "query long, doc_id long, score long"

# Per-batch limits within a task: term bytes, query-document pairs, and exact lookups.
_BATCH_BYTES = 2 << 20
_BATCH_PAIRS = 1 << 21
_BATCH_LOOKUPS = 1 << 19


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    query_id: str = "item_id",
    text: str = "text",
    terms_per_block: int = 500_000,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``doc_id``, ``score``.

    A score is the sum of weight times impact over the query's terms, including repeated terms.
    Only positive scores are returned, and ties are broken by ascending ``doc_id``. The result is
    identical to exhaustive scoring.

    Query terms are broadcast in blocks of about ``terms_per_block``, and the index is scanned once
    per block. Queries are never truncated. A query that is null, empty or has no indexed term
    returns no hits. Queries are deduplicated on id and text; null is a valid id, and different
    texts with the same id are ranked independently. Other columns are ignored, and empty input
    produces empty output.
    """
    if k < 1:
        raise ValueError("ask for at least one document")
    spark = queries.sparkSession
    query_df = queries.select(named(query_id), named(text).cast("string")).toDF(
        "query_id", "text"
    )
    with ScratchWorkspace(spark, "search") as workspace:
        keyed_queries = workspace.store(
            query_df.distinct().withColumn("query", F.monotonically_increasing_id())
        )
        terms = workspace.store(_weight_query_terms(keyed_queries, index))
        num_blocks = math.ceil(terms.count() / terms_per_block) or 1
        ranked = []
        for block_id in range(num_blocks):
            block_terms = terms.filter(
                F.pmod(F.xxhash64("query"), F.lit(num_blocks)) == block_id
            )
            block = spark.sparkContext.broadcast(block_terms.toArrow().sort_by("query"))
            entries = index.entries.filter(F.col("doc_id").isNotNull())
            hits = entries.mapInArrow(
                partial(_search_entries, block=block, k=k), _HIT_SCHEMA
            )
            ranked.append(
                workspace.store(top_per_group(hits, ["query"], k, ["-score", "doc_id"]))
            )
            block.destroy()
        results = union_inputs(*ranked).join(keyed_queries, "query")
        results = results.select(
            "query_id", F.col("place").alias("rank"), "doc_id", "score"
        )
        return materialize(results, "search-results")


class TopKCollector:
    """Tracks the running top ``k`` documents for each query in a block.

    The block has rows of ``query``, ``term`` and ``weight``, sorted by query. ``rescored`` counts
    the query-document pairs that were scored exactly.
    """

    def __init__(self, block: pa.Table, k: int) -> None:
        query_keys = block["query"].to_numpy()
        self._offsets = arrays.run_offsets(query_keys)
        self._queries = query_keys[self._offsets[:-1]]
        self._weights = block["weight"].to_numpy()
        self._terms, vocabulary = Texts.of(block["term"]).encoded()
        self._vocabulary = vocabulary.to_arrow()
        self._hashes = max_sketch.term_hashes(vocabulary)[:, self._terms]
        self._scores = np.zeros((len(self._queries), k), np.int64)
        self._ids = np.zeros_like(self._scores)
        self.rescored = 0

    def consider(self, entries: pa.RecordBatch) -> None:
        """Update the top-k results with a batch of index entries."""
        # Convert each entry's pair count to a byte cost so that one chunk size enforces both limits.
        pair_cost = len(self._queries) * _BATCH_BYTES // _BATCH_PAIRS
        sizes = np.maximum(Texts.of(entries["terms"]).lengths, pair_cost)
        for start, end in arrays.iter_chunk_ranges(
            arrays.lengths_to_offsets(sizes), _BATCH_BYTES
        ):
            self._consider_batch(entries.slice(start, end - start))

    def hits(self) -> pa.RecordBatch:
        """Return the current top-k hits as rows of ``query``, ``doc_id`` and ``score``."""
        rows, ranks = np.nonzero(self._scores)
        columns = [
            self._queries[rows],
            self._ids[rows, ranks],
            self._scores[rows, ranks],
        ]
        return pa.record_batch(columns, ["query", "doc_id", "score"])

    def _consider_batch(self, entries: pa.RecordBatch) -> None:
        sketches = Texts.of(entries["sketch"])
        doc_ids = entries["doc_id"].to_numpy()
        bounds = max_sketch.upper_bounds(
            sketches, self._hashes, self._weights, self._offsets
        )
        active = np.arange(len(self._queries))
        candidates = np.flatnonzero(self._may_place(active, bounds).any(axis=0))
        doc_ids = doc_ids[candidates]
        bounds = bounds[:, candidates]
        keys, impacts = self._impacts(entries.take(candidates))
        bound_order = np.argsort(-bounds, axis=1)

        start, end = 0, self._scores.shape[1]
        while len(active) and start < len(doc_ids):
            documents = bound_order[active, start:end]
            is_competitive = self._may_place(active, bounds[active[:, None], documents])
            queries = np.repeat(active, is_competitive.sum(axis=1))
            scores = np.zeros(documents.shape, np.int64)
            scores[is_competitive] = self._exact_scores(
                queries, documents[is_competitive], keys, impacts
            )
            self._admit(active, scores, doc_ids[documents])
            active = active[is_competitive[:, -1]]
            start = end
            end = 2 * end

    def _may_place(self, queries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the bounds that are high enough to enter the top k.

        A bound equal to the k-th score qualifies, since the document may win the tie-break.
        """
        return bounds >= np.maximum(self._scores[queries, -1:], 1)

    def _impacts(self, entries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (entry, term) keys and impacts for the block's terms, plus a sentinel."""
        doc_terms = extract_terms(Texts.of(entries["terms"]))
        terms = arrays.lookup_indices(self._vocabulary, doc_terms.spellings.to_arrow())
        matched = np.flatnonzero(terms >= 0)
        keys = (
            arrays.offsets_to_parent_indices(doc_terms.offsets)[matched] << 32
            | terms[matched]
        )
        order = np.argsort(keys)
        return np.append(keys[order], 1 << 62), np.append(
            decode_impacts(entries)[matched[order]], 0
        )

    def _exact_scores(
        self,
        queries: np.ndarray,
        documents: np.ndarray,
        keys: np.ndarray,
        impacts: np.ndarray,
    ) -> np.ndarray:
        self.rescored += len(queries)
        scores = np.zeros(len(queries), np.int64)
        pair_offsets = arrays.lengths_to_offsets(np.diff(self._offsets)[queries])
        for start, end in arrays.iter_chunk_ranges(pair_offsets, _BATCH_LOOKUPS):
            pairs, terms = arrays.gather_list_indices(self._offsets, queries[start:end])
            lookup_keys = documents[start:end][pairs] << 32 | self._terms[terms]
            indices = np.searchsorted(keys, lookup_keys)
            term_scores = (
                self._weights[terms] * impacts[indices] * (keys[indices] == lookup_keys)
            )
            scores[start:end] = np.add.reduceat(
                term_scores, pair_offsets[start:end] - pair_offsets[start]
            )
        return scores

    def _admit(
        self, queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        scores = np.hstack([self._scores[queries], scores])
        doc_ids = np.hstack([self._ids[queries], doc_ids])
        top_k = np.lexsort((doc_ids, -scores))[:, : self._scores.shape[1]]
        self._scores[queries] = np.take_along_axis(scores, top_k, axis=1)
        self._ids[queries] = np.take_along_axis(doc_ids, top_k, axis=1)


def _weight_query_terms(queries: DataFrame, index: SearchIndex) -> DataFrame:
    """Return each query's distinct positive-weight terms, with weights scaled by term frequency."""

    def extract_term_lists(texts: Texts) -> pa.ListArray:
        terms = extract_terms(texts)
        return arrays.to_list_array(
            terms.offsets, terms.spellings.to_arrow().cast(pa.binary())
        )

    term = F.explode(
        make_text_udf(extract_term_lists, "array<binary>")(F.col("text"))
    ).alias("term")
    term_counts = queries.select("query", term).groupBy("query", "term").count()
    matched = term_counts.join(index.weights.filter(F.col("weight") > 0), "term")
    return matched.select(
        "query", "term", (F.col("weight") * F.col("count")).alias("weight")
    )


def _search_entries(
    batches: Iterator[pa.RecordBatch], block: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    collector = TopKCollector(block.value, k)
    for entries in batches:
        collector.consider(entries)
    yield collector.hits()
