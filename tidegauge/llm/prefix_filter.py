"""Exact prefix filter that separates texts that share boilerplate but cannot be near duplicates.

The overlap of two similar sets is too large to fit within their most frequent shingles, so they
must share one of the remaining shingles, their *prefixes* (Chaudhuri, Ganti and Kaushik, ICDE
2006). Texts are hash-partitioned into packs, and each pack emits a shingle only once, regardless of
how many of its texts contain it.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tidegauge.llm import arrays
from tidegauge.llm.odd_sketch import hash_shingles
from tidegauge.llm.texts import Texts
from tidegauge.scratch import ScratchWorkspace


def assign_prefix_buckets(
    texts: DataFrame, similarity: float, width: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Return ``(node, bucket)`` rows that connect all texts meeting the similarity threshold.

    ``texts`` has the columns ``node``, ``text`` and ``load`` (the fraction of a pack it occupies).
    """
    num_packs = max(math.ceil(texts.agg(F.sum("load")).first()[0] or 0), 1)

    def group_by_pack() -> GroupedData:
        pack_id = F.pmod(F.xxhash64("node"), F.lit(num_packs))
        return (
            texts.select(pack_id, "node", "text")
            .toDF("pack", "node", "text")
            .groupBy("pack")
        )

    def count_shingles(pack: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            _flatten_shingles(pack, width)[1], return_counts=True
        )
        pack_ids = np.full(len(counts), pack["pack"][0].as_py())
        return pa.table({"pack": pack_ids, "shingle": shingles, "count": counts})

    def assign_buckets(pack: pa.Table, totals: pa.Table) -> pa.Table:
        text_indices, shingles = _find_shared_prefixes(
            *_flatten_shingles(pack, width), totals, similarity
        )
        return _spanning_memberships(pack["node"].to_numpy(), text_indices, shingles)

    pack_counts = group_by_pack().applyInArrow(
        count_shingles, "pack long, shingle long, count long"
    )
    totals = pack_counts.groupBy("shingle").agg(F.sum("count").alias("total"))
    shared = pack_counts.join(
        workspace.store(totals.filter(F.col("total") > 1)), "shingle"
    )
    return (
        group_by_pack()
        .cogroup(shared.groupBy("pack"))
        .applyInArrow(assign_buckets, "node long, bucket long")
    )


def _flatten_shingles(pack: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    sets = hash_shingles(Texts.of(pack["text"]), width)
    return np.array([len(shingles) for shingles in sets]), np.concatenate(sets).view(
        np.int64
    )


def _find_shared_prefixes(
    sizes: np.ndarray, shingles: np.ndarray, totals: pa.Table, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and shingle of each prefix entry that also occurs in another text."""
    ranked = totals.sort_by([("total", "descending"), ("shingle", "ascending")])
    shingles_by_frequency = np.asarray(ranked["shingle"], np.int64)
    ranks = arrays.lookup_indices(shingles_by_frequency, shingles)
    entries = np.sort(
        (np.repeat(np.arange(len(sizes)), sizes) << 32 | ranks)[ranks >= 0]
    )
    text_indices = entries >> 32
    positions = np.arange(1, len(entries) + 1) - np.searchsorted(
        text_indices, text_indices
    )
    in_prefix = positions >= np.floor(similarity * sizes[text_indices])
    return (
        text_indices[in_prefix],
        shingles_by_frequency[entries[in_prefix] & 0xFFFFFFFF],
    )


def _spanning_memberships(
    nodes: np.ndarray, text_indices: np.ndarray, shingles: np.ndarray
) -> pa.Table:
    """Reduce memberships to one per text and one per shingle, preserving connected components."""
    buckets, bucket_indices = np.unique(shingles, return_inverse=True)
    text_vertices = len(buckets) + text_indices
    labels = arrays.union_components(
        np.arange(len(buckets) + len(nodes)), bucket_indices, text_vertices
    )
    representatives = np.empty(len(buckets), np.int64)
    linked_texts = arrays.distinct(text_indices)
    representatives[bucket_indices] = text_indices
    return pa.table(
        {
            "node": nodes[np.append(representatives, linked_texts)],
            "bucket": np.append(buckets, buckets[labels[len(buckets) + linked_texts]]),
        }
    )
