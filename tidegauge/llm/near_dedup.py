"""Near-duplicate text detection using MinHash LSH and odd sketches, with exact verification.

1. Sketch every text and keep one representative document per distinct shingle set.
2. Treat documents that share a band as candidates and filter them by odd sketch distance. Keep
   only enough edges to connect them into candidate components (the ``family`` column).
3. Send each candidate component to one task and verify its edges on the full shingle sets.

No step materializes all pairs in a group. Documents in a band bucket too large for one task are
grouped by an exact prefix filter instead, which separates those that only share boilerplate. A
candidate component too large for one task is verified in blocks that share a few anchor documents.
Documents left outside its largest verified component are then compared with all members, in tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.llm import arrays
from tidegauge.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from tidegauge.llm.frames import tiled, uniform, unwrap_rows, wrap_rows
from tidegauge.llm.odd_sketch import (
    SKETCH_SCHEMA,
    Sketcher,
    hamming_distance,
    hash_shingles,
)
from tidegauge.llm.prefix_filter import assign_prefix_buckets
from tidegauge.llm.texts import Texts, make_text_udf
from tidegauge.scratch import ScratchWorkspace, materialize

_ANCHORS = 16
_BLOCK_BYTES = 4 << 20
_BATCH_BYTES = 1 << 19


def find_near_duplicates(
    documents: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss: float = 1e-6,
    block_size: int = 1024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer key, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Two documents match if the
    Jaccard similarity of their shingles is at least ``similarity``. A component's id is its
    smallest key, and that document is kept. There are no false positives; a pair exactly at the
    threshold is missed with probability at most twice ``miss``. ``block_size`` is the number of
    documents compared at a time and does not affect the result.

    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank texts have no
    shingles, and rows with a null key get a null component. Neither matches anything, and both are
    kept. Rows that share a key, including duplicate rows, count as one document and are each
    returned with its component. Texts are never truncated, other columns are ignored, and empty
    input produces empty output.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    sketcher = Sketcher.for_similarity(similarity, shingle_words, miss)
    judge = _Judge(sketcher, Fraction(similarity).limit_denominator(1_000_000))
    node = F.col("node")
    texts = documents.select(
        named(key).cast("long").alias("node"), named(text).cast("string").alias("text")
    )
    sketch = make_text_udf(sketcher.sketch, SKETCH_SCHEMA, _BATCH_BYTES)(F.col("text"))
    with ScratchWorkspace(documents.sparkSession, "near-duplicates") as work:
        sketches = work.store(
            texts.select(node, sketch.alias("sketch")).select(node, "sketch.*")
        )
        valid_sketches = sketches.filter(node.isNotNull() & (F.col("n_shingles") > 0))
        representatives = work.store(_distinct_sketches(valid_sketches))
        duplicate_roots = work.store(
            representatives.filter("is_copied").select(
                "fingerprint", node.alias("root")
            )
        )
        duplicate_edges = valid_sketches.join(duplicate_roots, "fingerprint").select(
            "node", "root"
        )

        candidate_edges = _candidate_edges(
            representatives, texts, judge, block_size, work
        )
        candidate_components = connected_components(candidate_edges, work)
        members = work.store(
            _group_members(candidate_components).join(
                representatives.select("node", "parities"), "node"
            )
        )
        members = work.store(texts.join(members, "node"))
        verified_edges = _confirmed_links(members, judge, block_size, work)

        roots = connected_components(duplicate_edges.unionByName(verified_edges), work)
        result = sketches.join(roots, "node", "left").select(
            node.alias(key),
            "n_shingles",
            F.coalesce("root", "node").alias("component_id"),
            F.col("root").isNull().alias("kept"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, key: str = "doc_id", **options
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns.

    Rows that share a key are deduplicated. All rows with a null key are kept.
    """
    components = find_near_duplicates(documents, key=key, **options).dropna(subset=key)
    key_summary = components.groupBy(named(key).alias("node")).agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_keys = materialize(
        key_summary.filter(~F.col("kept") | (F.col("rows") > 1)), "duplicates"
    )
    rows = wrap_rows(documents, node=named(key).cast("long"))
    result = rows.join(duplicate_keys, "node", "left_anti")
    repeated_keys = duplicate_keys.filter("kept")
    if not repeated_keys.isEmpty():
        min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        result = result.unionByName(
            rows.join(repeated_keys, "node", "left_semi")
            .groupBy("node")
            .agg(min_hash_row)
        )
    return unwrap_rows(result)


def _distinct_sketches(sketches: DataFrame) -> DataFrame:
    """Keep the smallest node for each distinct shingle set.

    Duplicates have identical sketches, so partial aggregation combines them before the shuffle.
    """
    return sketches.groupBy("fingerprint", "bands", "parities").agg(
        F.min("node").alias("node"), (F.count("*") > 1).alias("is_copied")
    )


def _candidate_edges(
    representatives: DataFrame,
    texts: DataFrame,
    judge: "_Judge",
    block_size: int,
    work: ScratchWorkspace,
) -> DataFrame:
    """Return edges that connect all documents sharing a band and having similar sketches."""
    banded = representatives.select("node", F.explode("bands").alias("bucket"))
    collisions = work.store(_drop_singleton_buckets(banded, work))
    is_oversized = F.col("size") > block_size
    buckets = (
        collisions.filter(~is_oversized)
        .join(representatives, "node")
        .select("bucket", "node", "parities")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "node")
    )
    edges = buckets.mapInArrow(judge.link_by_sketch, EDGE_SCHEMA)
    oversized = collisions.filter(is_oversized)
    if oversized.isEmpty():
        return edges
    oversized = work.store(
        texts.join(work.store(oversized.select("node").distinct()), "node")
    )
    weighted = _with_block_weight(oversized, block_size)
    width = judge.sketcher.width
    prefixes = work.store(
        assign_prefix_buckets(weighted, float(judge.similarity), width, work)
    )
    return edges.unionByName(
        _drop_singleton_buckets(prefixes, work).select("node", "root")
    )


def _drop_singleton_buckets(rows: DataFrame, work: ScratchWorkspace) -> DataFrame:
    """Drop single-row buckets and add each bucket's ``size`` and smallest node as ``root``."""
    sizes = rows.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("root")
    )
    return rows.join(work.store(sizes.filter(F.col("size") > 1)), "bucket")


def _with_block_weight(texts: DataFrame, block_size: int) -> DataFrame:
    """Add ``load``: each text's fraction of a block by bytes or row count, whichever is larger."""
    byte_fraction = F.least(
        F.coalesce(F.octet_length("text"), F.lit(0)) / _BLOCK_BYTES, F.lit(1.0)
    )
    return texts.withColumn("load", F.greatest(byte_fraction, F.lit(1 / block_size)))


def _group_members(components: DataFrame) -> DataFrame:
    roots = components.select("root").distinct().withColumn("node", F.col("root"))
    return components.unionByName(roots).withColumnRenamed("root", "family")


def _confirmed_links(
    members: DataFrame, judge: "_Judge", block_size: int, work: ScratchWorkspace
) -> DataFrame:
    """Return enough verified edges to connect all true matches within each candidate component."""
    members = _with_block_weight(members, block_size)
    sizes = members.groupBy("family").agg(
        F.ceil(F.sum("load")).alias("blocks"), F.count("*").alias("size")
    )
    oversized = work.store(sizes.filter(F.col("blocks") > 1))

    n_blocks = F.coalesce("blocks", F.lit(1))
    is_anchor = F.coalesce(uniform("node") * F.col("size") < _ANCHORS, F.lit(False))
    hashed_block = F.array(F.pmod(F.xxhash64("node"), n_blocks))
    block = F.explode(
        F.when(is_anchor, F.sequence(F.lit(0), n_blocks - 1)).otherwise(hashed_block)
    )
    block_members = members.join(oversized, "family", "left").withColumn("block", block)
    role_columns = {
        "root": F.col("node"),
        "is_probe": F.lit(True),
        "is_anchor": is_anchor,
    }
    block_edges = judge.confirm(
        block_members.withColumns(
            {"tile": F.xxhash64("family", "block"), **role_columns}
        )
    )
    if oversized.isEmpty():
        return block_edges

    block_edges = work.store(block_edges)
    roots = block_edges.groupBy("node").agg(F.min("root").alias("root"))
    labelled = members.join(oversized, "family", "left_semi").join(
        roots, "node", "left"
    )
    labelled = work.store(labelled.withColumn("root", F.coalesce("root", "node")))
    component_sizes = labelled.groupBy("family", "root").count()
    largest_components = component_sizes.groupBy("family").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    unmatched = labelled.join(
        work.store(largest_components), ["family", "root"], "left_anti"
    )
    comparison_rows = unmatched.withColumn("is_probe", F.lit(True)).unionByName(
        labelled.withColumn("is_probe", F.lit(False))
    )
    tiles = tiled(comparison_rows, ["family"], "node", work).withColumn(
        "is_anchor", F.lit(False)
    )
    return block_edges.unionByName(judge.confirm(tiles))


@dataclass(frozen=True)
class _Judge:
    """Compares documents within a task, skipping pairs that are already connected."""

    sketcher: Sketcher
    similarity: Fraction

    def link_by_sketch(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Connect similar sketches within each bucket, comparing rows at increasing offsets."""
        for rows in arrays.rebatch_by_key(batches, "bucket", 4 * _BATCH_BYTES):
            nodes, node_idx = np.unique(rows["node"].to_numpy(), return_inverse=True)
            parities = arrays.flatten_lists(rows["parities"]).reshape(rows.num_rows, -1)
            bounds = arrays.run_offsets(rows["bucket"].to_numpy())
            bucket_ends = bounds[arrays.offsets_to_parent_indices(bounds) + 1]
            labels = np.arange(len(nodes))
            active = np.arange(rows.num_rows)
            for offset in count(1):
                active = active[active + offset < bucket_ends[active]]
                if not len(active):
                    break
                left = active[
                    labels[node_idx[active]] != labels[node_idx[active + offset]]
                ]
                left = left[self._are_close(parities[left], parities[left + offset])]
                labels = arrays.union_components(
                    labels, node_idx[left], node_idx[left + offset]
                )
            yield build_star_edges(nodes, labels)

    def confirm(self, tiles: DataFrame) -> DataFrame:
        """Verify each tile's probes against its non-probe rows, or each other if there are none.

        Rows that share a ``root`` are already connected. Edges point to an anchor where possible.
        """
        sort_keys = ["tile", F.desc("is_probe"), F.desc("is_anchor"), "node"]
        rows = tiles.select(
            "tile", "is_probe", "is_anchor", "node", "root", "parities", "text"
        )
        return (
            rows.repartition("tile")
            .sortWithinPartitions(sort_keys)
            .mapInArrow(self._link, EDGE_SCHEMA)
        )

    def _are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return hamming_distance(left, right) <= self.sketcher.max_differing_bits

    def _link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.rebatch_by_key(batches, "tile", 2 * _BATCH_BYTES):
            shingle_sets = hash_shingles(Texts.of(rows["text"]), self.sketcher.width)
            parities = arrays.flatten_lists(rows["parities"]).reshape(rows.num_rows, -1)
            roots, is_probe = rows["root"].to_numpy(), rows["is_probe"].to_numpy()
            labels = [
                i
                + self._label(
                    shingle_sets[i:j], parities[i:j], roots[i:j], is_probe[i:j].sum()
                )
                for i, j in pairwise(arrays.run_offsets(rows["tile"].to_numpy()))
            ]
            yield build_star_edges(rows["node"].to_numpy(), np.concatenate(labels))

    def _label(
        self,
        shingle_sets: list[np.ndarray],
        parities: np.ndarray,
        roots: np.ndarray,
        n_probes: int,
    ) -> np.ndarray:
        """Label each row of a tile with the index of the first row in its connected component."""
        _, first_idx, inverse = np.unique(roots, return_index=True, return_inverse=True)
        labels = first_idx[inverse]
        overlaps = _SetOverlaps(shingle_sets)
        numerator, denominator = self.similarity.as_integer_ratio()
        for row in range(n_probes):
            start = row + 1 if n_probes == len(shingle_sets) else n_probes
            candidates = start + np.flatnonzero(labels[start:] != labels[row])
            candidates = candidates[
                self._are_close(parities[candidates], parities[row])
            ]
            if not len(candidates):
                continue
            intersection_sizes, union_sizes = overlaps.between(row, candidates)
            matches = candidates[
                intersection_sizes * denominator >= union_sizes * numerator
            ]
            if len(matches):
                labels = arrays.union_components(
                    labels, np.full_like(matches, row), matches
                )
        return labels


class _SetOverlaps:
    """Computes exact intersection and union sizes between sets.

    Each set is stored as its symmetric difference from the elements found in most sets. This
    preserves pairwise differences and is compact for near-duplicates.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self._sizes = np.array([len(elements) for elements in sets])
        codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
        is_majority = np.bincount(codes) * 2 > len(sets)
        majority_codes = np.flatnonzero(is_majority)
        self._marked = np.zeros(len(is_majority), bool)
        deltas = [
            np.setxor1d(codes[start:end], majority_codes, assume_unique=True)
            for start, end in pairwise(arrays.lengths_to_offsets(self._sizes))
        ]
        self._changes = np.concatenate(deltas)
        self._offsets = arrays.lengths_to_offsets([len(delta) for delta in deltas])

    def between(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probe_delta = self._changes[self._offsets[probe] : self._offsets[probe + 1]]
        parent_idx, value_idx = arrays.gather_list_indices(self._offsets, candidates)
        self._marked[probe_delta] = True
        n_shared = np.bincount(
            parent_idx[self._marked[self._changes[value_idx]]],
            minlength=len(candidates),
        )
        self._marked[probe_delta] = False
        n_differing = (
            len(probe_delta)
            + self._offsets[candidates + 1]
            - self._offsets[candidates]
            - 2 * n_shared
        )
        total = self._sizes[probe] + self._sizes[candidates]
        return (total - n_differing) // 2, np.maximum((total + n_differing) // 2, 1)
