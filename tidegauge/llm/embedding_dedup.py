"""Cluster near-duplicate embeddings using an inverted multi-index.

Identical vectors are deduplicated first. Each remaining *point* is assigned to its nearest cell and
probes as many of the next nearest as the target recall requires. Neighbouring cells form a region,
and a point is shuffled once to each region it probes, along with its list of cells there. Spark
groups probe and index rows into tiles of bounded size, where exact cosine similarities are computed
per cell. A tile emits a match count per point and enough edges to connect them, never all pairs.

A *dense cluster* (the ``crowd`` column) is a group of near duplicates too large for one block. Its
points lie within half the threshold angle of one centre, so they all match each other. They are
counted directly and compared only with points outside the cluster.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.llm import arrays
from tidegauge.llm.components import connected_components
from tidegauge.llm.frames import tiled, uniform
from tidegauge.llm.multi_index import (
    MultiIndex,
    find_dense_centres,
    find_farthest_neighbours,
    perturb_to_cosine,
    normalize_rows,
)
from tidegauge.scratch import ScratchWorkspace, materialize

_MATCH_SCHEMA = "point long, node long, root long, links long"
_ASSIGNMENT_TYPE = (
    "struct<visits: array<struct<cell: long, region: long>>, crowd: long>"
)

_NO_DENSE_CLUSTER = -1
_MIN_DENSE_CLUSTER_NEIGHBOURS = 4
_MIN_CODEWORDS = 8
_SAMPLE_PER_CODEWORD = 8
_CALIBRATION_QUERIES = 2000
_BATCH_ROWS = 2048
_TILE_VALUES = 1 << 22


def find_similar_vectors(
    embeddings: DataFrame,
    cosine: float = 0.93,
    recall: float = 0.99,
    within: str | None = None,
    sample_size: int = 20_000,
    cell_size: int = 128,
    block_size: int = 1024,
    region_side: int = 16,
    tile_values: int = _TILE_VALUES,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each row's integer key with its ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors match if their double-precision cosine similarity is at least ``cosine`` and they
    have the same value in the ``within`` column. A component's id is its smallest key, and the row
    with that key is kept.

    One index is built per vector dimension, covering all rows of that dimension with about
    ``cell_size`` points per cell. The indexes are fitted on about ``sample_size`` vectors, or eight
    per codeword if a codebook needs more. The number of cells to probe is calibrated on the sample
    to reach ``recall``, both for pairs found by brute force and for pairs right at the threshold.
    There are no false positives. A region spans up to ``region_side`` cells per axis, each side of
    a tile holds about ``tile_values`` values, and points are compared in ``block_size`` by
    ``block_size`` blocks. These three parameters control task size and do not affect recall.

    Vectors that are null, empty, all zero, or contain a null or non-finite element match nothing
    and are kept, as are rows with a null key or a null in ``within``. Only vectors of the same
    dimension can match, and the ``cosine`` threshold is inclusive. Duplicate rows match each other.
    Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < cosine <= 1 and 0 < recall <= 1):
        raise ValueError("cosine and recall must be above 0 and at most 1")
    rows = _fingerprint_vectors(embeddings, key, vector, within)
    with ScratchWorkspace(embeddings.sparkSession, "similar-vectors") as workspace:
        points = workspace.store(_build_points(rows))
        assignment = _assign_cells(
            points, cosine, recall, sample_size, cell_size, block_size, region_side
        )
        assigned_df = points.withColumn("place", assignment).select(
            *points.columns, "place.*"
        )
        assigned_df = workspace.store(assigned_df.drop("fingerprint"))
        matcher = _CosineMatcher(cosine, block_size, tile_values)
        cell_matches_df = matcher.findings(
            *_build_probe_and_index_sides(assigned_df, workspace), workspace
        )
        matches_df = workspace.store(
            cell_matches_df.unionByName(
                _match_within_dense_clusters(assigned_df, workspace)
            )
        )

        match_counts_df = matches_df.groupBy("point").agg(F.sum("links").alias("links"))
        roots_df = connected_components(matches_df, workspace)
        summary_df = (
            points.join(match_counts_df, "point", "left")
            .join(roots_df, "node", "left")
            .select(
                "fingerprint",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "node").alias("root"),
            )
        )
        duplicates_df = workspace.store(summary_df.filter(F.col("n_links") > 0))
        component_id = F.coalesce("root", "node")
        result_df = rows.join(duplicates_df, "fingerprint", "left").select(
            F.col("node").alias(key),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("node")).alias("kept"),
        )
        return materialize(result_df, "similar-vectors")


def measure_recall(
    embeddings: DataFrame,
    result_df: DataFrame,
    cosine: float = 0.93,
    within: str | None = None,
    every: int = 50,
    block_size: int = 1024,
    key: str = "vec_id",
    vector: str = "embedding",
) -> float:
    """Estimate the recall of a ``find_similar_vectors`` result, or 1 if there are no true matches.

    Rows whose key is divisible by ``every`` are compared with all rows by tiled brute force.
    """
    rows = _fingerprint_vectors(embeddings, key, vector, within).dropna(
        subset="fingerprint"
    )
    single_cell_cols = {
        "region": F.lit(0),
        "cells": F.array(F.lit(0)),
        "home": F.lit(-1),
    }
    rows = rows.withColumns(
        {"point": F.col("node"), "copies": F.lit(1), **single_cell_cols}
    )
    # Set copies to 0 so that queries do not add to the counts of the rows they match.
    queries_df = rows.filter(F.col("node") % every == 0).withColumn("copies", F.lit(0))
    with ScratchWorkspace(embeddings.sparkSession, "vector-recall") as workspace:
        matches_df = _CosineMatcher(cosine, block_size, _TILE_VALUES).findings(
            queries_df, rows, workspace
        )
        total_matches = matches_df.agg(F.sum("links")).first()[0]
    expected_count = (total_matches or 0) - queries_df.count()
    found_count = (
        result_df.filter(named(key) % every == 0).agg(F.sum("n_links")).first()[0]
    )
    return found_count / expected_count if expected_count > 0 else 1.0


def _fingerprint_vectors(
    embeddings: DataFrame, key: str, vector: str, within: str | None
) -> DataFrame:
    """Compute a 128-bit ``fingerprint`` of each row's group and vector; null for invalid rows."""
    values = named(vector)
    node = named(key).cast("long")
    label = F.lit(0) if within is None else named(within)
    is_finite = F.forall(values, lambda x: F.abs(x.cast("double")) < math.inf)
    is_valid_vector = is_finite & F.exists(values, lambda x: x != 0)
    is_valid_row = is_valid_vector & label.isNotNull() & node.isNotNull()
    hashes = [
        F.xxhash64(F.lit(half), label, values).alias(half) for half in ("high", "low")
    ]
    return embeddings.select(
        node.alias("node"),
        F.struct(label.alias("label"), F.size(values).alias("length")).alias("space"),
        values.alias("vector"),
        F.when(is_valid_row, F.struct(*hashes)).alias("fingerprint"),
    )


def _build_points(rows: DataFrame) -> DataFrame:
    grouped = rows.dropna(subset="fingerprint").groupBy(
        "fingerprint", "space", "vector"
    )
    points = grouped.agg(F.min("node").alias("node"), F.count("*").alias("copies"))
    return points.withColumn("point", F.monotonically_increasing_id())


def _assign_cells(
    points: DataFrame,
    cosine: float,
    recall: float,
    sample_size: int,
    cell_size: int,
    block_size: int,
    region_side: int,
) -> Column:
    """Fit an index per dimension and return each point's dense cluster and cells, nearest first."""
    dim_col = F.col("space.length")
    sample_key = uniform("fingerprint")
    counts_df = (
        points.groupBy("space")
        .count()
        .groupBy(dim_col)
        .agg(F.sum("count"), F.max("count"))
    )
    dim_counts, assigners = counts_df.collect(), {}
    total_points = sum(count for _, count, _ in dim_counts)
    num_codewords = {
        dim: max(_MIN_CODEWORDS, math.isqrt(max_count // cell_size))
        for dim, _, max_count in dim_counts
    }
    sample_rates = {
        dim: max(
            sample_size / total_points,
            _SAMPLE_PER_CODEWORD * num_codewords[dim] / count,
        )
        for dim, count, _ in dim_counts
    }
    rate = F.from_json(F.lit(json.dumps(sample_rates)), "map<string, double>")[
        dim_col.cast("string")
    ]
    sample_table = (
        points.filter(sample_key < rate)
        .select(dim_col, sample_key.alias("chance"), "vector")
        .toArrow()
    )
    for dim, count, _ in dim_counts:
        sample = _to_normalized_matrix(
            sample_table.filter(pc.field("length") == dim).sort_by("chance")["vector"]
        )
        min_neighbours = max(
            _MIN_DENSE_CLUSTER_NEIGHBOURS, block_size * len(sample) / count
        )
        assigners[dim] = _fit_cell_assigner(
            sample, num_codewords[dim], region_side, cosine, recall, min_neighbours
        )

    def assign_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                vectors = batch.slice(start, _BATCH_ROWS)
                dims = pc.list_value_length(vectors).to_numpy()
                assignments = [
                    assigners[d](vectors.filter(dims == d))
                    for d in arrays.distinct(dims)
                ]
                yield pa.concat_arrays(assignments).take(
                    np.argsort(np.argsort(dims, kind="stable"))
                )

    return F.arrow_udf(assign_batches, _ASSIGNMENT_TYPE)(F.col("vector"))


def _fit_cell_assigner(
    sample: np.ndarray,
    num_codewords: int,
    region_side: int,
    cosine: float,
    recall: float,
    min_neighbours: float,
) -> Callable[[pa.Array], pa.StructArray]:
    """Fit the index for one dimension and calibrate the probe count to the target recall."""
    index = MultiIndex.fit(sample, num_codewords)
    queries = sample[:_CALIBRATION_QUERIES]
    num_probes = max(
        index.visits_for(*find_farthest_neighbours(queries, sample, cosine), recall),
        index.visits_for(queries, perturb_to_cosine(queries, cosine), recall),
    )
    # Cosine of half the threshold angle, plus a margin for floating-point error.
    cluster_threshold = math.sqrt((1 + cosine) / 2) + 1e-9
    centres = find_dense_centres(queries, sample, cluster_threshold, min_neighbours)

    def assign(batch: pa.Array) -> pa.StructArray:
        vectors = _to_normalized_matrix(batch)
        similarities = np.column_stack(
            [np.full(len(vectors), cluster_threshold), vectors @ centres.T]
        )
        cells = index.nearest_cells(vectors, num_probes).ravel()
        probes = arrays.to_struct_array(
            cell=cells, region=index.regions_of(cells, region_side)
        )
        probe_lists = arrays.to_list_array(
            np.arange(len(vectors) + 1) * num_probes, probes
        )
        return arrays.to_struct_array(
            visits=probe_lists, crowd=similarities.argmax(axis=1) + _NO_DENSE_CLUSTER
        )

    return assign


def _build_probe_and_index_sides(
    assigned_df: DataFrame, workspace: ScratchWorkspace
) -> tuple[DataFrame, DataFrame]:
    """Return probe and index rows, each with a ``region`` join key and its ``cells`` there.

    Each dense cluster within a region gets its own key. For any two cells, only points from the
    lower-numbered one probe the other, so each pair is compared once.
    """
    primary_cell, region, cells, cluster = map(
        F.col, ("home", "region", "cells", "crowd")
    )
    assigned_df = assigned_df.withColumn("home", F.col("visits")[0]["cell"])
    index_df = assigned_df.withColumns(
        {"region": F.col("visits")[0]["region"], "cells": F.array(primary_cell)}
    )
    dense_by_region = index_df.filter(cluster != _NO_DENSE_CLUSTER).groupBy(
        "space", "region"
    )
    cluster_cells_df = workspace.store(
        dense_by_region.agg(
            F.collect_set(F.struct(cluster, primary_cell)).alias("hosts")
        )
    )
    probed_clusters = F.filter(
        "hosts", lambda x: (x["crowd"] != cluster) & F.array_contains(cells, x["home"])
    )
    target_clusters = F.array_union(
        F.coalesce(probed_clusters["crowd"], F.array()),
        F.array(F.lit(_NO_DENSE_CLUSTER)),
    )
    probe_df = (
        assigned_df.withColumn(
            "visits", F.filter("visits", lambda probe: probe["cell"] >= primary_cell)
        )
        .withColumn("region", F.explode(F.array_distinct("visits.region")))
        .withColumn(
            "cells", F.filter("visits", lambda probe: probe["region"] == region)["cell"]
        )
        .join(cluster_cells_df, ["space", "region"], "left")
        .withColumn("crowd", F.explode(target_clusters))
    )
    join_key = F.struct(region, cluster)
    return probe_df.withColumn("region", join_key), index_df.withColumn(
        "region", join_key
    )


def _match_within_dense_clusters(
    assigned_df: DataFrame, workspace: ScratchWorkspace
) -> DataFrame:
    """Compute match counts and roots within each dense cluster without pairwise comparisons."""
    members_df = assigned_df.filter(F.col("crowd") != _NO_DENSE_CLUSTER)
    clusters_df = members_df.groupBy("space", "crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return members_df.join(workspace.store(clusters_df), ["space", "crowd"]).select(
        "point", "node", "root", (F.col("rows") - F.col("copies")).alias("links")
    )


@dataclass(frozen=True)
class _CosineMatcher:
    """Matches the probe and index rows of each cell by exact cosine similarity."""

    cosine: float
    block_size: int
    tile_values: int

    def findings(
        self, probe_df: DataFrame, index_df: DataFrame, workspace: ScratchWorkspace
    ) -> DataFrame:
        """Compare probe and index rows within each region and return match counts and roots."""
        columns = [
            "space",
            "region",
            "cells",
            "home",
            "point",
            "node",
            "copies",
            "vector",
        ]
        combined_df = probe_df.select(*columns, F.lit(True).alias("is_probe")).union(
            index_df.select(*columns, F.lit(False))
        )
        load = (F.col("space.length") + len(columns)) / self.tile_values
        tiled_df = tiled(
            combined_df.withColumn("load", load),
            ["space", "region"],
            "point",
            workspace,
        )
        by_tile = tiled_df.drop("load", "region").groupBy("tile", "space")
        return by_tile.applyInArrow(lambda tile: self._in_tile(tile), _MATCH_SCHEMA)

    def _in_tile(self, tile: pa.Table) -> pa.Table:
        """Return each matched row's match count and its smallest connected node in the tile."""
        tile = tile.sort_by("node")
        vectors = _to_normalized_matrix(tile["vector"])
        points, nodes, copies, primary_cells = (
            tile[name].to_numpy() for name in ("point", "node", "copies", "home")
        )
        match_counts = np.zeros(len(points), np.int64)
        labels = np.arange(len(points))
        for cell, probe_rows, index_rows in self._meetings(tile):
            is_match = vectors[probe_rows] @ vectors[index_rows].T >= self.cosine
            is_match &= (primary_cells[probe_rows, None] != cell) | (
                points[probe_rows, None] < points[index_rows]
            )
            left, right = np.nonzero(is_match)
            left, right = probe_rows[left], index_rows[right]
            np.add.at(match_counts, left, copies[right])
            np.add.at(match_counts, right, copies[left])
            labels = arrays.union_components(labels, left, right)
        matches = pa.table(
            {
                "point": points,
                "node": nodes,
                "root": nodes[labels],
                "links": match_counts,
            }
        )
        return matches.filter(match_counts > 0)

    def _meetings(self, tile: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (cell, probe rows, index rows) for every pair of blocks in each cell of a tile."""
        cells = arrays.flatten_lists(tile["cells"])
        order = np.argsort(cells, kind="stable")
        cells = cells[order]
        rows = np.asarray(pc.list_parent_indices(tile["cells"]))[order]
        is_probe = tile["is_probe"].to_numpy()
        starts = arrays.run_starts(cells)
        for cell, cell_rows in zip(
            cells[starts], np.split(rows, starts[1:]), strict=True
        ):
            sides = cell_rows[is_probe[cell_rows]], cell_rows[~is_probe[cell_rows]]
            for probe_rows, index_rows in product(*map(self._blocks, sides)):
                yield cell, probe_rows, index_rows

    def _blocks(self, rows: np.ndarray) -> list[np.ndarray]:
        return [
            rows[start:][: self.block_size]
            for start in range(0, len(rows), self.block_size)
        ]


def _to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of the same dimension to a matrix of L2-normalised rows."""
    return normalize_rows(arrays.flatten_lists(vectors).reshape(len(vectors), -1))
