"""Distributed connected components for graphs of any size.

Iterations alternate the two steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014), with a union-find over each batch of edges in place of the small-star step. The edge
count never grows, and every iteration is materialized, so losing an executor costs at most one
iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.arrays import union_components, rebatch_by_key
from tidegauge.scratch import ScratchWorkspace

EDGE_SCHEMA = "node long, root long"

_BATCH_BYTES = 16 << 20


def connected_components(edges: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
    """Map each node in the (``node``, ``root``) edges to the smallest node in its component.

    Edges are undirected. The smallest node of each component is omitted from the output.
    """
    edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    ).filter(F.col("node") != F.col("root"))
    # Edges often come from a Python UDF; chaining another would double the workers per task.
    edges = workspace.store(edges)
    while True:
        # Contract before the shuffle so each node keys one edge per batch, whatever its degree.
        by_node = edges.mapInArrow(_contract_edges, EDGE_SCHEMA).repartition("node")
        star_edges = workspace.store(
            by_node.sortWithinPartitions("node").mapInArrow(
                _contract_by_node, EDGE_SCHEMA
            )
        )
        unconverged_df = workspace.store(_find_unconverged_nodes(star_edges))
        if unconverged_df.isEmpty():
            return star_edges.groupBy("node").agg(F.min("root").alias("root"))
        edges = star_edges.join(unconverged_df, "root", "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root, whose index is given by ``labels``."""
    is_non_root = labels != np.arange(len(labels))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[labels[is_non_root]]}
    )


def _contract_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _contract_edges(rebatch_by_key(batches, "node", _BATCH_BYTES))


def _contract_edges(
    batches: Iterator[pa.RecordBatch | pa.Table],
) -> Iterator[pa.RecordBatch]:
    for edges in batches:
        endpoints = np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()])
        nodes, (left, right) = np.unique(endpoints, return_inverse=True)
        yield build_star_edges(
            nodes, union_components(np.arange(len(nodes)), left, right)
        )


def _find_unconverged_nodes(star_edges: DataFrame) -> DataFrame:
    """Return the lowest root of each node that has several roots or is both a child and a root."""
    endpoints = star_edges.select(
        F.explode(F.array("node", "root")).alias("end"), "root"
    )
    root_bounds = endpoints.groupBy("end").agg(
        F.min("root").alias("lowest"), F.max("root").alias("top")
    )
    return root_bounds.filter(F.col("lowest") < F.col("top")).select(
        F.col("end").alias("root"), "lowest"
    )
