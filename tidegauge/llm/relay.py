"""Multi-hop shuffle that routes many small records between logical nodes as a few large rows.

Records from one node to another are batched into one compressed *bundle*. An all-to-all exchange
would need a quadratic number of bundles, so each node sends to at most ``fan_out`` nodes, which
repartition the records and forward them. As in a radix sort, each hop resolves one digit of the
destination. A hop is one Spark shuffle, and a node is one of its groups, keyed by ``station``.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tidegauge.llm import arrays

BUNDLE_SCHEMA = "station long, size long, bundle binary"

_NODES_PER_TASK = 4


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records by their ``to`` column among ``stations`` nodes, numbered from 0."""

    stations: int
    fan_out: int

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @property
    def hops(self) -> int:
        """The number of shuffles needed to reach any node."""
        return next(x for x in itertools.count(1) if self.fan_out**x >= self.stations)

    def bundled(self, records: pa.RecordBatch, sender: int, hop: int = 1) -> pa.Table:
        """Pack a node's records into ``BUNDLE_SCHEMA`` rows, one per next-hop node."""
        stride = math.ceil(self.stations ** (1 / self.hops) - 1e-9) ** (self.hops - hop)
        next_nodes = (
            records["to"].to_numpy().astype(np.int64) // stride * stride
            + sender % stride
        )
        order = np.argsort(next_nodes, kind="stable")
        records, offsets = records.take(order), arrays.run_offsets(next_nodes[order])
        buffers = [
            records[start:end].serialize() for start, end in itertools.pairwise(offsets)
        ]
        compressed = [pa.compress(buffer, "zstd", asbytes=True) for buffer in buffers]
        return pa.table(
            {
                "station": next_nodes[order[offsets[:-1]]],
                "size": pa.array([buffer.size for buffer in buffers], pa.int64()),
                "bundle": pa.array(compressed, pa.binary()),
            }
        )

    def delivered(self, bundles: DataFrame, schema: pa.Schema) -> GroupedData:
        """Route bundles through the remaining hops and group them by destination."""
        for hop in range(2, self.hops + 1):
            bundles = self._passed_on(bundles, schema, hop)
        return self.grouped(bundles)

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group rows by ``station``, scaling the partition count to bound the load per task."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, math.ceil(self.stations / _NODES_PER_TASK))
        return df.repartition(num_partitions, "station").groupBy("station")

    def _passed_on(self, bundles: DataFrame, schema: pa.Schema, hop: int) -> DataFrame:
        def forward_bundles(group: pa.Table) -> pa.Table:
            return self.bundled(unpack_bundles(group, schema), get_node_id(group), hop)

        return self.grouped(bundles).applyInArrow(forward_bundles, BUNDLE_SCHEMA)


def get_node_id(group: pa.Table) -> int:
    """Return the id of the node that received a group of rows."""
    return group["station"][0].as_py()


def unpack_bundles(bundles: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    """Decompress a node's bundles into one record batch. Record order is not guaranteed."""
    batches = [
        pa.ipc.read_record_batch(
            pa.decompress(bundle.as_buffer(), size, "zstd"), schema
        )
        for bundle, size in zip(
            bundles["bundle"], bundles["size"].to_pylist(), strict=True
        )
    ]
    return (
        pa.concat_batches(batches)
        if batches
        else pa.RecordBatch.from_pylist([], schema)
    )
