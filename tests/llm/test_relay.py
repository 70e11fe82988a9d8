import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tidegauge.llm.relay import ShuffleRouter, unpack_bundles

MESSAGE_SCHEMA = pa.schema({"to": pa.int64(), "sender": pa.int64()})


@pytest.mark.parametrize(
    ("stations", "fan_out", "hops"),
    [(1, 2, 1), (9, 9, 1), (10, 9, 2), (27, 3, 3), (50, 4, 3)],
)
def test_all_to_all_routing_bounds_fan_out_and_partition_size(stations, fan_out, hops):
    router = ShuffleRouter(stations, fan_out)
    partition_ids = list(range(stations))
    assert router.hops == hops
    batches = {
        x: pa.record_batch([partition_ids, [x] * stations], schema=MESSAGE_SCHEMA)
        for x in partition_ids
    }
    for hop in range(1, hops + 1):
        outgoing = [
            router.bundled(records, sender, hop) for sender, records in batches.items()
        ]
        assert max(map(len, outgoing)) <= fan_out
        bundles = pa.concat_tables(outgoing)
        batches = {
            partition_id: unpack_bundles(
                bundles.filter(pc.field("station") == partition_id), MESSAGE_SCHEMA
            )
            for partition_id in np.unique(bundles["station"]).tolist()
        }
        assert max(map(len, batches.values())) <= 2 * stations
    assert sorted(batches) == partition_ids
    for partition_id, records in batches.items():
        assert set(records["to"].to_pylist()) == {partition_id}
        assert sorted(records["sender"].to_pylist()) == partition_ids


def test_empty_batch_round_trips():
    empty_batch = pa.RecordBatch.from_pylist([], MESSAGE_SCHEMA)
    assert (
        unpack_bundles(ShuffleRouter(5, 2).bundled(empty_batch, 3), MESSAGE_SCHEMA)
        == empty_batch
    )


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        ShuffleRouter(5, 1)
