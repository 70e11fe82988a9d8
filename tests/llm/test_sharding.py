import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force, made_up
from tests.support.compare import assert_same_rows, collect_rows, collect_values
from tidegauge.llm import queries
from tidegauge.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from tidegauge.session import scoped_settings


def assert_contiguous_slots(rows: list[dict]) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
    ]
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    expected = [brute_force.jump_hash(key, shards) for key in keys]
    assert collect_values(df, jump_hash(F.col("key"), shards)) == expected


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    target_shards = collect_values(
        find_moved_rows(spark.range(18_000), 8, 9, key="id"), "new_shard"
    )
    assert set(target_shards) == {8}
    assert len(target_shards) == pytest.approx(2000, rel=0.08)


def test_edge_cases_duplicates_and_hot_keys_get_contiguous_slots(spark, tmp_path):
    texts = [*made_up.EDGE_CASE_TEXTS, *["same"] * 4, *made_up.words(200, 1)]
    keys = [*range(len(made_up.EDGE_CASE_TEXTS)), None, None, 50, 50, *[77] * 200]
    sharded_df = assign_shards(
        made_up.documents(spark, texts, keys), 3, spread_by=["text"]
    )
    rows = collect_rows(sharded_df)
    assert_contiguous_slots(rows)
    assert sorted(map(str, texts)) == sorted(str(row["text"]) for row in rows)
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == len(set(keys))
    assert {(row["block"], row["c`d"]) for row in rows} == {("block", "c`d")}

    output_df = sharded_df.select("doc_id", "text", "slot", "shard")
    write_shards(output_df, str(tmp_path / "shards"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "shards")), output_df)


@pytest.mark.parametrize("hot_key", [7, None])
def test_splitting_hot_key_across_tasks_preserves_slots(spark, monkeypatch, hot_key):
    keys = [*range(2000), *[hot_key] * 1000]
    documents = made_up.documents(spark, ["same"] * len(keys), keys)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": "false",
    }
    with scoped_settings(spark, shuffle_conf):
        rows = collect_rows(
            assign_shards(documents, 3).withColumn("task", F.spark_partition_id())
        )
    assert_contiguous_slots(rows)
    assert Counter(row["doc_id"] for row in rows) == Counter(keys)
    assert max(Counter(row["task"] for row in rows).values()) < len(keys) / 6

    monkeypatch.setattr("tidegauge.llm.sharding._CROWDING", len(keys))
    unsplit_rows = (
        assign_shards(documents, 3).select("shard", "slot", "doc_id").collect()
    )
    assert sorted((row["shard"], row["slot"], row["doc_id"]) for row in rows) == sorted(
        unsplit_rows
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(made_up.documents(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="shards"):
        assign_shards(made_up.documents(spark, []), 0)


def test_query_assigns_every_document_to_a_shard(spark, data_dir, corpus):
    sharded_df = queries.document_shards(spark, data_dir)
    rows = made_up.collect_by_key(
        sharded_df.withColumn("hash", F.xxhash64(F.col("doc_id").cast("string")))
    )
    assert rows.keys() == corpus.keys()
    assert_contiguous_slots(list(rows.values()))
    for key, row in rows.items():
        data = (corpus[key] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert row["law"] == "key"
        assert row["shard"] == brute_force.jump_hash(row["hash"], 8)
        assert row["grown_shard"] == brute_force.jump_hash(row["hash"], 9)
