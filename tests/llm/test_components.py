import random

from tests.llm import brute_force
from tidegauge.llm.components import EDGE_SCHEMA, connected_components
from tidegauge.scratch import ScratchWorkspace
from tidegauge.session import scoped_settings


def test_resolves_chains_stars_and_self_loops_across_partitions(spark):
    chain = random.Random(1).sample(range(-100, 100), 120)
    star = [(500, leaf) for leaf in range(300, 400)]
    edges = [*zip(chain, chain[1:], strict=False), *star, *star, (700, 700), (801, 800)]
    roots = brute_force.smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame([*edges, (None, 3)], EDGE_SCHEMA)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with scoped_settings(spark, no_coalesce_conf), ScratchWorkspace(
        spark, "test"
    ) as workspace:
        result = connected_components(edges_df, workspace).collect()
    assert sorted(result) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_high_degree_node_does_not_skew_partition_key(spark, monkeypatch):
    edges_df = spark.range(30_000).selectExpr("50000L AS node", "id AS root")
    max_key_counts = []
    original_repartition = type(edges_df).repartition

    def repartition_spy(df, key):
        max_key_counts.append(df.groupBy(key).count().agg({"count": "max"}).first()[0])
        return original_repartition(df, key)

    monkeypatch.setattr(type(edges_df), "repartition", repartition_spy)
    with ScratchWorkspace(spark, "test") as workspace:
        assert (
            connected_components(edges_df, workspace).filter("root = 0").count()
            == 30_000
        )
    assert max(max_key_counts) < 100
