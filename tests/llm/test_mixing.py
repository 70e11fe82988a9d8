import random
from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force, made_up
from tests.support.compare import collect_rows
from tidegauge.llm import mixing, queries
from tidegauge.llm.frames import uniform


def make_documents_df(spark, rows):
    return made_up.with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, source string, n long")
    )


def group_by_source(rows: list[dict]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def reference_copy_counts(rows: list[dict], target: float) -> dict:
    """Return copies per document for one source: full epochs plus a size-weighted Pareto sample."""
    epochs, remainder = divmod(target, sum(row["size"] for row in rows) or 1)
    sum_sq = sum(row["size"] ** 2 for row in rows)
    copies = {row["doc_id"]: epochs for row in rows}

    def pareto_rank(row):
        inclusion_prob = min(remainder * row["size"] / sum_sq, 1)
        return (
            row["chance"] / (1 - row["chance"]) * (1 - inclusion_prob) / inclusion_prob
        )

    cumulative_size = 0
    for row in sorted(
        (row for row in rows if row["size"] and remainder), key=pareto_rank
    ):
        copies[row["doc_id"]] += cumulative_size + row["size"] / 2 <= remainder
        cumulative_size += row["size"]
    return copies


def test_targets_and_copy_counts_match_sort_based_reference(spark):
    rng = random.Random(5)
    weights = {"hot": 3, "b": 0.5, "tiny": 4, None: 1, "unwanted": 0, "blank": 2}
    sources = rng.choices(list(weights), [40, 20, 1, 10, 5, 1], k=1500)
    rows = [
        (
            key,
            source,
            None if source == "blank" else int(rng.paretovariate(1.3) * 9) - 9,
        )
        for key, source in enumerate(sources)
    ]
    docs_df = make_documents_df(spark, rows)
    weight_fn = mixing.weights_by_name(weights)
    mixed = mixing.mix_sources(
        docs_df, weight_fn, F.col("n"), 1.2, 2.5, lambda size: size, seed=3
    )
    groups = group_by_source(
        collect_rows(mixed.withColumn("chance", uniform(F.lit(3), "doc_id")))
    )
    sizes = {
        source: sum(row["n"] or 0 for row in group) for source, group in groups.items()
    }
    for source, target in brute_force.compute_mix_targets(
        sizes, weights, 1.2, 2.5
    ).items():
        group = groups[source]
        assert all(row["target"] == pytest.approx(target) for row in group)
        assert {(row["source_size"], row["rank"]) for row in group} == {
            (sizes[source], "rank")
        }
        assert {row["doc_id"]: row["copies"] for row in group} == reference_copy_counts(
            group, target
        )


def test_upsamples_edge_case_texts_and_duplicate_rows_to_epoch_cap(spark):
    texts = [*made_up.EDGE_CASE_TEXTS, "a b", "a b", made_up.random_text(50_000, 1)]
    docs_df = made_up.documents(spark, texts, [*range(8), 9, 9, None])
    docs_df = docs_df.withColumn("source", F.lit("one"))
    size = mixing.word_count(F.col("text"))
    mixed = mixing.mix_sources(docs_df, mixing.round_robin_weights([1]), size, budget=5)
    sizes = [len(brute_force.tokenize_whitespace(text)) for text in texts]
    sampled_rows = mixing.explode_copies(mixed).select("size", "copy").collect()
    assert sorted(sampled_rows) == sorted(
        (size, copy) for size in sizes for copy in (0, 1)
    )


def test_empty_input_returns_no_rows(spark):
    mixed = mixing.mix_sources(
        make_documents_df(spark, []), mixing.round_robin_weights([1]), F.col("n")
    )
    assert mixed.collect() == []


def test_query_meets_targets_and_is_deterministic(spark, data_dir, sql):
    result = made_up.collect_by_key(queries.source_mix(spark, data_dir))
    assert result == made_up.collect_by_key(queries.source_mix(spark, data_dir))
    groups = group_by_source(
        [row | result[row["doc_id"]] for row in sql("FROM documents")]
    )
    sources = sorted(groups, key=lambda source: (source is None, source))
    sizes = {
        source: sum(
            len(brute_force.tokenize_whitespace(row["text"])) for row in groups[source]
        )
        for source in sources
    }
    targets = brute_force.compute_mix_targets(
        sizes, dict(zip(sources, cycle([3, 1, 2]))), 1.5, 2
    )
    for source, group in groups.items():
        assert all(row["target"] == pytest.approx(targets[source]) for row in group)
        assert all(row["source_size"] == sizes[source] for row in group)
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in group)
        abs_error = abs(sum(row["taken"] for row in group) - targets[source])
        assert abs_error <= max(row["size"] for row in group) / 2
