import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force, made_up
from tests.support.compare import assert_same_rows, collect_values
from tidegauge.llm import embedding_dedup, queries
from tidegauge.llm.embedding_dedup import find_similar_vectors, measure_recall
from tidegauge.llm.multi_index import MultiIndex, perturb_to_cosine, normalize_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def random_unit_vectors(count: int, dim: int, seed: int = 7) -> np.ndarray:
    return normalize_rows(np.random.default_rng(seed).standard_normal((count, dim)))


def table(spark, rows):
    return made_up.with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))


def test_nearest_cells_are_sorted_by_distance():
    vectors = random_unit_vectors(200, 9)
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array(
        [np.concatenate([a, b]) for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (index.nearest_cells(vectors, 36) == distances.argsort(axis=1)).all()
    assert (index.nearest_cells(vectors, 3) == distances.argsort(axis=1)[:, :3]).all()


def test_large_index_probes_far_fewer_regions_than_cells():
    vectors = random_unit_vectors(4000, 64)
    index = MultiIndex.fit(vectors, 64)
    regions = index.regions_of(index.nearest_cells(vectors, 48), 16)
    assert np.bincount(index.regions_of(np.arange(64 * 64), 16)).tolist() == [256] * 16
    assert np.mean([len(set(region_ids)) for region_ids in regions.tolist()]) < 48 / 3


@pytest.mark.parametrize("sizing", [{}, {"region_side": 3, "tile_values": 400}])
def test_edge_cases_duplicates_and_dense_cluster_match_brute_force(spark, sizing):
    base = random_unit_vectors(60, 16)
    centers = np.repeat(base[:1], 40, axis=0)
    cluster = np.concatenate(
        [perturb_to_cosine(centers, 0.965), perturb_to_cosine(centers, 0.995, seed=1)]
    )
    vectors = [
        *base,
        *perturb_to_cosine(base[:30], 0.95),
        *perturb_to_cosine(base[30:], 0.92),
        *cluster,
        *[base[5]] * 9,
    ]
    invalid = [
        None,
        [],
        [0.0] * 16,
        [None, *[1.0] * 15],
        [math.nan] * 16,
        [math.inf] * 16,
    ] * 2
    other_dims = [[1.0, 2.0], [2.0, 4.1], [-1.0, 2.0], [3.0], [5.0]]
    all_vectors = [*(vector.tolist() for vector in vectors), *invalid, *other_dims]
    rows = [(1000 - 3 * i, vector, 1) for i, vector in enumerate(all_vectors)]
    rows += [
        (key, base[5].tolist(), label) for key, label in enumerate([None, None, 2])
    ]
    embeddings = table(spark, rows)
    result = find_similar_vectors(
        embeddings, recall=1.0, within="label", block_size=16, **sizing
    )
    assert_same_rows(result, brute_force.similar_vectors(rows, 0.93))


def test_counts_near_duplicate_cluster_without_pairwise_comparison(spark, monkeypatch):
    centers = random_unit_vectors(1, 16)
    original_tiled = embedding_dedup.tiled
    pair_counts = []
    centers = np.concatenate([centers, perturb_to_cosine(centers, 0.93)])
    vectors = perturb_to_cosine(np.repeat(centers, [300, 12], axis=0), 0.997).tolist()
    rows = [(key, vector, 0) for key, vector in enumerate(vectors + vectors[:5])]

    def tiled_spy(*args):
        tiles = original_tiled(*args)
        pairs = F.count_if("is_probe") * F.count_if(~F.col("is_probe"))
        pair_counts.extend(
            collect_values(tiles.groupBy("tile").agg(pairs.alias("pairs")), "pairs")
        )
        return tiles

    monkeypatch.setattr(embedding_dedup, "tiled", tiled_spy)
    result = find_similar_vectors(table(spark, rows), recall=1.0, block_size=50)
    assert_same_rows(result, brute_force.similar_vectors(rows, 0.93))
    assert sum(pair_counts) <= 2 * 12 * 312


def test_recall_is_high_for_pairs_just_above_threshold(spark):
    base = random_unit_vectors(1500, 64)
    vectors = np.concatenate([base, perturb_to_cosine(base, 0.931, seed=3)])
    embeddings = table(
        spark, [(key, vector, 0) for key, vector in enumerate(vectors.tolist())]
    )
    result = find_similar_vectors(embeddings)
    n_links = {
        key: row["n_links"]
        for key, row in made_up.collect_by_key(result, "vec_id").items()
    }
    assert set(n_links.values()) <= {0, 1}
    assert np.mean(list(n_links.values())) >= 0.97
    sample_recall = np.mean([count for key, count in n_links.items() if key % 5 == 0])
    assert measure_recall(embeddings, result, every=5) == pytest.approx(sample_recall)


def test_links_duplicate_rows_but_not_null_keys(spark):
    rows = [
        (4, [1e200, 1e200], 0),
        (4, [1e200, 1e200], 0),
        (None, [1.0, 1.0], 0),
        (9, [1.0, 1.0], 0),
    ]
    result = find_similar_vectors(table(spark, rows)).collect()
    expected = [
        (4, 2, 4, True),
        (4, 2, 4, True),
        (9, 2, 4, False),
        (None, 0, None, True),
    ]
    assert sorted(result, key=str) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(table(spark, []), within="label").isEmpty()


def test_query_matches_brute_force(spark, data_dir, sql):
    rows = [
        tuple(row.values())
        for row in sql("SELECT vec_id, embedding, label FROM embeddings")
    ]
    expected = brute_force.similar_vectors(rows, 0.93)
    assert_same_rows(queries.embedding_groups(spark, data_dir), expected)


def test_query_finds_similar_vectors_with_one_index_per_embedding_size(
    spark, tmp_path, monkeypatch
):
    shapes, fit = [], MultiIndex.fit
    monkeypatch.setattr(
        embedding_dedup,
        "MultiIndex",
        SimpleNamespace(
            fit=lambda sample, size: shapes.append(sample.shape) or fit(sample, size)
        ),
    )
    bases = [random_unit_vectors(150, 24), random_unit_vectors(100, 10)]
    vectors = [
        x
        for base in bases
        for x in [*base, *perturb_to_cosine(base[:40], 0.995), *base[:6]]
    ]
    rows = [(key, vector.tolist(), key % 2) for key, vector in enumerate(vectors)]
    table(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = brute_force.similar_vectors(rows, 0.93)
    assert sum(row["n_links"] for row in expected) > 200
    assert_same_rows(queries.embedding_groups(spark, str(tmp_path)), expected)
    assert sorted(shapes) == [(140, 10), (190, 24)]
