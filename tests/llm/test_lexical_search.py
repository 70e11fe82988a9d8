import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force, made_up
from tests.support.compare import assert_same_rows
from tidegauge.llm import arrays, max_sketch, queries
from tidegauge.llm.lexical_search import TopKCollector, search
from tidegauge.llm.search_index import SearchIndex, build_search_index
from tidegauge.llm.texts import Texts

VOCABULARY = made_up.words(3000, 1)


def random_zipf_text(n_words: int, rng: random.Random) -> str:
    return " ".join(
        VOCABULARY[int(len(VOCABULARY) ** rng.random()) - 1] for _ in range(n_words)
    )


def items(spark, rows):
    return made_up.with_conflicting_columns(
        spark.createDataFrame(rows, "item_id string, text string")
    )


@pytest.fixture(scope="module")
def documents():
    """Return (id, text) pairs in random ID order, about a third of which share the same text."""
    rng = random.Random(2)
    texts = [random_zipf_text(rng.randint(1, 300), rng) for _ in range(1000)]
    texts += [
        *made_up.EDGE_CASE_TEXTS,
        random_zipf_text(60_000, rng),
        *[texts[0] + " Copied"] * 500,
    ]
    rows = list(zip(rng.sample(range(-900, 900), len(texts)), texts, strict=True))
    return [*rows, rows[1], (None, "copied copied")]


@pytest.fixture(scope="module")
def index(spark, documents, tmp_path_factory):
    ids, texts = zip(*documents, strict=True)
    index_path = str(tmp_path_factory.mktemp("search"))
    build_search_index(made_up.documents(spark, texts, ids), index_path)
    return SearchIndex.read(spark, index_path)


def test_sketch_never_underestimates_and_has_few_false_positives():
    rng = np.random.default_rng(3)
    hashes = max_sketch.term_hashes(Texts.of(pa.array(map(str, range(2000)))))
    has_term = rng.random((40, 2000)) < np.linspace(0, 0.5, 40)[:, None]
    impacts = rng.integers(1, max_sketch.MAX_IMPACT + 1, has_term.shape) * has_term
    offsets = arrays.lengths_to_offsets(has_term.sum(axis=1))
    sketches = max_sketch.build_sketches(
        hashes[:, np.nonzero(has_term)[1]], impacts[has_term], offsets
    )
    bounds = max_sketch.upper_bounds(
        sketches, hashes, np.ones(2000, int), np.arange(2001)
    ).T
    assert (bounds >= impacts).all()
    assert (bounds[~has_term] == 0).mean() > 0.85


@pytest.mark.parametrize(
    ("k", "terms_per_block"), [(10, 500_000), (1, 1500), (700, 500_000)]
)
def test_ranking_matches_brute_force_for_edge_case_long_tied_and_duplicate_rows(
    spark, documents, index, k, terms_per_block
):
    rng = random.Random(4)
    texts = [random_zipf_text(rng.randint(1, 30), rng) for _ in range(20)]
    texts += [
        *made_up.EDGE_CASE_TEXTS,
        "COPIED, copied!",
        documents[1][1],
        random_zipf_text(5000, rng),
    ]
    query_rows = [
        *((str(i), text) for i, text in enumerate(texts)),
        (None, "x"),
        ("0", "copied"),
    ]
    result = search(
        index,
        items(spark, query_rows + query_rows[:2]),
        k,
        terms_per_block=terms_per_block,
    )
    assert_same_rows(result, brute_force.bm25_top_k(documents, query_rows, k))


def test_upper_bounds_prune_most_candidates_before_rescoring(index):
    weights = index.weights.toArrow().sort_by(
        [("weight", "ascending"), ("term", "ascending")]
    )
    block = weights.slice(300, 1000).append_column(
        "query", pa.array(np.arange(1000) // 10)
    )
    entries = index.entries.dropna().toArrow()
    collector = TopKCollector(block, 10)
    collector.consider(entries.combine_chunks().to_batches()[0])
    assert (
        collector.hits().num_rows
        == 1000
        <= collector.rescored
        < 0.2 * 100 * entries.num_rows
    )


@pytest.mark.parametrize("texts", [[], [None, "?"]])
def test_index_without_terms_returns_no_rows(spark, texts):
    empty_index = build_search_index(made_up.documents(spark, texts))
    assert search(empty_index, items(spark, [("a", "word")])).collect() == []


def test_empty_query_set_returns_no_rows(spark, index):
    assert search(index, items(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir, sql, corpus):
    query_rows = [
        (row["item_id"], row["text"]) for row in sql("SELECT DISTINCT * FROM benchmark")
    ]
    result = queries.benchmark_neighbours(spark, data_dir)
    assert result.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    expected = brute_force.bm25_top_k(list(corpus.items()), query_rows, 10)
    assert_same_rows(result.withColumnRenamed("item_id", "query_id"), expected)
