import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force, made_up
from tests.support.compare import assert_same_rows, collect_values
from tidegauge.llm import arrays, near_dedup, queries
from tidegauge.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tidegauge.llm.odd_sketch import Sketcher, hamming_distance
from tidegauge.llm.texts import Texts


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.random()}" if i in positions else word
        for i, word in enumerate(words)
    ]


def make_near_duplicate_corpus() -> dict:
    """Generate a near-threshold cluster, an edit chain, boundary cases and long and short texts."""
    rng = random.Random(2)
    base = made_up.words(150, 1)
    cluster = [apply_random_edits(base, rng.randint(0, 3), rng) for _ in range(150)]
    chain = [made_up.words(100, 2)]
    while len(chain) < 40:
        chain.append(apply_random_edits(chain[-1], 1, rng))
    tokens = [f"w{i}" for i in range(300)]
    boundary_cases = [tokens[:104], tokens[:89], tokens[150:254], tokens[150:238]]
    long_words = made_up.words(50_000, 3)
    docs = [
        *cluster,
        *chain,
        *boundary_cases,
        long_words,
        long_words[3000:],
        long_words[:25_000],
    ]
    texts = [
        *map(" ".join, docs),
        *made_up.EDGE_CASE_TEXTS * 2,
        "A  b\nC",
        "a b c",
        "a b",
        "É",
        "é",
    ]
    return dict(zip(rng.sample(range(-900, 900), len(texts)), texts, strict=True))


def test_odd_sketch_estimates_high_similarity_accurately():
    sketcher = Sketcher.for_similarity(0.8, width=1, miss=1e-6)
    errors = []
    for seed in range(100):
        words = [f"{seed}-{i}" for i in range(200)]
        sketches = sketcher.sketch(
            Texts.of(pa.array([" ".join(words[:190]), " ".join(words[10:])]))
        )
        parities = arrays.flatten_lists(sketches.field("parities")).reshape(2, -1)
        errors.append(sketcher.estimate(hamming_distance(*parities)) - 0.9)
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.03


@pytest.mark.parametrize(
    ("similarity", "block_size"), [("0.8", 1024), ("0.85", 12), ("0.9", 3)]
)
def test_groups_match_brute_force_across_block_sizes(spark, similarity, block_size):
    texts = make_near_duplicate_corpus()
    docs_df = made_up.documents(spark, list(texts.values()), list(texts))
    result = find_near_duplicates(docs_df, float(similarity), block_size=block_size)
    assert_same_rows(result, brute_force.near_duplicates(texts, similarity))


def test_documents_that_only_share_boilerplate_are_not_compared(spark, monkeypatch):
    boilerplate = made_up.random_text(200, 0)
    confirm = near_dedup._confirmed_links
    compared = []
    texts = [f"{boilerplate} {made_up.random_text(70, seed)}" for seed in range(1, 151)]
    texts.append(f"{texts[7]} and more")

    def confirm_spy(candidates_df, *args):
        compared.extend(collect_values(candidates_df, "node"))
        return confirm(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed_links", confirm_spy)
    result = find_near_duplicates(made_up.documents(spark, texts), block_size=1)
    assert collect_values(result.filter("NOT kept"), "component_id") == [7]
    assert sorted(compared) == [7, 150]


def test_drop_deduplicates_rows_and_keeps_all_null_keys(spark):
    texts = [
        "one text",
        "one text",
        "One  text",
        "one text",
        "one text",
        None,
        None,
        "other",
    ]
    docs_df = made_up.documents(spark, texts, [1, 1, 2, None, None, 5, 6, 7])
    result = drop_near_duplicates(docs_df)
    assert result.columns == docs_df.columns
    assert sorted(str(r.doc_id) for r in result.collect()) == [
        "1",
        "5",
        "6",
        "7",
        "None",
        "None",
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(made_up.documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir, corpus):
    expected = brute_force.near_duplicates(corpus, "0.85")
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)
