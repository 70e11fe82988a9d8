import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force, made_up
from tests.plans.test_plan_shapes import physical_plan
from tests.support.compare import assert_same_rows, collect_rows
from tidegauge.llm import queries
from tidegauge.llm.periodic_runs import describe_runs, find_periodic_runs
from tidegauge.llm.suffix_index import SuffixIndex
from tidegauge.llm.texts import Texts
from tidegauge.llm.wavelet import NO_SUCCESSOR, WaveletTree


def collect_run_summaries(word_lists, min_words=12) -> list[dict]:
    return describe_runs(
        Texts.of(pa.array(map(" ".join, word_lists))), min_words
    ).to_pylist()


def extract_run_tuples(row: dict) -> list[tuple]:
    return [(run["start"], run["length"], run["period"]) for run in row["runs"]]


def assert_matches_brute_force(word_lists, min_words):
    for words, row in zip(
        word_lists, collect_run_summaries(word_lists, min_words), strict=True
    ):
        runs = brute_force.periodic_runs(list(words), min_words)
        assert (extract_run_tuples(row), row["collapsed"]) == (
            runs,
            brute_force.collapsed(words, runs),
        )


def random_nested_repeats(rng: random.Random) -> list[str]:
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = rng.choices("abA"[: rng.randint(1, 3)], k=rng.randint(1, 5))
        words += (unit * 45)[: rng.randint(1, 45)]
        words += words[-rng.randint(1, len(words)) :] * (rng.random() < 0.4)
    return words


@pytest.mark.parametrize("size", [1, 63, 64, 65, 700])
def test_wavelet_tree_finds_range_successors(size):
    rng = np.random.default_rng(size)
    values = rng.integers(0, size, size)
    lower_bounds = rng.integers(0, 3 * size, 500)
    ranges = np.sort(rng.integers(0, size + 1, (2, 500)), axis=0)
    expected = [
        min(
            (value for value in values[start:end] if value >= bound),
            default=NO_SUCCESSOR,
        )
        for start, end, bound in zip(*ranges, lower_bounds, strict=True)
    ]
    assert WaveletTree(values).successors(ranges, lower_bounds).tolist() == expected


@pytest.mark.parametrize("min_words", [2, 5, 12, 13, 30])
def test_nested_and_adjacent_runs_match_brute_force(min_words):
    rng = random.Random(min_words)
    assert_matches_brute_force(
        [random_nested_repeats(rng) for _ in range(200)], min_words
    )


def test_all_binary_sequences_of_length_13_match_brute_force():
    assert_matches_brute_force(list(product("ab", repeat=13)), 12)


def test_run_rich_sequences_match_brute_force():
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(1024)]
    assert_matches_brute_force([fibonacci, thue_morse, ("ab" * 200 + "a") * 3], 12)


def test_long_run_needs_linear_number_of_index_lookups(monkeypatch):
    lookup_counts = []
    original_next_occurrences = SuffixIndex.next_occurrences

    def next_occurrences_spy(index, ranges, positions):
        lookup_counts.append(len(positions))
        return original_next_occurrences(index, ranges, positions)

    monkeypatch.setattr(SuffixIndex, "next_occurrences", next_occurrences_spy)
    [row] = collect_run_summaries([["ha"] * 50_000])
    assert (extract_run_tuples(row), row["collapsed"]) == ([(0, 50_000, 1)], "ha")
    assert 0 < sum(lookup_counts) < 4 * 50_000


def test_handles_edge_case_long_and_duplicate_texts(spark):
    long_text = made_up.random_text(30_000, 1)
    periodic_texts = [
        "é " + "ja\tJA\n" * 6 + "nein",
        *[f"{long_text} {long_text}"] * 2,
        *["na " * 11] * 2,
    ]
    texts = [*made_up.EDGE_CASE_TEXTS, *periodic_texts]
    rows = collect_rows(
        find_periodic_runs(made_up.documents(spark, texts, [None] * len(texts)))
    )
    *edge_case_rows, mixed_row, long_row, duplicate_row, short_row, _ = rows
    assert [(row["n_words"], row["collapsed"]) for row in edge_case_rows[:3]] == [
        (0, "")
    ] * 3
    assert not any(row["runs"] for row in [*edge_case_rows, short_row])
    [run] = mixed_row["runs"]
    assert mixed_row["text"][
        run["first_character"] : run["end_character"]
    ] == "\n".join(["ja\tJA"] * 6)
    assert (mixed_row["collapsed"], mixed_row["a.b"]) == ("é ja JA nein", "a.b")
    assert (extract_run_tuples(long_row), long_row["collapsed"], duplicate_row) == (
        [(0, 60_000, 30_000)],
        long_text,
        long_row,
    )
    assert find_periodic_runs(made_up.documents(spark, [])).collect() == []
    assert find_periodic_runs(made_up.documents(spark, [None])).first().runs == []


def test_summary_matches_brute_force_without_shuffle(spark, data_dir, corpus):
    summary = queries.summarise_runs(queries.read_table(spark, data_dir, "documents"))
    plan = physical_plan(summary)
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
    expected = [
        {
            "doc_id": doc_id,
            **brute_force.summarize_runs(brute_force.tokenize_cased(text)),
        }
        for doc_id, text in corpus.items()
    ]
    assert any(row["n_runs"] for row in expected)
    assert_same_rows(summary, expected)


def test_summary_reports_first_run_when_lengths_tie(spark):
    summary = queries.summarise_runs(
        made_up.documents(spark, ["x " + "a b " * 7 + "c " * 14])
    )
    assert summary.select("n_runs", "start", "period", "exponent_milli").first() == (
        2,
        1,
        2,
        7000,
    )
