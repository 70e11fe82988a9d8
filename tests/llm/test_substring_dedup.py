import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, made_up
from tests.support.compare import assert_same_rows
from tidegauge.llm import queries
from tidegauge.llm.run_length_index import RunLengthIndex
from tidegauge.llm.substring_dedup import (
    remove_repeated_substrings,
    flag_repeated_windows,
)
from tidegauge.llm.texts import Texts

BYTE_STRINGS = st.lists(st.sampled_from(b"aaabb\x00\xff"), max_size=70).map(bytes)


def make_repetitive_texts() -> dict:
    """Generate shared passages in varying contexts, periodic text, and boundary-length texts."""
    rng = random.Random(4)
    passage = made_up.random_text(40, 1, "abcdé")
    overlapping = [
        made_up.random_text(rng.randint(0, 20), seed)
        + passage[rng.randint(0, 90) : rng.randint(100, 220)]
        for seed in range(60)
    ]
    binary = ["".join(rng.choices("ab", [30, 1], k=300)) for _ in range(10)]
    unique = made_up.random_text(30, 99)
    boundary_cases = [
        unique[:30],
        unique[30:60],
        unique[:60],
        unique[:49],
        unique[:50],
        unique[5:56],
    ]
    long_text = made_up.random_text(20_000, 5)
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *overlapping,
        *binary,
        "z" * 60,
        long_text,
        long_text[9:] + "!",
    ]
    keys = rng.sample(range(-500, 500), len(texts))
    return dict(zip(keys, texts, strict=True)) | dict(
        enumerate([*boundary_cases, unique[70:] * 3], 600)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab\0", min_size=1, max_size=90), min_size=1, max_size=12))
def test_neighbour_matches_agree_with_sorted_suffixes(strings):
    index = RunLengthIndex.build(Texts.of(pa.array(strings)))
    predecessors, lcp_lengths = index.neighbour_matches()
    suffixes = sorted(
        (text[offset:], start + offset)
        for text, start in zip(strings, index.starts, strict=True)
        for offset in range(len(text))
    )
    for (prev_suffix, prev_position), (suffix, position) in pairwise(suffixes):
        assert lcp_lengths[position] == len(os.path.commonprefix([prev_suffix, suffix]))
        assert predecessors[position] == prev_position


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(BYTE_STRINGS, min_size=1, max_size=6), st.lists(BYTE_STRINGS, max_size=6)
)
def test_matching_statistics_return_longest_match_lengths(indexed, streamed):
    streamed = [*streamed, b"".join(indexed), b"c".join(indexed[::-1])]
    index = RunLengthIndex.build(Texts.of(pa.array(indexed)))
    expected = []
    for text in streamed:
        end = 0
        for start in range(len(text)):
            end = max(start, end)
            while end < len(text) and any(
                text[start : end + 1] in candidate for candidate in indexed
            ):
                end += 1
            expected.append(end - start)
    assert index.matching_statistics(Texts.of(pa.array(streamed))).tolist() == expected


def test_exact_duplicates_are_detected_via_matching_statistics(monkeypatch):
    args = pa.array([b"abcdef", b"abcdef"]), np.array([0, 0]), np.array([7, 3]), 5
    assert flag_repeated_windows(*args).tolist() == [True, True, False, False]
    monkeypatch.setattr(
        RunLengthIndex, "matching_statistics", lambda _, x: np.zeros(len(x.data))
    )
    assert not flag_repeated_windows(*args).any()


def test_duplicates_add_no_runs_to_index():
    strings = made_up.words(50, 1)
    base_index, duplicated_index = (
        RunLengthIndex.build(Texts.of(pa.array(sorted(strings * n)))) for n in (1, 40)
    )
    assert len(duplicated_index.run_rows) == len(base_index.run_rows)


@pytest.mark.parametrize(
    ("min_bytes", "sizing"),
    [
        (50, {}),
        (50, {"pack_bytes": 9000, "crowded_pieces": 5}),
        (50, {"pack_bytes": 20_000, "crowded_pieces": 20, "fan_out": 3}),
        (9, {"pack_bytes": 50_000}),
    ],
)
def test_dedup_matches_brute_force_regardless_of_partitioning(spark, min_bytes, sizing):
    texts = make_repetitive_texts()
    documents = made_up.documents(spark, list(texts.values()), list(texts))
    deduped_df = remove_repeated_substrings(documents, min_bytes, **sizing)
    assert_same_rows(deduped_df, brute_force.find_repeated_substrings(texts, min_bytes))


def test_rows_with_same_or_null_key_are_not_deduplicated_against_each_other(spark):
    documents = made_up.documents(
        spark, [made_up.random_text(20, 1)] * 5, [3, 3, None, 8, 8]
    )
    rows = remove_repeated_substrings(documents).collect()
    empty_flags = [(row.doc_id, not row.kept) for row in rows]
    assert sorted(empty_flags, key=str) == [(3, False)] * 2 + [(8, True)] * 2 + [
        (None, False)
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_tables_without_text(spark, texts):
    deduped_df = remove_repeated_substrings(made_up.documents(spark, texts))
    assert_same_rows(
        deduped_df, brute_force.find_repeated_substrings(dict(enumerate(texts)), 50)
    )


def test_query_matches_brute_force(spark, data_dir, corpus):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": brute_force.sha256(row["kept"]),
        }
        for row in brute_force.find_repeated_substrings(corpus, 50)
    ]
    assert_same_rows(queries.repeated_substrings(spark, data_dir), expected)
