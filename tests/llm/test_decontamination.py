import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force, made_up
from tests.plans.test_plan_shapes import physical_plan
from tests.support.compare import assert_same_rows, collect_values
from tidegauge.llm import arrays, queries
from tidegauge.llm.automaton import AhoCorasickAutomaton
from tidegauge.llm.decontamination import find_contamination, remove_spans

# Synthetic benchmark items and texts that quote them.
LONG = made_up.words(25, 1)
OTHER = made_up.words(12, 2)
BENCHMARK_ITEMS = [
    (2, " ".join(LONG)),
    (10, " ".join(LONG[12:] + OTHER)),
    (3, "Café crème?"),
    (3, "Café crème?"),
    (None, "nameless item"),
    (4, None),
    (5, " ... "),
]
TEXTS = [
    *made_up.EDGE_CASE_TEXTS,
    "é " + ",\n ".join(LONG[3:13]).upper() + " tail",
    " ".join(LONG[:9]),
    " ".join(LONG[9:18]),
    "x" + " ".join(LONG[:10]),
    " ".join(LONG + OTHER),
    "café-crème café crème, CAFÉ crème; a nameless item",
    made_up.random_text(60_000, 3) + " " + " ".join(OTHER),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return made_up.with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.mark.parametrize("max_benchmark_bytes", [1 << 20, 60])
def test_hits_match_brute_force_with_one_or_more_automata(spark, max_benchmark_bytes):
    docs_df = made_up.documents(spark, TEXTS)
    result = find_contamination(
        docs_df, benchmark(spark), max_benchmark_bytes=max_benchmark_bytes
    )
    expected = brute_force.contamination(dict(enumerate(TEXTS)), BENCHMARK_ITEMS)
    for key, row in made_up.collect_by_key(result).items():
        hits = {
            pos
            for span in row["spans"]
            for pos in range(span["first_word"], span["end_word"])
        }
        assert (row["n_words"], hits, set(row["item_ids"])) == expected.pop(key)
        assert (row["n_hit"], row["text"], row["a.b"]) == (len(hits), TEXTS[key], "a.b")
    assert not expected


@pytest.mark.parametrize("seed", range(8))
def test_automaton_reports_each_occurrence_once(seed):
    rng = np.random.default_rng(seed)
    source = rng.integers(0, 2, 60)
    text = rng.choice([-1, 0, 1], 900, p=[0.01, 0.49, 0.5])
    starts = rng.integers(0, 50, 25)
    lengths = rng.integers(1 + seed % 3, 11, 25)
    offsets = arrays.lengths_to_offsets([0, 300, 1, 0, 599])
    automaton, patterns = AhoCorasickAutomaton.build(source, starts, lengths)
    expected = {
        (pos + length, pattern)
        for start, length, pattern in zip(starts, lengths, patterns, strict=True)
        for doc_start, doc_end in zip(offsets, offsets[1:], strict=False)
        for pos in range(doc_start, doc_end - length + 1)
        if (text[pos : pos + length] == source[start : start + length]).all()
    }
    assert sorted(zip(*automaton.matches(text, offsets), strict=True)) == sorted(
        expected
    )


def test_large_benchmark_uses_single_scan_without_materializing_corpus(spark):
    words = made_up.words(400_000, 4)
    items = [(n, " ".join(words[40 * n : 40 * n + 40])) for n in range(10_000)]
    docs_df = made_up.documents(spark, ["clean", " ".join(words[399_950:])])
    result = find_contamination(
        docs_df, spark.createDataFrame(items, "item_id long, text string")
    )
    assert (result.inputFiles(), physical_plan(result).count("ArrowEvalPython")) == (
        [],
        1,
    )
    assert collect_values(result, "item_ids") == [[], [9998, 9999]]


def test_span_offsets_refer_to_original_text(spark):
    docs_df = made_up.documents(
        spark, ["🙂é: WHO wrote   it? ü (Ann\nLee).", "clean", None]
    )
    items_df = spark.createDataFrame(
        [("q1", "Who wrote it", "ann lee")], "name string, q string, a string"
    )
    result = find_contamination(
        docs_df, items_df, item_id="name", item_texts=["q", "a"]
    )
    assert collect_values(result, "item_ids") == [["q1"], [], []]
    cleaned = collect_values(result, remove_spans(F.col("text"), F.col("spans")))
    assert cleaned == ["🙂é: ? ü ().", "clean", None]


def test_handles_duplicate_rows_and_empty_inputs(spark):
    docs_df = made_up.documents(spark, ["café crème"] * 3, [1, 1, None])
    assert collect_values(find_contamination(docs_df, benchmark(spark)), "n_hit") == [
        2,
        2,
        2,
    ]
    assert collect_values(
        find_contamination(docs_df, benchmark(spark, [])), "n_hit"
    ) == [0, 0, 0]
    assert (
        find_contamination(made_up.documents(spark, []), benchmark(spark)).collect()
        == []
    )


def test_query_matches_brute_force(spark, data_dir, sql, corpus):
    items = [tuple(row.values()) for row in sql("SELECT item_id, text FROM benchmark")]
    expected = [
        {
            "doc_id": key,
            "n_words": n_words,
            "n_hit": len(hits),
            "n_items": len(item_ids),
            "items_sha256": brute_force.sha256(
                ",".join(sorted(map(str, item_ids))).encode()
            ),
            "contaminated": bool(hits),
        }
        for key, (n_words, hits, item_ids) in brute_force.contamination(
            corpus, items
        ).items()
    ]
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)
