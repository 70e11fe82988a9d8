from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tests.llm import brute_force, made_up
from tests.llm.test_sharding import assert_contiguous_slots
from tests.support.compare import collect_rows
from tidegauge.llm.queries import read_table
from tidegauge.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_processes_previous_stage_output(spark, data_dir, sql):
    docs = read_table(spark, data_dir, "documents")
    results = [collect_rows(docs)]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, data_dir), "test")
        results.append(collect_rows(docs))
    assert all(rows[0].keys() == results[0][0].keys() for rows in results[:-1])
    raw, lang_filtered, deduped, clean = (
        {x["doc_id"]: x["text"] for x in rows} for rows in results[:4]
    )

    ids_with_letters = {
        key for key, text in raw.items() if any(map(str.isalpha, text or ""))
    }
    assert lang_filtered.keys() <= ids_with_letters and len(
        lang_filtered
    ) >= 0.99 * len(ids_with_letters)
    groups = brute_force.near_duplicates(lang_filtered, "0.8")
    assert deduped.keys() == {row["doc_id"] for row in groups if row["kept"]}
    items = [tuple(row.values()) for row in sql("SELECT item_id, text FROM benchmark")]
    overlaps = brute_force.contamination(deduped, items)
    assert clean.keys() == {key for key, (_, hit, _) in overlaps.items() if not hit}
    mixed, sharded = (Counter(row["doc_id"] for row in rows) for rows in results[4:])
    assert mixed.keys() < clean.keys() and set(mixed.values()) == {1, 2}
    assert sharded == mixed
    assert_contiguous_slots(results[-1])
    slots = defaultdict(list)
    shard_sizes = Counter(row["shard"] for row in results[-1])
    for row in results[-1]:
        slots[row["shard"], row["doc_id"]].append(row["slot"])
    for (shard, _), doc_slots in slots.items():
        assert (
            len(doc_slots) == 1
            or abs(doc_slots[0] - doc_slots[1]) >= shard_sizes[shard] // 2 - 1
        )


@pytest.mark.parametrize("size", [0, 1])
def test_pipeline_handles_edge_cases_and_empty_tables(spark, tmp_path, size):
    # Synthetic data: edge-case texts, a duplicate row, a null ID, and a benchmark passage.
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *[made_up.random_text(50, 1)] * 2,
        "no id",
        "a leaked answer",
    ]
    rows = list(
        zip(
            [*range(8), 8, 8, None, 9],
            texts,
            ["aa", None] * 6,
            [None] * 12,
            strict=True,
        )
    )
    documents = made_up.with_conflicting_columns(
        spark.createDataFrame(rows * size, SCHEMA)
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = spark.createDataFrame(
        [(1, "Leaked answer")] * size, "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    result = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    assert {row["doc_id"] for row in result} == set([4, 5, 6, 7, 8, None] * size)
    passthrough_columns = set(made_up.CONFLICTING_COLUMNS) - {"shard", "slot"}
    assert all(row[name] == name for row in result for name in passthrough_columns)
    assert_contiguous_slots(result)


@pytest.mark.parametrize(
    ("name", "copies"),
    [
        ("language_id", {4: 1, 5: 1, 6: 1, 7: 1, 8: 2, None: 1}),
        ("near_dedup", dict.fromkeys([*range(9), None], 1)),
        ("decontamination", {**dict.fromkeys([*range(8), None], 1), 8: 2}),
        ("mixing", None),
        ("sharding", {**dict.fromkeys([*range(8), None], 1), 8: 2}),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, data_dir, name, copies):
    ids = [*range(9), 8, None]
    texts = [*made_up.EDGE_CASE_TEXTS, *[made_up.random_text(50, 1)] * 2, "no id"]
    rows = [
        (key, text, "aa", key and "s" or None)
        for key, text in zip(ids, texts, strict=True)
    ]
    docs = made_up.with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    result = collect_rows(
        dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs, data_dir)
    )
    id_counts = Counter(row["doc_id"] for row in result)
    assert (
        id_counts == copies if copies else Counter(ids) <= id_counts <= Counter(ids * 2)
    )
    assert all(
        row.keys() == set(docs.columns) and row["rank"] == "rank" for row in result
    )


def test_language_filter_without_labels_keeps_documents_with_letters(spark):
    docs = spark.createDataFrame([(1, "word", None, "s"), (2, "42", None, "s")], SCHEMA)
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [row.doc_id for row in filtered_df.collect()] == [1]
