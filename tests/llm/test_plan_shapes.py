"""Check that corpus operators prune unused columns and process each text only once."""

import re

import pytest
from pyspark.sql import functions as F

from tests.plans.test_plan_shapes import physical_plan
from tidegauge.llm import mixing, queries
from tidegauge.llm.sharding import assign_shards
from tidegauge.llm.url_filter import classify_urls


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.license_labels])
def test_filtered_scan_evaluates_udf_once_without_shuffle(spark, data_dir, query):
    plan = physical_plan(query(spark, data_dir).filter("n_words > 5"))
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_slot_counting_reads_only_key_column(spark, data_dir):
    plan = physical_plan(
        assign_shards(queries.read_table(spark, data_dir, "documents"), 8)
    )
    assert "ReadSchema: struct<doc_id:bigint>" in plan
    assert not re.search("Python|Arrow|SinglePartition", plan)


def test_mixing_and_url_classification_use_no_python_udfs(spark, data_dir):
    documents, pages = (
        queries.read_table(spark, data_dir, x) for x in ("documents", "pages")
    )
    size = mixing.word_count(F.col("text"))
    mixed_df = mixing.mix_sources(documents, size=size, **queries.STANDARD_MIX)
    assert not re.search("Python|Arrow|Exchange hash", physical_plan(mixed_df))
    plan = physical_plan(classify_urls(pages, pages).select("page_id", "verdict"))
    assert "ShuffledHashJoin" in plan
    assert not re.search("Python|Arrow|html", plan)
