"""Tests that registered SQL functions match their DataFrame API equivalents."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_values
from tidegauge.functions.in_sql import register_functions
from tidegauge.functions.sketch import LATENCY_SKETCH
from tidegauge.functions.times import time_bucket


@pytest.fixture(scope="module", autouse=True)
def registered_twice(spark):
    register_functions(spark)
    register_functions(spark)


@pytest.mark.parametrize(
    ("arguments", "same"),
    [
        ("INTERVAL 5 MINUTES, ts", ["5m"]),
        ("INTERVAL 1 DAY, ts", ["1d"]),
        ("INTERVAL '0.25 seconds', ts", ["250ms"]),
        (
            "INTERVAL 1 HOUR, ts, TIMESTAMP '2025-03-09 00:20:00Z'",
            ["1h", "2025-03-09 00:20:00"],
        ),
    ],
)
def test_date_bin_matches_time_bucket_before_and_after_origin(spark, arguments, same):
    df = spark.range(-40, 40).selectExpr(
        "timestamp_micros(nullif(id, 3) * 7777777777) AS ts"
    )
    binned = collect_values(df, F.expr(f"date_bin({arguments})"))
    assert binned == collect_values(df, time_bucket("ts", *same))


def test_has_term_matches_per_row_terms_literally(spark):
    cases = [
        ("a cat.", "cat", True),
        ("cats écat 1cat 𝐚cat Cat", "cat", False),
        ("x (a.b) y", "(a.b)", True),
        ("x aXb y", "a.b", False),
        (r"at C:\E $1", r"C:\E $1", True),
        (None, "cat", None),
        ("cat", None, None),
    ]
    df = spark.createDataFrame(cases, "body string, term string, expected boolean")
    assert collect_values(df, F.expr("has_term(body, term)")) == collect_values(
        df, "expected"
    )


def test_sketch_functions_handle_collapsed_signed_empty_and_null_sketches(spark):
    value_expr = "CASE id % 4 WHEN 0 THEN exp(id / 50) WHEN 1 THEN id - 1001 WHEN 2 THEN 5 END AS x"
    values_df = spark.range(2000).selectExpr("id % 4 AS kind", value_expr)
    aggregated_df = (
        values_df.groupBy("kind")
        .agg(LATENCY_SKETCH.of("x").alias("sketch"))
        .drop("kind")
    )
    sketches_df = spark.createDataFrame(
        [*aggregated_df.collect(), (None,)], aggregated_df.schema.toNullable()
    )
    quantiles = 0, 0.29, 0.5, 0.99, 1
    actual = [F.expr(f"sketch_quantile(sketch, {q})") for q in (*quantiles, 95)]
    expected = [*(LATENCY_SKETCH.quantile("sketch", q) for q in quantiles), F.lit(None)]
    actual.append(F.expr("sketch_count(sketch)"))
    expected.append(LATENCY_SKETCH.count("sketch"))
    assert collect_values(sketches_df, F.array(*actual)) == collect_values(
        sketches_df, F.array(*expected)
    )
