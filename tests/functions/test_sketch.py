import math
import random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_within_sketch_error, collect_values
from tests.support.rows import make_column_df, make_df
from tidegauge.functions.sketch import LATENCY_SKETCH, QuantileSketch


def build_sketch(spark, values, sketch=LATENCY_SKETCH):
    return make_column_df(spark, "double", values).agg(sketch.of("x").alias("s"))


@pytest.mark.parametrize("spread", [0.1, 2, 8])
def test_quantiles_stay_within_error_bound_across_spreads(spark, spread):
    rng = random.Random(spread)
    values = sorted([0.0, 0.0] + [rng.lognormvariate(15, spread) for _ in range(3000)])
    quantiles = [0, 0.29, 0.5, 0.9, 0.99, 1]
    sketch_df = build_sketch(spark, values)
    [estimates] = collect_values(
        sketch_df, F.array(*[LATENCY_SKETCH.quantile("s", q) for q in quantiles])
    )
    for q, estimate in zip(quantiles, estimates, strict=True):
        assert_within_sketch_error(estimate, values, q)
    [state] = collect_values(sketch_df, "s")
    assert len(state["bins"]) <= 129
    assert sum(bucket["n"] for bucket in state["bins"]) == len(values)


def test_merged_partial_sketches_equal_full_sketch(spark):
    rng = random.Random(3)
    rows = [
        {
            "part": part,
            "x": rng.choice([-1, 0, 1, 1, 1]) * rng.lognormvariate(part, part / 2),
        }
        for part in range(7)
        for _ in range(400)
    ]
    values_df = make_df(spark, "part int, x double", [*rows, {"part": 9, "x": None}])
    partials_df = values_df.groupBy("part").agg(LATENCY_SKETCH.of("x").alias("s"))
    assert len(set(collect_values(partials_df, "s.level"))) > 2
    merged = collect_values(partials_df, LATENCY_SKETCH.merge(F.collect_list("s")))
    assert merged == collect_values(values_df, LATENCY_SKETCH.of("x"))


@pytest.mark.parametrize("error", [0.01, 0.003])
def test_count_is_exact_across_double_range(spark, error):
    positive_df = spark.range(-35_000, 35_000).select(
        F.exp(F.col("id") / 50).alias("x")
    )
    signed_df = positive_df.union(positive_df.select(-F.col("x")))
    sketch_df = signed_df.agg(QuantileSketch(relative_error=error).of("x").alias("s"))
    assert collect_values(sketch_df, LATENCY_SKETCH.count("s")) == [140_000]


def test_negative_values_sort_below_zero(spark):
    sketch_df = build_sketch(spark, [-1000.0, -1.0, 0.0, 0.001, 50.0])
    quantiles = F.array(*[LATENCY_SKETCH.quantile("s", q / 4) for q in range(5)])
    assert collect_values(sketch_df, quantiles) == [
        pytest.approx([-1000, -1, 0, 0.001, 50], rel=0.0101)
    ]


def test_quantile_is_null_without_finite_values(spark):
    sketch_df = build_sketch(spark, [None, math.nan, math.inf])
    assert collect_values(sketch_df, "s") == [{"level": 0, "bins": []}]
    assert collect_values(sketch_df, LATENCY_SKETCH.quantile("s", 0.5)) == [None]


def test_sketch_collapses_only_above_max_buckets(spark):
    small_sketch = QuantileSketch(max_buckets=4)
    bucket_midpoints = [(1.01 / 0.99) ** (bucket - 0.5) for bucket in range(1, 6)]
    assert collect_values(
        build_sketch(spark, [0.0, *bucket_midpoints[:4]], small_sketch), "s.level"
    ) == [0]
    assert collect_values(
        build_sketch(spark, bucket_midpoints, small_sketch), "s.bins.n"
    ) == [[2, 2, 1]]
