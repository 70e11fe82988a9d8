import math
import random
from fractions import Fraction

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_column_df, make_df
from tidegauge.operators.percentiles import exact_percentiles
from tidegauge.reports import latency
from tidegauge.scratch import ScratchWorkspace

PERCENTILES = {
    "least": 0,
    "p1": 0.01,
    "p29": 0.29,
    "p50": 0.5,
    "p999": 0.999,
    "most": 1,
}


def reference_percentiles(values: list) -> dict:
    ordered = sorted(value for value in values if value is not None)

    def percentile(q: float) -> float:
        rank = Fraction(str(q)) * (len(ordered) - 1)
        low, high = (
            Fraction(ordered[round_fn(rank)]) for round_fn in (math.floor, math.ceil)
        )
        return float(low + rank % 1 * (high - low))

    percentiles = {
        name: percentile(q) if ordered else None for name, q in PERCENTILES.items()
    }
    return {"n": len(ordered), **percentiles}


@pytest.mark.parametrize("bins", [16, 4096])
def test_percentiles_match_full_sort(spark, bins):
    rng = random.Random(6)
    groups = {
        "spread": [
            rng.lognormvariate(0, 80) * rng.choice([-1, 0, 1]) for _ in range(2000)
        ],
        "narrow": [1 + rng.random() ** 8 / 1000 for _ in range(2001)],
        "neighbours": [1 + rng.randrange(5) * 2**-52 for _ in range(101)],
        "timeouts": [30_000.0] * 900 + [30_000 + rng.gauss(0, 1) for _ in range(100)],
        "extremes": [-1.7e308, 1.7e308],
        "zeros": [0.0, -0.0, 5e-324, None],
        "Zeros": [None, None],
        None: [7.0],
    }
    rows = [
        {"a.b": name, "x": value} for name, values in groups.items() for value in values
    ]
    df = make_df(spark, "`a.b` string, x double, bin int", rows).repartition(5)
    expected = [
        {"a.b": name, **reference_percentiles(values)}
        for name, values in groups.items()
    ]
    assert_same_rows(exact_percentiles(df, "x", ["a.b"], PERCENTILES, bins), expected)


def test_infinities_and_nan_follow_spark_sort_order(spark):
    df = make_column_df(spark, "double", [math.nan, math.inf, 1.0, -math.inf, math.inf])
    percentiles = {"a": 0.1, "b": 0.25, "c": 0.4, "d": 0.6, "e": 1}
    [row] = collect_rows(exact_percentiles(df, "x", [], percentiles))
    assert [*map(str, row.values())] == ["5", "-inf", "1.0", "inf", "inf", "nan"]


def test_large_group_is_never_materialized_or_sorted(spark, monkeypatch):
    row_counts = []
    original_store = ScratchWorkspace.store

    def store_and_count(workspace, df):
        stored_df = original_store(workspace, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(ScratchWorkspace, "store", store_and_count)
    result_df = exact_percentiles(spark.range(2_000_000), "id", [], {"median": 0.5})
    assert result_df.collect() == [(2_000_000, 999_999.5)]
    assert max(row_counts) < 25_000


def test_empty_source_returns_only_total_row(spark):
    report = latency.percentiles(
        {"edge": make_df(spark, "group_name string, ms double", [])}
    )
    assert report.collect() == [("edge", "total", None, 0, None, None, None)]
