import random

import pytest
from pyspark.sql import functions as F

from tests.plans.test_plan_shapes import physical_plan
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import at, make_df
from tidegauge.jobs import panels
from tidegauge.operators.pivots import dynamic_pivot
from tidegauge.operators.ranges import FillStrategy, range_aggregate, sliding_aggregate
from tidegauge.operators.rollups import additive, maximum, minimum
from tidegauge.reports.traces import rolling_health
from tidegauge.sources.landed import SPANS
from tidegauge.tables import TableSpec, Warehouse


@pytest.mark.parametrize(
    ("align", "length", "fill"),
    [
        ("30s", "24h", FillStrategy.NONE),
        ("30s", "30s", FillStrategy.NONE),
        ("30s", "45s", FillStrategy.NONE),
        ("7s", "10m", FillStrategy.NONE),
        ("1h", "150m", FillStrategy.PREVIOUS),
    ],
)
def test_sliding_aggregate_matches_range_aggregate(spark, align, length, fill):
    rng = random.Random(7)
    start_times = {"a": at(), None: at(days=-20_157)}
    offset_samplers = [
        lambda: rng.randrange(-40, 40) * 15,
        lambda: rng.uniform(0, 3 * 86_400),
    ]
    rows = [
        {
            "host": host,
            "ts": start_times[host] + (at(rng.choice(offset_samplers)()) - at()),
            "x": rng.choice([None, 1e18, rng.random(), rng.random()]),
        }
        for host in rng.choices(list(start_times), k=150)
    ]
    df = make_df(spark, "host string, ts timestamp, x double", rows + rows[:9])
    measures = {"n": additive(F.count("*")), "total": additive(F.sum("x"))}
    measures |= {"least": minimum("x"), "most": maximum("x")}
    agg_exprs = {name: measure.over_rows for name, measure in measures.items()}
    assert_same_rows(
        sliding_aggregate(df, ["host"], measures, align, length, fill),
        range_aggregate(df, ["host"], agg_exprs, align, length, fill),
    )


def test_sliding_aggregate_shuffles_panes_but_not_slots(spark, data_dir):
    plan = physical_plan(rolling_health(SPANS.load(spark, data_dir)))
    assert plan.count("Exchange") == 2
    assert plan.index("explode(sequence") < plan.index("Exchange")


def test_pivot_disambiguates_nulls_case_variants_and_special_names(spark):
    names = ["stop", "Stop", None, "null", "(null)", "", "a.b`", "MODEL"]
    rows = [
        {"model": "m", "why": name} for n, name in enumerate(names, 1) for _ in range(n)
    ]
    df = make_df(spark, "model string, why string", [*rows, {"why": "stop"}])
    pivoted_df = dynamic_pivot(df, ["model"], F.col("why"), F.count("*"), absent=0)
    null_model_row, model_row = collect_rows(pivoted_df.orderBy("model"))
    columns = ["stop~2", "Stop", "(null)", "null", "(null)~2", "~2", "a.b`", "MODEL~2"]
    assert model_row == {"model": "m"} | {
        column: count for count, column in enumerate(columns, 1)
    }
    assert null_model_row == {"model": None, **dict.fromkeys(columns, 0), "stop~2": 1}
    assert [
        pivoted_df.schema[column].metadata.get("name") for column in columns
    ] == names


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(1, {"a": 1.0, "(other)": 4.5}), (2, {"a": 1.0, "(null)": 3.5, "(other)": 5.5})],
)
def test_pivot_groups_values_beyond_limit_into_other_column(spark, limit, expected):
    rows = [
        {"why": name, "x": x}
        for x, name in enumerate(["a", "a", "a", None, None, "b", "c"])
    ]
    df = make_df(spark, "why string, x int", rows)
    assert collect_rows(
        dynamic_pivot(df, [], F.col("why"), F.avg("x"), None, limit)
    ) == [expected]
    assert dynamic_pivot(df.limit(0), ["x"], F.col("why"), F.count("*")).collect() == []


def test_panels_compute_rolling_health_percentiles_and_pivots_from_stored_table(
    spark, tmp_path
):
    rows = [
        {"ts": at(hours=n), "duration_nano": n, "span_name": "ab"[n % 2]}
        for n in range(5)
    ]
    spans_df = make_df(spark, SPANS, rows)
    table = Warehouse(spark, tmp_path).create("spans", TableSpec(), spans_df.schema)
    table.write(spans_df)
    health_df = panels.chart_rolling_health(table, "3h", "1h", at(hours=1), at(hours=3))
    assert [row["span_count"] for row in collect_rows(health_df.orderBy("slot"))] == [
        3,
        3,
        2,
    ]
    percentiles_df = panels.report_percentiles(
        table, "duration_nano", percentiles=[0.625]
    )
    assert collect_rows(percentiles_df) == [{"n": 5, "p62_5": 2.5}]
    pivoted_df = panels.pivot_table(table, "span_name", value="duration_nano")
    assert collect_rows(pivoted_df) == [{"a": 6, "b": 4}]
