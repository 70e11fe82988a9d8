"""Check physical plans for the optimizations they need to scale."""

import re
from datetime import timedelta
from pathlib import Path

import pytest

from tidegauge.functions.times import utc
from tidegauge.plans import edge, flights, game, metrics, model_calls, web
from tidegauge.sources.landed import During


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_dir, tmp_path_factory):
    """Expose each dataset as a directory of Parquet files, the layout used for large datasets."""
    root = tmp_path_factory.mktemp("folders")
    for dataset in Path(data_dir).glob("*.parquet"):
        (root / dataset.name).mkdir()
        for file in dataset.glob("*.parquet") if dataset.is_dir() else [dataset]:
            (root / dataset.name / file.name).symlink_to(file)
    return str(root)


@pytest.fixture(autouse=True)
def as_if_the_data_were_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 9999,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    ("plan", "filters"),
    [
        (
            metrics.select_series,
            ["EqualTo(metric", "GreaterThanOrEqual(ts", "LessThanOrEqual(ts"],
        ),
        (
            edge.edge_recent_errors,
            ["GreaterThan(ts,", "GreaterThanOrEqual(http_status,400)"],
        ),
        (game.game_activity, ["GreaterThan(ts,"]),
        (game.game_level_duration, ["EqualTo(event_type,level_completed)"]),
        (web.web_recent_requests, ["EqualTo(topic,proxy_access)"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_filters_are_pushed_down(spark, data_dir, plan, filters):
    plan_text = physical_plan(plan(spark, data_dir))
    [pushed_filters] = re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan_text)
    assert all(predicate in pushed_filters for predicate in filters)


def test_time_range_pushdown_includes_lookback_window(spark, data_dir):
    rates = metrics.counter_rates(
        spark, During(data_dir, "2025-03-10 23:45", "2025-03-10 23:55")
    )
    [pushed_filters] = re.findall(
        r"PushedFilters: \[(.*?)\], ReadSchema", physical_plan(rates)
    )
    start, end = map(utc, re.findall(r"ThanOrEqual\(ts,([^)]*)\)", pushed_filters))
    assert abs(end - start) == timedelta(minutes=15)


def test_scan_stage_does_not_aggregate_or_sort(spark, data_dir):
    scan_stage = physical_plan(metrics.reduce_series(spark, data_dir)).rpartition(
        "Exchange "
    )[2]
    assert "FileScan" in scan_stage
    assert not re.search(r"Aggregate|Sort \[", scan_stage)


def test_histogram_counters_partition_by_day_and_scan_once(spark, data_dir):
    counters = web.observations_to_histogram(spark, data_dir)
    counters.collect()
    final_plan = physical_plan(counters).partition("== Initial Plan ==")[0]
    assert re.search(r"hashpartitioning\(shipper#\d+, _block#", final_plan)
    assert final_plan.count("FileScan") == 1


def test_edge_report_prunes_unused_columns(spark, data_dir):
    plan_text = physical_plan(edge.edge_colos(spark, data_dir))
    assert "ReadSchema: struct<colo:string,country:string>" in plan_text


@pytest.mark.parametrize("plan", [flights.flight_track, model_calls.top_token_prompts])
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, plan):
    assert re.search("WindowGroupLimit .*Partial", physical_plan(plan(spark, data_dir)))


@pytest.mark.parametrize("plan", [web.web_slow_traces, flights.flight_latest])
def test_json_is_parsed_once_per_row(spark, data_dir, plan):
    assert physical_plan(plan(spark, data_dir)).count("parseJson") == 1
