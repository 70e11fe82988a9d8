"""Restricting a query to a time range must not change the rows within that range."""

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tidegauge.functions.times import utc
from tidegauge.plans import metrics, metrics_sql, traces, web, web_sql
from tidegauge.sources.landed import During

START = utc("2025-03-09 00:01:10")
END = utc("2025-03-10 23:55:00")


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (metrics.counter_rates, metrics_sql.COUNTER_RATES),
        (metrics.web_server_status, metrics_sql.WEB_SERVER_STATUS),
        (metrics.llm_request_rate, metrics_sql.LLM_REQUEST_RATE),
        (metrics.llm_token_quantiles, metrics_sql.LLM_TOKEN_QUANTILES),
        (metrics.llm_latency_heatmap, metrics_sql.LLM_LATENCY_HEATMAP),
        (metrics.game_frame_time_quantiles, metrics_sql.GAME_FRAME_TIME_QUANTILES),
        (metrics.game_client_gauges, metrics_sql.GAME_CLIENT_GAUGES),
        (metrics.counter_activity, metrics_sql.COUNTER_ACTIVITY),
        (metrics.gauge_levels, metrics_sql.GAUGE_LEVELS),
        (web.observations_to_histogram, web_sql.OBSERVATIONS_TO_HISTOGRAM),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_range_query_matches_filtered_full_result(
    spark, data_dir, sql, plan, statement
):
    expected = [
        row
        for row in sql(statement)
        if START <= row.get("step", row.get("slot")) <= END
    ]
    assert_same_rows(plan(spark, During(data_dir, START, END)), expected)


def test_time_range_selects_trace_without_truncating_it(spark, data_dir, sql):
    [largest_trace] = sql(
        "SELECT trace_id, max(ts) AS last, count(*) AS n FROM spans GROUP BY 1 ORDER BY -n LIMIT 1"
    )
    spans = collect_rows(
        traces.trace_waterfall(
            spark, During(data_dir, largest_trace["last"], largest_trace["last"])
        )
    )
    assert [span["trace_id"] for span in spans] == [
        largest_trace["trace_id"]
    ] * largest_trace["n"]
