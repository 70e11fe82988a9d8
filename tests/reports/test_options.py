"""Test reports with optional arguments and empty input."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_values
from tests.support.rows import at, make_df
from tidegauge.reports import edge, flights, game, logs, model_calls, traces
from tidegauge.sources.edge import edge_events
from tidegauge.sources.landed import EDGE_REQUESTS, GAME_EVENTS, LOG_RECORDS, SPANS


@pytest.fixture
def spans(spark):
    span_starts = [("old", "api", 0), ("old", "db", 50), ("new", "api", 100)]
    rows = [
        {
            "trace_id": trace,
            "span_id": str(second),
            "service_name": service,
            "ts": at(second),
        }
        for trace, service, second in span_starts
    ]
    return make_df(spark, SPANS, rows)


@pytest.mark.parametrize(
    ("requested", "minutes"),
    [("0", 1), (999, 60), ("7.5", 7.5), ("abc", 5), ("nan", 5), (None, 5)],
)
def test_colo_stats_window_is_clamped(requested, minutes):
    assert edge.clamp_window_minutes(requested) == minutes


def test_colo_stats_filters_by_colo_and_window_and_rejects_invalid_colo(spark):
    requests = [("AMS", -119), ("AMS", -120), ("LHR", -1)]
    rows = [
        {"colo": colo, "ts": at(second), "url_path": "/"} for colo, second in requests
    ]
    events = edge_events(make_df(spark, EDGE_REQUESTS, rows))
    stats = edge.colo_stats(events, at(), minutes="2", colo="AMS")
    assert stats.select("colo", "requests", "p95_ms").collect() == [("AMS", 1, None)]
    for colo in ("ams", "", "AMS\n", "A' OR 'B"):
        with pytest.raises(ValueError, match="capitals"):
            edge.colo_stats(events, at(), colo=colo)


def test_waterfall_returns_all_spans_of_selected_or_latest_trace(spans):
    assert collect_values(traces.waterfall(spans), "span_id") == ["100"]
    assert collect_values(traces.waterfall(spans, "old"), "span_id") == ["0", "50"]
    assert collect_values(
        traces.waterfall(spans, start=at(40), end=at(60)), "span_id"
    ) == ["0", "50"]


def test_span_reports_filter_by_trace_or_service(spans):
    assert sum(collect_values(traces.volume(spans), "n")) == 3
    assert sum(collect_values(traces.volume(spans, "old"), "n")) == 2
    result = traces.search(spans, service="db").select(
        "trace_id", "service_name", "spans"
    )
    assert result.collect() == [("old", "api", 2)]


def test_log_volume_counts_only_matching_lines_when_searching(spark):
    lines = [
        {"ts": at(), "body": body}
        for body in ("ERROR disk full", "ERROR no route", None)
    ]
    records = make_df(spark, LOG_RECORDS, lines)
    for search, expected in (
        ("", {"logs": 3, "errors": 2}),
        ("d%ll", {"logs": 1, "errors": 1}),
    ):
        assert (
            dict(logs.volume(records, search).select("measure", "n").collect())
            == expected
        )


def test_cost_uses_custom_token_prices(spark):
    call = {
        "gen_ai_system": "s",
        "ts": at(),
        "input_tokens": 10**12,
        "output_tokens": 5,
    }
    overview = model_calls.overview(
        make_df(spark, SPANS, [call]), model_calls.Prices(2.5, 10)
    )
    assert collect_values(overview, "cost_usd") == [2_500_000.0001]


def test_filter_same_cell_accepts_reference_point(spark):
    rows = [
        {"icao24": "a", "ts": at(), "latitude": lat, "longitude": 4.0}
        for lat in (52.0, 58.0)
    ]
    states = make_df(
        spark, "icao24 string, ts timestamp, latitude double, longitude double", rows
    )
    placeholder_cols = ("time_position", "velocity", "baro_altitude", "geo_altitude")
    states = states.withColumns(dict.fromkeys(placeholder_cols, F.lit(0.0)))
    assert collect_values(
        flights.filter_same_cell(states, (52.0001, 4.0)), "latitude"
    ) == [52.0]


def test_summary_reports_return_one_row_for_empty_input(spark):
    events = make_df(spark, GAME_EVENTS, [])
    assert game.recent_activity(events, at()).collect() == [(0, 0)]
    assert game.level_funnel(events).collect() == [(None, 0, 0, 0.0)]
    assert game.revenue(events).collect() == [("total", None, None, 0.0, 0)]
    requests = edge_events(make_df(spark, EDGE_REQUESTS, []))
    assert edge.overview(requests).collect() == [(0, None, 0, 0)]
    assert model_calls.overview(make_df(spark, SPANS, [])).collect() == [
        (0, None, None, None, None)
    ]
