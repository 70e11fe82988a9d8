"""Check error bounds and invariants of plans with approximate or partly unspecified output."""

import math
from collections import defaultdict

import pytest

from tests.support import compare
from tests.support.compare import assert_same_rows, pair_rows_with_groups, collect_rows
from tidegauge.plans import edge, edge_sql, flights, flights_sql, rollups, rollups_sql

QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


@pytest.mark.parametrize(
    ("plan", "statement", "key"),
    [
        (edge.edge_overview, edge_sql.OVERALL_LATENCIES, []),
        (
            edge.edge_route_p95_over_time,
            edge_sql.LATENCIES_BY_ROUTE_AND_MINUTE,
            ["minute", "path_group"],
        ),
    ],
    ids=["overview", "over_time"],
)
def test_edge_percentiles_are_within_rank_error(
    spark, data_dir, sql, plan, statement, key
):
    groups = sql(statement)
    pairs = list(pair_rows_with_groups(plan(spark, data_dir), groups, key))
    assert len(pairs) == len(groups)
    for row, latencies in pairs:
        compare.assert_close_in_rank(row["p95_ms"], latencies, 0.95)


@pytest.mark.parametrize(
    ("plan", "statement", "key"),
    [
        (edge.edge_route_latency, edge_sql.LATENCIES_BY_ROUTE, ["path_group"]),
        (
            edge.edge_colo_stats,
            edge_sql.RECENT_LATENCIES_BY_COLO_AND_ROUTE,
            ["colo", "path_group"],
        ),
    ],
    ids=["all_sites", "per_site"],
)
def test_route_latency_returns_20_slowest_routes(
    spark, data_dir, sql, plan, statement, key
):
    groups = sql(statement)
    route_p95_by_colo = defaultdict(dict)
    for row, latencies in pair_rows_with_groups(plan(spark, data_dir), groups, key):
        for name in {"p50_ms", "p95_ms", "p99_ms"} & set(row):
            compare.assert_close_in_rank(row[name], latencies, int(name[1:3]) / 100)
        route_p95_by_colo[row.get("colo")][row["path_group"]] = row["p95_ms"]
    for group in groups:
        routes = route_p95_by_colo[group.get("colo")]
        assert len(routes) <= 20
        if group["path_group"] not in routes:
            assert len(routes) == 20
            if group["sorted_values"]:
                lower_bound, _ = compare.rank_bounds(group["sorted_values"], 0.95)
                assert lower_bound - 0.05 <= min(routes.values())


@pytest.mark.parametrize(
    ("plan", "statement", "quantiles", "unit", "slack"),
    [
        (
            rollups.flow_model_latency,
            rollups_sql.DURATIONS_BY_MODEL,
            {"p50_ms": 0.5, "p95_ms": 0.95},
            1e6,
            0.05,
        ),
        (
            rollups.flow_server_latency,
            rollups_sql.DURATIONS_BY_ENDPOINT,
            QUANTILES,
            1e6,
            0,
        ),
        (
            rollups.flow_scope_latency,
            rollups_sql.LATEST_SCOPE_DURATIONS,
            {"p90_nano": 0.9},
            1,
            0,
        ),
        (
            rollups.downsample_latency_sketches,
            rollups_sql.HOURLY_DURATIONS_BY_ENDPOINT,
            QUANTILES,
            1e6,
            0,
        ),
    ],
    ids=["model", "server", "scope", "downsampled"],
)
def test_sketch_quantiles_are_within_error_bound(
    spark, data_dir, sql, plan, statement, quantiles, unit, slack
):
    result = plan(spark, data_dir)
    groups = sql(statement)
    pairs = list(pair_rows_with_groups(result, groups, key=result.columns[:2]))
    assert len(pairs) == len(groups)
    for row, durations in pairs:
        for name, q in quantiles.items():
            compare.assert_within_sketch_error(row[name], durations, q, unit, slack)


def test_access_flow_matches_batch_result_and_sets_update_at(spark, data_dir, sql):
    sink = rollups.flow_access_stats(spark, data_dir)
    assert_same_rows(sink.drop("update_at"), sql(rollups_sql.ACCESS_STATS_BY_MINUTE))
    assert sink.filter("update_at IS NULL").isEmpty()


def test_positions_in_same_hex_cell_are_within_10_km(spark, data_dir, sql):
    rows = collect_rows(flights.flight_hex_cells(spark, data_dir))
    assert len(rows) == len(sql(flights_sql.INGEST_STATE_VECTORS))
    first_position_by_cell = {}
    for row in rows:
        lat, lon = row["latitude"], row["longitude"]
        is_valid_position = (
            None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180
        )
        assert (row["cell"] is not None) == is_valid_position
        if is_valid_position and abs(lat) <= 70:
            ref_lat, ref_lon = first_position_by_cell.setdefault(
                row["cell"], (lat, lon)
            )
            scaled_lon_delta = math.remainder(lon - ref_lon, 360) * math.cos(
                math.radians(lat)
            )
            assert math.hypot(lat - ref_lat, scaled_lon_delta) * 111.2 < 10


def test_same_cell_points_returns_states_in_cell_of_latest_position(
    spark, data_dir, sql
):
    cells = collect_rows(flights.flight_hex_cells(spark, data_dir, resolution=3))
    cell_by_position = {
        (row["latitude"], row["longitude"]): row["cell"] for row in cells
    }
    latest_cells = {
        row["icao24"]: cell_by_position.get((row["latitude"], row["longitude"]))
        for row in sql(flights_sql.FLIGHT_LATEST)
    }
    expected = [
        row
        for row in cells
        if row["cell"] and row["cell"] == latest_cells[row["icao24"]]
    ]
    result = flights.same_cell_points(spark, data_dir)
    assert_same_rows(
        result.select("icao24", "ts", "longitude", "latitude", "cell"), expected
    )


def test_live_service_panels(spark, data_dir, sql):
    result = rollups.live_service_panels(spark, data_dir)
    groups = sql(rollups_sql.DURATIONS_BY_REFRESH)
    assert result.count() == len(groups)
    for row, durations in pair_rows_with_groups(
        result, groups, ["refresh_at", "span_name"]
    ):
        for name, q in QUANTILES.items():
            compare.assert_within_sketch_error(row[name], durations, q, unit=10**6)


def test_latency_slo_slow_window_counts_match_flow_output(spark, data_dir):
    windows = rollups.flow_server_latency(spark, data_dir)
    hourly_p99s = defaultdict(list)
    p99_df = windows.selectExpr("span_name", "unix_seconds(time_window)", "p99_ms")
    for name, window_start, p99 in p99_df.collect():
        hourly_p99s[name, window_start - window_start % 3600].append(p99)
    report = rollups.endpoint_latency_objective(spark, data_dir)
    rows = report.selectExpr("*", "unix_seconds(period) AS start").collect()
    assert len(rows) == len(hourly_p99s)
    for row in rows:
        p99s = hourly_p99s[row.span_name, row.start]
        non_null_p99s = [p99 for p99 in p99s if p99 is not None]
        assert (row.windows, row.slow_windows) == (
            len(p99s),
            sum(p99 > 500 for p99 in non_null_p99s),
        )
        assert row.worst_p99_ms == pytest.approx(max(non_null_p99s, default=None))
        assert row.timed_requests >= len(non_null_p99s)
    assert 0 < sum(row.slow_windows for row in rows) < sum(row.windows for row in rows)
