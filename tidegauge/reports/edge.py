"""Edge traffic reports over events from ``sources.edge.edge_events``."""

import math
import re
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.numbers import round_half_up, rounded_ratio
from tidegauge.functions.text import matches_fully
from tidegauge.functions.times import Duration, Instant
from tidegauge.operators.filters import filter_recent, apply_optional_filters
from tidegauge.operators.ranking import top, top_per_group
from tidegauge.operators.totals import aggregate_by_time_bucket

FIRST_ERROR_STATUS = 400
COLO_CODE = "[A-Z]{3,4}"

# Minimum, default and maximum lookback window for ``colo_stats``, in minutes.
MIN_WINDOW, DEFAULT_WINDOW, MAX_WINDOW = 1, 5, 60

# Approximate percentiles use mergeable sketches with a relative rank error of at most 1/2000.
PERCENTILE_ACCURACY = 2000


def overview(events: DataFrame) -> DataFrame:
    """Return one row with the request count, p95 latency, error rate and active colo count."""
    return events.agg(
        F.count("*").alias("requests"),
        F.round(_latency_percentiles(0.95), 1).alias("p95_ms"),
        _error_rate().alias("error_rate_pct"),
        F.count_distinct("colo").alias("colos"),
    )


def requests_over_time(events: DataFrame, interval: Duration = "1m") -> DataFrame:
    """Count requests per time bucket, separately by colo and by country."""
    unpivoted = events.select("ts", "colo", "country").unpivot(
        "ts", None, "dimension", "member"
    )
    measures = {"requests": F.count("*")}
    return aggregate_by_time_bucket(
        unpivoted, interval, measures, ["dimension", "member"], "minute"
    )


def error_rate(events: DataFrame, interval: Duration = "1m") -> DataFrame:
    """Compute the request count, error count and error rate per time bucket."""
    measures = {
        "total": F.count("*"),
        "errors": _error_count(),
        "error_rate_pct": _error_rate(),
    }
    return aggregate_by_time_bucket(events, interval, measures, name="minute")


def route_latency(events: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` routes by p95 latency, including their p50 and p99 latencies."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    percentiles = _latency_percentiles(list(quantiles.values()))
    route_stats = events.groupBy("path_group").agg(
        F.count("*").alias("requests"),
        *[F.round(percentiles[i], 1).alias(name) for i, name in enumerate(quantiles)],
    )
    return top(route_stats, n, ["-p95_ms", "path_group"])


def slowest_routes(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` routes by mean latency."""
    route_stats = events.groupBy("path_group").agg(
        F.count("*").alias("requests"),
        _mean_latency().alias("avg_latency_ms"),
        F.round(F.max("latency_ms"), 1).alias("max_latency_ms"),
    )
    return top(route_stats, n, ["-avg_latency_ms", "path_group"])


def route_p95_over_time(events: DataFrame, interval: Duration = "1m") -> DataFrame:
    """Compute p95 latency per route and time bucket."""
    measures = {"p95_ms": F.round(_latency_percentiles(0.95), 1)}
    return aggregate_by_time_bucket(
        events, interval, measures, ["path_group"], "minute"
    )


def top_countries(events: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` countries by request count, with their mean latency."""
    country_stats = events.groupBy("country").agg(
        F.count("*").alias("requests"), _mean_latency().alias("avg_latency_ms")
    )
    return top(country_stats, n, ["-requests", "country"])


def colos(events: DataFrame) -> DataFrame:
    """Count requests and distinct countries per colo."""
    return events.groupBy("colo").agg(
        F.count("*").alias("requests"),
        F.count_distinct("country").alias("countries_served"),
    )


def recent_errors(
    events: DataFrame, now: Instant, lookback: Duration = "15m", n: int = 50
) -> DataFrame:
    """Return the latest ``n`` failed requests in the lookback window."""
    detail_cols = [
        "http_status",
        "colo",
        "country",
        "http_method",
        "full_path",
        "latency_ms",
    ]
    failed_requests = (
        filter_recent(events, lookback, now)
        .filter(_is_error())
        .select("ts", *detail_cols, "cf_ray")
    )
    return top(failed_requests, n, ["-ts", "cf_ray", *detail_cols])


def colo_stats(
    events: DataFrame,
    now: Instant,
    minutes: str | float | None = None,
    colo: str | None = None,
    n: int = 20,
) -> DataFrame:
    """Return the top ``n`` routes by recent p95 latency for each colo, or for the given one.

    ``minutes`` and ``colo`` may be untrusted request parameters: ``minutes`` is clamped, and an
    invalid ``colo`` code raises ``ValueError``.
    """
    if colo is not None and not re.fullmatch(COLO_CODE, colo):
        raise ValueError(f"a colo is three or four capitals, not {colo!r}")
    recent_events = filter_recent(
        events, timedelta(minutes=clamp_window_minutes(minutes)), now
    )
    colo_events = apply_optional_filters(recent_events, colo=colo).filter(
        matches_fully(F.col("colo"), COLO_CODE)
    )
    route_stats = colo_events.groupBy("colo", "path_group").agg(
        F.count("*").alias("requests"),
        _error_count().alias("errors"),
        _latency_percentiles(0.95).alias("p95_ms"),
    )
    return top_per_group(route_stats, ["colo"], n, ["-p95_ms", "path_group"]).drop(
        "place"
    )


def clamp_window_minutes(requested: str | float | None) -> float:
    """Clamp minutes to the allowed range, using the default for non-numeric or non-finite input."""
    try:
        minutes = float(requested)
    except (TypeError, ValueError):
        return DEFAULT_WINDOW
    return (
        min(max(minutes, MIN_WINDOW), MAX_WINDOW)
        if math.isfinite(minutes)
        else DEFAULT_WINDOW
    )


def _is_error() -> Column:
    return F.col("http_status") >= FIRST_ERROR_STATUS


def _error_count() -> Column:
    return F.count_if(_is_error())


def _error_rate() -> Column:
    return rounded_ratio(_error_count() * 100, F.greatest(F.count("*"), F.lit(1)), 2)


def _mean_latency() -> Column:
    return round_half_up(F.avg("latency_ms"), 1)


def _latency_percentiles(quantiles: float | list[float]) -> Column:
    return F.percentile_approx("latency_ms", quantiles, PERCENTILE_ACCURACY)
