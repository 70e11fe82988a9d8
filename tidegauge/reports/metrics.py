"""Metric panels over raw sample writes or any table written by a metric job."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.labels import Matcher, keep_labels, label, label_or_empty
from tidegauge.functions.times import SECOND, Duration, Instant, duration_micros
from tidegauge.operators import histograms, series
from tidegauge.operators.filters import filter_time_range, match_series
from tidegauge.operators.ranges import FillStrategy, range_aggregate
from tidegauge.operators.ranking import top, top_per_group
from tidegauge.operators.series import SERIES_KEY, Steps
from tidegauge.tables import Table

# Metric names used by the panels, as emitted by their exporters.
WEB_SERVER_GAUGES = (
    "nginx_up",
    "nginx_connections_active",
    "nginx_connections_reading",
    "nginx_connections_waiting",
    "nginx_connections_writing",
)
WEB_SERVER_COUNTERS = (
    "nginx_connections_accepted",
    "nginx_connections_handled",
    "nginx_http_requests_total",
)
SERVICE_GAUGES = ("http_server_active_requests", "db_client_connections_usage")
SERVICE_EVENT_COUNTERS = (
    "http_server_duration_milliseconds_count",
    "flower_task_runtime_seconds_count",
)
TASK_SECONDS = "flower_task_runtime_seconds_sum"
RESPONSES = "http_server_response_count_total"
MODEL_CALL_SECONDS = "gen_ai_client_operation_duration_seconds"
MODEL_TOKENS = "gen_ai_client_token_usage"
FRAME_TIME = "game_frame_time"

# Maps each game client gauge to the label used to group its average.
GAME_GAUGES = {
    "game_fps": "platform",
    "game_memory": "platform",
    "game_draw_calls": "scene_name",
}


def select_series(
    table: Table | DataFrame,
    metric: str,
    start: Instant | None = None,
    end: Instant | None = None,
    matchers: Iterable[Matcher] = (),
) -> DataFrame:
    """Return a metric's deduplicated samples in a time range, filtered by all label matchers."""
    if isinstance(table, Table):
        writes = table.read(start, end, first_tag=metric)
    else:
        writes = filter_time_range(table, start, end)
    return series.get_latest_writes(match_series(writes, metric, matchers)).select(
        "label_set", "ts", "val"
    )


def counter_rates(
    writes: DataFrame, window: Duration = "5m", step: Steps = "1m"
) -> DataFrame:
    """Compute the per-second rate of each counter, identified by its metric name suffix."""
    return _compute_rates(writes.filter(_is_counter()), window, step)


def levels_and_rates(
    writes: DataFrame,
    window: Duration = "5m",
    step: Steps = "1m",
    row_count: int | None = None,
) -> DataFrame:
    """Return each series' latest value per step, plus windowed and instant rates for counters.

    ``writes`` must have a ``source`` column. ``row_count`` is the approximate number of writes
    and is computed if omitted.
    """
    row_count = (
        series.filter_to_window_range(writes, window, step).count()
        if row_count is None
        else row_count
    )
    key_cols = ["source", "metric", "label_text", "le"]
    samples = series.get_current_samples(
        series.with_label_text(writes), key_cols, row_count
    )
    return series.values_and_rates(
        samples, _is_counter(), window, step, key_cols, row_count
    )


def get_latest_samples(writes: DataFrame, n: int = 15) -> DataFrame:
    """Return the latest ``n`` samples per metric as a quick ingestion check."""
    latest_samples = top_per_group(
        series.get_latest_writes(writes), ["metric"], n, ["-ts", "-sample_id"]
    )
    return latest_samples.select(*SERIES_KEY, "ts", "val")


def all_histogram_quantiles(
    writes: DataFrame, window: Duration = "5m", step: Steps = "1m"
) -> DataFrame:
    """Compute p50 and p95 for each histogram, aggregated across all its series."""
    bucket_writes = writes.filter(F.col("metric").endswith("_bucket"))
    rates = _compute_rates(bucket_writes, window, step)
    histogram_rates = rates.withColumn(
        "histogram", F.regexp_replace("metric", r"_bucket\z", "")
    )
    buckets = histograms.sum_buckets(histogram_rates, {}, by=["histogram"])
    return histograms.histogram_quantiles(
        buckets, ["histogram"], {"p50": 0.5, "p95": 0.95}
    )


def web_server_status(
    writes: DataFrame, instances: str = ".*", step: Steps = "1m"
) -> DataFrame:
    """Return up status, connection gauges and instant rates for servers matching ``instances``."""
    matchers = [Matcher("instance", "=~", instances)] if instances != ".*" else []
    matching_writes = match_series(
        writes, [*WEB_SERVER_GAUGES, *WEB_SERVER_COUNTERS], matchers
    )
    samples, row_count = _get_samples_and_count(matching_writes, "5m", step)
    is_counter = F.col("metric").isin(*WEB_SERVER_COUNTERS)
    display_value = (
        F.when(is_counter, F.col("instant_rate")).otherwise(F.col("val")).alias("val")
    )
    readings = series.values_and_rates(samples, is_counter, "5m", step, count=row_count)
    return readings.select(*SERIES_KEY, "step", display_value).filter(
        F.col("val").isNotNull()
    )


def model_request_rate(writes: DataFrame, step: Steps = "1m") -> DataFrame:
    """Compute requests per second for each language model."""
    rates = _compute_rates(
        match_series(writes, f"{MODEL_CALL_SECONDS}_count"), "5m", step
    )
    model_rates = series.aggregate_by(rates, {"model": "gen_ai_request_model"})
    return model_rates.withColumnRenamed("val", "requests_per_sec")


def model_token_quantiles(writes: DataFrame, step: Steps = "1m") -> DataFrame:
    """Compute p50 and p95 token usage per call, by token type."""
    labels = {"token_type": "gen_ai_token_type"}
    buckets = _compute_bucket_rates(writes, MODEL_TOKENS, labels, "5m", step)
    return histograms.histogram_quantiles(
        buckets, list(labels), {"p50": 0.5, "p95": 0.95}
    )


def model_latency_heatmap(writes: DataFrame, step: Steps = "1m") -> DataFrame:
    """Compute model calls per second for each latency bucket."""
    buckets = _compute_bucket_rates(writes, MODEL_CALL_SECONDS, {}, "5m", step)
    heatmap = histograms.histogram_heatmap(buckets)
    return heatmap.withColumnsRenamed(
        {"val": "cumulative_rate", "in_bucket": "bucket_rate"}
    )


def frame_time_quantiles(writes: DataFrame, step: Steps = "1m") -> DataFrame:
    """Compute p50 and p95 game client frame time by platform."""
    buckets = _compute_bucket_rates(
        writes, FRAME_TIME, {"platform": "platform"}, "2m", step
    )
    return histograms.histogram_quantiles(
        buckets, ["platform"], {"p50_ms": 0.5, "p95_ms": 0.95}
    )


def game_client_gauges(writes: DataFrame, step: Steps = "1m") -> DataFrame:
    """Average the clients' latest values per gauge, label value (``member``) and step."""
    label_values = [
        F.when(F.col("metric") == metric, label_or_empty(key))
        for metric, key in GAME_GAUGES.items()
    ]
    samples, row_count = _get_samples_and_count(
        match_series(writes, list(GAME_GAUGES)), "5m", step
    )
    latest_values = series.instant_values(samples, "5m", step, row_count)
    return latest_values.groupBy(
        "metric", F.coalesce(*label_values).alias("member"), "step"
    ).agg(F.count("*").alias("series_count"), F.avg("val").alias("avg_value"))


def counter_activity(
    writes: DataFrame, length: Duration = "1m", align: Duration = "30s"
) -> DataFrame:
    """Compute max minus min for service counters over sliding windows, filling gaps with nulls.

    Request and task counts are reported per second, and responses are grouped by status code.
    This approximation ignores counter resets; use ``counter_rates`` to account for them.
    """
    metric = F.col("metric")
    samples = _select_samples(
        writes, [*SERVICE_EVENT_COUNTERS, TASK_SECONDS, RESPONSES]
    )
    group_labels = F.when(metric == RESPONSES, keep_labels(["status_code"])).otherwise(
        F.col("label_set")
    )
    divisor = F.when(
        metric.isin(*SERVICE_EVENT_COUNTERS), duration_micros(length) / SECOND
    ).otherwise(1.0)
    measures = {"val": (F.max("val") - F.min("val")) / divisor}
    relabeled = samples.withColumn("label_set", group_labels)
    return range_aggregate(
        relabeled, SERIES_KEY, measures, align, length, FillStrategy.NULL
    )


def gauge_levels(writes: DataFrame, align: Duration = "30s") -> DataFrame:
    """Compute peak active requests and pool connections per time bucket, forward-filling gaps."""
    samples = _select_samples(writes, SERVICE_GAUGES)
    return range_aggregate(
        samples, SERIES_KEY, {"val": F.max("val")}, align, fill=FillStrategy.PREVIOUS
    )


def top_endpoints(writes: DataFrame, n: int = 30) -> DataFrame:
    """Return the top ``n`` (endpoint, method, status) combinations by maximum response counter."""
    group_labels = ["http_target", "http_method", "status_code"]
    grouped = _select_samples(writes, RESPONSES).groupBy(
        *[label(name).alias(name) for name in group_labels]
    )
    return top(
        grouped.agg(F.max("val").alias("total_count")),
        n,
        ["-total_count", *group_labels],
    )


def _is_counter() -> Column:
    return F.col("metric").rlike(r"_(total|count|sum|bucket)\z")


def _select_samples(writes: DataFrame, metrics: str | Sequence[str]) -> DataFrame:
    return series.get_current_samples(match_series(writes, metrics))


def _get_samples_and_count(
    writes: DataFrame, window: Duration, step: Steps
) -> tuple[DataFrame, int]:
    """Return deduplicated samples and the write count in the query range. Triggers a scan."""
    row_count = series.filter_to_window_range(writes, window, step).count()
    return series.get_current_samples(writes, count=row_count), row_count


def _compute_rates(writes: DataFrame, window: Duration, step: Steps) -> DataFrame:
    samples, row_count = _get_samples_and_count(writes, window, step)
    return series.rate(samples, window, step, row_count)


def _compute_bucket_rates(
    writes: DataFrame,
    histogram_name: str,
    labels: Mapping[str, str],
    window: Duration,
    step: Steps,
) -> DataFrame:
    rates = _compute_rates(
        match_series(writes, f"{histogram_name}_bucket"), window, step
    )
    return histograms.sum_buckets(rates, labels)
