"""Time-range dashboard queries over the tables written by the ingestion jobs."""

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.functions.text import has_term
from tidegauge.functions.times import (
    Duration,
    Instant,
    epoch_micros,
    from_epoch_micros,
    duration_micros,
)
from tidegauge.operators.filters import filter_time_range
from tidegauge.operators.percentiles import exact_percentiles
from tidegauge.operators.pivots import dynamic_pivot
from tidegauge.operators.series import Grid
from tidegauge.operators.totals import union_with_label
from tidegauge.reports import logs, metrics, model_calls, rollups, traces, web
from tidegauge.reports.model_calls import DEFAULT_PRICES, Prices
from tidegauge.tables import Table, Warehouse

# Default output table for each metric source.
SAMPLE_TABLES = {
    "scrape": "scraped_samples",
    "remote_write": "remote_samples",
    "otlp": "otlp_samples",
    "topic": "topic_samples",
    "vehicle": "vehicle_samples",
}


def chart_metrics(
    spark: SparkSession,
    destination: str,
    start: Instant,
    end: Instant,
    step: Duration = "1m",
    window: Duration = "5m",
    tables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the level and rates of every stored series at each step from ``start`` to ``end``.

    ``tables`` maps each source to its sample table and defaults to those of all five metric jobs.
    """
    grid = Grid(step, start, end, origin=start)
    warehouse = Warehouse(spark, destination)
    reads_by_source = {
        source: warehouse.table(name).read_counted(grid.reaches_back_to(window), end)
        for source, name in (tables or SAMPLE_TABLES).items()
    }
    samples = union_with_label(
        "source", {source: df for source, (df, _) in reads_by_source.items()}
    )
    return metrics.levels_and_rates(
        samples, window, grid, sum(n for _, n in reads_by_source.values())
    )


def chart_logs(
    table: Table,
    start: Instant | None = None,
    end: Instant | None = None,
    search: str = "",
) -> DataFrame:
    """Return the volume chart, error chart and log viewer data for a log table."""
    return logs.panels(table.read(start, end), search)


def search_logs(
    table: Table, term: str, start: Instant | None = None, end: Instant | None = None
) -> DataFrame:
    """Return rows with a whole-term match in any of the table's full-text columns."""
    if not table.spec.fulltext:
        raise ValueError(f"table {table.name} marks no column for full-text search")
    predicates = [has_term(named(name), term) for name in table.spec.fulltext]
    return table.read(start, end).filter(functools.reduce(operator.or_, predicates))


def chart_model_calls(
    spark: SparkSession,
    destination: str,
    start: Instant | None = None,
    end: Instant | None = None,
    prices: Prices = DEFAULT_PRICES,
) -> DataFrame:
    """Return per-minute model call status and cost from the status and token usage sinks."""
    sinks = map(Warehouse(spark, destination).table, ("model_status", "token_usage"))
    return model_calls.status_and_cost(
        *[sink.read(start, end) for sink in sinks], prices
    )


def chart_services(
    spark: SparkSession,
    destination: str,
    start: Instant | None = None,
    end: Instant | None = None,
) -> DataFrame:
    """Return per-operation throughput and latency over a time range from the two flow sinks."""
    sinks = map(
        Warehouse(spark, destination).table, ("operation_throughput", "server_latency")
    )
    return rollups.operation_totals(*[sink.read(start, end) for sink in sinks])


def chart_rolling_health(
    table: Table,
    length: Duration = "24h",
    every: Duration = "30s",
    start: Instant | None = None,
    end: Instant | None = None,
) -> DataFrame:
    """Return per-service health over a sliding window for each slot from ``start`` to ``end``."""
    read_end = end and from_epoch_micros(epoch_micros(end) + duration_micros(length))
    health_df = traces.rolling_health(table.read(start, read_end), length, every)
    return filter_time_range(health_df, start, end, "slot")


def report_percentiles(
    table: Table,
    value: str,
    by: Sequence[str] = (),
    percentiles: Sequence[float] = (0.5, 0.95, 0.99),
    start: Instant | None = None,
    end: Instant | None = None,
) -> DataFrame:
    """Compute exact, interpolated percentiles of a table column for each group."""
    percentile_columns = {f"p{100 * q:g}".replace(".", "_"): q for q in percentiles}
    return exact_percentiles(table.read(start, end), value, by, percentile_columns)


def pivot_table(
    table: Table,
    name: str,
    by: Sequence[str] = (),
    value: str | None = None,
    start: Instant | None = None,
    end: Instant | None = None,
) -> DataFrame:
    """Pivot a table on column ``name``, summing ``value`` if given and counting rows otherwise."""
    measure = F.sum(named(value)) if value else F.count("*")
    return dynamic_pivot(table.read(start, end), by, named(name), measure, absent=0)


def chart_web_hosts(spark: SparkSession, destination: str) -> DataFrame:
    """Return ``load_web_monitoring`` requests, latency and server metrics per host and minute."""
    tables = ("proxy_requests", "server_requests", "server_samples")
    return web.host_minutes(*map(Warehouse(spark, destination).read, tables))
