"""Plans for LLM usage, cost, errors and conversation logs."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.times import Instant
from tidegauge.jobs import panels, traces
from tidegauge.jobs.rollups import start_model_flows
from tidegauge.plans.runs import PANEL_END, PANEL_START, run_stream
from tidegauge.reports import logs, model_calls, rollups
from tidegauge.sources.landed import LOG_RECORDS, PUSH_BODIES, SPANS


def stream_llm_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream OTLP exports into a span table and three rollups, and summarize the rollups."""
    warehouse = run_stream(traces.stream_model_telemetry, spark, PUSH_BODIES, data_dir)
    sink_dfs = map(warehouse.read, ("token_usage", "model_status", "model_latency"))
    return model_calls.rollup_summary(*sink_dfs)


def llm_sink_panels(
    spark: SparkSession,
    data_dir: str,
    start: Instant = PANEL_START,
    end: Instant = PANEL_END,
) -> DataFrame:
    """Stream spans into the status and token rollups, and query them for call status and cost."""
    warehouse = run_stream(start_model_flows, spark, SPANS, data_dir)
    return panels.chart_model_calls(spark, warehouse.path, start, end)


def llm_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall call count, token usage, cost, error rate and throughput."""
    return model_calls.overview(SPANS.load(spark, data_dir))


def llm_usage_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count, token usage and mean latency per model and minute."""
    return model_calls.usage_over_time(SPANS.load(spark, data_dir))


def llm_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count, token usage, output/input ratio, cost and error rate per model."""
    return model_calls.compare_models(SPANS.load(spark, data_dir))


def llm_status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success and error counts and the error rate per minute, by model and overall."""
    return model_calls.status_trend(
        rollups.model_status().aggregate(SPANS.load(spark, data_dir))
    )


def llm_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate of each model from the status rollup."""
    status_df = rollups.model_status().aggregate(SPANS.load(spark, data_dir))
    return model_calls.error_rate_by_model(status_df)


def llm_cost_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost per request for each model and minute, and the cumulative cost."""
    return model_calls.cost_over_time(
        rollups.token_usage().aggregate(SPANS.load(spark, data_dir))
    )


def llm_finish_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of calls by finish reason."""
    return model_calls.finish_reasons(SPANS.load(spark, data_dir))


def pivot_rows_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each model's call counts into one column per distinct list of finish reasons."""
    return model_calls.finish_reasons_by_model(SPANS.load(spark, data_dir))


def llm_recent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent calls."""
    return model_calls.recent_calls(SPANS.load(spark, data_dir))


def conversation_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the role and content of every logged prompt and response."""
    return logs.extract_messages(_load_conversations(spark, data_dir))


def llm_search_conversations(
    spark: SparkSession, data_dir: str, term: str = "Lumen"
) -> DataFrame:
    """Return the 100 most recent messages with a whole-word match for ``term``."""
    return logs.search_messages(_load_conversations(spark, data_dir), term)


def top_token_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten prompts with the most input tokens."""
    return logs.top_token_prompts(
        SPANS.load(spark, data_dir), _load_conversations(spark, data_dir)
    )


def _load_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return LOG_RECORDS.load(spark, data_dir, channel="conversation")
