"""LLM usage reports built from model call spans and their rollups."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.numbers import percent, rounded_ratio
from tidegauge.functions.sketch import LATENCY_SKETCH
from tidegauge.functions.times import Duration, to_epoch, utc_day
from tidegauge.operators.pivots import dynamic_pivot
from tidegauge.operators.ranking import top
from tidegauge.operators.rollups import WINDOW_COLUMN
from tidegauge.operators.totals import (
    union_inputs,
    aggregate_by_time_bucket,
    with_running_sums,
    with_share,
)
from tidegauge.reports.rollups import NANOS_PER_MS, SKETCH_COLUMN, is_model_call
from tidegauge.reports.traces import is_error

_PICODOLLARS_PER_DOLLAR = 10**12


@dataclass(frozen=True)
class Prices:
    """Prices in US dollars per million input and output tokens."""

    input: float = 0.15
    output: float = 0.60

    def picodollars(self, input_tokens: Column, output_tokens: Column) -> Column:
        """Return the cost in whole picodollars for exact rounding, or null if a count is null."""
        input_cost, output_cost = (
            tokens.cast("decimal(19,0)") * round(price * 10**6)
            for tokens, price in (
                (input_tokens, self.input),
                (output_tokens, self.output),
            )
        )
        return input_cost + output_cost


DEFAULT_PRICES = Prices()


def overview(spans: DataFrame, prices: Prices = DEFAULT_PRICES) -> DataFrame:
    """Summarize calls, tokens, cost, error rate and tokens per second in a single row.

    The token total only includes calls that report both input and output tokens, whereas the cost
    includes every reported token.
    """
    total_tokens = F.sum(F.col("input_tokens") + F.col("output_tokens"))
    error_count = F.count_if(is_error() & F.col("request_model").isNotNull())
    elapsed_seconds = to_epoch(F.max("ts"), "s") - to_epoch(F.min("ts"), "s")
    return _filter_model_calls(spans).agg(
        F.count("*").alias("calls"),
        total_tokens.alias("total_tokens"),
        _total_cost(prices).alias("cost_usd"),
        rounded_ratio(error_count * 100, F.count("request_model"), 1).alias(
            "error_rate_pct"
        ),
        rounded_ratio(total_tokens, F.greatest(elapsed_seconds, F.lit(1)), 1).alias(
            "tokens_per_sec"
        ),
    )


def usage_over_time(
    spans: DataFrame, every: Duration = "1m", by_model: bool = True
) -> DataFrame:
    """Aggregate requests, tokens and mean latency per time bucket (one minute by default)."""
    measures = {
        "requests": F.count("*"),
        "input_tokens": F.sum("input_tokens"),
        "output_tokens": F.sum("output_tokens"),
        "avg_ms": F.avg("duration_nano") / NANOS_PER_MS,
    }
    return aggregate_by_time_bucket(
        _filter_model_calls(spans),
        every,
        measures,
        ["model"] if by_model else [],
        "minute",
    )


def compare_models(spans: DataFrame, prices: Prices = DEFAULT_PRICES) -> DataFrame:
    """Compute requests, tokens, output-to-input token ratio, cost and error rate per model."""
    input_tokens = F.sum("input_tokens")
    output_tokens = F.sum("output_tokens")
    error_count = F.count_if(is_error())
    per_model = _filter_model_calls(spans).groupBy("model")
    return per_model.agg(
        F.count("*").alias("requests"),
        input_tokens.alias("input_tokens"),
        output_tokens.alias("output_tokens"),
        rounded_ratio(input_tokens, F.count("input_tokens"), 0).alias("avg_input"),
        rounded_ratio(output_tokens, F.count("output_tokens"), 0).alias("avg_output"),
        rounded_ratio(output_tokens, F.greatest(input_tokens, F.lit(1)), 2).alias(
            "output_input_ratio"
        ),
        _total_cost(prices).alias("cost_usd"),
        error_count.alias("errors"),
        rounded_ratio(error_count * 100, F.count("*"), 1).alias("error_rate_pct"),
    )


def status_trend(model_status: DataFrame) -> DataFrame:
    """Compute successes, errors and error rate per minute and model.

    Reads the ``model_status`` rollup. Output rows with a null model are totals across all models.
    """
    is_failed = is_error("span_status")
    non_null_models = model_status.filter(F.col("model").isNotNull())
    return non_null_models.groupingSets(
        [[WINDOW_COLUMN, "model"], [WINDOW_COLUMN]], WINDOW_COLUMN, "model"
    ).agg(
        _sum_requests_if(~is_failed).alias("successful"),
        _sum_requests_if(is_failed).alias("errors"),
        percent(_sum_requests_if(is_failed), F.sum("request_count")).alias(
            "error_rate_pct"
        ),
    )


def error_rate_by_model(model_status: DataFrame) -> DataFrame:
    """Compute requests, errors and error rate per model from the ``model_status`` rollup."""
    request_count = F.sum("request_count")
    error_count = _sum_requests_if(is_error("span_status"))
    per_model = model_status.filter(F.col("model").isNotNull()).groupBy("model")
    return per_model.agg(
        request_count.alias("requests"),
        error_count.alias("errors"),
        rounded_ratio(error_count * 100, request_count, 1).alias("error_rate_pct"),
    )


def cost_over_time(
    token_usage: DataFrame, prices: Prices = DEFAULT_PRICES
) -> DataFrame:
    """Compute cost per request by model and minute, and the cumulative cost across all models.

    Reads the ``token_usage`` rollup.
    """
    costs = _with_costs(token_usage, prices)
    return costs.select(WINDOW_COLUMN, "model", "cost_per_request", "cumulative_cost")


def status_and_cost(
    model_status: DataFrame, token_usage: DataFrame, prices: Prices = DEFAULT_PRICES
) -> DataFrame:
    """Compute successes, errors and costs per minute and model from the two input rollups."""
    is_failed = is_error("span_status")
    token_columns = ["total_input_tokens", "total_output_tokens"]
    combined = union_inputs(
        model_status, token_usage.withColumn("priced", F.col("request_count"))
    )
    per_minute = combined.groupBy(WINDOW_COLUMN, "model").agg(
        _sum_requests_if(~is_failed).alias("successful"),
        _sum_requests_if(is_failed).alias("errors"),
        F.sum("priced").alias("request_count"),
        *[F.sum(name).alias(name) for name in token_columns],
    )
    return _with_costs(per_minute, prices).drop("request_count", *token_columns)


def rollup_summary(
    token_usage: DataFrame, model_status: DataFrame, model_latency: DataFrame
) -> DataFrame:
    """Combine the three model call rollups into one row per model and minute."""
    group_keys = ["model", WINDOW_COLUMN]
    error_count = F.when(is_error("span_status"), F.col("request_count")).otherwise(0)
    combined = union_inputs(
        token_usage.select(
            *group_keys, "request_count", "total_input_tokens", "total_output_tokens"
        ),
        model_status.select(*group_keys, error_count.alias("errors")),
        model_latency.select(
            *group_keys, LATENCY_SKETCH.count(SKETCH_COLUMN).alias("timed_calls")
        ),
    )
    measure_columns = [
        "request_count",
        "errors",
        "total_input_tokens",
        "total_output_tokens",
        "timed_calls",
    ]
    return combined.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in measure_columns]
    )


def finish_reasons(spans: DataFrame) -> DataFrame:
    """Compute the count and percentage of calls for each distinct list of finish reasons."""
    finished_calls = _filter_model_calls(spans).filter(
        F.col("finish_reasons").isNotNull()
    )
    counts = finished_calls.groupBy("finish_reasons").agg(F.count("*").alias("calls"))
    reason = F.to_json("finish_reasons").alias("finish_reason")
    return with_share(counts, "calls").select(reason, "calls", "share_pct")


def finish_reasons_by_model(spans: DataFrame) -> DataFrame:
    """Count calls per model, pivoted to one column per distinct list of finish reasons."""
    reasons = F.to_json("finish_reasons")
    return dynamic_pivot(
        _filter_model_calls(spans), ["model"], reasons, F.count("*"), absent=0
    )


def recent_calls(spans: DataFrame, n: int = 50) -> DataFrame:
    """Return the latest ``n`` calls with their status, duration, tokens and finish reason."""
    calls = _filter_model_calls(spans).select(
        "ts",
        "trace_id",
        "model",
        "span_name",
        F.col("span_status_code").alias("status"),
        F.round(F.col("duration_nano") / NANOS_PER_MS).alias("duration_ms"),
        "input_tokens",
        "output_tokens",
        F.to_json("finish_reasons").alias("finish_reason"),
    )
    return top(calls, n, ["-ts", *calls.columns[1:]])


def _filter_model_calls(spans: DataFrame) -> DataFrame:
    return spans.filter(is_model_call()).withColumn("model", F.col("request_model"))


def _total_cost(prices: Prices) -> Column:
    cost = prices.picodollars(F.sum("input_tokens"), F.sum("output_tokens"))
    return rounded_ratio(cost, F.lit(_PICODOLLARS_PER_DOLLAR), 4)


def _sum_requests_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("request_count")).otherwise(0))


def _with_costs(token_usage: DataFrame, prices: Prices) -> DataFrame:
    cost = prices.picodollars(F.col("total_input_tokens"), F.col("total_output_tokens"))
    request_count = F.greatest("request_count", F.lit(1)).cast("decimal(17,0)")
    running_totals = with_running_sums(
        token_usage, [], WINDOW_COLUMN, utc_day(WINDOW_COLUMN), {"spent": cost}
    )
    cost_columns = {
        "cost_usd": cost.cast("double") / _PICODOLLARS_PER_DOLLAR,
        "cost_per_request": rounded_ratio(
            cost, request_count * _PICODOLLARS_PER_DOLLAR, 6
        ),
        "cumulative_cost": F.col("spent").cast("double") / _PICODOLLARS_PER_DOLLAR,
    }
    return running_totals.withColumns(cost_columns).drop("spent")
