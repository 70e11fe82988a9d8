"""Dashboard panels for any log table, and reports on LLM conversation logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidegauge.functions.columns import with_column_computed_once
from tidegauge.functions.json_values import as_string, parse_json
from tidegauge.functions.labels import label
from tidegauge.functions.text import has_term, contains_like_pattern
from tidegauge.operators.ranking import top, top_n_join
from tidegauge.operators.totals import count_over_time, union_inputs
from tidegauge.reports.rollups import is_model_call

# Maps log viewer column names to log attribute keys.
CONTAINER_ATTRIBUTES = {
    "container_name": "container_name",
    "container_id": "container_id",
    "source": "source",
    "fluent_tag": "fluent.tag",
}

# Model replies include a role. All other messages default to this one.
DEFAULT_ROLE = "user"


def normalize_logs(logs: DataFrame, search: str = "") -> DataFrame:
    """Normalize a log table to ``ts``, ``body``, ``level`` and the container columns.

    Container values come from top-level columns, then log attributes (a JSON string or a map),
    then stream labels, in that order of precedence. ``search`` filters to lines that contain it.
    """
    logs = _filter_by_search(logs, search)
    column_types = {field.name: field.dataType for field in logs.schema}
    if is_json := isinstance(column_types.get("log_attributes"), StringType):
        schema = ", ".join(f"`{key}` variant" for key in CONTAINER_ATTRIBUTES.values())
        logs = with_column_computed_once(
            logs, "details", parse_json("log_attributes", schema)
        )

    def get_column_or_label(name: str, key: str) -> Column:
        if name in column_types:
            return F.col(name)
        return label(key) if "label_set" in column_types else F.lit(None).cast("string")

    def resolve_attribute(name: str, key: str) -> Column:
        if name in column_types or "log_attributes" not in column_types:
            return get_column_or_label(name, key)
        if is_json:
            return as_string(F.col("details")[key])
        return F.try_element_at("log_attributes", F.lit(key))["text"]

    container_cols = [
        resolve_attribute(name, key).alias(name)
        for name, key in CONTAINER_ATTRIBUTES.items()
    ]
    level = get_column_or_label("severity_text", "level").alias("level")
    return logs.select("ts", "body", level, *container_cols)


def volume(logs: DataFrame, search: str = "") -> DataFrame:
    """Count log lines per 30 seconds and lines containing ``ERROR`` per minute."""
    measures = {
        "logs": ("30s", F.lit(True)),
        "errors": ("1m", F.col("body").contains("ERROR")),
    }
    return count_over_time(_filter_by_search(logs, search), measures)


def viewer(logs: DataFrame, search: str = "", n: int = 500) -> DataFrame:
    """Return the latest lines matching ``search`` (wildcards allowed), with container metadata."""
    normalized_logs = normalize_logs(logs, search)
    return top(normalized_logs, n, ["-ts", *normalized_logs.columns[1:]])


def panels(logs: DataFrame, search: str = "") -> DataFrame:
    """Union the two ``volume`` charts and the ``viewer`` rows, labeled by a ``panel`` column."""
    charts = volume(logs, search).withColumnsRenamed(
        {"measure": "panel", "time_window": "ts"}
    )
    return union_inputs(
        charts, viewer(logs, search).withColumn("panel", F.lit("viewer"))
    )


def extract_messages(conversations: DataFrame) -> DataFrame:
    """Extract the role and content from prompts and replies, which have different JSON schemas."""
    return _with_message_parts(conversations).select(
        "ts",
        "trace_id",
        "span_id",
        F.coalesce("reply_role", F.lit(DEFAULT_ROLE)).alias("role"),
        F.coalesce("reply_text", "prompt_text").alias("content"),
    )


def search_messages(
    conversations: DataFrame, term: str = "", n: int = 100
) -> DataFrame:
    """Return the latest messages, optionally filtered by a whole-term match on the raw body."""
    matches = conversations.filter(has_term("body", term)) if term else conversations
    return top(
        extract_messages(matches).drop("span_id"),
        n,
        ["-ts", "trace_id", "role", "content"],
    )


def top_token_prompts(
    spans: DataFrame, conversations: DataFrame, n: int = 10
) -> DataFrame:
    """Return the logged prompts for the model calls with the most input tokens."""
    join_keys = ["trace_id", "span_id"]
    model_calls = spans.filter(is_model_call()).select(
        *join_keys,
        F.col("request_model").alias("model"),
        "input_tokens",
        "output_tokens",
    )
    prompts = _with_message_parts(conversations).filter(F.col("reply_role").isNull())
    prompts = prompts.select(*join_keys, F.col("prompt_text").alias("user_message"))
    order_by = ["-input_tokens", "trace_id", "model", "output_tokens", "user_message"]
    return top_n_join(model_calls, prompts, join_keys, n, order_by).drop("span_id")


def _filter_by_search(logs: DataFrame, search: str) -> DataFrame:
    """Filter ``body`` by the search text, first renaming it from ``line`` for pushed streams."""
    logs = logs if "body" in logs.columns else logs.withColumnRenamed("line", "body")
    return logs.filter(contains_like_pattern("body", search)) if search else logs


def _with_message_parts(conversations: DataFrame) -> DataFrame:
    schema = "content variant, message struct<role: variant, content: variant>"
    return with_column_computed_once(
        conversations, "parsed", parse_json("body", schema)
    ).withColumns(
        {
            "prompt_text": as_string(F.col("parsed.content")),
            "reply_role": as_string(F.col("parsed.message.role")),
            "reply_text": as_string(F.col("parsed.message.content")),
        }
    )
