"""Transform raw edge-proxy requests into events with low-cardinality tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.numbers import parse_decimal

# Defaults for a missing colo (edge site) or country.
UNKNOWN_COLO = "DEV"
UNKNOWN_COUNTRY = "XX"

# Truncation limits: segments for the route, code points for the full path and user agent.
MAX_ROUTE_SEGMENTS = 8
MAX_FULL_PATH_LENGTH = 256
MAX_USER_AGENT_LENGTH = 128

# The placeholders for path segments that are identifiers, in order of precedence.
PLACEHOLDERS = {
    ":uuid": r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    ":id": r"[0-9]++",
    ":hex": r"\p{XDigit}{16,}+",
}


def normalize_route(path: Column) -> Column:
    """Truncate a path to its leading segments and mask IDs: ``/users/42`` becomes ``/users/:id``."""
    route = F.concat(F.lit("/"), F.substring_index(path, "/", MAX_ROUTE_SEGMENTS + 1))
    for placeholder, pattern in PLACEHOLDERS.items():
        route = F.regexp_replace(route, f"/{pattern}(?![^/])", f"/{placeholder}")
    return F.when(path == "", "/").otherwise(F.substr(route, F.lit(2)))


def parse_content_length(header: Column) -> Column:
    """Parse a Content-Length header as an integer byte count, or 0 if it is missing or invalid."""
    text = F.btrim(header, F.lit(" \t"))
    byte_count = text.try_cast("decimal(38,18)").try_cast("long")
    return F.coalesce(
        F.when(parse_decimal(text).between(1, 1e19), byte_count), F.lit(0).cast("long")
    )


def edge_events(requests_df: DataFrame) -> DataFrame:
    """Return one normalized event per request."""
    return requests_df.select(
        "ts",
        F.coalesce("colo", F.lit(UNKNOWN_COLO)).alias("colo"),
        F.coalesce("country", F.lit(UNKNOWN_COUNTRY)).alias("country"),
        "http_method",
        normalize_route(F.col("url_path")).alias("path_group"),
        "http_status",
        "latency_ms",
        parse_content_length(F.col("content_length")).alias("bytes_out"),
        F.coalesce("ray_id", F.lit("")).alias("cf_ray"),
        F.substring(
            F.coalesce("user_agent", F.lit("")), 1, MAX_USER_AGENT_LENGTH
        ).alias("ua"),
        F.substring(F.concat("url_path", "url_query"), 1, MAX_FULL_PATH_LENGTH).alias(
            "full_path"
        ),
    )
