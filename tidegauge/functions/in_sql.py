"""SQL UDFs that dashboards need and Spark SQL does not provide.

Catalyst inlines them, so they run in the JVM without blocking column pruning or predicate
pushdown. Each matches its DataFrame counterpart and returns null for a null argument.
"""

from pyspark.sql import SparkSession

from tidegauge.functions.sketch import LATENCY_SKETCH
from tidegauge.functions.text import TERM_END_BOUNDARY, TERM_START_BOUNDARY

_SKETCH_TYPE = (
    "STRUCT<level: INT, bins: ARRAY<STRUCT<sign: INT, bucket: INT, n: BIGINT>>>"
)
_BUCKET_WIDTH = f"({LATENCY_SKETCH.log_growth!r}D * pow(2, sketch.level))"

SQL_FUNCTION_DEFINITIONS = (
    """date_bin(
        stride INTERVAL DAY TO SECOND, moment TIMESTAMP,
        origin TIMESTAMP DEFAULT TIMESTAMP '1970-01-01 00:00:00Z'
    ) RETURNS TIMESTAMP
    COMMENT 'The start of the stride, counted from the origin, that holds a moment.'
    RETURN timestamp_micros(unix_micros(moment) - pmod(
        unix_micros(moment) - unix_micros(origin),
        CAST(CAST(stride AS DECIMAL(20, 6)) * 1000000 AS BIGINT)))""",
    rf"""has_term(haystack STRING, term STRING) RETURNS BOOLEAN
    COMMENT 'Whether a text holds a term with no letter or digit next to it. Case matters.'
    RETURN contains(haystack, term) AND regexp_like(haystack, concat(
        r'{TERM_START_BOUNDARY}', regexp_replace(term, r'\p{{Punct}}', r'\\$0'), r'{TERM_END_BOUNDARY}'))""",
    f"""sketch_count(sketch {_SKETCH_TYPE}) RETURNS BIGINT
    COMMENT 'The number of values in a stored latency sketch.'
    RETURN aggregate(sketch.bins, 0L, (total, part) -> total + part.n)""",
    f"""sketch_quantile(sketch {_SKETCH_TYPE}, q DOUBLE) RETURNS DOUBLE
    COMMENT 'A quantile of a stored latency sketch; null if it is empty or q is not from 0 to 1.'
    RETURN CASE WHEN q >= 0 AND q <= 1 THEN aggregate(
        sketch.bins,
        named_struct(
            'ahead', CAST(floor(CAST(q AS DECIMAL(13, 12))
                * aggregate(sketch.bins, -1L, (total, part) -> total + part.n)) AS BIGINT),
            'estimate', CAST(NULL AS DOUBLE)),
        (seen, part) -> named_struct(
            'ahead', seen.ahead - part.n,
            'estimate', CASE WHEN seen.ahead < 0 THEN seen.estimate ELSE part.sign * 2
                * exp((part.bucket - 1) * {_BUCKET_WIDTH}) / (1 + exp(-{_BUCKET_WIDTH})) END),
        seen -> seen.estimate) END""",
)


def register_functions(spark: SparkSession) -> None:
    """Register the SQL UDFs as temporary functions in the session. Idempotent."""
    for definition in SQL_FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
