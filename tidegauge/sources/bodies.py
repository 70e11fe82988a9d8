"""Explode request bodies that contain multiple records into one row per record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import with_column_computed_once
from tidegauge.functions.json_values import parse_json
from tidegauge.sources.rejects import first_reason, reject

# Body-level error: a struct of the reason and the raw body, or null if the body is valid.
BODY_ERROR_COLUMN = "body_fault"


def explode_json_items(
    bodies_df: DataFrame, array_field: str | None, item_schema: str
) -> DataFrame:
    """Parse each ``body`` once and explode its JSON array into one row per ``item``.

    The array is read from ``array_field``, or from the JSON root if that is None. ``item_at`` holds
    each item's index. A body without the array yields one row with ``BODY_ERROR_COLUMN`` set.
    """
    array_schema = f"array<{item_schema}>"
    document = parse_json(
        "body",
        f"struct<{array_field}: {array_schema}>" if array_field else array_schema,
    )
    parsed_df = with_column_computed_once(
        bodies_df, "items", document[array_field] if array_field else document
    )
    expected = f"JSON with a list of {array_field}" if array_field else "a JSON array"
    validated_df = with_body_error(
        parsed_df, F.when(F.col("items").isNull(), f"body is not {expected}")
    )
    return unnest(validated_df, "items", "item")


def with_body_error(bodies_df: DataFrame, reason: Column) -> DataFrame:
    """Replace ``body`` with the error column to avoid copying the raw text to every exploded row."""
    body_error = F.when(
        reason.isNotNull(), F.struct(reason.alias("reason"), F.col("body"))
    )
    return bodies_df.withColumn(BODY_ERROR_COLUMN, body_error).drop("body")


def unnest(df: DataFrame, array_col: str, element_col: str) -> DataFrame:
    """Explode an array into one row per element, with its index in ``<element_col>_at``.

    An invalid body yields exactly one row with a null element. If ``array_col`` is nested in a
    struct, the whole struct is dropped, so extract any other required fields first.
    """
    is_valid = F.col(BODY_ERROR_COLUMN).isNull()
    elements = F.posexplode_outer(F.when(is_valid, F.col(array_col))).alias(
        f"{element_col}_at", element_col
    )
    passthrough_cols = [
        column for column in df.columns if column != array_col.split(".")[0]
    ]
    return df.select(*passthrough_cols, elements).filter(
        F.col(f"{element_col}_at").isNotNull() | ~is_valid
    )


def build_reject_column(
    checks: Sequence[tuple[Column, str]], record: Column, source_id: str = "request_id"
) -> Column:
    """Build the ``reject`` column from the body-level error, or else the first failed check."""
    body_error = F.col(BODY_ERROR_COLUMN)
    reason = first_reason((body_error.isNotNull(), body_error["reason"]), *checks)
    return reject(
        reason,
        source_id,
        F.when(body_error.isNotNull(), body_error["body"]).otherwise(record),
    )
