"""Strict JSON parsing.

``from_json`` coerces numbers in string fields to strings and accepts some invalid JSON. Telemetry
needs to distinguish ``"200"`` from ``200``, so documents are parsed with a schema whose leaves
are variants, and the accessors below return a leaf only if it has the expected type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.columns import ColumnOrName, evaluate_once, column

_END_SENTINEL = "end of the JSON text 6f1c0b"


def parse_json(text: ColumnOrName, schema: str = "variant") -> Column:
    """Parse one JSON value with ``schema``; return null unless the entire string is valid JSON.

    Fields that do not match the schema become null without affecting the other fields.
    """
    # Spark stops parsing after the first value, so append a sentinel to detect trailing content.
    with_sentinel = F.try_parse_json(
        F.concat(F.lit("["), column(text), F.lit(f',"{_END_SENTINEL}"]'))
    )
    return evaluate_once(
        with_sentinel,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL,
            F.try_variant_get(pair, "$[0]", schema),
        ),
    )


def reshape(value: Column, schema: str) -> Column:
    """Cast a variant to a struct, array or map, returning null on a type mismatch."""
    return F.try_variant_get(value, "$", schema)


def is_present(value: Column) -> Column:
    """Check whether a field exists and is not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, else null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_integer(value: Column) -> Column:
    """Return a JSON integer (no decimal point or exponent) if it fits in a bigint, else null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.to_json(value).cast("long"))


def as_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, else null."""
    # Only a number's JSON text casts to double. This is several times faster than a variant cast.
    return F.when(~F.is_variant_null(value), F.to_json(value).try_cast("double"))


def as_int64(value: Column) -> Column:
    """Return a quoted or unquoted 64-bit integer (protobuf JSON allows both), else null."""
    integer_text = F.regexp_extract(as_string(value), r"\A-?[0-9]+\z", 0)
    return F.coalesce(as_integer(value), integer_text.try_cast("long"))
