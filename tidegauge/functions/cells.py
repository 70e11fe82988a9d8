"""Dynamically typed values, such as span attributes, point fields and JSON members.

A cell is a ``struct<kind, text>`` holding a type tag and the value as a string. A map of cells
therefore has a single Spark type, fits a fixed streaming schema, and loses no precision.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

BIGINT = "bigint"
DOUBLE = "double"
BOOLEAN = "boolean"
STRING = "string"
JSON = "json"

# Type tag for JSON null. An all-null column's type is unresolved until a non-null value arrives.
NULL = "null"

SPARK_TYPES = {
    BIGINT: LongType(),
    DOUBLE: DoubleType(),
    BOOLEAN: BooleanType(),
    STRING: StringType(),
    JSON: StringType(),
    NULL: StringType(),
}


def cell(type_name: str | Column, value: Column) -> Column:
    """Wrap a value in a cell of the given type."""
    return F.struct(F.lit(type_name).alias("kind"), value.cast("string").alias("text"))


def typed_value(cell_col: Column, type_name: str) -> Column:
    """Return the cell's value if it has exactly the given type, else null."""
    return F.when(
        cell_col["kind"] == type_name, cell_col["text"].try_cast(SPARK_TYPES[type_name])
    )


def numeric_value(cell_col: Column) -> Column:
    """Return the value of an integer or floating-point cell as a double, else null."""
    return F.when(
        cell_col["kind"].isin(BIGINT, DOUBLE), cell_col["text"].try_cast("double")
    )


def common_type(type_names: Iterable[str]) -> str:
    """Return the narrowest type that can represent values of all the given types."""
    distinct_types = set(type_names) - {NULL} or {NULL}
    if len(distinct_types) == 1:
        return distinct_types.pop()
    return DOUBLE if distinct_types == {BIGINT, DOUBLE} else STRING


def common_type_agg(type_names: Column) -> Column:
    """Aggregate function: return the ``common_type`` of a group."""
    distinct_types = F.sort_array(F.collect_set(F.nullif(type_names, F.lit(NULL))))
    return (
        F.when(
            F.size(distinct_types) < 2,
            F.coalesce(F.get(distinct_types, 0), F.lit(NULL)),
        )
        .when(distinct_types == F.lit([BIGINT, DOUBLE]), DOUBLE)
        .otherwise(STRING)
    )
