"""Helpers shared by the other column functions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array, sent to the JVM as one JSON literal to avoid a call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once per row, however many times ``func`` references it."""
    return F.transform(F.array(expr), lambda value: func(value))[0]


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter it pushes down, which would parse
    the same text several times. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def last_per_key(entries: Column, key: str) -> Column:
    """Deduplicate an array of structs by the field ``key``, keeping the last occurrence."""

    def deduplicate(items: Column) -> Column:
        keys = items[key]
        deduped = F.filter(
            items,
            lambda item, i: ~F.array_contains(
                F.slice(keys, i + 2, F.size(items)), item[key]
            ),
        )
        return F.when(F.size(F.array_distinct(keys)) == F.size(items), items).otherwise(
            deduped
        )

    return evaluate_once(entries, deduplicate)


def array_sum(values: Column) -> Column:
    """Sum an array of bigints, returning 0 if it is empty and null on overflow."""
    return F.aggregate(values, F.lit(0).cast("long"), F.try_add)
