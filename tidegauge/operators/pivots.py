"""Pivot rows into columns whose names are discovered from the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import array_literal, named
from tidegauge.operators.ranking import top
from tidegauge.operators.wide import distinct_names

NULL_COLUMN, OTHER_COLUMN = "(null)", "(other)"

_SLOT, _VALUE = "pivot slot", "pivot value"


def dynamic_pivot(
    df: DataFrame,
    by: Sequence[str],
    pivot_key: Column,
    value: Column,
    absent: object = None,
    max_columns: int = 1000,
) -> DataFrame:
    """Return one row per group, with the aggregate ``value`` in a column per ``pivot_key``.

    Columns are sorted by key and hold ``absent`` where a group has no matching row. A null key maps
    to the column ``(null)``. Spark column names are case-insensitive, so a colliding name gets a
    suffix such as ``~2``; the ``name`` metadata entry always holds the original key.

    Only the ``max_columns`` most frequent keys get a column, which bounds the data collected to the
    driver. Rows with any other key are aggregated together in ``(other)``.
    """
    text = pivot_key.cast("string")
    counts = df.groupBy(text.alias("name")).count()
    top_keys = [
        row.name for row in top(counts, max_columns + 1, ["-count", "name"]).collect()
    ]
    keys = sorted(key for key in top_keys[:max_columns] if key is not None)
    special_cols = [NULL_COLUMN] * (None in top_keys[:max_columns])
    special_cols += [OTHER_COLUMN] * (len(top_keys) > max_columns)
    aliases = [
        *distinct_names(keys, reserved=[*by, NULL_COLUMN, OTHER_COLUMN]),
        *special_cols,
    ]
    metadata = [*({"name": key} for key in keys), *[{}] * len(special_cols)]

    key_slot = (
        F.nullif(F.array_position(array_literal(keys, "string"), text), F.lit(0)) - 1
    )
    slot = F.when(text.isNull(), len(keys)).otherwise(
        F.coalesce(key_slot, F.lit(len(aliases) - 1))
    )
    cells = df.groupBy(*map(named, by), slot.alias(_SLOT)).agg(value.alias(_VALUE))
    value_by_slot = F.map_from_entries(F.collect_list(F.struct(_SLOT, _VALUE))).alias(
        _VALUE
    )

    def build_column(index: int) -> Column:
        cell = F.when(
            F.map_contains_key(_VALUE, index), F.col(_VALUE)[index]
        ).otherwise(absent)
        return cell.alias(aliases[index], metadata=metadata[index])

    groups = cells.groupBy(*map(named, by)).agg(value_by_slot)
    return groups.select(*map(named, by), *map(build_column, range(len(aliases))))
