"""Value-level reconciliation of migrated tables with their dump, before retiring the old store.

Both sides are reduced to one row per point and field before the join, so frequently overwritten
points do not cause join skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.cells import BIGINT, DOUBLE, STRING
from tidegauge.operators.points import last_field_values
from tidegauge.operators.wide import VALUE_COLUMNS
from tidegauge.tables.spec import FIELD

FINDINGS = EQUAL, ROUNDED, DIFFERENT, MISSING, EXTRA = (
    "equal",
    "rounded",
    "different",
    "missing",
    "extra",
)

_JOIN_KEYS = ["measurement", "tags", "ts_ns", "field_name"]


def compare_values(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Compare a dump's decoded points with table cells and give each field value a ``finding``.

    A value is ``missing`` if only the dump has it, ``extra`` if only the tables have it, and
    otherwise ``equal`` or ``different``. Type widening does not count as a difference, but an
    integer that lost precision in a double column is ``rounded``. The ``dumped`` and ``stored``
    columns hold the source and target values as strings.
    """
    source_values = last_field_values(points).withColumnRenamed("name", "field_name")
    column_renames = {"table_name": "measurement", "column_name": "field_name"}
    target_values = cells.filter(F.col("role") == FIELD).withColumnsRenamed(
        column_renames
    )
    target_text = F.coalesce(
        *[F.col(name).cast("string") for name in VALUE_COLUMNS.values()]
    )
    return source_values.join(target_values, _JOIN_KEYS, "full").select(
        *_JOIN_KEYS,
        _classify_finding(
            F.col("cell.kind"), F.col("cell.text"), F.col("data_type")
        ).alias("finding"),
        F.col("cell.text").alias("dumped"),
        target_text.alias("stored"),
    )


def count_findings(comparison: DataFrame) -> DataFrame:
    """Count each field's values by finding, with its first and last mismatch timestamps."""
    finding = F.col("finding")
    mismatch_ts = F.when(finding != EQUAL, F.col("ts_ns"))
    return comparison.groupBy("measurement", "field_name").agg(
        *[F.count_if(finding == name).alias(f"{name}_values") for name in FINDINGS],
        F.min(mismatch_ts).alias("first_unequal_ns"),
        F.max(mismatch_ts).alias("last_unequal_ns"),
    )


def _classify_finding(
    source_type: Column, source_text: Column, target_type: Column
) -> Column:
    is_widened = (source_type == BIGINT) & (target_type == DOUBLE)
    types_compatible = (
        (source_type == target_type) | (target_type == STRING) | is_widened
    )
    values_match = F.coalesce(
        *[
            source_text.try_cast(dtype) == F.col(name)
            for dtype, name in VALUE_COLUMNS.items()
        ]
    )
    double_value = F.col(VALUE_COLUMNS[DOUBLE])
    # The largest bigints round up to 2 ** 63. Casting back clamps that value, hiding the rounding.
    is_lossless = (double_value < 2.0**63) & (
        double_value.try_cast(BIGINT) == source_text.try_cast(BIGINT)
    )
    return (
        F.when(target_type.isNull(), MISSING)
        .when(source_type.isNull(), EXTRA)
        .when(
            types_compatible & values_match,
            F.when(is_widened & ~is_lossless, ROUNDED).otherwise(EQUAL),
        )
        .otherwise(DIFFERENT)
    )
