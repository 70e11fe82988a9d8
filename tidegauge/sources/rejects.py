"""Helpers for flagging and filtering invalid records in decoder output.

Decoders emit a ``reject`` column that is null for valid records and otherwise holds the source,
rejection reason and raw payload. This lets a single pass over the input feed both a table and its
quarantine table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import ColumnOrName, column

REJECT_COLUMN = "reject"


def first_reason(*checks: tuple[Column, str | Column]) -> Column:
    """Return the reason for the first true condition, or null if none is true."""
    return F.coalesce(*[F.when(condition, reason) for condition, reason in checks])


def reject(reason: Column, source_id: ColumnOrName, payload: ColumnOrName) -> Column:
    """Build the ``reject`` column. The input must have a ``received_at`` column."""
    details = F.struct(
        column(source_id).cast("string").alias("source_id"),
        F.col("received_at"),
        reason.alias("reason"),
        column(payload).alias("payload"),
    )
    return F.when(reason.isNotNull(), details).alias(REJECT_COLUMN)


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid records, without the ``reject`` column."""
    return decoded.filter(F.col(REJECT_COLUMN).isNull()).drop(REJECT_COLUMN)


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected records as ``source_id``, ``received_at``, ``reason`` and ``payload``."""
    return decoded.filter(F.col(REJECT_COLUMN).isNotNull()).select(f"{REJECT_COLUMN}.*")


def fail_on_reject(decoded: DataFrame) -> DataFrame:
    """Fail the job on the first rejected record."""
    reject_col = F.col(REJECT_COLUMN)
    message = F.format_string(
        "record %s is rejected (%s)", reject_col["source_id"], reject_col["reason"]
    )
    return decoded.withColumn(
        REJECT_COLUMN,
        F.when(reject_col.isNull(), reject_col).otherwise(F.raise_error(message)),
    )
