"""Convert polled electric vehicle snapshots into gauge series."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidegauge.functions.columns import with_column_computed_once
from tidegauge.functions.labels import label_pairs, to_label_set

# Metric name prefix for each struct column of a snapshot.
METRIC_PREFIXES = {"charge_state": "ChargeState", "drive_state": "DriveState"}


def snapshot_gauges(
    snapshots_df: DataFrame, fields: Collection[str] | None = None
) -> DataFrame:
    """Unpivot snapshots into one sample per non-null numeric field, labelled with ``vehicle_id``.

    Args:
        fields: Fields to export, e.g. ``charge_state.battery_level``. Defaults to all numeric fields.
    """
    metric_names = {
        f"{struct_name}.{field.name}": f"{prefix}_{field.name}"
        for struct_name, prefix in METRIC_PREFIXES.items()
        for field in snapshots_df.schema[struct_name].dataType
        if isinstance(field.dataType, NumericType)
    }
    if unknown_fields := set(fields or ()) - set(metric_names):
        raise ValueError(f"not numeric fields of a snapshot: {sorted(unknown_fields)}")
    value_cols = [
        F.col(field).cast("double").alias(metric_names[field])
        for field in fields or metric_names
    ]
    labels = to_label_set(label_pairs({"vehicle_id": F.col("vehicle_id")}))
    id_cols = ["snapshot_id", "label_set", "ts"]
    wide_df = with_column_computed_once(snapshots_df, "label_set", labels).select(
        *id_cols, *value_cols
    )
    return wide_df.unpivot(id_cols, None, "metric", "val").filter(
        F.col("val").isNotNull()
    )
