"""Size shuffle partitions by row count.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition
count. Telemetry compresses so well that a single task may sort or group millions of wide rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidegauge.functions.columns import named

# A few hundred MB per task when sorting or grouping samples with their labels.
ROWS_PER_TASK = 400_000


def repartition_for_memory(
    df: DataFrame, key_cols: Sequence[str], rows_in_memory: int
) -> DataFrame:
    """Repartition by key for a stage that buffers up to ``rows_in_memory`` rows across all tasks.

    The partition count grows with the row count to keep task size stable. If the rows fit in one
    task, Spark chooses the partition count.
    """
    num_partitions = math.ceil(rows_in_memory / ROWS_PER_TASK)
    if num_partitions <= 1:
        return df.repartition(*map(named, key_cols))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_partitions, parallelism), *map(named, key_cols))
