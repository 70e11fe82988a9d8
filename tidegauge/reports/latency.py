"""Exact latency percentiles for reports that cannot use approximations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.operators.percentiles import exact_percentiles
from tidegauge.operators.totals import union_with_label

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def percentiles(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact percentiles of ``ms`` for each source, per ``group_name`` and overall."""

    def expand_grains(df: DataFrame) -> DataFrame:
        # The null placeholder ensures a total row for an empty source without affecting percentiles.
        placeholder = df.sparkSession.range(1).select(F.lit(None).cast("double"))
        return union_with_label(
            "grain", {"group": df, "total": df.select("ms").union(placeholder)}
        )

    latencies = union_with_label(
        "source", {name: expand_grains(df) for name, df in sources.items()}
    )
    return exact_percentiles(
        latencies, "ms", ["source", "grain", "group_name"], PERCENTILES
    )
