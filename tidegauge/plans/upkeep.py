"""Table maintenance plans."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.times import Instant
from tidegauge.jobs.upkeep import enforce_retention
from tidegauge.operators.totals import union_inputs
from tidegauge.scratch import new_scratch_path
from tidegauge.sources.landed import EDGE_REQUESTS, KEY_EVENTS, Dataset
from tidegauge.tables import TableSpec, Warehouse
from tidegauge.tables.parallel import write_in_parallel

RETENTION_PERIODS = {EDGE_REQUESTS: "30d", KEY_EVENTS: "3months"}


def apply_retention(
    spark: SparkSession, data_dir: str, now: Instant = "2025-03-11 06:00:00"
) -> DataFrame:
    """Store edge requests and key events, delete expired rows, and return daily retention stats."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "retention"))

    def store_and_expire(dataset: Dataset) -> DataFrame:
        df = dataset.load(spark, data_dir)
        table = warehouse.create(
            dataset.name, TableSpec(ttl=RETENTION_PERIODS[dataset]), df.schema
        )
        table.write(df)
        return enforce_retention(table, now)

    return union_inputs(*write_in_parallel(spark, store_and_expire, RETENTION_PERIODS))
