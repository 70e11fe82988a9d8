"""Running a job once, from a landed dataset into fresh scratch tables."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegauge.scratch import new_scratch_path
from tidegauge.sources.landed import Dataset
from tidegauge.streaming.replay import replay
from tidegauge.streaming.runner import Pace, await_queries
from tidegauge.tables import Warehouse

# What the plans report on when they are called without a time, which makes their results
# repeatable. The command line passes the clock's time and the hour before it instead.
REPORT_TIME = "2025-03-11 00:00:00"
PANEL_START = "2025-03-08 09:15:30"
PANEL_END = "2025-03-10 23:55:30"


def run_batch(
    job: Callable,
    spark: SparkSession,
    dataset: Dataset,
    data_dir: str,
    **settings: object,
) -> Warehouse:
    """Run a batch job and return the tables that it wrote."""
    destination = new_scratch_path(spark, job.__name__)
    job(spark, dataset.location(data_dir), destination, **settings)
    return Warehouse(spark, destination)


def run_stream(
    job: Callable,
    spark: SparkSession,
    dataset: Dataset,
    data_dir: str,
    **settings: object,
) -> Warehouse:
    """Run a streaming job until it has caught up, and return the tables that it wrote."""
    folder = new_scratch_path(spark, job.__name__)
    destination = f"{folder}/tables"
    checkpoint = f"{folder}/checkpoint"
    await_queries(
        job(spark, dataset.location(data_dir), destination, checkpoint, **settings)
    )
    return Warehouse(spark, destination)


def run_in_steps(
    job: Callable, rows: DataFrame, step: Column, salt_by: str, **settings: object
) -> tuple[Warehouse, Iterator[int]]:
    """Replay rows to a streaming job by rising ``step``.

    Gives its tables, and the steps as it takes them. Nothing runs until those are iterated.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, job.__name__)
    destination = f"{folder}/tables"
    checkpoint = f"{folder}/checkpoint"

    def start(source: str, pace: Pace) -> StreamingQuery:
        return job(spark, source, destination, checkpoint, pace=pace, **settings)

    return Warehouse(spark, destination), replay(rows, step, salt_by, start)


def run_replay(
    job: Callable, rows: DataFrame, step: Column, salt_by: str, **settings: object
) -> Warehouse:
    """As ``run_in_steps``, but to the end."""
    tables, steps = run_in_steps(job, rows, step, salt_by, **settings)
    list(steps)
    return tables
