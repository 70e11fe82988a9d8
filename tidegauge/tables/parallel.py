"""Write multiple tables concurrently, so that small writes do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tidegauge.scratch import SHUFFLE_CLEANUP_SETTINGS
from tidegauge.session import scoped_settings
from tidegauge.tables.table import WRITE_SETTINGS

CONCURRENT_WRITES = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def write_in_parallel(
    spark: SparkSession, write_fn: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``write_fn`` on each item in a thread pool.

    Its Spark jobs inherit the caller's job group and are cancelled with it.
    """
    # Apply settings once around all writes, so no thread restores them while another is writing.
    settings = WRITE_SETTINGS | SHUFFLE_CLEANUP_SETTINGS
    with scoped_settings(spark, settings), ThreadPoolExecutor(
        CONCURRENT_WRITES
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn), item)
            for item in items
        ]
        return [future.result() for future in futures]
