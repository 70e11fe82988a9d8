"""Replay historical data into a running stream in ordered steps, regardless of source file order."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidegauge.scratch import new_owned_scratch_folder
from tidegauge.streaming.runner import Pace
from tidegauge.tables.files import Folder

_STEP, _SALT = "replay_step", "replay_salt"
_NUM_SALT_BUCKETS = 4
_REPLAY_TRIGGER = Pace(every="20ms")


def replay(
    df: DataFrame,
    step: Column,
    salt_by: str,
    start_query: Callable[[str, Pace], StreamingQuery],
) -> Iterator[int]:
    """Replay rows in ascending order of the bigint ``step``, yielding each step once processed.

    ``start_query`` receives the source path and a trigger config. Each step is one micro-batch,
    and the next is only released when the caller advances the iterator. On exit, the query is
    stopped and the staged data is deleted. Large steps are salted by the ``salt_by`` column to
    spread them across tasks.
    """
    spark = df.sparkSession
    staging = new_owned_scratch_folder(spark, "replay")
    try:
        shuffle_keys = {
            _STEP: step.cast("long"),
            _SALT: F.pmod(F.hash(salt_by), F.lit(_NUM_SALT_BUCKETS)),
        }
        rebalanced_df = (
            df.withColumns(shuffle_keys).hint("rebalance", *shuffle_keys).drop(_SALT)
        )
        rebalanced_df.write.partitionBy(_STEP).parquet(staging.path)
        step_ids = sorted(
            int(name.partition("=")[2]) for name in Folder(spark, staging.path).list()
        )
        query = start_query(f"{staging.path}/landed-*", _REPLAY_TRIGGER)
        try:
            for step_id in step_ids:
                staging.rename(f"{_STEP}={step_id}", f"landed-{step_id}")
                query.processAllAvailable()
                yield step_id
        finally:
            query.stop()
    finally:
        staging.delete()
