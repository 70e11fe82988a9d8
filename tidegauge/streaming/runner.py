"""Run streaming queries that write each micro-batch to tables exactly once."""

import hashlib
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidegauge.functions.times import Duration, duration_micros
from tidegauge.session import scoped_settings
from tidegauge.tables import Load

BatchHandler = Callable[[DataFrame, Load | None], None]

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_POLL_SECONDS, _STARTUP_POLL_SECONDS = 5, 0.05


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limits for a streaming query.

    Attributes:
        every: The trigger interval. If None, the query processes all available data and stops.
        max_files: Maximum number of files per batch; takes precedence over ``max_bytes``.
        max_bytes: Soft limit on input bytes per batch, so a large backlog is processed in steps.
    """

    every: Duration | None = None
    max_files: int | None = None
    max_bytes: int | None = None

    def source_options(self) -> dict[str, int]:
        """Return the rate limit options for a file source."""
        if self.max_files:
            return {"maxFilesPerTrigger": self.max_files}
        return {"maxBytesPerTrigger": self.max_bytes} if self.max_bytes else {}

    def trigger(self) -> dict[str, object]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.every is None:
            return {"availableNow": True}
        return {"processingTime": f"{duration_micros(self.every) // 1000} milliseconds"}


# For jobs whose result does not depend on the order of their input.
CATCH_UP_TRIGGER = Pace(max_bytes=256 * 2**30)

# For jobs that need ordered input and batch it themselves, since backlog files may be out of order.
SINGLE_BATCH_TRIGGER = Pace()


def build_stream_writer(
    df: DataFrame, name: str, checkpoint: str, trigger_config: Pace
) -> DataStreamWriter:
    """Build a writer for a query named ``<name>@<checkpoint hash>``. The caller sets the sink."""
    checkpoint_hash = hashlib.sha256(str(checkpoint).encode()).hexdigest()[:8]
    writer = df.writeStream.queryName(f"{name}@{checkpoint_hash}").trigger(
        **trigger_config.trigger()
    )
    return writer.option("checkpointLocation", str(checkpoint))


def start_foreach_batch_query(
    df: DataFrame,
    name: str,
    checkpoint: str,
    handler: BatchHandler,
    trigger_config: Pace,
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``, with a ``Load`` that is stable across retries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is checkpointed, so it survives restarts but changes with a new checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        handler(batch_df, Load(query_id or str(checkpoint), batch_id))

    return (
        build_stream_writer(df, name, checkpoint, trigger_config)
        .foreachBatch(process_batch)
        .start()
    )


def start_recoverable_query(
    spark: SparkSession, start_query: Callable[[], StreamingQuery]
) -> StreamingQuery:
    """Start a query on a Python data source so that it continues after replaying a batch.

    Spark reads the required setting during source initialization, so this waits for that to finish.
    """
    with scoped_settings(
        spark, {"spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"}
    ):
        query = start_query()
        while query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(_STARTUP_POLL_SECONDS)
    return query


def await_queries(queries: StreamingQuery | Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop them all and raise."""
    pending = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while pending:
            query = pending[0]
            terminated = query.awaitTermination(_POLL_SECONDS)
            pending = pending[1:] if terminated else [*pending[1:], query]
    finally:
        for query in pending:
            query.stop()
