"""Flows: rollups maintained incrementally in a sink table, with one row per key and window.

Each micro-batch is aggregated and merged with the sink's existing rows for the same windows. No
state is kept between batches, so expired windows add no overhead and results are correct regardless
of input order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidegauge.operators.rollups import WINDOW_COLUMN, Rollup
from tidegauge.session import persisted
from tidegauge.streaming.runner import BatchHandler, Pace, start_foreach_batch_query
from tidegauge.tables import Load, Mode, Table, TableSpec, Warehouse
from tidegauge.tables.parallel import write_in_parallel

_NAME_PREFIX = "flow:"


def start_flow(
    rollup: Rollup, df: DataFrame, destination: str, checkpoint: str, trigger: Pace
) -> StreamingQuery:
    """Start a streaming query that incrementally updates the table named after the rollup."""
    handler = make_merge_handler(rollup, df, destination)
    return start_foreach_batch_query(
        df, flow_name(rollup), checkpoint, handler, trigger
    )


def start_flows(
    rollups: Sequence[Rollup],
    df: DataFrame,
    destination: str,
    checkpoint: str,
    trigger: Pace,
) -> StreamingQuery:
    """Start one streaming query for several rollups, so that their sinks receive the same batches."""
    handlers = [make_merge_handler(rollup, df, destination) for rollup in rollups]

    def merge_all(batch_df: DataFrame, load: Load | None) -> None:
        write_in_parallel(
            batch_df.sparkSession, lambda handler: handler(batch_df, load), handlers
        )

    return start_foreach_batch_query(
        df, flow_name(*rollups), checkpoint, merge_all, trigger
    )


def flow_name(*rollups: Rollup) -> str:
    """Return the name of the streaming query that maintains these rollups."""
    return _NAME_PREFIX + "+".join(rollup.name for rollup in rollups)


def make_merge_handler(rollup: Rollup, df: DataFrame, destination: str) -> BatchHandler:
    """Return a handler that merges each batch into the rollup's sink exactly once.

    Batches must have the same schema as ``df``.
    """
    sink = get_or_create_sink(rollup, rollup.aggregate(df), destination)

    def merge_batch(batch_df: DataFrame, load: Load | None) -> None:
        updates_df = rollup.aggregate(rollup.unexpired(batch_df))
        if sink.is_empty():
            upsert_results(sink, updates_df, load)
            return
        with persisted(updates_df):
            existing_df = sink.read_keys(updates_df).select(*updates_df.columns)
            upsert_results(
                sink, rollup.merge(updates_df.unionByName(existing_df)), load
            )

    return merge_batch


def get_or_create_sink(
    rollup: Rollup, results_df: DataFrame, destination: str, name: str | None = None
) -> Table:
    """Return the keyed table for a rollup's results, creating it if missing."""
    spec = TableSpec(time=WINDOW_COLUMN, tags=tuple(rollup.keys), mode=Mode.LAST_ROW)
    schema = _with_update_timestamp(results_df).schema
    return Warehouse(results_df.sparkSession, destination).create(
        name or rollup.name, spec, schema
    )


def upsert_results(
    sink: Table, results_df: DataFrame, load: Load | None = None
) -> None:
    """Upsert results into the sink by key and window, setting ``update_at`` to the current time."""
    sink.write(_with_update_timestamp(results_df), load)


def list_active_flows(spark: SparkSession) -> list[str]:
    """Return the names of the active flows in this session."""
    query_names = [query.name or "" for query in spark.streams.active]
    flows = [
        name.removeprefix(_NAME_PREFIX)
        for name in query_names
        if name.startswith(_NAME_PREFIX)
    ]
    return sorted(name for flow in flows for name in flow.rpartition("@")[0].split("+"))


def _with_update_timestamp(results_df: DataFrame) -> DataFrame:
    return results_df.withColumn("update_at", F.current_timestamp())
