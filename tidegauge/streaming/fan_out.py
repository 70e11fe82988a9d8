"""Write one decoded input to multiple tables, in batch or streaming mode."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidegauge.session import persisted
from tidegauge.sources.rejects import accepted, rejected
from tidegauge.streaming.runner import BatchHandler, Pace, start_foreach_batch_query
from tidegauge.tables import Load, TableSpec, Warehouse, lookup
from tidegauge.tables.parallel import write_in_parallel

QUARANTINE_SPEC = TableSpec(time="received_at", tags=("reason",))


class Route(NamedTuple):
    """A target table, created if missing, and the transform that derives its rows from the input."""

    table: str
    spec: TableSpec
    shape: Callable[[DataFrame], DataFrame] = accepted


def quarantine_route(table: str) -> Route:
    """Return a route that writes a decoder's rejected records to ``<table>_rejects``."""
    return Route(f"{table}_rejects", QUARANTINE_SPEC, rejected)


def with_day_index(route: Route) -> list[Route]:
    """Prepend an id-to-day index route to the route of a table with a ``lookup`` column.

    List these first in a job's routes so that rows are indexed before they are stored.
    """

    def build_index_entries(rows: DataFrame) -> DataFrame:
        return lookup.build_day_index_entries(route.shape(rows), route.spec)

    index_route = Route(
        lookup.day_index_name(route.table),
        lookup.day_index_spec(route.spec),
        build_index_entries,
    )
    return [index_route, route]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input as is, for use as a route's identity transform."""
    return rows


def load_tables(
    rows: DataFrame,
    destination: str,
    routes: Sequence[Route],
    load_id: str | None = None,
    cache: bool = True,
) -> None:
    """Write a batch to all routes, skipping tables that have already committed ``load_id``."""
    _make_fan_out_handler(rows, destination, routes, cache=cache)(
        rows, Load.named(load_id)
    )


def stream_to_tables(
    rows: DataFrame,
    destination: str,
    checkpoint: str,
    routes: Sequence[Route],
    pace: Pace,
    also: Sequence[BatchHandler] = (),
    cache: bool = True,
) -> StreamingQuery:
    """Write a stream to all routes and pass each micro-batch to the extra handlers in ``also``.

    Each table tracks the batches it has committed. If the query stops between table writes, the
    replayed batch is written only to the tables that are missing it. Disable ``cache`` when the
    rows need no decoding and re-reading them is cheaper than persisting them.
    """
    handler = _make_fan_out_handler(rows, destination, routes, also, cache)
    return start_foreach_batch_query(
        rows, f"ingest:{routes[0].table}", checkpoint, handler, pace
    )


def _make_fan_out_handler(
    rows: DataFrame,
    destination: str,
    routes: Sequence[Route],
    also: Sequence[BatchHandler] = (),
    cache: bool = True,
) -> BatchHandler:
    warehouse = Warehouse(rows.sparkSession, destination)

    def make_writer(route: Route) -> BatchHandler:
        table = warehouse.create(route.table, route.spec, route.shape(rows).schema)
        return lambda batch_df, load: table.write(route.shape(batch_df), load)

    first_handler, *other_handlers = [*map(make_writer, routes), *also]

    def handle_batch(batch_df: DataFrame, load: Load | None) -> None:
        # The first write materializes the cache, so the input is decoded once for all handlers.
        with persisted(batch_df) if cache else nullcontext():
            first_handler(batch_df, load)
            write_in_parallel(
                batch_df.sparkSession,
                lambda handler: handler(batch_df, load),
                other_handlers,
            )

    return handle_batch if other_handlers else first_handler
