"""Flows that close windows by event-time watermark, for sources without arrival timestamps.

The watermark is the maximum event time seen so far. Spark's built-in watermark only advances
between micro-batches, so which rows are late depends on batch boundaries. This one advances with
every row, using a distributed running maximum, so results are independent of batching.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidegauge.functions.times import (
    Duration,
    floor_micros,
    duration_micros,
    nearest_moment,
    time_bucket,
)
from tidegauge.operators.latest import last_non_null_per_key, last_row_per_key
from tidegauge.operators.rollups import ARRIVAL_TIME_COLUMN, WINDOW_COLUMN, Rollup
from tidegauge.operators.totals import equal_blocks, union_inputs, with_running_max
from tidegauge.session import persisted
from tidegauge.sources.rejects import reject, rejected
from tidegauge.streaming.fan_out import QUARANTINE_SPEC
from tidegauge.streaming.flows import flow_name, get_or_create_sink, upsert_results
from tidegauge.streaming.runner import Pace, start_foreach_batch_query
from tidegauge.tables import Load, TableSpec, Warehouse

# State for closed windows is evicted this many times per expiry period as the watermark advances,
# so most batches avoid rewriting the state table.
_RELEASES_PER_EXPIRY = 4


@dataclass(frozen=True)
class WatermarkConfig:
    """Allowed lateness and deduplication settings for a watermarked flow.

    Attributes:
        expiry: Allowed lateness. A window closes once the watermark is this far past its end.
        order: The unique bigint column that defines processing order within a batch.
        identity: The deduplication key, which must include the rollup's keys and time column.
            The last write for each key is kept.
    """

    expiry: Duration
    order: str
    identity: Sequence[str]


def start_watermarked_flow(
    rollup: Rollup,
    watermark_config: WatermarkConfig,
    stream_df: DataFrame,
    destination: str,
    checkpoint: str,
    trigger_config: Pace,
) -> StreamingQuery:
    """Start a query that upserts into the rollup's sink, adding ``late_writes`` and ``closed``.

    Writes to closed windows are counted in ``late_writes`` and quarantined in ``<name>_rejects``.
    The state table ``<name>_open`` holds the input rows of the open windows.
    """
    flow = _WatermarkedFlow(rollup, watermark_config, stream_df, destination)
    return start_foreach_batch_query(
        stream_df, flow_name(rollup), checkpoint, flow.take, trigger_config
    )


class _WatermarkedFlow:
    def __init__(
        self,
        rollup: Rollup,
        watermark_config: WatermarkConfig,
        stream_df: DataFrame,
        destination: str,
    ) -> None:
        self._rollup = rollup
        self._rule = watermark_config
        self._every = duration_micros(rollup.every)
        self._expiry = duration_micros(watermark_config.expiry)
        self._window = time_bucket(rollup.time, rollup.every)
        warehouse = Warehouse(stream_df.sparkSession, destination)
        rejects_schema = self._refused(stream_df).schema
        self._rejects = warehouse.create(
            f"{rollup.name}_rejects", QUARANTINE_SPEC, rejects_schema
        )
        self._open = warehouse.create(
            f"{rollup.name}_open", TableSpec(rollup.time), stream_df.schema
        )
        status_cols = {"late_writes": F.lit(0).cast("long"), "closed": F.lit(False)}
        self._sink = get_or_create_sink(
            rollup, rollup.aggregate(stream_df).withColumns(status_cols), destination
        )

    def take(self, batch_df: DataFrame, load: Load | None) -> None:
        """Process a micro-batch. State is committed last, so a retry flags the same late rows."""
        if (
            self._open.has_load(load)
            or (max_event_time := self._latest(batch_df)) is None
        ):
            return
        prev_watermark = (
            None if self._open.is_empty() else self._latest(self._open.read())
        )
        new_watermark = (
            max_event_time
            if prev_watermark is None
            else max(prev_watermark, max_event_time)
        )
        with persisted(self._judged(batch_df, prev_watermark)) as flagged_df:
            late_df, on_time_df = (
                flagged_df.filter(x).drop("is_late") for x in ("is_late", "NOT is_late")
            )
            self._rejects.write(self._refused(late_df), load)
            upsert_results(
                self._sink,
                self._changed_rows(on_time_df, late_df, prev_watermark, new_watermark),
                load,
            )
            self._open.write(
                on_time_df.filter(~self._is_closed(self._window, F.lit(new_watermark))),
                load,
            )
        eviction_interval = self._expiry // _RELEASES_PER_EXPIRY
        self._open.expire(
            nearest_moment(
                new_watermark - new_watermark % eviction_interval - self._every
            ),
            self._rule.expiry,
        )
        self._open.sweep()

    def _latest(self, df: DataFrame) -> int | None:
        return df.select(F.unix_micros(F.max(self._rollup.time))).first()[0]

    def _is_closed(self, event_time: Column, watermark: Column) -> Column:
        return (
            floor_micros(event_time, self._every) + (self._every + self._expiry)
            <= watermark
        )

    def _open_from(self, watermark: int) -> datetime:
        return nearest_moment((watermark - self._expiry) // self._every * self._every)

    def _judged(self, batch_df: DataFrame, watermark: int | None) -> DataFrame:
        event_time = F.col(self._rollup.time)
        order_col = self._rule.order
        block = equal_blocks(
            batch_df,
            order_col,
            4 * batch_df.sparkSession.sparkContext.defaultParallelism,
        )
        running_max_df = with_running_max(
            batch_df, [], order_col, block, {"_reached": F.unix_micros(event_time)}
        )
        row_watermark = F.greatest("_reached", F.lit(watermark).cast("long"))
        is_late = event_time.isNull() | self._is_closed(event_time, row_watermark)
        return running_max_df.withColumn("is_late", is_late).drop("_reached")

    def _refused(self, late_df: DataFrame) -> DataFrame:
        payload = F.to_json(F.struct(*late_df.columns), {"timeZone": "UTC"})
        reject_col = reject(F.lit("the window is closed"), self._rule.order, payload)
        return rejected(
            late_df.withColumn(ARRIVAL_TIME_COLUMN, F.current_timestamp()).select(
                reject_col
            )
        )

    def _changed_rows(
        self,
        on_time_df: DataFrame,
        late_df: DataFrame,
        prev_watermark: int | None,
        new_watermark: int,
    ) -> DataFrame:
        """Return sink rows for windows that have new writes (late or not) or have just closed."""
        rollup = self._rollup
        window = self._window.alias(WINDOW_COLUMN)
        keys = [F.col(source).alias(name) for name, source in rollup.keys.items()]
        dfs = [late_df.groupBy(*keys, window).agg(F.count("*").alias("newly_late"))]
        if prev_watermark is not None:
            state_df = self._open.read(self._open_from(prev_watermark)).select(
                "*", window
            )
            affected_df = state_df.join(
                on_time_df.select(window).distinct(), WINDOW_COLUMN, "left_semi"
            )
            on_time_df = on_time_df.unionByName(affected_df.drop(WINDOW_COLUMN))
            closing_df = self._sink.read(
                self._open_from(prev_watermark), self._open_from(new_watermark)
            )
            dfs += [closing_df, self._sink.read_keys(dfs[0])]
        deduplicated_df = last_row_per_key(
            on_time_df, self._rule.identity, [self._rule.order]
        )
        dfs.append(rollup.aggregate(deduplicated_df))

        ranked_dfs = [
            df.withColumn("part", F.lit(priority)) for priority, df in enumerate(dfs)
        ]
        merged_df = last_non_null_per_key(
            union_inputs(*ranked_dfs), [*rollup.keys, WINDOW_COLUMN], ["part"]
        )
        prev_late_count = (
            F.lit(0) if prev_watermark is None else F.zeroifnull("late_writes")
        )
        sum_cols = [
            name
            for name, measure in rollup.measures.items()
            if measure.over_results is F.sum
        ]
        return merged_df.fillna(0, sum_cols).select(
            *dfs[-1].columns,
            (prev_late_count + F.zeroifnull("newly_late")).alias("late_writes"),
            self._is_closed(F.col(WINDOW_COLUMN), F.lit(new_watermark)).alias("closed"),
        )
