"""Time, id and label filters. They compare raw columns with literals to allow scan pruning."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import named
from tidegauge.functions.labels import Matcher
from tidegauge.functions.times import Duration, Instant, earlier, timestamp_literal


def filter_time_range(
    rows: DataFrame,
    start: Instant | None = None,
    end: Instant | None = None,
    time: str = "ts",
) -> DataFrame:
    """Return rows from ``start`` to ``end``, inclusive. A bound of None is not applied."""
    if start is not None:
        rows = rows.filter(named(time) >= timestamp_literal(start))
    if end is not None:
        rows = rows.filter(named(time) <= timestamp_literal(end))
    return rows


def filter_recent(
    rows: DataFrame, lookback: Duration, now: Instant, time: str = "ts"
) -> DataFrame:
    """Return rows strictly after ``now - lookback``, including any after ``now``."""
    return rows.filter(named(time) > timestamp_literal(earlier(now, lookback)))


def apply_optional_filters(rows: DataFrame, **filters: object) -> DataFrame:
    """Apply equality filters. As with dashboard variables, None or ``''`` disables a filter."""
    for name, value in filters.items():
        if value not in (None, ""):
            rows = rows.filter(named(name) == value)
    return rows


def match_series(
    samples: DataFrame, metrics: str | Sequence[str], matchers: Iterable[Matcher] = ()
) -> DataFrame:
    """Return samples of the given metrics whose labels satisfy all matchers."""
    names = [metrics] if isinstance(metrics, str) else list(metrics)
    samples = samples.filter(F.col("metric").isin(names))
    for matcher in matchers:
        samples = samples.filter(matcher.holds())
    return samples


def split_by_id_range(rows: DataFrame, id_column: str, count: int) -> list[DataFrame]:
    """Split rows into contiguous, ascending id ranges that span the minimum to the maximum id."""
    key = F.col(id_column)
    min_id, max_id = (
        rows.select(F.min(key), F.max(key)).first() if count > 1 else (None, None)
    )
    if min_id is None:
        return [rows]
    bounds = [min_id + (max_id - min_id + 1) * i // count for i in range(count + 1)]
    return [
        rows.filter(key.between(bounds[i], bounds[i + 1] - 1)) for i in range(count)
    ]
