import math
import random

import pytest

from tests.support.compare import assert_same_rows, collect_rows, collect_values
from tests.support.rows import BASE_TIME, at, make_df
from tests.support.tasks import count_rows_per_task
from tidegauge.functions.labels import label_text
from tidegauge.operators import histograms, series
from tidegauge.session import scoped_settings
from tidegauge.sources.landed import METRIC_SAMPLES


def samples(spark, readings, labels=()):
    rows = [
        {
            "sample_id": i,
            "metric": "m",
            "label_set": list(labels),
            "ts": at(second),
            "val": value,
        }
        for i, (second, value) in enumerate(readings)
    ]
    return make_df(spark, METRIC_SAMPLES, rows)


def plain_rate(seen, end, window):
    (first_ts, first), (last_ts, last) = seen[0], seen[-1]
    values = [value for _, value in seen]
    delta = (
        last - first + sum(a for a, b in zip(values, values[1:], strict=False) if b < a)
    )
    span = last_ts - first_ts
    interval = span / (len(seen) - 1)
    gaps = (first_ts - (end - window), end - last_ts)
    start_gap, end_gap = (
        interval / 2 if gap >= 1.1 * interval - 1e-9 else gap for gap in gaps
    )
    if delta > 0 and first >= 0:
        start_gap = min(start_gap, span * first / delta)
    return delta * (span + start_gap + end_gap) / span / window


def plain_instant_rate(seen, *_):
    (prev_ts, prev), (last_ts, last) = seen[-2:]
    return (last if last < prev else last - prev) / (last_ts - prev_ts)


@pytest.mark.parametrize(("window", "step"), [(300, 60), (90, 60), (20, 60), (50, 15)])
def test_stepped_operators_match_python_reference(spark, window, step):
    rng, readings, second, value = random.Random(window), [], 0, 0.0
    for _ in range(900):
        second += rng.choice([5, 5, 10, 15, 15, 30, 0.25, 700])
        value = (
            rng.choice([-3.0, 0.0, 2.0])
            if rng.random() < 0.1
            else value + rng.randint(0, 9)
        )
        readings.append((second, value))
    operators = [
        (series.rate, plain_rate, 2),
        (series.instant_rate, plain_instant_rate, 2),
        (series.instant_values, lambda seen, *_: seen[-1][1], 1),
    ]
    windows = {
        end: [reading for reading in readings if end - window < reading[0] <= end]
        for end in range(0, int(second) + window + step, step)
    }
    for operator, reference_fn, min_samples in operators:
        expected = [
            {"step": at(end), "val": reference_fn(window_samples, end, window)}
            for end, window_samples in windows.items()
            if len(window_samples) >= min_samples
        ]
        result_df = operator(samples(spark, readings), f"{window}s", f"{step}s")
        assert_same_rows(result_df.select("step", "val"), expected)


def test_rate_handles_counter_reset(spark):
    counter_df = samples(spark, [(15, 10.0), (30, 20.0), (45, 5.0), (60, 15.0)])
    assert collect_values(series.rate(counter_df, "1m"), "val") == [
        pytest.approx(25 / 45)
    ]
    assert collect_values(series.instant_rate(counter_df, "1m"), "val") == [
        pytest.approx(10 / 15)
    ]


def test_last_write_wins_regardless_of_value_or_label_order(spark):
    initial_df = samples(
        spark, [(0, 1.0), (1, 1.0), (2, 1.0)], [("a", "1"), ("b", "2")]
    )
    updates_df = samples(
        spark, [(0, 2.0), (1, None), (2, math.nan)], [("b", "2"), ("a", "1")]
    )
    writes_df = initial_df.union(
        updates_df.withColumn("sample_id", updates_df.sample_id + 10)
    )
    current_df = series.get_current_samples(writes_df)
    assert_same_rows(current_df.select("ts", "val"), [{"ts": BASE_TIME, "val": 2.0}])


def test_long_series_dedup_uses_more_tasks_than_shuffle_partitions(spark):
    times_df = spark.range(600_000).selectExpr(
        "id AS sample_id", "timestamp_seconds(id) AS ts"
    )
    writes_df = times_df.crossJoin(samples(spark, [(0, 1.0)]).drop(*times_df.columns))
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        rows_per_task = count_rows_per_task(series.get_current_samples(writes_df))
    assert sum(rows_per_task) == 600_000
    assert max(rows_per_task) <= 400_000


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ({1: 10, 2: 30, math.inf: 40}, [1.5, 2]),
        ({1: 40, 2: 30, math.inf: 35}, [0.5, 0.95]),
        ({1: 10, 2: 30}, [None, None]),
        ({math.inf: 5}, [None, None]),
        ({1: 0, math.inf: 0}, [None, None]),
    ],
    ids=["ordinary", "dipping", "no open bucket", "no finite bound", "no observations"],
)
def test_histogram_quantiles(spark, counts, expected):
    rows = [{"step": BASE_TIME, "le": le, "val": count} for le, count in counts.items()]
    buckets_df = make_df(spark, "step timestamp, le double, val double", rows)
    [row] = collect_rows(
        histograms.histogram_quantiles(buckets_df, [], {"p50": 0.5, "p95": 0.95})
    )
    assert [row["p50"], row["p95"]] == expected


def test_bucket_bound_round_trips_through_label(spark):
    rows = [
        {"label_set": [("z", "1")], "le": le} for le in (0.25, 10.0, math.inf, None)
    ]
    schema = (
        "label_set array<struct<label_name: string, label_value: string>>, le double"
    )
    labelled_df = histograms.with_bound_label(make_df(spark, schema, rows))
    assert collect_values(labelled_df, label_text()) == [
        "le=0.25,z=1",
        "le=10,z=1",
        "le=+Inf,z=1",
        "z=1",
    ]
    assert collect_values(labelled_df, histograms.upper_bound()) == [
        0.25,
        10.0,
        math.inf,
        None,
    ]
