from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_values
from tests.support.rows import at, make_column_df
from tidegauge.functions import times
from tidegauge.functions.times import EPOCH, utc


def test_time_bucket_aligns_to_origin_and_floors_before_epoch(spark):
    values = [at(29.9), at(30), EPOCH - timedelta(seconds=1), None]
    df = make_column_df(spark, "timestamp", values)
    before_epoch = EPOCH - timedelta(seconds=30)
    assert collect_values(df, times.time_bucket("x", "30s")) == [
        at(),
        at(30),
        before_epoch,
        None,
    ]
    assert collect_values(df, times.time_bucket("x", "1m", origin=at(30)))[:2] == [
        at(-30),
        at(30),
    ]


def test_epoch_conversion_floors_and_returns_null_on_overflow(spark):
    df = make_column_df(spark, "bigint", [1999, -1, -(2**63)])
    from_nanos = F.unix_micros(times.from_epoch(F.col("x"), "ns"))
    assert collect_values(df, from_nanos) == [1, -1, -(2**63) // 1000]
    round_trip = times.to_epoch(times.from_epoch(F.col("x"), "s"), "ms")
    assert collect_values(df, round_trip) == [1_999_000, -1000, None]


@pytest.mark.parametrize(
    ("time_format", "expected"),
    [
        (
            "%d/%b/%Y:%H:%M:%S %z",
            {
                "09/Mar/2025:05:00:07 -0700": at(7),
                "09/Mar/2025:17:30:00 +0530": at(),
                "30/Feb/2025:05:00:07 -0700": None,
                "09/mar/2025:05:00:07 -0700": None,
                "09/Mar/2025:24:00:00 +0000": None,
                "9/Mar/2025:05:00:07 -0700": None,
                "09/Mar/2025:05:00:07": None,
            },
        ),
        (
            "%Y-%m-%d %H:%M:%S%.6f",
            {
                "2025-03-09 12:00:01": at(1),
                "2025-03-09 12:00:01.250000": at(1.25),
                "2025-03-09 12:00:01.25": None,
                "2025-03-09 12:00:01\n": None,
            },
        ),
        (
            "%Y-%m-%dT%H:%M:%S%.3fZ",
            {"2025-03-09T12:00:00.500Z": at(0.5), "2025-03-09T12:00:00Z": at()},
        ),
        ("%Y-%m-%dT%H:%M:%S%.f%:z", {"2025-03-09T13:00:00.5+01:00": at(0.5), "": None}),
        ("%F %T", {"2025-03-09 12:00:01": at(1), "2025-03-9 12:00:01": None}),
        ("%b %e %R %Y", {"Mar  9 12:00 2025": at(), "Mar 10 12:00 2025": at(days=1)}),
        (
            "%e %B %y, %I:%M %p",
            {"9 March 25, 01:00 PM": at(hours=1), "9 March 25, 13:00 PM": None},
        ),
        ("%D %R 5%%", {"03/09/25 12:00 5%": at()}),
        ("%Y-%j %T", {"2025-068 12:00:00": at()}),
    ],
)
def test_parse_time_is_strict(spark, time_format, expected):
    df = make_column_df(spark, "string", list(expected))
    assert collect_values(df, times.parse_time(F.col("x"), [time_format])) == list(
        expected.values()
    )


def test_repeated_dst_hour_maps_to_same_local_hour(spark):
    df = make_column_df(
        spark, "timestamp", [utc("2024-11-03 03:45"), utc("2024-11-03 04:45")]
    )
    day, hour = times.local_day_and_hour("x", "America/St_Johns")
    assert collect_values(df, day) == [date(2024, 11, 3)] * 2
    assert collect_values(df, hour) == [1, 1]


def test_month_subtraction_clamps_to_month_end():
    assert times.earlier("2025-05-31 06:00", "3months") == datetime(
        2025, 2, 28, 6, tzinfo=UTC
    )
    assert times.earlier("2025-03-11", "30d") == datetime(2025, 2, 9, tzinfo=UTC)


@pytest.mark.parametrize("duration", ["", "5", "5 fortnights", "0s", "-1m"])
def test_invalid_duration_raises(duration):
    with pytest.raises(ValueError, match="duration"):
        times.duration_micros(duration)
