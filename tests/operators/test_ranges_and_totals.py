import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows, collect_values
from tests.support.rows import at, make_df
from tidegauge.operators import filters, ranking, totals
from tidegauge.operators.ranges import FillStrategy, range_aggregate


def readings(spark, values):
    rows = [{"host": None, "ts": at(second), "val": value} for second, value in values]
    return make_df(spark, "host string, ts timestamp, val bigint", rows)


def peaks(df, *args, **kwargs):
    slots_df = range_aggregate(df, ["host"], {"val": F.max("val")}, *args, **kwargs)
    return {
        (row["slot"] - at()).total_seconds(): row["val"]
        for row in collect_rows(slots_df)
    }


def test_row_contributes_to_every_overlapping_window(spark):
    assert peaks(readings(spark, [(45, 1)]), "30s", "1m") == {0: 1, 30: 1}
    assert peaks(readings(spark, [(60, 1)]), "30s", "1m") == {30: 1, 60: 1}
    assert peaks(readings(spark, [(44, 1), (75, 2)]), "30s", "45s") == {
        0: 1,
        30: 1,
        60: 2,
    }


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        (FillStrategy.NONE, {0: 5, 90: 7}),
        (FillStrategy.NULL, {0: 5, 30: None, 60: None, 90: 7}),
        (FillStrategy.PREVIOUS, {0: 5, 30: 5, 60: 5, 90: 7}),
    ],
)
def test_fills_gaps_according_to_strategy(spark, fill, expected):
    assert peaks(readings(spark, [(0, 5), (90, 7)]), "30s", fill=fill) == expected


def test_filling_long_gap_emits_each_slot_once(spark):
    df = readings(spark, [(0, 5), (10_000, 7)])
    slots_df = range_aggregate(
        df, ["host"], {"val": F.max("val")}, "1s", fill=FillStrategy.PREVIOUS
    )
    assert sorted(collect_values(slots_df, "slot")) == [
        at(second) for second in range(10_001)
    ]


def test_time_range_is_inclusive_and_lookback_excludes_start(spark):
    df = readings(spark, [(second, second) for second in (0, 30, 60, 90)])
    assert collect_values(filters.filter_time_range(df, at(30), at(60)), "val") == [
        30,
        60,
    ]
    assert collect_values(filters.filter_recent(df, "30s", now=at(60)), "val") == [
        60,
        90,
    ]


def test_running_sums_carry_across_blocks_and_skip_nulls(spark):
    values = [None, None, 3, None, 4, 1, None, None, None, 2]
    df = readings(spark, list(enumerate(values)))
    block = F.floor(F.unix_seconds("ts") / 3)
    totals_df = totals.with_running_sums(
        df, ["host"], "ts", block, {"total": F.col("val")}
    )
    assert collect_values(totals_df.orderBy("ts"), "total") == [
        None,
        None,
        3,
        3,
        7,
        8,
        8,
        8,
        8,
        10,
    ]


def test_blocks_are_balanced_and_ordered_for_skewed_ids(spark):
    ids_df = spark.range(4000).selectExpr("if(id < 3000, id, id * id * id * id) AS id")
    blocks = collect_values(ids_df, totals.equal_blocks(ids_df, "id", 10))
    assert blocks == sorted(blocks)
    assert max(map(blocks.count, set(blocks))) <= 600


def test_top_n_join_matches_join_followed_by_top_n(spark):
    rng = random.Random(5)

    def make_join_input(first, second):
        def random_value():
            return rng.choice([None, *range(4)])

        join_keys = rng.choices([None, 0, 0, 0, 1, 2], k=90)
        rows = [
            {"k": key, first: random_value(), second: random_value()}
            for key in join_keys
        ]
        return make_df(spark, f"k int, {first} int, {second} int", rows)

    left = make_join_input("a", "c")
    right = make_join_input("b", "d")
    for order in itertools.islice(
        itertools.permutations(["-a", "b", "k", "c", "-d"]), 0, 120, 29
    ):
        expected = ranking.top(left.join(right, "k"), 7, order)
        assert_same_rows(ranking.top_n_join(left, right, ["k"], 7, order), expected)
