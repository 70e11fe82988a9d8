import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support.compare import collect_values
from tests.support.rows import make_column_df, make_df
from tidegauge.functions import json_values, numbers, text
from tidegauge.functions.labels import (
    LABEL_SET_TYPE,
    Matcher,
    label,
    label_text,
    to_label_set,
)


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    pairs = [(285, 1000), (-285, 1000), (284999999999, 10**12), (1, 0), (None, 1)]
    df = make_df(spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in pairs])
    rounded = numbers.rounded_ratio(F.col("a"), F.col("b"), 2)
    assert collect_values(df, rounded) == [0.29, -0.29, 0.28, None, None]


def test_round_half_up_tolerates_floating_point_error(spark):
    df = make_column_df(spark, "double", [(0.1 + 0.6) / 2, 0.34999, 1e300])
    assert collect_values(df, numbers.round_half_up(F.col("x"), 1)) == [0.4, 0.3, 1e300]


def test_parse_decimal_accepts_only_finite_decimals(spark):
    expected = {
        "1e3": 1000.0,
        "-.5": -0.5,
        "7.": 7.0,
        "1d": None,
        "NaN": None,
        "1e999": None,
    }
    df = make_column_df(spark, "string", list(expected))
    assert collect_values(df, numbers.parse_decimal(F.col("x"))) == list(
        expected.values()
    )


def test_format_decimal_returns_shortest_round_trip_string(spark):
    rng = random.Random(1)
    random_doubles = [
        struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0] for _ in range(300)
    ]
    values = [
        12.0,
        12.5,
        -0.001,
        1e7,
        1.5e-7,
        2e23,
        0.1 + 0.2,
        100.0,
        0.0,
        *random_doubles,
    ]
    formatted = collect_values(
        make_column_df(spark, "double", values), numbers.format_decimal(F.col("x"))
    )
    assert formatted[:5] == ["12", "12.5", "-0.001", "10000000", "0.00000015"]
    assert [float(number) for number in formatted] == values
    assert list(map(len, formatted)) == [
        len(f"{Decimal(repr(v)).normalize():f}") for v in values
    ]


def test_capture_groups_handles_special_characters(spark):
    df = make_column_df(
        spark, "string", ["a=$1\\", "a\x1f=\x1fb\n", "=", "none", "\x1f", None]
    )
    assert collect_values(df, text.capture_groups(F.col("x"), "(.*?)=(.*)", 2)) == [
        ["a", "$1\\"],
        ["a\x1f", "\x1fb\n"],
        ["", ""],
        [],
        [],
        None,
    ]


def test_has_term_requires_word_boundaries(spark):
    expected = {
        "a cat!": True,
        "cat-1": True,
        "concat cat_": True,
        "😀cat": True,
        "concat": False,
    }
    expected |= dict.fromkeys(["Cat", "écat", "cat٣", "𝒜cat", "cat𝒜"], False) | {
        None: None
    }
    df = make_column_df(spark, "string", list(expected))
    assert collect_values(df, text.has_term("x", "cat")) == list(expected.values())


def test_has_term_is_literal_and_like_pattern_supports_wildcards(spark):
    df = make_column_df(spark, "string", ["a.b c", "axb c", "a\nb", "c:\\d"])
    assert collect_values(df, text.has_term("x", "a.b c")) == [
        True,
        False,
        False,
        False,
    ]
    assert collect_values(df, text.contains_like_pattern("x", "a_b")) == [
        True,
        True,
        True,
        False,
    ]
    assert collect_values(df, text.contains_like_pattern("x", ":\\")) == [
        False,
        False,
        False,
        True,
    ]


def test_parse_json_requires_single_well_formed_value(spark):
    malformed = [
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},{"a":2}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":',
        "",
        None,
    ]
    df = make_column_df(spark, "string", [' {"a":1}\n', *malformed])
    field = json_values.parse_json("x", "a variant")["a"]
    assert collect_values(df, json_values.as_integer(field)) == [1] + [None] * len(
        malformed
    )


def test_json_accessors_do_not_coerce_types(spark):
    df = make_column_df(
        spark, "string", ["7", '"7"', "7.0", "true", "null", "[7]", f"{2**63}"]
    )
    expected = {
        json_values.as_string: [None, "7", None, None, None, None, None],
        json_values.as_integer: [7, None, None, None, None, None, None],
        json_values.as_int64: [7, 7, None, None, None, None, None],
        json_values.as_number: [7.0, None, 7.0, None, None, None, 2.0**63],
        json_values.as_boolean: [None, None, None, True, None, None, None],
    }
    for accessor, values in expected.items():
        assert collect_values(df, accessor(json_values.parse_json("x"))) == values


def test_to_label_set_sorts_and_keeps_last_value_per_name(spark):
    pairs = [("b", "1"), ("a", "2"), ("b", "3"), ("c", None)]
    df = make_column_df(spark, LABEL_SET_TYPE, [pairs, []]).select(
        to_label_set(F.col("x")).alias("x")
    )
    assert collect_values(df, label_text("x")) == ["a=2,b=3", ""]
    assert collect_values(df, label("b", "x")) == ["3", None]


def test_label_matcher_treats_missing_as_empty_and_requires_full_match(spark):
    df = make_column_df(
        spark, LABEL_SET_TYPE, [[("env", "prod")], [("env", "preprod")], []]
    )
    assert collect_values(df, Matcher("env", "=~", "prod|").holds("x")) == [
        True,
        False,
        True,
    ]
    assert collect_values(df, Matcher("env", "!~", "pre.*").holds("x")) == [
        True,
        False,
        True,
    ]
    assert collect_values(df, Matcher("env", "!=", "prod").holds("x")) == [
        False,
        True,
        True,
    ]
    assert collect_values(df, Matcher("env", "=", "").holds("x")) == [
        False,
        False,
        True,
    ]
