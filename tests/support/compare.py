"""Helpers for collecting results and comparing them regardless of row order."""

import math
from datetime import UTC, datetime
from fractions import Fraction

import pytest
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_values(df: DataFrame, column) -> list:
    """Collect the values of one column or expression, in row order."""
    return df.select(column).toArrow().column(0).to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual, expected = (
        collect_rows(x) if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }


def pair_rows_with_groups(actual: DataFrame, groups: list[dict], key: list[str]):
    """Yield each row with its group's ``sorted_values``; assert the group's other columns match."""
    groups_by_key = {tuple(group[name] for name in key): group for group in groups}
    for row in collect_rows(actual):
        group = groups_by_key.pop(tuple(row[name] for name in key))
        expected = {
            name: value for name, value in group.items() if name != "sorted_values"
        }
        assert {name: row[name] for name in expected} == expected
        yield row, group["sorted_values"] or []


def rank_bounds(values: list[float], q: float) -> tuple[float, float]:
    """Return the values 0.5% in rank below and above quantile ``q`` of a sorted list."""
    last = len(values) - 1
    return (
        values[math.floor((q - 0.005) * last)],
        values[min(math.ceil((q + 0.005) * last), last)],
    )


def assert_close_in_rank(estimate: float | None, values: list[float], q: float) -> None:
    """Assert that the estimate is within ``rank_bounds``, allowing for rounding to one decimal."""
    if not values:
        assert estimate is None
        return
    low, high = rank_bounds(values, q)
    assert low - 0.0500001 <= estimate <= high + 0.0500001


def assert_within_sketch_error(
    estimate, values: list[int], q: float, unit=1, abs_tol=0.0
) -> None:
    """Assert that the estimate is within a 128-bucket sketch's relative error for these values."""
    if not values:
        assert estimate is None
        return
    exact = values[math.floor(Fraction(str(q)) * (len(values) - 1))] / unit
    buckets, rel_error = {
        math.ceil(math.log(x, 1.01 / 0.99)) for x in values if x > 0
    }, 0.01
    while len(buckets) > 128:
        buckets, rel_error = {
            math.ceil(bucket / 2) for bucket in buckets
        }, rel_error * 2
    assert abs(estimate - exact) <= (rel_error * exact + abs_tol) * (1 + 1e-9)


def _approx_if_float(value):
    is_double = isinstance(value, float)
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True) if is_double else value
    )


def _row_sort_key(row: dict) -> tuple:
    """Build a sort key with non-float columns first, so rounding cannot change row pairing."""

    def format_value(value) -> str:
        if isinstance(value, float):
            return f"{value + 0.0:.7g}"
        return (
            str(value.astimezone(UTC)) if isinstance(value, datetime) else repr(value)
        )

    fields = sorted(
        row.items(), key=lambda field: (isinstance(field[1], float), field[0])
    )
    return tuple(format_value(value) for _, value in fields)
