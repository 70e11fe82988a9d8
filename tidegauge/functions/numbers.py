"""Arithmetic that avoids floating-point error, and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.columns import ColumnOrName, evaluate_once, column

# A decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

INFINITY = float("inf")


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite (Spark orders NaN above infinity)."""
    return F.abs(column(value)) < INFINITY


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; return null for other input, like ``1d`` or ``NaN``."""
    number = text.try_cast("double")
    return F.when(text.rlike(rf"\A{DECIMAL_PATTERN}\z") & is_finite(number), number)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers, rounding ties away from zero; return null on division by zero."""
    dividend = numerator.cast("decimal(30,0)")
    divisor = F.nullif(denominator.cast("decimal(30,0)"), F.lit(0))
    quotient = F.call_function(
        "div", F.abs(dividend) * (2 * 10**scale) + divisor, divisor * 2
    )
    return F.when(dividend < 0, -quotient).otherwise(quotient) / 10**scale


def round_half_up(value: Column, scale: int) -> Column:
    """Round a double half up, ignoring floating-point noise caused by summation order."""
    return F.round(F.round(value, scale + 8), scale)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def format_decimal(value: Column) -> Column:
    """Format a finite double as the shortest round-trip string with no exponent, e.g. 12, 12.5."""
    text = (value + 0.0).cast("string")
    is_short = (F.length(text) <= 16) & ~text.contains("E")
    candidates = [
        F.format_string(f"%.{digits}e", F.abs(value)) for digits in (14, 15, 16)
    ]
    scientific = F.coalesce(
        *[F.when(c.cast("double") == F.abs(value), c) for c in candidates]
    )
    sign = F.when(value < 0, "-").otherwise("")
    return F.when(is_short, F.regexp_replace(text, r"\.0\z", "")).otherwise(
        F.concat(sign, evaluate_once(scientific, _expand_scientific_notation))
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.regexp_replace(scientific, r"\.|0*e.*", "")
    point_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
    zero = F.lit("0")
    return (
        F.when(
            point_pos <= 0, F.concat(F.lit("0."), F.repeat(zero, -point_pos), digits)
        )
        .when(point_pos >= F.length(digits), F.rpad(digits, point_pos, zero))
        .otherwise(
            F.concat(
                F.left(digits, point_pos), F.lit("."), F.substr(digits, point_pos + 1)
            )
        )
    )
