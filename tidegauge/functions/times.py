"""Durations, time buckets, epoch conversions and timestamp parsing.

All functions operate on UTC instants, so results do not depend on the session time zone.
"""

import calendar
import re
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.columns import ColumnOrName, column
from tidegauge.functions.numbers import floor_div

Duration = str | timedelta
Instant = str | datetime

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

NANOS_PER_UNIT = {"ns": 1, "us": 10**3, "ms": 10**6, "s": 10**9}

_MICROS_PER_SUFFIX = {
    "ms": 1000,
    "s": SECOND,
    "m": 60 * SECOND,
    "h": HOUR,
    "d": DAY,
    "w": 7 * DAY,
}

# strftime directive -> (Spark datetime pattern, validation regex).
_STRFTIME_DIRECTIVES = {
    "%Y": ("yyyy", "[0-9]{4}"),
    "%y": ("yy", "[0-9]{2}"),
    "%m": ("MM", "[0-9]{2}"),
    "%b": ("MMM", "[A-Z][a-z]{2}"),
    "%B": ("MMMM", "[A-Z][a-z]{2,8}"),
    "%d": ("dd", "[0-9]{2}"),
    "%e": ("[ ]d", "[ 0-9]?[0-9]"),
    "%j": ("DDD", "[0-9]{3}"),
    "%H": ("HH", "[0-9]{2}"),
    "%I": ("hh", "[0-9]{2}"),
    "%p": ("a", "[AP]M"),
    "%M": ("mm", "[0-9]{2}"),
    "%S": ("ss", "[0-9]{2}"),
    "%.3f": ("[.SSS]", r"(?:\.[0-9]{3})?"),
    "%.6f": ("[.SSSSSS]", r"(?:\.[0-9]{6})?"),
    "%.9f": ("[.SSSSSSSSS]", r"(?:\.[0-9]{9})?"),
    "%.f": ("[.SSSSSSSSS]", r"(?:\.[0-9]{1,9})?"),
    "%z": ("Z", "[+-][0-9]{4}"),
    "%:z": ("XXX", "(?:Z|[+-][0-9]{2}:[0-9]{2})"),
    "%%": ("%", "%"),
}

# Composite strftime directives and their expansions.
_STRFTIME_SHORTHANDS = {
    "%F": "%Y-%m-%d",
    "%D": "%m/%d/%y",
    "%T": "%H:%M:%S",
    "%R": "%H:%M",
}


def duration_micros(duration: Duration) -> int:
    """Convert a positive duration such as ``30s``, ``5m``, ``24h`` or ``30d`` to microseconds."""
    if isinstance(duration, timedelta):
        micros = duration // timedelta(microseconds=1)
    else:
        match = re.fullmatch(r"([0-9]+) ?([a-z]+)", duration)
        if not match or match[2] not in _MICROS_PER_SUFFIX:
            raise ValueError(f"not a duration: {duration!r}")
        micros = int(match[1]) * _MICROS_PER_SUFFIX[match[2]]
    if micros <= 0:
        raise ValueError(f"a duration must be positive: {duration!r}")
    return micros


def utc(moment: Instant) -> datetime:
    """Convert an ISO string or datetime to an aware UTC datetime, treating naive input as UTC."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return (
        parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)
    )


def epoch_micros(moment: Instant) -> int:
    """Convert an instant to epoch microseconds."""
    return (utc(moment) - EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(count: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime, which must fall in the years 1 to 9999."""
    return EPOCH + timedelta(microseconds=count)


def nearest_moment(count: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime, clamped to the years 2 to 9999."""
    min_micros = epoch_micros(datetime(2, 1, 1))
    max_micros = epoch_micros(datetime.max)
    return from_epoch_micros(min(max(count, min_micros), max_micros))


def earlier(moment: Instant, duration: Duration) -> datetime:
    """Subtract a duration, or whole calendar months such as ``3months``, from an instant."""
    start = utc(moment)
    months_match = (
        re.fullmatch(r"([0-9]+) ?months?", duration)
        if isinstance(duration, str)
        else None
    )
    if not months_match:
        return start - timedelta(microseconds=duration_micros(duration))
    year, month = divmod(start.year * 12 + start.month - 1 - int(months_match[1]), 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return start.replace(year=year, month=month + 1, day=min(start.day, last_day))


def timestamp_literal(moment: Instant) -> Column:
    """Build a timestamp literal from an instant."""
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def floor_micros(ts: ColumnOrName, width_micros: int, origin: int = 0) -> Column:
    """Return the start of the fixed-width bucket containing ``ts``, in epoch microseconds."""
    ts_micros = F.unix_micros(column(ts))
    return ts_micros - F.pmod(ts_micros - origin, F.lit(width_micros))


def time_bucket(
    ts: ColumnOrName, interval: Duration, origin: Instant = EPOCH
) -> Column:
    """Floor a timestamp to a multiple of ``interval``, aligned to ``origin``."""
    return F.timestamp_micros(
        floor_micros(ts, duration_micros(interval), epoch_micros(origin))
    )


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(column(ts)), DAY).cast("int"))


def local_day_and_hour(ts: ColumnOrName, time_zone: str) -> tuple[Column, Column]:
    """Return the local date and hour (0 to 23) of a timestamp in ``time_zone``."""
    local_ts = F.from_utc_timestamp(column(ts), time_zone)
    hour = F.pmod(floor_div(F.unix_micros(local_ts), HOUR), F.lit(24))
    return utc_day(local_ts), hour.cast("int")


def nanos_per(unit: str) -> int:
    """Return the number of nanoseconds in one ``ns``, ``us``, ``ms`` or ``s``."""
    if unit not in NANOS_PER_UNIT:
        raise ValueError(
            f"the unit must be one of {', '.join(NANOS_PER_UNIT)}, not {unit!r}"
        )
    return NANOS_PER_UNIT[unit]


def from_epoch(value: Column, unit: str) -> Column:
    """Convert a bigint epoch in ``unit`` to a timestamp floored to micros, or null on overflow."""
    if unit == "ns":
        floor_adjustment = F.when(value % 1000 < 0, 1).otherwise(0)
        return F.timestamp_micros(
            F.call_function("div", value, F.lit(1000)) - floor_adjustment
        )
    return F.timestamp_micros(F.try_multiply(value, F.lit(nanos_per(unit) // 1000)))


def to_epoch(ts: ColumnOrName, unit: str) -> Column:
    """Convert a timestamp to a bigint epoch in ``unit``, rounding down, or null on overflow."""
    ts_micros = F.unix_micros(column(ts))
    if unit == "ns":
        return F.try_multiply(ts_micros, F.lit(1000))
    return floor_div(ts_micros, nanos_per(unit) // 1000)


def parse_time(text: Column, formats: Sequence[str]) -> Column:
    """Parse a timestamp using the first matching strftime format.

    Returns null if no format matches or the date or time is invalid. Formats without a time zone
    are parsed as UTC. Fractional seconds (``%.3f``) are optional.
    """
    return F.coalesce(
        *[_parse_with_format(text, time_format) for time_format in formats]
    )


def _parse_with_format(text: Column, time_format: str) -> Column:
    pattern, regex = "", ""
    expanded_format = re.sub(
        "%.", lambda match: _STRFTIME_SHORTHANDS.get(match[0], match[0]), time_format
    )
    for token in re.findall(r"%(?:\.[0-9]?|:)?.?|[^%]+", expanded_format):
        if token in _STRFTIME_DIRECTIVES:
            pattern = pattern + _STRFTIME_DIRECTIVES[token][0]
            regex = regex + _STRFTIME_DIRECTIVES[token][1]
        elif token.startswith("%") or "'" in token:
            raise ValueError(f"unsupported {token!r} in time format {time_format!r}")
        else:
            pattern = f"{pattern}'{token}'"
            regex = regex + re.escape(token)
    text_with_tz = text
    if "%z" not in time_format and "%:z" not in time_format:
        text_with_tz = F.concat(text, F.lit("+0000"))
        pattern = pattern + "Z"
    return F.when(
        text.rlike(rf"\A{regex}\z"), F.try_to_timestamp(text_with_tz, F.lit(pattern))
    )
