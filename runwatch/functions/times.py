"""Helpers for timestamps, local dates, durations and schedule slots.

Arithmetic uses epoch microseconds, so it is exact and independent of the time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from runwatch.settings import DEFAULT_RULES, FLOW, Rules

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# H:M or H:M:S on a 24-hour clock, with one or two digits each.
SLOT_PATTERN = r"\A([01]?\d|2[0-3]):([0-5]?\d)(?::([0-5]?\d))?\z"
# An ISO 8601 timestamp, with optional fractional seconds and offset.
_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
_YEAR_10000_MILLIS = 253_402_300_800_000


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def format_path_timestamp(dt: datetime) -> str:
    """Format a datetime as a sortable, path-safe UTC string."""
    return as_utc(dt).strftime("%Y%m%dT%H%M%SZ")


def instant(now: datetime | Column) -> Column:
    """Return ``now`` as a column. Operators accept a fixed datetime, or a column to process many ticks at once."""
    return F.lit(as_utc(now)) if isinstance(now, datetime) else now


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def period_index(timestamp: Column | str, period_micros: int | Column) -> Column:
    """Return the number of whole periods of ``period_micros`` microseconds since the epoch."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def add_micros(timestamp: Column | str, micros: int | Column) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def local_time(timestamp: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    return add_micros(timestamp, rules.local_offset_minutes * MINUTE)


def local_date(timestamp: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    return F.to_date(local_time(timestamp, rules))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed: 10:00:59 to 10:01:00 is one minute."""
    return period_index(end, MINUTE) - period_index(start, MINUTE)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), SECOND)


def at_or_after_time_of_day(timestamp: Column | str, time_of_day: str) -> Column:
    """Check whether the timestamp's UTC time is at or after ``time_of_day`` (``HH:MM``)."""
    since_midnight = (
        datetime.combine(datetime.min, time.fromisoformat(time_of_day)) - datetime.min
    )
    return F.pmod(F.unix_micros(timestamp), DAY) >= since_midnight // timedelta(
        microseconds=1
    )


def from_iso_text(text: Column) -> Column:
    """Parse ISO 8601 text to a UTC timestamp truncated to milliseconds; null for other formats and invalid dates."""
    return F.date_trunc(
        "millisecond", F.regexp_extract(text, _ISO_TIME, 0).try_cast("timestamp")
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null if unset (0), negative or beyond the year 9999."""
    return F.when(millis.between(1, _YEAR_10000_MILLIS - 1), F.timestamp_millis(millis))


def is_slot(text: Column) -> Column:
    return text.rlike(SLOT_PATTERN)


def slot_offset(text: Column) -> Column:
    """Parse a slot to microseconds since midnight; null if the text is not a valid slot."""
    parts = F.split(text, ":")
    hour, minute, second = (
        F.get(parts, index).try_cast("bigint") for index in range(3)
    )
    return F.when(
        is_slot(text),
        hour * HOUR + minute * MINUTE + F.coalesce(second, F.lit(0)) * SECOND,
    )


def local_slot(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Format a slot as local ``HH:mm:ss``, wrapping at midnight."""
    return F.date_format(
        local_time(F.timestamp_micros(slot_offset(text)), rules), "HH:mm:ss"
    )


def latest_occurrence(offset: Column, now: datetime | Column) -> Column:
    """Return the latest timestamp at or before ``now`` with the given time of day."""
    now_micros = F.unix_micros(instant(now))
    return F.timestamp_micros(now_micros - F.pmod(now_micros - offset, DAY))


def slot_window(rules: Rules = DEFAULT_RULES) -> Column:
    """Return how long a slot stays due for the row's platform, in microseconds."""
    minutes = F.when(F.col("platform") == FLOW, rules.flow_window_minutes).otherwise(
        rules.job_window_minutes
    )
    return minutes.cast("bigint") * MINUTE
