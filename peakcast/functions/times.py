"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

``date_trunc``, ``timestamp_diff`` and ``date_format`` convert through the session time zone, which shifts timestamps
that fall in a daylight saving time (DST) gap. Interval arithmetic doesn't, so this module uses it throughout.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    expr,
    format_string,
    hour,
    lit,
    minute,
    month,
    second,
    substring,
    when,
    year,
)

from peakcast.spec import MINUTE

# Slots are indexed from 0001-01-01, so indices are never negative and integer division rounds down.
_ORIGIN = datetime(1, 1, 1)

# The only accepted feed timestamp format, e.g. 2026-01-01T00:00:00Z.
_TIME_TAG_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"


def time_literal(value: datetime | None) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return expr(
        f"TIMESTAMP_NTZ '{value.isoformat()}'"
        if value
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def time_from_epoch_micros(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return time_literal(datetime(1970, 1, 1)) + microseconds * lit(
        timedelta(microseconds=1)
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def time_to_slot(time: Column, step: timedelta = MINUTE) -> Column:
    """Return the index of the grid slot that contains ``time``."""
    return integer_divide(
        (time - time_literal(_ORIGIN)).cast("bigint"), int(step.total_seconds())
    )


def slot_to_time(slot: Column, step: timedelta = MINUTE) -> Column:
    """Return the start time of a grid slot."""
    return time_literal(_ORIGIN) + slot * lit(step)


def floor_time(time: Column, step: timedelta = MINUTE) -> Column:
    """Truncate ``time`` to the start of its grid slot."""
    return slot_to_time(time_to_slot(time, step), step)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """Count the minute boundaries crossed from ``start`` to ``end``."""
    return time_to_slot(end) - time_to_slot(start)


def parse_time_tag_unchecked(tag: Column) -> Column:
    """Parse a feed time tag whose format is already known to be valid."""
    return substring(tag, 1, 19).try_cast("timestamp_ntz")


def parse_time_tag(tag: Column) -> Column:
    """Parse a feed time tag; null if it is malformed or the date doesn't exist."""
    return when(tag.rlike(_TIME_TAG_PATTERN), parse_time_tag_unchecked(tag))


def batch_label(first_time: Column) -> Column:
    """Build a batch label from its first timestamp, e.g. ``year=2026/month=1/batch_20260101_000000``."""
    parts = (
        extract(first_time)
        for extract in (year, month, dayofmonth, hour, minute, second)
    )
    return format_string(
        "year=%1$d/month=%2$d/batch_%1$04d%2$02d%3$02d_%4$02d%5$02d%6$02d", *parts
    )
