"""Calendar partition columns and time filters that support partition pruning."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dayofmonth,
    lit,
    month,
    year,
)

from peakcast.functions.times import time_literal
from peakcast.functions.values import finite_or_null
from peakcast.spec import LABEL

MONTHS = ("year", "month")
DAYS = ("year", "month", "day")

_PARTS = {"year": year, "month": month, "day": dayofmonth}


def with_calendar(
    df: DataFrame, parts: Sequence[str] = MONTHS, time_column: str = "time"
) -> DataFrame:
    """Add a column for each of the given date ``parts`` of ``time_column``."""
    return df.withColumns({part: _PARTS[part](time_column) for part in parts})


def period_number(parts: Sequence[str], timestamp: datetime | None = None) -> Column:
    """Encode a row's calendar columns, or the same parts of ``timestamp``, as a sortable integer such as 202601."""
    values = (
        col(part) if timestamp is None else lit(getattr(timestamp, part))
        for part in reversed(parts)
    )
    return sum(value * 100**position for position, value in enumerate(values))


def time_slice(
    df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    time_column: str = "time",
    closed: str = "left",
) -> DataFrame:
    """Filter to the range ``start`` to ``end``. ``closed`` sets the inclusive bounds: 'left', 'right', 'both', 'none'.

    Spark can't prune partitions from a timestamp filter, so the same range is also applied to any calendar partition
    columns that are present.
    """
    if closed not in ("left", "right", "both", "none"):
        raise ValueError(
            f"closed must be 'left', 'right', 'both' or 'none': {closed!r}"
        )
    parts = [part for part in DAYS if part in df.columns]
    timestamp = col(time_column)
    include_start = closed in ("left", "both")
    include_end = closed in ("right", "both")
    if start is not None:
        df = df.filter(
            timestamp >= time_literal(start)
            if include_start
            else timestamp > time_literal(start)
        )
        if parts:
            df = df.filter(period_number(parts) >= period_number(parts, start))
    if end is not None:
        df = df.filter(
            timestamp <= time_literal(end)
            if include_end
            else timestamp < time_literal(end)
        )
        if parts:
            last_included = end if include_end else end - timedelta(microseconds=1)
            df = df.filter(period_number(parts) <= period_number(parts, last_included))
    return df


def summarize_months(features: DataFrame) -> DataFrame:
    """Return a feature table's row count, sensor count, time range and maximum label per ``year`` and ``month``."""
    return features.groupBy(*MONTHS).agg(
        count("*").alias("row_count"),
        count_distinct("sensor_id").alias("sensors"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max(finite_or_null(col(LABEL))).alias("max_label"),
    )
