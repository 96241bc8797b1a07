"""Data quality checks for raw time series: time range, missing values, gaps and out-of-order records."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    isnan,
    isnull,
    lag,
    lit,
    shiftright,
    struct,
    when,
)

from peakcast.functions.times import minutes_between, seconds_between, time_to_slot
from peakcast.functions.values import finite_or_null
from peakcast.operators.feed import channel_time
from peakcast.operators.ordered import with_previous_value
from peakcast.spec import FLUX, MINUTE

# A segment spans 2^15 slots. At one slot per minute, the full calendar range has fewer than 2^18 segments.
_SEGMENT_BITS = 15


def time_bounds(df: DataFrame, keys: Sequence[str] = FLUX.keys) -> DataFrame:
    """Return the first and last timestamp, span in seconds, row count and distinct timestamp count per series."""
    first_time = F.min("time")
    last_time = F.max("time")
    return df.groupBy(*keys).agg(
        first_time.alias("first_time"),
        last_time.alias("last_time"),
        seconds_between(first_time, last_time).alias("span_seconds"),
        F.count("*").alias("row_count"),
        count_distinct("time").alias("distinct_times"),
    )


def missing_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = FLUX.keys
) -> DataFrame:
    """Count rows, nulls and NaNs per series and column."""
    counts = (
        struct(
            lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(isnan(name)).alias("nan_count"),
        )
        for name in columns
    )
    return (
        df.groupBy(*keys)
        .agg(array(*counts).alias("counts"))
        .select(*keys, inline("counts"))
    )


def flag_frequencies(df: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """Count rows and distinct sensors per flag column and value, including null."""
    combinations_df = df.groupBy("sensor_id", *flag_cols).count()
    return (
        combinations_df.unpivot(
            ["sensor_id", "count"], list(flag_cols), "flag_name", "flag_value"
        )
        .groupBy("flag_name", "flag_value")
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("sensor_id").alias("sensors"),
        )
    )


def filter_below_minimum(
    df: DataFrame, column: str = FLUX.value, min_value: float = 0.0
) -> DataFrame:
    """Return the rows whose value is below ``min_value``, the lowest physically possible value."""
    return df.filter(col(column) < min_value)


def find_gaps(
    df: DataFrame, keys: Sequence[str] = FLUX.keys, step: timedelta = MINUTE
) -> DataFrame:
    """Return each ``time`` that is more than one step after the ``previous_time`` in its series. Neither is rounded.

    A gap cannot fit inside a slot, so each slot is reduced to its first and last timestamp. Gaps within a segment
    are found with a window over its slots, and gaps between segments with a table of one row per segment.
    """
    slot = time_to_slot(col("time"), step)
    segmented_df = df.select(
        *keys,
        "time",
        slot.alias("slot"),
        shiftright(slot, _SEGMENT_BITS).alias("segment"),
    )

    def pair_adjacent_buckets(bucket_col: str, partition_cols: list[str]) -> DataFrame:
        previous_time = lag(F.max("time")).over(
            Window.partitionBy(*partition_cols).orderBy(bucket_col)
        )
        buckets_df = segmented_df.groupBy(*partition_cols, bucket_col).agg(
            F.min("time").alias("time"), previous_time.alias("previous_time")
        )
        return buckets_df.select(*keys, "time", "previous_time")

    pairs_df = pair_adjacent_buckets("slot", [*keys, "segment"]).union(
        pair_adjacent_buckets("segment", list(keys))
    )
    return pairs_df.filter(col("time") - col("previous_time") > lit(step))


def gap_report(
    df: DataFrame, keys: Sequence[str] = FLUX.keys, step: timedelta = MINUTE
) -> DataFrame:
    """Return the gaps from ``find_gaps`` with their duration in ``gap_seconds``."""
    return find_gaps(df, keys, step).withColumn(
        "gap_seconds", seconds_between(col("previous_time"), col("time"))
    )


def find_missing_intervals(
    readings_df: DataFrame, keys: Sequence[str] = FLUX.keys
) -> DataFrame:
    """Return the gaps between non-null readings, with their ``missing_minutes`` and a ``fillable`` flag."""
    missing_minutes = minutes_between(col("previous_time"), col("time")) - 1
    non_null_df = readings_df.filter(col(FLUX.value).isNotNull())
    return find_gaps(non_null_df, keys).withColumns(
        {
            "missing_minutes": missing_minutes,
            "fillable": missing_minutes <= FLUX.fill_limit,
        }
    )


def order_violations(
    df: DataFrame, arrival: str, keys: Sequence[str] = FLUX.keys
) -> DataFrame:
    """Return the rows whose time is not after the previous row's, ordered by the unique integer column ``arrival``."""
    time = col("time")
    previous_time = col("previous_time")
    lagged_df = with_previous_value(
        df.select(arrival, *keys, time), keys, arrival, "time", "previous_time"
    )
    violation = when(time == previous_time, "repeat").otherwise("backwards")
    return lagged_df.filter(time <= previous_time).withColumn("violation", violation)


def pull_health(records_df: DataFrame) -> DataFrame:
    """Count records, readings, gaps, order violations and missing flux values per feed pull and sensor."""
    pull_keys = ["pull_id", "sensor_id"]
    readings_df = records_df.select(
        *pull_keys, "feed_record_id", "flux", channel_time().alias("time")
    ).dropna(subset="time")
    time_diff = col("time") - col("previous_time")
    counts = {
        "readings": F.count("*"),
        "missing_flux": count_if(finite_or_null(col("flux")).isNull()),
        "gap_count": count_if(time_diff > lit(MINUTE)),
        "violation_count": count_if(col("time") <= col("previous_time")),
    }
    health_df = (
        with_previous_value(
            readings_df, pull_keys, "feed_record_id", "time", "previous_time"
        )
        .groupBy(*pull_keys)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    record_counts_df = records_df.groupBy(*pull_keys).agg(
        F.count("*").alias("record_count")
    )
    return record_counts_df.join(health_df, pull_keys, "left").fillna(0, list(counts))
