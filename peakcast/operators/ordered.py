"""Lag and prefix sums over ordered groups that may be too large for one task.

Each group is split into consecutive segments. Window functions run within each segment, and a much smaller table with
one summary row per segment carries values forward from the preceding segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lag,
    max_by,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from peakcast.scratch import checkpoint_to_storage

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)

# A first-level segment spans 2^16 positions, and a second-level segment spans 2^24 first-level segments. That leaves
# 2^24 for the top level, so no window partition exceeds 2^24 rows, however the 64-bit positions are distributed.
_SEGMENT_BIT_LEVELS = (16, 24)


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output: str,
    level_bits: Sequence[int] = _SEGMENT_BIT_LEVELS,
) -> DataFrame:
    """Add an ``output`` column with the previous row's ``value_col``, or null for the first row of each group.

    Args:
        position_col: Integer column that orders a group's rows and is unique within the group.
        value_col: Column to lag. Must not contain nulls.
        level_bits: Number of position bits that a segment spans at each level.
    """
    if not level_bits:
        return df.withColumn(
            output, lag(value_col).over(Window.partitionBy(*keys).orderBy(position_col))
        )
    segment_col = f"_segment_{len(level_bits)}"
    carry_col = f"_carried_{len(level_bits)}"
    segmented_df = df.withColumn(segment_col, shiftright(position_col, level_bits[0]))
    last_values_df = segmented_df.groupBy(*keys, segment_col).agg(
        max_by(value_col, position_col).alias(value_col)
    )
    carry_df = with_previous_value(
        last_values_df, keys, segment_col, value_col, carry_col, level_bits[1:]
    ).drop(value_col)
    lag_in_segment = lag(value_col).over(
        Window.partitionBy(*keys, segment_col).orderBy(position_col)
    )
    previous_value = coalesce(lag_in_segment, carry_col).alias(output)
    return segmented_df.join(carry_df, [*keys, segment_col], "left").select(
        *df.columns, previous_value
    )


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add each value column's exclusive prefix sum (``<name>_below``) and total (``<name>_total``) within its group.

    ``order_col`` must be unique within a group. Segments are range partitions, which are evenly sized regardless of
    the value distribution. Their bounds are sampled, so a checkpoint keeps them consistent across both reads.
    """
    segment_keys = [*keys, "_segment"]
    segmented_df = checkpoint_to_storage(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_segment", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys).orderBy("_segment")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = segmented_df.groupBy(*segment_keys).agg(
        *(
            F.sum(F.sum(name))
            .over(group_window.rowsBetween(*_PRECEDING_FRAME))
            .alias(f"_carried_{name}")
            for name in value_cols
        ),
        *(
            F.sum(F.sum(name)).over(unbounded_window).alias(f"{name}_total")
            for name in value_cols
        ),
    )
    segment_window = (
        Window.partitionBy(*segment_keys)
        .orderBy(order_col)
        .rowsBetween(*_PRECEDING_FRAME)
    )

    def build_prefix_sum(name: str) -> Column:
        return (
            zeroifnull(f"_carried_{name}")
            + zeroifnull(F.sum(name).over(segment_window))
        ).alias(f"{name}_below")

    total_cols = (f"{name}_total" for name in value_cols)
    return segmented_df.join(carry_df, segment_keys, "left").select(
        *df.columns, *map(build_prefix_sum, value_cols), *total_cols
    )
