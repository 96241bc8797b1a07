"""Diff operators for reconciling two tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    isnull,
    least,
    lit,
    size,
    struct,
    when,
)

from peakcast.operators.joins import join_per_key


def multiset_diff(tables: dict[str, DataFrame]) -> DataFrame:
    """Return distinct rows whose counts differ between two tables, with the ``side`` that has more and its ``surplus``."""
    (left_name, left), (right_name, right) = tables.items()
    signed_rows = left.withColumn("balance", lit(1)).unionByName(
        right.withColumn("balance", lit(-1))
    )
    count_diff = col("balance")
    mismatches = (
        signed_rows.groupBy(*left.columns)
        .agg(F.sum(count_diff).alias("balance"))
        .filter(count_diff != 0)
    )
    side = when(count_diff > 0, left_name).otherwise(right_name)
    return mismatches.select(
        *left.columns, side.alias("side"), F.abs(count_diff).alias("surplus")
    )


def trim_to_shared_period(
    tables: dict[str, DataFrame], keys: Sequence[str]
) -> dict[str, DataFrame]:
    """Filter two named tables to their common series and each series' overlapping time range."""
    left, right = (
        df.groupBy(*keys).agg(
            F.min("time").alias(f"_first_{index}"),
            F.max("time").alias(f"_last_{index}"),
        )
        for index, df in enumerate(tables.values())
    )
    periods = left.join(right, list(keys))
    in_overlap = col("time").between(
        greatest("_first_0", "_first_1"), least("_last_0", "_last_1")
    )
    return {
        name: join_per_key(df, periods, keys).filter(in_overlap).select(df.columns)
        for name, df in tables.items()
    }


def keyed_diff(
    tables: dict[str, DataFrame],
    keys: Sequence[str],
    columns: Sequence[str],
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compare two named tables on their unique ``keys`` and return the mismatches.

    ``status`` is ``only_<name>`` if the key is in only one table. Otherwise it is ``different``, and
    ``differing_columns`` lists the columns that differ by more than ``tolerance`` (relative for magnitudes above 1,
    absolute otherwise).
    """
    left_name, right_name = tables
    left, right = (
        df.select(*keys, struct(*columns).alias(name)) for name, df in tables.items()
    )

    def name_if_different(column: str) -> Column:
        left_value = col(left_name)[column]
        right_value = col(right_name)[column]
        return when(
            F.abs(left_value - right_value)
            > tolerance * greatest(lit(1), F.abs(left_value), F.abs(right_value)),
            column,
        )

    status = (
        when(isnull(right_name), f"only_{left_name}")
        .when(isnull(left_name), f"only_{right_name}")
        .when(size("differing_columns") > 0, "different")
    )
    return (
        left.join(right, list(keys), "full")
        .withColumn(
            "differing_columns", array_compact(array(*map(name_if_different, columns)))
        )
        .select(*keys, status.alias("status"), "differing_columns")
        .dropna(subset="status")
    )
