"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_MAX_PARTITIONS = 2**30


def join_per_key(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``summary_df``, which has one row per join key.

    The summary grows with key cardinality, so it gets no broadcast hint. Adaptive query execution (AQE) broadcasts it
    while it is small, and otherwise splits skewed partitions. However, AQE won't split them if an aggregation before
    or after the join reuses the join's shuffle, which is the usual case here. A ``coalesce`` above the current
    partition count moves no data and prevents that reuse.
    """
    joined_df = _prevent_exchange_reuse(df).join(
        _prevent_exchange_reuse(summary_df), list(keys), how
    )
    return _prevent_exchange_reuse(joined_df)


def _prevent_exchange_reuse(df: DataFrame) -> DataFrame:
    return df.coalesce(_MAX_PARTITIONS)
