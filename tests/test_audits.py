"""Test gap detection, ordering checks, table diffs and statistics, with a focus on segment boundaries."""

import math
import random
from itertools import accumulate, pairwise

import numpy as np
import pytest

from peakcast.operators import compare, quality
from peakcast.operators.joins import join_per_key
from peakcast.operators.ordered import with_previous_value, with_prefix_sums
from peakcast.queries import datasets
from peakcast.queries.shared_sql import HOLDOUT_CTES
from peakcast.spec import FEATURES
from tests.support import create_df, minute, get_physical_plan, run_sql, collect_sorted

TIMES_SCHEMA = "record_id bigint, sensor_id bigint, time timestamp_ntz"


def test_order_violations_use_arrival_order_and_gaps_use_event_time(spark):
    df = create_df(
        spark,
        [
            (record_id, 1, minute(offset))
            for record_id, offset in enumerate([0, 1, 1, 5, 4, 4.5, 6.25])
        ],
        TIMES_SCHEMA,
    )
    violations_df = quality.order_violations(df, "record_id").select(
        "record_id", "violation"
    )
    assert collect_sorted(violations_df) == [(2, "repeat"), (4, "backwards")]
    assert collect_sorted(quality.gap_report(df)) == [
        (1, minute(4), minute(1), 180.0),
        (1, minute(6.25), minute(5), 75.0),
    ]


def test_gaps_are_found_within_and_between_segments(spark):
    rng = random.Random(1)
    times = [
        minute(offset)
        for offset in accumulate(
            rng.choice([0.25, 1, 1.25, 9_000, 90_000]) for _ in range(300)
        )
    ]
    gaps_df = quality.find_gaps(
        create_df(spark, [(0, 1, time) for time in times * 2], TIMES_SCHEMA)
    )
    expected = [
        (1, time, prev_time)
        for prev_time, time in pairwise(times)
        if (time - prev_time).total_seconds() > 60
    ]
    assert collect_sorted(gaps_df) == expected


def test_previous_value_handles_arbitrary_position_gaps(spark):
    rng = random.Random(2)
    positions = sorted(
        {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (4, 17, 30, 42, 63)
            for _ in range(40)
        }
    )
    df = create_df(
        spark,
        [(n % 2, position, n) for n, position in enumerate(positions)],
        "key int, place bigint, n int",
    )
    lagged_df = with_previous_value(df, ["key"], "place", "n", "before").select(
        "n", "before"
    )
    assert collect_sorted(lagged_df) == [
        (n, n - 2 if n >= 2 else None) for n in range(len(positions))
    ]


def test_running_totals_continue_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).selectExpr(
        "id < 10 AS rare", "id AS place", "id AS amount"
    )
    totals_df = with_prefix_sums(df, ["rare"], "place", ["amount"]).select(
        "place", "amount_below", "amount_total"
    )
    groups = (range(10), range(10, 1000))
    assert collect_sorted(totals_df) == [
        (n, sum(range(group[0], n)), sum(group)) for group in groups for n in group
    ]


def test_skewed_key_is_split_when_aggregate_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    skewed_df = session.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )
    totals_df = (
        join_per_key(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key", "count")
        .sum("id")
    )
    assert collect_sorted(totals_df)[0] == (-1, 10_000, sum(range(0, 30_000, 3)))
    assert "skew=true" in get_physical_plan(totals_df)


def assert_near_quantile(
    sorted_values: np.ndarray, value: float, quantile: float, relative_error: float
):
    assert (
        sorted_values.searchsorted(value, "left")
        <= (quantile + relative_error) * len(sorted_values) + 1
    )
    assert (
        sorted_values.searchsorted(value, "right")
        >= (quantile - relative_error) * len(sorted_values) - 1
    )


def sort_finite_values(values) -> np.ndarray:
    return np.sort(values[np.isfinite(values)].to_numpy())


def test_cut_points_match_training_set_quantiles(spark, tables):
    train_pdf = run_sql(
        f"WITH {HOLDOUT_CTES} SELECT * FROM split WHERE split_name = 'train'", tables
    ).to_pandas()
    values_by_feature = {name: sort_finite_values(train_pdf[name]) for name in FEATURES}
    cuts = datasets.feature_quantile_bins(spark, tables).collect()
    assert {(cut.feature, cut.cut_no) for cut in cuts} == {
        (name, n) for name in FEATURES for n in range(1, 256)
    }
    for cut in cuts:
        assert cut.cut_value in values_by_feature[
            cut.feature
        ] and cut.value_count == len(values_by_feature[cut.feature])
        assert_near_quantile(
            values_by_feature[cut.feature], cut.cut_value, cut.cut_no / 256, 0.001
        )


def test_tables_are_compared_as_multisets(spark):
    rows_by_side = {
        "a": [(1,), (1,), (1,), (2,), (None,)],
        "b": [(1,), (2,), (3,), (None,)],
    }
    diff_df = compare.multiset_diff(
        {name: create_df(spark, rows, "x int") for name, rows in rows_by_side.items()}
    )
    assert collect_sorted(diff_df) == [(1, "a", 2), (3, "b", 1)]


def test_keyed_comparison_tolerates_rounding(spark):
    rows_by_side = {
        "a": [(1, 1e9, 0.0), (2, 1.0, 1.0), (3, 0.0, 0.0)],
        "b": [(1, 1e9 + 1, 1e-7), (2, 1.0, 1.1), (4, 0.0, 0.0)],
    }
    dfs_by_side = {
        name: create_df(spark, rows, "key int, x double, y double")
        for name, rows in rows_by_side.items()
    }
    diff_df = compare.keyed_diff(dfs_by_side, ["key"], ["x", "y"])
    assert collect_sorted(diff_df) == [
        (2, "different", ["y"]),
        (3, "only_a", []),
        (4, "only_b", []),
    ]
